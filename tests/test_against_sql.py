"""Each query that plain SQL can state, against that statement run by DuckDB.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck, folder
from compare import assert_same_rows
from ringtrial.plans import evaluation as pe
from ringtrial.plans import follow_up as pu
from ringtrial.plans import messages as pm
from ringtrial.plans import offline as po
from ringtrial.plans import statement_names, statement_sql
from ringtrial.plans import reports as pr
from ringtrial.plans import statistics as ps

QUERIES = {
    "current_reports": ps.current_reports_table,
    "valid_results": ps.valid_results,
    "cell_summary": ps.cell_summary,
    "cell_lower_median": ps.cell_lower_median,
    "peer_statistics": ps.peer_statistics,
    "peer_trimmed_statistics": ps.peer_trimmed_statistics,
    "lab_reagent_trimmed_statistics": ps.lab_reagent_trimmed_statistics,
    "robust_summary": ps.robust_summary,
    "cell_robust_mean_sd": ps.cell_robust_mean_sd,
    "cell_quartiles_niqr": ps.cell_quartiles_niqr,
    "trimmed_results": ps.trimmed_results,
    "results_with_cell_stats": ps.results_with_cell_stats,
    "control_limits": pr.control_limits,
    "rounded_summary": pr.rounded_summary,
    "box_plot": pr.box_plot,
    "sigma_histogram": pr.sigma_histogram,
    "method_variance": pr.method_variance,
    "lab_sdi": pr.lab_sdi,
    "lab_cvi": pr.lab_cvi,
    "method_sdi": pr.method_sdi,
    "method_cvi": pr.method_cvi,
    "plan_round_overview": pr.plan_round_overview,
    "count_audit": pr.count_audit,
    "report_row_keys": pr.report_row_keys,
    "lab_outlier_counts": pr.lab_outlier_counts,
    "column_profile": pr.column_profile,
    "statistics_result_ids": pr.statistics_result_ids,
    "stream_offset_audit": pm.stream_offset_audit,
    "decode_reports": pm.decode_reports,
    "rejected_messages": pm.rejected_messages,
    "route_destinations": pm.route_destinations,
    "touched_scopes": pm.touched_scopes,
    "touched_scope_history": pm.touched_scope_history,
    "duplicate_delivery_audit": pm.duplicate_delivery_audit,
    "message_fields": pm.message_fields,
    "latest_messages": pm.latest_messages,
    "decode_eval_requests": pe.decode_eval_requests,
    "lab_scores": pe.lab_scores,
    "pass_rates": pe.pass_rates,
    "evaluation_progress": pe.evaluation_progress,
    "group_statistics": pe.group_statistics,
    "fixed_step_sweep": pe.fixed_step_sweep,
    "statistics_table": ps.statistics_table,
    "sql_cell_aggregates": pr.sql_cell_aggregates,
    "insert_new_reports": pm.insert_new_reports,
    "batch_statistics": pm.batch_statistics,
    "drill_down_item": ps.drill_down_item,
    "offline_enriched_results": po.offline_enriched_results,
    "offline_report": po.offline_report,
    "results_with_groups": pe.results_with_groups,
    "target_bounds": pe.target_bounds,
    "target_grid": pe.target_grid,
    "lab_performance_history": pu.lab_performance_history,
    "misplaced_decimals": pu.misplaced_decimals,
    "legacy_overwritten_reports": pu.legacy_overwritten_reports,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, tables):
    if name not in statement_names():
        pytest.skip("no statement")
    d = folder(tables)
    got_df = QUERIES[name](spark, d)
    got = got_df.toPandas()
    want = duck(d).execute(statement_sql(name)).df()
    assert_same_rows(got, want, list(got_df.columns))
