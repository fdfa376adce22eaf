"""Final verdicts, their revision after late reports, and results to follow up, on hand-written rows."""

from __future__ import annotations

from decimal import Decimal

from conftest import folder
from ringtrial.plans import follow_up as pu
from ringtrial.plans.reports import report_row_keys
from ringtrial.schemas import REPORT_KEY

REPORTS = ("plan_id long, spec_id int, times_id long, item_id int, batch_id long, lab_id long, center_id int, item_type int, "
           "report_data double, item_precision int, pos string")


def reports(spark, *found):
    """One row per (lab, item_type, report_data, pos) of a single lot."""
    return spark.createDataFrame([(1, 1, 1, 1, 1, lab, 1, kind, x, 1, pos) for lab, kind, x, pos in found], REPORTS)


def group(spark, labs, rule_type=1, tolerance="0.1"):
    members = spark.createDataFrame([(8, "g", lab, 1, 1) for lab in labs], "group_id long, group_name string, lab_id long, times_id long, item_id int")
    rule = spark.createDataFrame([(8, 1, 1, rule_type, Decimal(tolerance))], "group_id long, times_id long, item_id int, rule_type int, tolerance decimal(20,6)")
    return members, rule


def test_a_lasting_bias_counts_both_sides_and_passes_over_rounds_without_an_index(spark):
    indices = [2.5, None, -2.1, 2.0, None, 3.0]
    rows = spark.createDataFrame([(1, 1, 1, 7, i, x) for i, x in enumerate(indices)], "plan_id long, spec_id int, item_id int, lab_id long, times_id long, sdi double")
    got = {r.times_id: (r.previous_sdi, r.rounds_outside) for r in pu.performance_history(rows).collect()}
    assert got == {0: (None, 1), 1: (2.5, None), 2: (2.5, 2), 3: (-2.1, 0), 4: (2.0, None), 5: (2.0, 1)}


def test_a_misplaced_decimal_point_is_put_back(spark):
    values = [5.0, 5.0, 5.0, 5.0, 5.0, 50.0, 0.005, 7.0]
    rows = spark.createDataFrame([(1, 1, 1, 1, 1, 1, lab, x) for lab, x in enumerate(values)],
                                 "center_id int, plan_id long, spec_id int, times_id long, item_id int, batch_id long, lab_id long, report_data double")
    got = {r.lab_id: (r["shift"], r.suggested) for r in pu.shifted_results(rows).collect()}
    assert got == {5: (-1, 5.0), 6: (3, 5.0)}


def test_lost_reports_and_row_keys_make_up_all_reports(spark):
    d = folder("sf0.01")
    store = spark.read.parquet(f"{d}/report_store.parquet")
    lost = pu.legacy_overwritten_reports(spark, d)
    keys = lost.select("row_key").distinct().count()
    assert lost.join(store, REPORT_KEY, "left_anti").isEmpty()
    all_keys = report_row_keys(spark, d)
    assert keys <= lost.count() == all_keys.count() - all_keys.select("row_key").distinct().count()
