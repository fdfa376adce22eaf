"""Evaluation queries: group statistics, target sweep, scores, pass rates, progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as legacy
from ..operators import evaluation as ev
from ..operators.current import current_reports, current_valid, restrict_to, valid_filter
from ..schemas import CELL, SUMMARY_COLUMNS, TRIM_LEVELS
from ..sources.messages import decode_requests
from ..sources.tables import read_reports, read_table

GROUP_ROW_COLUMNS = [
    *CELL, "lab_id", "report_data", "item_precision", "batch_name", "lab_name", "lab_spell",
]


def group_rows(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Valid current results of member laboratories, once per evaluation group.

    With ``requests`` only the requested rounds and analytes are read, and
    the store is cut to them before the latest write per report key is
    chosen (a report key contains its round and analyte).
    """
    store = read_reports(spark, tables_dir)
    if requests is not None:
        store = restrict_to(store, requests, ["times_id", "item_id"])
    v = current_valid(store, GROUP_ROW_COLUMNS)
    return ev.attach_groups(v, read_table(spark, tables_dir, "group_members"))


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tolerance rule per (group, round, analyte)."""
    return decode_requests(read_table(spark, tables_dir, "eval_requests"))


def results_with_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid result with the id and name of every group its laboratory is in."""
    return group_rows(spark, tables_dir).select(
        *CELL, "group_id", "lab_id", "group_name", "report_data"
    )


GROUP_STATISTICS_COLUMNS = [
    *CELL, "group_id", "group_name", "batch_name", "discard_nsd", *SUMMARY_COLUMNS,
    "robust_mean", "robust_sd", "robust_med", "robust_niqr",
]


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and robust statistics per cell and group at trim levels 0, 2 and 3."""
    return ev.group_statistics(group_rows(spark, tables_dir)).select(*GROUP_STATISTICS_COLUMNS)


def target_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower and upper candidate target per cell and group."""
    return ev.target_bounds(group_rows(spark, tables_dir))


def target_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate target per cell and group at the analyte's precision."""
    return ev.target_grid(group_rows(spark, tables_dir))


LAB_SCORE_COLUMNS = [
    *CELL, "group_id", "lab_id", "target", "score", "lab_name", "lab_spell", "group_name", "batch_name",
]


def lab_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of each member's result at each target under the group's rule."""
    r = rules(spark, tables_dir)
    return ev.lab_scores(group_rows(spark, tables_dir, r), r).select(*LAB_SCORE_COLUMNS)


PASS_RATE_COLUMNS = [
    *CELL, "group_id", "group_name", "batch_name", "target", "qualified_percent", "unqualified_percent",
]


def pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of members passing and failing at each target."""
    r = rules(spark, tables_dir)
    return ev.pass_rates(group_rows(spark, tables_dir, r), r).select(*PASS_RATE_COLUMNS)


def evaluation_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress markers 1, 2 and 3 per requested group with data at each stage."""
    r = rules(spark, tables_dir)
    rows = group_rows(spark, tables_dir, r)
    requested = restrict_to(rows, r, ["group_id", "times_id", "item_id"])
    stats_keys = requested.select(*ev.PROGRESS_KEY)
    # Every group with rows and a scored rule has at least one target, so
    # its keys are those of the scores without building them.
    scored_keys = restrict_to(rows, r.where(F.col("rule_type") != 3), ["group_id", "times_id", "item_id"]) \
        .select(*ev.PROGRESS_KEY)
    return ev.progress_markers(stats_keys, scored_keys).select(*ev.PROGRESS_KEY, "progress")


def fixed_step_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep per cell and method with step 0.1 and absolute tolerance 10."""
    v = current_valid(read_reports(spark, tables_dir), [*ev.SWEEP_KEY, "times_id", "report_data"])
    return ev.fixed_step_sweep(v).select(*ev.SWEEP_KEY, "target", "n", "passed")


def decode_eval_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rule per (group, round, analyte)."""
    return rules(spark, tables_dir).select(
        "group_id", "times_id", "item_id", "rule_type", "tolerance", "pos"
    )


def restrict_requests(df: DataFrame, r: DataFrame) -> DataFrame:
    return restrict_to(df, r, ["group_id", "times_id", "item_id"])


def evaluation_outputs(rows: DataFrame, r: DataFrame) -> dict[str, DataFrame]:
    """The four result tables of one evaluation pass, restricted to the requested keys."""
    req_rows = restrict_requests(rows, r)
    stats = ev.group_statistics(req_rows).select(*GROUP_STATISTICS_COLUMNS)
    scores = ev.lab_scores(req_rows, r).select(*LAB_SCORE_COLUMNS)
    rates = ev.pass_rates(req_rows, r).select(*PASS_RATE_COLUMNS)
    progress = ev.progress_markers(stats, scores).select(*ev.PROGRESS_KEY, "progress")
    return {"group_statistics": stats, "lab_scores": scores, "pass_rates": rates, "progress": progress}


RESULT_ID_COLUMNS = {"result_table": "string", "center_id": "int", "plan_id": "long", "spec_id": "int", "times_id": "long",
                     "item_id": "int", "batch_id": "long", "group_id": "long", "lab_id": "long", "discard_nsd": "int",
                     "target": ev.TARGET_TYPE, "progress": "int", "legacy_id": "string"}


def evaluation_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ID under which older systems know each row of the four evaluation tables.

    The keys are found without the figures beside them: a trim always leaves a
    group some of its rows, and every target of a scored group has pass rates.
    """
    def table(rows: DataFrame, name: str, legacy_id: Column) -> DataFrame:
        found = rows.withColumns({"result_table": F.lit(name), "legacy_id": legacy_id})
        return found.select(*[(F.col(c) if c in found.columns else F.lit(None)).cast(t).alias(c) for c, t in RESULT_ID_COLUMNS.items()])

    levels = F.explode(F.array(*map(F.lit, TRIM_LEVELS)))
    groups = group_rows(spark, tables_dir).select(*ev.GROUP_KEY).distinct().withColumn("discard_nsd", levels)
    r = rules(spark, tables_dir)
    rows, spec = ev.scored_grid(group_rows(spark, tables_dir, r), r)
    targets = ev.with_targets(spec).select(*ev.GROUP_KEY, "target", legacy.plain_text(
        F.col("target"), F.length(F.col("_scale").cast("string")) - 1, ev.from_below_zero()).alias("_text"))
    labs = rows.select(*ev.GROUP_KEY, "lab_id", "report_data", "batch_name").join(targets, ev.GROUP_KEY)
    return table(groups, "group_statistics", legacy.group_statistics_id()) \
        .unionAll(table(labs, "lab_scores", legacy.lab_score_id(F.col("_text")))) \
        .unionAll(table(targets, "pass_rates", legacy.pass_rate_id(F.col("_text")))) \
        .unionAll(table(evaluation_progress(spark, tables_dir), "evaluation_progress", legacy.progress_id()))


def owed_results(store: DataFrame, members: DataFrame) -> DataFrame:
    """Every result that a member of an evaluation group owes, with ``report_data`` and, if it isn't valid, the ``reason``.

    A member owes a result to every lot of its round and analyte that any
    laboratory has reported on.
    """
    current = current_reports(store, [*CELL, "lab_id", "item_type", "report_data", "item_precision"])
    lots = current.select(*CELL).distinct()
    owed = members.select("group_id", "lab_id", "times_id", "item_id").distinct().join(lots, ["times_id", "item_id"])
    reason = F.when(F.col("item_type") != 1, "not_quantitative").when(~F.coalesce(valid_filter(), F.lit(False)), "not_reported")
    reports = current.select(*CELL, "lab_id", F.struct(reason.alias("reason"), "report_data", "item_precision").alias("found"))
    return owed.join(reports, [*CELL, "lab_id"], "left").select(
        *CELL, "group_id", "lab_id", F.when(F.col("found").isNull(), "no_report").otherwise(F.col("found.reason")).alias("reason"),
        "found.report_data", "found.item_precision")


def missing_results(store: DataFrame, members: DataFrame) -> DataFrame:
    """Members of evaluation groups without a valid result for a sample lot of their round and analyte, with the reason."""
    return owed_results(store, members).where(F.col("reason").isNotNull()).select(*CELL, "group_id", "lab_id", "reason")


def missing_member_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members the organiser has to chase before pass rates are published."""
    return missing_results(read_reports(spark, tables_dir), read_table(spark, tables_dir, "group_members"))
