"""Statistics queries over a folder of tables.

Each function takes a session and the folder holding ``report_store`` and
returns the result as a DataFrame, with the column names and types of the
result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import statistics as st
from ..operators.current import VALID_COLUMNS, current_reports, current_valid
from ..operators.distribution import describe, value_counts
from ..schemas import CELL, SUMMARY_COLUMNS
from ..sources.tables import read_reports


def valid(spark: SparkSession, tables_dir: str, columns=tuple(VALID_COLUMNS)) -> DataFrame:
    """Valid results of the current report store."""
    return current_valid(read_reports(spark, tables_dir), list(columns))


CURRENT_COLUMNS = [
    "id", "center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id", "lab_id",
    "item_type", "item_precision", "report_data", "method_id", "pos",
]


def current_reports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report key: the latest write wins; ``is_delete`` keeps rows."""
    cur = current_reports(read_reports(spark, tables_dir), CURRENT_COLUMNS)
    return cur.select(*CURRENT_COLUMNS)


def valid_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantitative, reported results with the cell, lab and peer ids."""
    return valid(spark, tables_dir)


def cell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, SD, CV, max and min of valid results per cell."""
    v = valid(spark, tables_dir, [*CELL, "report_data"])
    return st.summarize(v, CELL).select(*CELL, *SUMMARY_COLUMNS)


def peer_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untrimmed summary per cell overall and per peer dimension."""
    out = st.peer_statistics(valid(spark, tables_dir))
    return out.select(*CELL, "group_type", "group_id", *SUMMARY_COLUMNS)


def peer_trimmed_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary per cell and peer group at trim levels 0, 2 and 3."""
    out = st.peer_trimmed_statistics(valid(spark, tables_dir))
    return out.select(*st.STATISTICS_TABLE_KEY, *SUMMARY_COLUMNS)


def robust_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust consensus row per cell (group_type 6)."""
    return st.robust_summary(valid(spark, tables_dir, [*CELL, "report_data"]))


STATISTICS_COLUMNS = [*st.STATISTICS_TABLE_KEY, *SUMMARY_COLUMNS]


def statistics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full statistics table: peer breakdowns at each trim level plus the robust rows."""
    return st.statistics_table(valid(spark, tables_dir))


def lab_reagent_trimmed_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lab and per-reagent-name breakdowns at trim levels 0, 2 and 3."""
    v = valid(spark, tables_dir, [*CELL, "lab_id", "reagent_name_id", "report_data"])
    out = st.lab_reagent_trimmed_statistics(v)
    return out.select(*CELL, "breakdown", "group_id", "discard_nsd", *SUMMARY_COLUMNS)


def cell_robust_mean_sd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step Algorithm A robust mean and SD per cell."""
    v = valid(spark, tables_dir, [*CELL, "report_data"])
    d = describe(value_counts(v, CELL, "report_data"), CELL, plain=False, robust=True)
    return d.select(*CELL, F.col("n").cast("long").alias("n"), "robust_mean", "robust_sd")


def cell_quartiles_niqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1, Q2, Q3 (p*(n+1) rank rule) and NIQR per cell."""
    v = valid(spark, tables_dir, [*CELL, "report_data"])
    d = describe(value_counts(v, CELL, "report_data"), CELL, plain=False, quartiles=True)
    return d.select(*CELL, F.col("n").cast("long").alias("n"), "q1", "q2", "q3", "niqr")


def cell_lower_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value at sorted rank ceil(n/2) per cell."""
    v = valid(spark, tables_dir, [*CELL, "report_data"])
    d = describe(value_counts(v, CELL, "report_data"), CELL, plain=False, lower_median=True)
    return d.select(*CELL, F.col("n").cast("long").alias("n"), "lower_median")


TRIMMED_COLUMNS = [*CELL, "lab_id", "discard_nsd", "report_data"]


def trimmed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid results that survive the 2 SD and 3 SD cuts of their cell."""
    v = valid(spark, tables_dir, [*CELL, "lab_id", "report_data"])
    return st.trimmed_results(v).select(*TRIMMED_COLUMNS)


def results_with_cell_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid result with its cell's n, mean, SD and median."""
    v = valid(spark, tables_dir, [*CELL, "lab_id", "report_data"])
    return st.with_group_stats(v, CELL).select(
        *CELL, "lab_id", "report_data", "cell_n", "cell_mean", "cell_sd", "cell_median"
    )


NATIONAL_PLAN = 500001


def busiest_item(v: DataFrame, plan_id: int = NATIONAL_PLAN) -> DataFrame:
    """(spec_id, item_id) of the plan with the most valid results, lowest item_id on ties."""
    counts = v.where(F.col("plan_id") == plan_id).groupBy("spec_id", "item_id").count()
    return counts.orderBy(F.desc("count"), "item_id", "spec_id").limit(1).select("spec_id", "item_id")


def drill_down(df: DataFrame, **key_values) -> DataFrame:
    """Rows equal to the given key values."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond)


def drill_down_item(spark: SparkSession, tables_dir: str, spec_id: int | None = None,
                    item_id: int | None = None) -> DataFrame:
    """Raw (k = 0) and trimmed (k = 2, 3) results of a speciality, an analyte, or both.

    Without arguments it picks the busiest analyte of the national programme.
    """
    v = valid(spark, tables_dir, [*CELL, "lab_id", "report_data"])
    chosen = {k: x for k, x in (("spec_id", spec_id), ("item_id", item_id)) if x is not None}
    if chosen:
        v = drill_down(v, **chosen)
    else:
        # The chosen analyte is one row; the semi join broadcasts it.
        v = v.join(F.broadcast(busiest_item(v)), ["spec_id", "item_id"], "left_semi")
    # A cell lies within one analyte, so trimming after the choice gives the same results.
    raw = v.withColumn("discard_nsd", F.lit(0)).select(*TRIMMED_COLUMNS)
    return raw.unionByName(st.trimmed_results(v).select(*TRIMMED_COLUMNS))
