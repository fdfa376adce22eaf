"""Report queries over the current report store: summaries, plots, indices, keys and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import report_row_key, scope_string, statistics_legacy_id
from ..functions.numeric import is_reported
from ..operators import reports as rp
from ..operators import statistics as st
from ..operators.current import current_reports, valid_filter
from ..operators.distribution import value_counts
from ..operators.robust import iterated_consensus, register_sql_aggregates
from ..schemas import CELL, REPORT_KEY, SCOPE
from ..sources.messages import as_decimal_number
from ..sources.tables import read_reports
from .statistics import valid


def _cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(spark, tables_dir, [*CELL, "report_data"])


def rounded_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-decimal mean and SD, CV in percent, min and max per cell."""
    return rp.rounded_summary(_cell_values(spark, tables_dir), CELL)


def box_plot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, IQR, fences and the rounded mean per cell."""
    return rp.box_plot(_cell_values(spark, tables_dir), CELL)


def sigma_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of results in seven SD bands per cell, with labelled limits."""
    return rp.sigma_histogram(_cell_values(spark, tables_dir), CELL).select(
        *CELL, "band", "label", "n"
    )


def control_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, SD and three-SD limits per cell."""
    return rp.control_limits(_cell_values(spark, tables_dir), CELL)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min, sample variance and mean of the measurement, precision and coordinates."""
    cur = current_reports(
        read_reports(spark, tables_dir),
        ["report_data", "item_precision", "lab_longitude", "lab_latitude"],
    )
    x = F.col("report_data")
    columns = {
        "report_data": F.when(is_reported(x), x),
        "item_precision": F.col("item_precision"),
        "lab_longitude": as_decimal_number(F.col("lab_longitude")),
        "lab_latitude": as_decimal_number(F.col("lab_latitude")),
    }
    return rp.column_profile(cur, columns).select(
        "column_name", "max_value", "min_value", "variance", "mean"
    )


def method_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sample variance and median of valid results per analyte and method."""
    v = valid(spark, tables_dir, ["item_id", "method_id", "report_data"])
    return rp.aggregate(v, ["item_id", "method_id"], "report_data", ("count", "variance", "median"))


def _index_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(spark, tables_dir, [*SCOPE, "batch_id", "lab_id", "method_id", "report_data"])


def lab_sdi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's bias against all laboratories of its round and analyte."""
    m = rp.lab_and_peer_moments(_index_inputs(spark, tables_dir), SCOPE)
    return m.select(
        *SCOPE, "lab_id", "lab_mean", "peer_mean", "peer_sd",
        rp.sdi(F.col("lab_mean"), F.col("peer_mean"), F.col("peer_sd")).alias("sdi"),
    )


def lab_cvi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's SD across lots relative to all laboratories' SD."""
    m = rp.lab_and_peer_moments(_index_inputs(spark, tables_dir), SCOPE)
    return m.select(
        *SCOPE, "lab_id", "lab_sd", "peer_sd",
        rp.cvi(F.col("lab_sd"), F.col("peer_sd")).alias("cvi"),
    )


def method_sdi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's bias against laboratories using the same method."""
    m = rp.lab_and_peer_moments(_index_inputs(spark, tables_dir), [*SCOPE, "method_id"])
    return m.select(
        *SCOPE, "method_id", "lab_id", "lab_mean", "peer_mean", "peer_sd",
        rp.sdi(F.col("lab_mean"), F.col("peer_mean"), F.col("peer_sd")).alias("sdi"),
    )


def method_cvi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's SD relative to the SD of laboratories using the same method."""
    m = rp.lab_and_peer_moments(_index_inputs(spark, tables_dir), [*SCOPE, "method_id"])
    return m.select(
        *SCOPE, "method_id", "lab_id", "lab_sd", "peer_sd",
        rp.cvi(F.col("lab_sd"), F.col("peer_sd")).alias("cvi"),
    )


# Relative accuracy of the approximate quartiles: the rank error is at most
# n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def approx_cell_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per cell from a mergeable quantile sketch; n is exact."""
    v = _cell_values(spark, tables_dir)
    d = v.groupBy(*CELL).agg(
        F.count("report_data").alias("n"),
        F.percentile_approx("report_data", [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q"),
    )
    return d.select(*CELL, "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def iterated_robust_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Algorithm A iterated to convergence per cell."""
    return iterated_consensus(_cell_values(spark, tables_dir), CELL).select(
        *CELL, "n", "robust_mean", "robust_sd", "steps"
    )


def lab_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per laboratory and round: results, and those outside the 2 SD and 3 SD limits of their cells."""
    v = valid(spark, tables_dir, [*CELL, "lab_id", "report_data"])
    m = st.with_group_stats(v, CELL, prefix="_g_")
    x, mean, sd = F.col("report_data"), F.col("_g_mean"), F.col("_g_sd")
    return m.groupBy("lab_id", "plan_id", "times_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(~rp.within_limits(x, mean, sd, 2)).alias("cut_2sd"),
        F.count_if(~rp.within_limits(x, mean, sd, 3)).alias("cut_3sd"),
    )


def plan_round_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per programme and round: cells, laboratories, reports, valid, missing and qualitative reports."""
    cur = current_reports(read_reports(spark, tables_dir), ["center_id", "item_type", "report_data"])
    x = F.col("report_data")
    return cur.groupBy("plan_id", "times_id").agg(
        F.count_distinct(*CELL).alias("cells"),
        F.count_distinct("lab_id").alias("labs"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if(valid_filter()).alias("valid"),
        F.count_if(x.isNull() | (x == 999)).alias("missing"),
        F.count_if(F.col("item_type") != 1).alias("qualitative"),
    )


def report_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy salted row key and scope string of each current report."""
    keys = read_reports(spark, tables_dir, REPORT_KEY).distinct()
    return keys.select(*REPORT_KEY, report_row_key().alias("row_key"), scope_string().alias("scope"))


def statistics_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy string ID of each statistics-table row."""
    stats = st.statistics_table(valid(spark, tables_dir))
    return stats.select(*st.STATISTICS_TABLE_KEY, statistics_legacy_id().alias("legacy_id"))


def count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct rows and distinct report keys of the report store."""
    return rp.count_audit(read_reports(spark, tables_dir), REPORT_KEY)


# The five registered aggregates over the value counts of each cell.
CELL_AGGREGATES_SQL = """
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id,
       middle_value(report_data, copies) AS middle_value,
       a_mean(report_data, copies)       AS a_mean,
       a_sd(report_data, copies)         AS a_sd,
       nanvl_or_null(q_median(report_data, copies)) AS q_median,
       nanvl_or_null(niqr(report_data, copies))     AS niqr
FROM valid_result_counts
GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
"""


def sql_cell_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five statistics aggregates called by name in SQL over a view of valid results.

    The view holds each cell's distinct values with their counts, so each
    aggregate call holds one cell's distinct values.
    """
    register_sql_aggregates(spark)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION nanvl_or_null(v DOUBLE) RETURNS DOUBLE "
        "RETURN CASE WHEN isnan(v) THEN NULL ELSE v END"
    )
    counts = value_counts(_cell_values(spark, tables_dir), CELL, "report_data")
    counts.select(*CELL, F.col("_x").alias("report_data"), F.col("_c").alias("copies")) \
        .createOrReplaceTempView("valid_result_counts")
    return spark.sql(CELL_AGGREGATES_SQL)
