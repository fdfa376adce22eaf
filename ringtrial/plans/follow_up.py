"""What to follow up with laboratories: lasting bias, misplaced decimal points, and reports that older stores lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import report_row_key
from ..functions.numeric import SD_LIMIT_SLACK
from ..operators.current import current_reports
from ..operators.distribution import describe, value_counts
from ..schemas import CELL, REPORT_KEY
from ..sources.tables import read_reports
from .reports import lab_sdi
from .statistics import valid

SHIFTS = [-1, 1, -2, 2, -3, 3]  # powers of ten, the smallest slip first
LAB_HISTORY = ["plan_id", "spec_id", "item_id", "lab_id"]


def performance_history(indices: DataFrame, limit: float = 2.0) -> DataFrame:
    """``indices`` (one ``sdi`` per laboratory, analyte and round) with the one before and the length of a lasting bias.

    ``rounds_outside`` counts the successive rounds up to this one whose index
    lies beyond ``limit`` on either side.  Rounds without an index are passed over.
    """
    order = Window.partitionBy(*LAB_HISTORY).orderBy("times_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sdi = F.col("sdi")
    counted = indices.withColumn("_k", F.count("sdi").over(so_far))
    inside = F.max(F.when(F.abs(sdi) <= limit + SD_LIMIT_SLACK, F.col("_k"))).over(so_far)
    return counted.select(
        *LAB_HISTORY, "times_id", "sdi", F.last("sdi", ignorenulls=True).over(before).alias("previous_sdi"),
        F.when(sdi.isNotNull(), F.col("_k") - F.coalesce(inside, F.lit(0))).cast("int").alias("rounds_outside"))


def lab_performance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each laboratory's bias per analyte from round to round."""
    return performance_history(lab_sdi(spark, tables_dir))


def shifted_results(results: DataFrame) -> DataFrame:
    """Results outside 3 robust SD of their cell that a power of ten brings within 2, with that ``shift`` and the value it gives."""
    cells = describe(value_counts(results, CELL, "report_data"), CELL, plain=False, robust=True).select(*CELL, "robust_mean", "robust_sd")
    x, m, s = F.col("report_data"), F.col("robust_mean"), F.col("robust_sd")

    def within(value, k: int):
        # Rounded, so that cells without any spread are judged too.
        return F.round(value, 8).between(F.round(m - k * s, 8), F.round(m + k * s, 8))

    def moved(e: int):
        return x * F.lit(10.0**e) if e > 0 else x / F.lit(10.0**-e)

    fits = F.coalesce(*[F.when(within(moved(e), 2), F.struct(F.lit(e).alias("shift"), moved(e).alias("suggested"))) for e in SHIFTS])
    outliers = results.join(cells, CELL).where(~within(x, 3)).withColumn("_fit", fits)
    return outliers.where(F.col("_fit").isNotNull()).select(*CELL, "lab_id", "report_data", "_fit.shift", "_fit.suggested")


def misplaced_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that look like a misplaced decimal point or a wrong unit."""
    return shifted_results(valid(spark, tables_dir, [*CELL, "lab_id", "report_data"]))


def overwritten_reports(store: DataFrame) -> DataFrame:
    """Current reports that a store with one row per legacy row key has lost to the latest write under their key."""
    keyed = current_reports(store, []).withColumn("row_key", report_row_key())
    kept = F.max(F.struct("pos", "batch_id", "lab_id")).over(Window.partitionBy("row_key"))
    # A row key contains the programme, speciality, round and analyte.
    lost = (F.col("batch_id") != F.col("_kept.batch_id")) | (F.col("lab_id") != F.col("_kept.lab_id"))
    return keyed.withColumn("_kept", kept).where(lost).select(
        *REPORT_KEY, "row_key", "pos", F.col("_kept.batch_id").alias("kept_batch_id"), F.col("_kept.lab_id").alias("kept_lab_id"))


def legacy_overwritten_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that old statistics lack, as another report had the same row key."""
    return overwritten_reports(read_reports(spark, tables_dir, [*REPORT_KEY, "pos"]))
