"""The offline report over a result extract: names added, fixed-decimal statistics, raw and trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.offline import enrich, offline_statistics
from ..sources.tables import read_extract, read_table

EXTRACT_KEY = ["ptindex", "ptmaterialindex", "itemindex"]


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    analytes = read_table(spark, tables_dir, "extract_analytes")
    specialities = read_table(spark, tables_dir, "extract_specialities")
    return enrich(read_extract(spark, tables_dir), analytes, specialities)


def offline_enriched_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extract row with its analyte and speciality names."""
    return enriched(spark, tables_dir).select(
        "ptindex", "labindex", "ptmaterialindex", "itemindex", "result", "item_name", "speciality_name"
    )


def offline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-decimal statistics per sample and analyte, raw and after 2 SD and 3 SD trims."""
    out = offline_statistics(enriched(spark, tables_dir), EXTRACT_KEY, ["speciality_name", "item_name"])
    return out.select(
        *EXTRACT_KEY, "speciality_name", "item_name", "discard_nsd", "n", "mean", "sd", "cv",
        F.col("max_result"), F.col("min_result"),
    )
