"""Consensus statistics per sample cell, overall and per peer group.

All breakdowns of the statistics table come from one histogram of the valid
results tagged with every (group_type, group_id) they belong to: the tagging
is a generator on the scan side, the histogram a partial aggregate, and the
trims and summaries windows over the histogram's own partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import cv, fill_undefined, within_sd
from ..schemas import (CELL, PEER_DIMENSIONS, ROBUST_GROUP_ID, ROBUST_GROUP_TYPE,
                       SUMMARY_COLUMNS, TRIM_LEVELS)
from .distribution import describe, describe_trimmed, value_counts


def summary_columns(d: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Name the plain statistics of ``describe`` as the statistics table does.

    SD is 0 for one value; CV is SD/mean as a ratio, 0 for one value or a zero mean.
    """
    sd = fill_undefined("sd")
    return d.select(
        *keys,
        F.col("n").cast("long").alias("statistics_count"),
        F.col("mean").alias("statistics_avg"),
        F.col("median").alias("statistics_median"),
        sd.alias("statistics_sd"),
        F.when(F.col("n") > 1, cv(sd, F.col("mean"))).otherwise(F.lit(0.0)).alias("statistics_cv"),
        F.col("max").alias("statistics_max"),
        F.col("min").alias("statistics_min"),
    )


def summarize(df: DataFrame, keys: Sequence[str], x: str = "report_data") -> DataFrame:
    """Count, mean, median, SD, CV, max and min of ``x`` per group."""
    return summary_columns(describe(value_counts(df, keys, x), keys), keys)


def tag_groups(df: DataFrame, dimensions: Sequence[tuple[object, str | None]],
               tag_col: str = "group_type", id_col: str = "group_id",
               id_type: str = "int", all_id: int = 0, null_id: int = -1) -> DataFrame:
    """One row per input row and breakdown: (tag, id) pairs in one long schema.

    A dimension with id column ``None`` means "all rows" and gets ``all_id``;
    a NULL peer id becomes ``null_id`` so that it keeps every trim level.
    """
    pairs = []
    for tag, column in dimensions:
        gid = F.lit(all_id) if column is None else F.coalesce(F.col(column), F.lit(null_id))
        pairs.append(F.struct(F.lit(tag).alias(tag_col), gid.cast(id_type).alias(id_col)))
    return df.withColumn("_g", F.explode(F.array(*pairs))).select(
        "*", F.col(f"_g.{tag_col}").alias(tag_col), F.col(f"_g.{id_col}").alias(id_col)
    ).drop("_g")


def peer_dimensions(include_all: bool = True) -> list[tuple[int, str | None]]:
    dims: list[tuple[int, str | None]] = [(0, None)] if include_all else []
    return dims + [(t, c) for t, c in PEER_DIMENSIONS]


def peer_statistics(valid: DataFrame, x: str = "report_data") -> DataFrame:
    """Untrimmed summary per cell overall (0/0) and per peer dimension 1 to 5."""
    keys = [*CELL, "group_type", "group_id"]
    tagged = tag_groups(valid.select(*CELL, x, *[c for _, c in PEER_DIMENSIONS]), peer_dimensions())
    return summarize(tagged, keys, x)


def trimmed_statistics(tagged: DataFrame, keys: Sequence[str], x: str = "report_data",
                       levels: Sequence[int] = TRIM_LEVELS) -> DataFrame:
    """Summary per group and trim level; each group trims against its own mean and SD."""
    return summary_columns(describe_trimmed(value_counts(tagged, keys, x), keys, levels), [*keys, "discard_nsd"])


def peer_trimmed_statistics(valid: DataFrame, x: str = "report_data",
                            levels: Sequence[int] = TRIM_LEVELS) -> DataFrame:
    """Summary per cell and peer group, untrimmed and after each SD trim."""
    keys = [*CELL, "group_type", "group_id"]
    tagged = tag_groups(valid.select(*CELL, x, *[c for _, c in PEER_DIMENSIONS]), peer_dimensions())
    return trimmed_statistics(tagged, keys, x, levels)


def lab_reagent_trimmed_statistics(valid: DataFrame, x: str = "report_data",
                                   levels: Sequence[int] = TRIM_LEVELS) -> DataFrame:
    """Trimmed and untrimmed summaries per cell by laboratory and by reagent name."""
    keys = [*CELL, "breakdown", "group_id"]
    tagged = tag_groups(valid.select(*CELL, x, "lab_id", "reagent_name_id"),
                        [("lab", "lab_id"), ("reagent", "reagent_name_id")],
                        tag_col="breakdown", id_col="group_id", id_type="long")
    return trimmed_statistics(tagged, keys, x, levels)


def robust_statistics(valid: DataFrame, keys: Sequence[str], x: str = "report_data") -> DataFrame:
    """n, quartiles, NIQR, one-step Algorithm A mean and SD, max and min per group."""
    return describe(value_counts(valid, keys, x), keys, plain=False, quartiles=True, robust=True)


def robust_summary(valid: DataFrame, x: str = "report_data") -> DataFrame:
    """The robust consensus row of each cell in the columns of the statistics table.

    statistics_median is Q2, statistics_avg and statistics_sd the robust mean
    and SD, and statistics_cv the NIQR (NULL below three values).
    """
    return robust_columns(robust_statistics(valid.select(*CELL, x), CELL, x))


STATISTICS_TABLE_KEY = [*CELL, "group_type", "group_id", "discard_nsd"]


def robust_columns(d: DataFrame) -> DataFrame:
    """Robust figures of ``describe`` in the columns of the statistics table."""
    return d.select(
        *CELL,
        F.lit(ROBUST_GROUP_TYPE).alias("group_type"),
        F.lit(ROBUST_GROUP_ID).alias("group_id"),
        F.lit(0).alias("discard_nsd"),
        F.col("n").cast("long").alias("statistics_count"),
        F.col("robust_mean").alias("statistics_avg"),
        F.col("q2").alias("statistics_median"),
        F.col("robust_sd").alias("statistics_sd"),
        F.col("niqr").alias("statistics_cv"),
        F.col("max").alias("statistics_max"),
        F.col("min").alias("statistics_min"),
    )


def statistics_table(valid: DataFrame, x: str = "report_data",
                     levels: Sequence[int] = TRIM_LEVELS) -> DataFrame:
    """The statistics table: every peer breakdown at every trim level plus the robust row.

    Both parts read one tagged input: the robust row of a cell is taken
    from its all-laboratories rows (group_type 0), so the store is scanned
    and reduced to its current rows once.
    """
    keys = [*CELL, "group_type", "group_id"]
    tagged = tag_groups(valid.select(*CELL, x, *[c for _, c in PEER_DIMENSIONS]), peer_dimensions())
    peer = trimmed_statistics(tagged, keys, x, levels)
    overall = value_counts(tagged.where(F.col("group_type") == 0), CELL, x)
    robust = robust_columns(describe(overall, CELL, plain=False, quartiles=True, robust=True))
    return peer.unionByName(robust).select(*STATISTICS_TABLE_KEY, *SUMMARY_COLUMNS)


def with_group_stats(df: DataFrame, keys: Sequence[str], x: str = "report_data",
                     prefix: str = "cell_") -> DataFrame:
    """Each row with its group's n, mean, sample SD (NULL for one value) and median.

    The group figures come from the histogram and are joined back on the
    group keys; adaptive execution splits a skewed key on the row side.
    """
    d = describe(value_counts(df, keys, x), keys)
    stats = d.select(
        *keys,
        F.col("n").cast("long").alias(f"{prefix}n"),
        F.col("mean").alias(f"{prefix}mean"),
        F.col("sd").alias(f"{prefix}sd"),
        F.col("median").alias(f"{prefix}median"),
    )
    return df.join(stats, list(keys), "inner")


def trimmed_results(valid: DataFrame, keys: Sequence[str] = tuple(CELL),
                    x: str = "report_data", levels: Sequence[int] = (2, 3)) -> DataFrame:
    """Rows that survive mean +/- k*SD of their own group, one row per level kept.

    The untrimmed mean and SD are the same figures the statistics table trims
    with.  A group of one value, or with SD 0, keeps its rows; levels are
    independent and never iterated.
    """
    m = with_group_stats(valid, keys, x, prefix="_g_")
    k = F.col("discard_nsd")
    sd, mean = F.col("_g_sd"), F.col("_g_mean")
    keep = within_sd(x, mean, sd, k)
    return (
        m.withColumn("discard_nsd", F.explode(F.array(*[F.lit(int(v)) for v in levels])))
        .where(keep)
        .drop("_g_n", "_g_mean", "_g_sd", "_g_median")
    )
