"""Statistics of an offline result extract, where every field arrives as text.

Results are parsed from text (padded numbers are accepted; decimal commas,
censored values such as ``<0.1`` and words are left out).  Figures are
fixed-decimal: mean and SD at two places, CV in percent at four, and the
trims use the rounded mean and SD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import within_sd
from ..sources.messages import as_decimal_number, trim_blanks
from .distribution import C, X, describe, value_counts


def enrich(results: DataFrame, analytes: DataFrame, specialities: DataFrame) -> DataFrame:
    """Extract rows with analyte and speciality names (trimmed); unmatched rows drop out.

    Codes match as exact text, so leading zeros count.  The catalogues are
    small fixed tables, which Spark broadcasts from their measured size.
    """
    a = analytes.select(
        F.col("itemindex"), F.col("speciality"), trim_blanks(F.col("cname")).alias("item_name")
    )
    s = specialities.select(F.col("code").alias("speciality"), trim_blanks(F.col("cname")).alias("speciality_name"))
    return results.join(a, "itemindex").join(s, "speciality")


def offline_statistics(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (),
                       result: str = "result", levels: Sequence[int] = (0, 2, 3)) -> DataFrame:
    """n, mean and SD as decimal(13,2), CV in percent as decimal(13,4), numeric max and min.

    Level k > 0 keeps results within the rounded mean +/- k times the rounded
    SD of the untrimmed group, inclusive; an SD of 0 keeps every result.  The
    SD of a single value is 0, and CV is NULL when the mean rounds to 0.  Figures
    too large for their column are NULL.
    ``carry`` columns are functions of the keys (such as names) and ride along.
    """
    group = [*keys, *carry]
    parsed = df.select(*group, as_decimal_number(F.col(result)).alias("_value"))
    hist = value_counts(parsed, group, "_value")
    w = Window.partitionBy(*group)
    n = F.sum(C).over(w)
    mean = F.sum(F.col(X) * F.col(C)).over(w) / n
    m = hist.withColumn("_n", n).withColumn("_mean", mean)
    m = m.withColumn(
        "_sd", F.sqrt(F.try_divide(F.sum(F.col(C) * F.pow(F.col(X) - F.col("_mean"), 2)).over(w), F.col("_n") - 1))
    )
    m = (
        m.withColumn("_m2", rounded(F.col("_mean")))
        .withColumn("_s2", rounded(F.when(F.col("_n") > 1, F.col("_sd")).otherwise(F.lit(0.0))))
    )
    k = F.col("discard_nsd")
    xd = F.col(X).try_cast("decimal(38,8)")
    keep = (
        (k == 0)
        | (F.col("_s2") == 0)
        | F.coalesce(xd.between(F.col("_m2") - k * F.col("_s2"), F.col("_m2") + k * F.col("_s2")),
                     within_sd(X, "_mean", "_sd", k))
    )
    kept = (
        m.withColumn("discard_nsd", F.explode(F.array(*[F.lit(int(v)) for v in levels])))
        .where(keep)
        .select(*group, "discard_nsd", X, C)
    )
    out_keys = [*group, "discard_nsd"]
    d = describe(kept, out_keys)
    mean2 = rounded(F.col("mean"))
    sd2 = rounded(F.when(F.col("n") > 1, F.col("sd")).otherwise(F.lit(0.0)))
    return d.select(
        *out_keys,
        F.col("n").cast("long").alias("n"),
        mean2.alias("mean"),
        sd2.alias("sd"),
        F.when(mean2 != 0, (F.lit(100) * sd2 / mean2).try_cast("decimal(13,4)")).alias("cv"),
        F.col("max").alias("max_result"),
        F.col("min").alias("min_result"),
    )


def rounded(c: Column) -> Column:
    """Half-up rounding to two places as decimal(13,2), via the value fixed to 8 places; NULL beyond that type."""
    return F.round(c.try_cast("decimal(38,8)"), 2).try_cast("decimal(13,2)")
