"""Exact order statistics and moments from value histograms.

A group of results is first reduced to its histogram: one row per distinct
value with its count.  ``groupBy(keys, x).count()`` aggregates on the map side
and hashes on (keys, x), so a group holding a large share of all rows is
spread over many tasks by value before anything is ranked.  Medians,
quartiles, the median absolute deviation and outlier trims are then read from
running counts over the distinct values of each group, and mean and SD are
weighted two-pass sums over the same rows.  The per-group windows therefore
sort distinct values, not results, and every statistic stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import null_safe_join, within_sd
from ..session import tasks_for

RANGES_PER_E = 10_000  # value ranges from any x to e * x

X = "_x"  # value column of a histogram
C = "_c"  # count column of a histogram


def value_counts(df: DataFrame, keys: Sequence[str], x: str | Column,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``x`` per group: (keys..., carry..., _x, _c).  NULL values are dropped.

    ``carry`` columns ride along (such as names that ``describe`` reduces
    with ``extra`` aggregates); a value may then span several histogram
    rows, which every statistic below handles.
    """
    xc = F.col(x) if isinstance(x, str) else x
    return (
        df.where(xc.isNotNull())
        .groupBy(*[F.col(k) for k in [*keys, *carry]], xc.alias(X))
        .agg(F.count(F.lit(1)).alias(C))
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``keys`` to a number of tasks that follows the size of its tables.

    Adaptive execution joins small partitions by their bytes.  Histograms pack
    so well that a task would then have to sort many millions of rows.
    """
    return df.repartition(tasks_for(df), *keys) if keys else df


def _group(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def _running(keys: Sequence[str], order: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _pick(rank: Column, value: str, cum: str = "_cum") -> Column:
    """Aggregate: the value whose running-count interval holds ``rank`` (1-based)."""
    return F.max(F.when((F.col(cum) - F.col(C) < rank) & (rank <= F.col(cum)), F.col(value)))


def value_range(x: Column, per_e: int = RANGES_PER_E) -> Column:
    """A number that never falls as ``x`` rises, equal for values within one part in ``per_e`` of each other."""
    return F.rint(F.signum(x) * F.log1p(F.abs(x) * 1e6) * per_e)


def medians(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact ``median`` per group of a histogram, for groups of any number of distinct values.

    Values are counted per range first.  Only the range or two that hold the
    middle ranks are then sorted, so no task ever sorts a whole group.
    """
    keys = list(keys)
    ranged = hist.withColumn("_range", value_range(F.col(X)))
    upto = (
        ranged.groupBy(*keys, "_range").agg(F.sum(C).alias("_in"))
        .withColumn("_n", F.sum("_in").over(_group(keys)))
        .withColumn("_before", F.sum("_in").over(_running(keys, "_range")) - F.col("_in"))
    )
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = upto.where((F.col("_before") < hi) & (lo <= F.col("_before") + F.col("_in"))).drop("_in")
    ranked = null_safe_join(ranged, middle, [*keys, "_range"]).withColumn(
        "_cum", F.col("_before") + F.sum(C).over(_running([*keys, "_range"], X)))
    return ranked.groupBy(*keys).agg(((_pick(lo, X) + _pick(hi, X)) / 2).alias("median"))


def with_moments(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the group's n, mean and sample SD (NULL for one value) to each row."""
    w = _group(keys)
    return (
        hist.withColumn("_n", F.sum(C).over(w))
        .withColumn("_mean", F.sum(F.col(X) * F.col(C)).over(w) / F.col("_n"))
        .withColumn("_m2", F.sum(F.col(C) * F.pow(F.col(X) - F.col("_mean"), 2)).over(w))
        .withColumn(
            "_sd",
            F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - 1))),
        )
    )


def trim(hist: DataFrame, keys: Sequence[str], levels: Sequence[int],
         level_col: str = "discard_nsd", carry: Sequence[str] = ()) -> DataFrame:
    """Histogram rows that survive mean +/- k*SD of their own untrimmed group.

    Each level starts from the untrimmed group and none iterates.  Level 0
    keeps everything; a group whose SD is 0 or undefined keeps every row, so
    rounding in the mean can never empty a group of equal values.
    """
    m = with_moments(spread(hist, keys), keys)
    k = F.col(level_col)
    keep = (k == 0) | within_sd(X, "_mean", "_sd", k)
    return (
        m.withColumn(level_col, F.explode(F.array(*[F.lit(int(v)) for v in levels])))
        .where(keep)
        .select(*keys, *carry, level_col, X, C)
    )


def describe_trimmed(hist: DataFrame, keys: Sequence[str], levels: Sequence[int], level_col: str = "discard_nsd") -> DataFrame:
    """The plain statistics that ``describe`` gives of each level of ``trim``, from one sorted pass over the histogram.

    A trim keeps an interval of values, so ranks among the survivors are those
    of the whole group less the values below.  No row is copied per level.
    """
    g = _group(keys)
    h = with_moments(spread(hist, keys).withColumn("_cum", F.sum(C).over(_running(keys, X))), keys)
    keep = {k: F.lit(True) if k == 0 else within_sd(X, "_mean", "_sd", k) for k in map(int, levels)}
    h = h.withColumns({f"_keep{k}": F.coalesce(kept, F.lit(False)) for k, kept in keep.items()})

    def total(cond: Column, what: Column) -> Column:
        return F.sum(F.when(cond, what).otherwise(F.lit(0))).over(g)

    for k in keep:
        kept = F.col(f"_keep{k}")
        h = h.withColumns({f"_n{k}": total(kept, F.col(C)), f"_sum{k}": F.sum(F.when(kept, F.col(X) * F.col(C))).over(g),
                           f"_under{k}": total(~kept & (F.col(X) < F.col("_mean")), F.col(C))})
    aggs = []
    for k in keep:
        n, kept, cum = F.col(f"_n{k}"), F.col(f"_keep{k}"), F.col("_cum") - F.col(f"_under{k}")

        def at(rank: Column, kept=kept, cum=cum) -> Column:
            return F.max(F.when(kept & (cum - F.col(C) < rank) & (rank <= cum), F.col(X)))

        x, mean = F.when(kept, F.col(X)), F.col(f"_sum{k}") / n
        aggs.append(F.struct(
            F.lit(k).alias(level_col), F.max(n).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), F.max(mean).alias("mean"),
            ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"),
            F.sum(F.when(kept, F.col(C) * F.pow(F.col(X) - mean, 2))).alias("_m2")))
    variance = F.when(F.col("n") > 1, F.col("_m2") / (F.col("n") - 1))
    return h.groupBy(*keys).agg(F.array(*aggs).alias("_levels")).select(*keys, F.inline("_levels")).where(F.col("n") > 0).select(
        *keys, level_col, "n", "min", "max", "mean", "median", F.sqrt(variance).alias("sd"), variance.alias("variance"))


def describe(hist: DataFrame, keys: Sequence[str], *, plain: bool = True,
             quartiles: bool = False, robust: bool = False,
             lower_median: bool = False, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per-group statistics of a histogram.

    Always: n, min, max.  ``plain``: mean, median (mean of the two middle
    values), sd and variance (sample, NULL for one value).  ``quartiles``: q1, q2, q3 by
    the p*(n+1) rank rule with linear interpolation (NULL below three values)
    and niqr = 0.7413*(q3 - q1).  ``robust``: one-step Algorithm A
    robust_mean and robust_sd.  ``lower_median``: the value at rank ceil(n/2).
    ``extra``: further aggregates over the histogram rows by output name,
    such as the lowest name of a group carried by ``value_counts``.
    """
    g = _group(keys)
    h = (
        spread(hist, keys).withColumn("_cum", F.sum(C).over(_running(keys, X)))
        .withColumn("_n", F.sum(C).over(g))
    )
    n = F.col("_n")
    mid_lo = F.floor((n + 1) / 2)
    mid_hi = F.floor(n / 2) + 1
    aggs = [
        F.max("_n").alias("n"),
        F.min(X).alias("min"),
        F.max(X).alias("max"),
    ]
    post: list[Column] = [F.col("n"), F.col("min"), F.col("max")]

    if plain:
        h = h.withColumn("_mean", F.sum(F.col(X) * F.col(C)).over(g) / n)
        aggs += [
            F.max("_mean").alias("mean"),
            F.sum(F.col(C) * F.pow(F.col(X) - F.col("_mean"), 2)).alias("_m2"),
            ((_pick(mid_lo, X) + _pick(mid_hi, X)) / 2).alias("median"),
        ]
        post += [
            F.col("mean"),
            F.col("median"),
            F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1))).alias("sd"),
            F.when(F.col("n") > 1, F.col("_m2") / (F.col("n") - 1)).alias("variance"),
        ]

    if lower_median:
        aggs.append(_pick(F.ceil(n / 2), X).alias("lower_median"))
        post.append(F.col("lower_median"))

    if quartiles:
        for p, name in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            hpos = F.lit(p) * (n + 1)
            j = F.floor(hpos)
            aggs += [
                _pick(j, X).alias(f"_{name}_a"),
                _pick(j + 1, X).alias(f"_{name}_b"),
                F.max(hpos - j).alias(f"_{name}_g"),
            ]
        for name in ("q1", "q2", "q3"):
            a, b, gfrac = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_g")
            post.append(
                F.when(F.col("n") >= 3, F.when(gfrac == 0, a).otherwise(a + gfrac * (b - a))).alias(name)
            )
        post.append((F.lit(0.7413) * (F.col("q3") - F.col("q1"))).alias("niqr"))

    if robust:
        med_row = (
            F.max(F.when((F.col("_cum") - F.col(C) < mid_lo) & (mid_lo <= F.col("_cum")), F.col(X))).over(g)
            + F.max(F.when((F.col("_cum") - F.col(C) < mid_hi) & (mid_hi <= F.col("_cum")), F.col(X))).over(g)
        ) / 2
        h = (
            h.withColumn("_med", med_row)
            .withColumn("_dev", F.abs(F.col(X) - F.col("_med")))
            .withColumn("_cumd", F.sum(C).over(_running(keys, "_dev")))
        )
        dev_lo = F.max(
            F.when((F.col("_cumd") - F.col(C) < mid_lo) & (mid_lo <= F.col("_cumd")), F.col("_dev"))
        ).over(g)
        dev_hi = F.max(
            F.when((F.col("_cumd") - F.col(C) < mid_hi) & (mid_hi <= F.col("_cumd")), F.col("_dev"))
        ).over(g)
        h = (
            h.withColumn("_r", F.lit(1.5) * F.lit(1.483) * ((dev_lo + dev_hi) / 2))
            .withColumn(
                "_w",
                F.least(F.greatest(F.col(X), F.col("_med") - F.col("_r")), F.col("_med") + F.col("_r")),
            )
            .withColumn("_wmean", F.sum(F.col(C) * F.col("_w")).over(g) / n)
        )
        aggs += [
            F.max("_med").alias("_rmed"),
            F.max("_r").alias("_rr"),
            F.max("_wmean").alias("_rwmean"),
            F.sum(F.col(C) * F.pow(F.col("_w") - F.col("_wmean"), 2)).alias("_rm2"),
        ]
        post += [
            F.when(F.col("_rr") == 0, F.col("_rmed")).otherwise(F.col("_rwmean")).alias("robust_mean"),
            F.when((F.col("n") <= 1) | (F.col("_rr") == 0), F.lit(0.0))
            .otherwise(F.lit(1.134) * F.sqrt(F.col("_rm2") / (F.col("n") - 1)))
            .alias("robust_sd"),
        ]

    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
        post.append(F.col(name))
    return h.groupBy(*keys).agg(*aggs).select(*keys, *post)
