"""Robust estimators callable from SQL, and the iterated Algorithm A consensus.

The jobs compute medians, quartiles and the one-step Algorithm A with window
plans over value histograms (see ``distribution``).  This module covers the
two cases those plans cannot express:

* ``register_sql_aggregates`` makes the five estimators callable by name in
  ad hoc SQL.  They are grouped-aggregate Pandas UDFs of a value and its
  weight, meant to run over a view of value counts, so each call sees the
  distinct values of one group rather than every result.
* ``iterated_consensus`` runs Algorithm A to convergence, a loop whose length
  depends on the data.  It runs per group with ``applyInPandas`` on the
  group's histogram.

The numerical helpers work on (values, weights) arrays; a weight is the
number of results holding that value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .distribution import C, X, value_counts

# Consistency factors of Algorithm A: MAD to SD, clipping width in SDs, and
# the correction of the SD of clipped values.
MAD_TO_SD = 1.483
CLIP_WIDTH = 1.5
CLIPPED_SD_FACTOR = 1.134
NIQR_FACTOR = 0.7413


def _sorted(values, weights):
    v = np.asarray(values, dtype=float)
    w = np.asarray(weights, dtype=np.int64)
    keep = w > 0
    v, w = v[keep], w[keep]
    order = np.argsort(v, kind="stable")
    return v[order], w[order]


def weighted_rank_value(v: np.ndarray, cum: np.ndarray, rank: int) -> float:
    """Value at 1-based position ``rank`` of the expanded sorted sample."""
    return float(v[np.searchsorted(cum, rank, side="left")])


def weighted_median(values, weights) -> float | None:
    """Median: the middle value, or the mean of the two middle values."""
    v, w = _sorted(values, weights)
    n = int(w.sum())
    if n == 0:
        return None
    cum = np.cumsum(w)
    lo = weighted_rank_value(v, cum, (n + 1) // 2)
    hi = weighted_rank_value(v, cum, n // 2 + 1)
    return (lo + hi) / 2


def weighted_quartile(values, weights, p: float) -> float | None:
    """Quantile at rank p*(n+1) with linear interpolation; None below three values."""
    v, w = _sorted(values, weights)
    n = int(w.sum())
    if n < 3:
        return None
    cum = np.cumsum(w)
    h = p * (n + 1)
    j = int(np.floor(h))
    g = h - j
    a = weighted_rank_value(v, cum, j)
    if g == 0:
        return a
    b = weighted_rank_value(v, cum, j + 1)
    return a + g * (b - a)


def _weighted_mean_sd(v: np.ndarray, w: np.ndarray) -> tuple[float, float | None]:
    n = w.sum()
    mean = float((v * w).sum() / n)
    if n <= 1:
        return mean, None
    return mean, float(np.sqrt((w * (v - mean) ** 2).sum() / (n - 1)))


def one_step_algorithm_a(values, weights) -> tuple[float | None, float | None]:
    """Robust mean and SD after one clipping step around the median."""
    v, w = _sorted(values, weights)
    if w.sum() == 0:
        return None, None
    m = weighted_median(v, w)
    r = CLIP_WIDTH * MAD_TO_SD * weighted_median(np.abs(v - m), w)
    if r == 0:
        return m, 0.0
    clipped = np.clip(v, m - r, m + r)
    mean, sd = _weighted_mean_sd(clipped, w)
    return mean, (0.0 if sd is None else CLIPPED_SD_FACTOR * sd)


def iterated_algorithm_a(values, weights, tolerance: float = 1e-9,
                         max_steps: int = 100) -> tuple[float | None, float | None, int]:
    """Algorithm A iterated until mean and SD change by less than ``tolerance`` (relative).

    Starts from the median and 1.483 * MAD; each step clips at 1.5 SDs and
    takes the mean and 1.134 * SD of the clipped values.  An SD of 0 stops at
    once.  Returns (mean, sd, steps taken).
    """
    v, w = _sorted(values, weights)
    if w.sum() == 0:
        return None, None, 0
    m = weighted_median(v, w)
    s = MAD_TO_SD * weighted_median(np.abs(v - m), w)
    steps = 0
    while s > 0 and steps < max_steps:
        d = CLIP_WIDTH * s
        mean, sd = _weighted_mean_sd(np.clip(v, m - d, m + d), w)
        new_s = 0.0 if sd is None else CLIPPED_SD_FACTOR * sd
        steps += 1
        done = abs(mean - m) <= tolerance * abs(m) and abs(new_s - s) <= tolerance * abs(s)
        m, s = mean, new_s
        if done:
            break
    return m, s, steps


# SQL aggregates --------------------------------------------------------------------------


def _agg(fn):
    def run(*columns: pd.Series) -> float:
        x = columns[0].to_numpy(dtype=float)
        known = ~np.isnan(x)
        c = columns[1].to_numpy(dtype=np.int64) if len(columns) > 1 else np.ones(len(x), np.int64)
        if not known.any():
            return float("nan")
        if len(columns) == 1:
            x, c = np.unique(x[known], return_counts=True)
        out = fn(x, c)
        return float("nan") if out is None else float(out)
    return run


def _middle_value(x, c):
    return weighted_median(x, c)


def _a_mean(x, c):
    return one_step_algorithm_a(x, c)[0]


def _a_sd(x, c):
    return one_step_algorithm_a(x, c)[1]


def _q_median(x, c):
    return weighted_quartile(x, c, 0.5)


def _niqr(x, c):
    q1, q3 = weighted_quartile(x, c, 0.25), weighted_quartile(x, c, 0.75)
    return None if q1 is None else NIQR_FACTOR * (q3 - q1)


SQL_AGGREGATES = {
    "middle_value": _middle_value,
    "a_mean": _a_mean,
    "a_sd": _a_sd,
    "q_median": _q_median,
    "niqr": _niqr,
}


def register_sql_aggregates(spark: SparkSession) -> list[str]:
    """Registers middle_value, a_mean, a_sd, q_median and niqr as SQL aggregates.

    Each takes a value, or a value and its weight, and returns a double; an undefined result
    (a quartile below three values) is NaN, which callers turn into NULL
    with ``nanvl``.  For large groups run them over value counts, so one call
    holds the distinct values of a group, not its every row.
    """
    names = []
    for name, fn in SQL_AGGREGATES.items():
        udf = F.pandas_udf(_agg(fn), T.DoubleType(), F.PandasUDFType.GROUPED_AGG)
        spark.udf.register(name, udf)
        names.append(name)
    return names


# Iterated consensus ----------------------------------------------------------------------


def iterated_consensus(df: DataFrame, keys: Sequence[str], x: str = "report_data",
                       tolerance: float = 1e-9, max_steps: int = 100) -> DataFrame:
    """Algorithm A to convergence per group: n, robust_mean, robust_sd (0 for n = 1), steps.

    The loop runs in ``applyInPandas`` on each group's value histogram,
    whose size is the number of distinct values, not of results.
    """
    keys = list(keys)
    hist = value_counts(df, keys, x)
    key_fields = [f for f in hist.schema.fields if f.name in keys]
    out_schema = T.StructType([
        *key_fields,
        T.StructField("n", T.LongType()),
        T.StructField("robust_mean", T.DoubleType()),
        T.StructField("robust_sd", T.DoubleType()),
        T.StructField("steps", T.IntegerType()),
    ])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m, s, steps = iterated_algorithm_a(pdf[X].to_numpy(float), pdf[C].to_numpy(np.int64),
                                           tolerance, max_steps)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n=int(pdf[C].sum()), robust_mean=m, robust_sd=(0.0 if s is None else s),
                   steps=steps)
        return pd.DataFrame([row], columns=[f.name for f in out_schema.fields])

    return hist.groupBy(*keys).applyInPandas(solve, out_schema)
