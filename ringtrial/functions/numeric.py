"""Numeric column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MISSING_VALUE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_reported(c: str | Column, missing: float | None = MISSING_VALUE) -> Column:
    """A finite measurement that is not the legacy missing-value sentinel."""
    cond = is_finite(c)
    if missing is not None:
        cond = cond & (col(c) != F.lit(missing))
    return cond


def fill_undefined(c: str | Column) -> Column:
    """An undefined SD or CV (NULL or NaN) becomes 0."""
    c = col(c)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when the denominator is 0 or either side is undefined."""
    return fill_undefined(F.try_divide(col(num), F.when(col(den) != 0, col(den))))


def round_half_up(c: str | Column, places: int, via_places: int = 8) -> Column:
    """Round half away from zero in exact decimals.

    The double is first fixed to ``via_places`` decimals, so that a value such
    as 1.005 (stored as 1.00499999...) rounds the way it is written.
    Returns a decimal of scale ``places``, NULL for a number beyond that type.
    """
    fixed = col(c).try_cast(f"decimal(38,{via_places})")
    return F.round(fixed, places)


def round_double(c: str | Column, places: int, via_places: int = 8) -> Column:
    """round_half_up as a double."""
    return round_half_up(c, places, via_places).cast("double")


def cv(sd: str | Column, mean: str | Column) -> Column:
    """SD / mean as a ratio; 0 when the mean is 0 or the SD is undefined."""
    return safe_ratio(sd, mean)


# Values this close to an SD limit, relative to the SD, count as on it.  The
# group mean and SD carry floating-point rounding, so a value that lies
# exactly on mean +/- k*SD in exact arithmetic (such as 0.8 and 1.0 around
# 0.9 +/- 2*0.05) would otherwise fall on either side depending on the order
# of summation.
SD_LIMIT_SLACK = 1e-9


def within_sd(x: str | Column, mean: str | Column, sd: str | Column, k) -> Column:
    """mean - k*sd <= x <= mean + k*sd, inclusive; an SD of 0 or undefined keeps every value."""
    x, mean, sd = col(x), col(mean), col(sd)
    k = k if isinstance(k, Column) else F.lit(k)
    slack = F.lit(SD_LIMIT_SLACK) * sd
    return (
        sd.isNull()
        | (sd == 0)
        | x.between(mean - k * sd - slack, mean + k * sd + slack)
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Inner or left join on ``keys`` where NULL equals NULL; the key columns come from the left side."""
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
