"""Current state of the report store and the results the statistics use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import is_reported
from ..schemas import MISSING_VALUE, REPORT_KEY
from .distribution import spread

VALID_COLUMNS = [
    "center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id", "lab_id",
    "method_id", "ins_id", "ins_brands_id", "reagent_brands_id", "cal_material_brands_id",
    "report_data",
]


def latest_per_key(df: DataFrame, keys: Sequence[str] = tuple(REPORT_KEY),
                   order: str = "pos") -> DataFrame:
    """One row per key: the row with the highest ``order`` value (text order).

    Implemented as ``max(struct(order, ...))`` per key.  Spark sorts rows for
    it, so they are dealt to a number of tasks that follows the size of the
    tables.  Ties on ``order`` resolve on the remaining columns, which makes
    the choice deterministic; exact copies collapse to one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row")
    return spread(df, keys).groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in [order, *rest]]
    ).select(*df.columns)


def current_reports(store: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The report store reduced to its latest write per report key.

    ``columns`` projects the store before the shuffle, so only what the
    caller needs travels.  ``is_delete`` does not remove rows: a correction is
    a later insert.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*REPORT_KEY, "pos", *columns]))
        store = store.select(*keep)
    return latest_per_key(store, REPORT_KEY, "pos")


def current_valid(store: DataFrame, columns: Sequence[str] = tuple(VALID_COLUMNS),
                  missing: float | None = MISSING_VALUE) -> DataFrame:
    """Valid results of the latest write per report key.

    Validity is judged after the latest write is chosen, so a later missing
    or qualitative write replaces an earlier number.
    """
    cur = current_reports(store, [*columns, "item_type"])
    return valid_results(cur, columns, missing)


def valid_filter(missing: float | None = MISSING_VALUE):
    """Quantitative results that were reported: item_type 1, finite, not the sentinel."""
    return (F.col("item_type") == 1) & is_reported("report_data", missing)


def valid_results(current: DataFrame, columns: Sequence[str] = tuple(VALID_COLUMNS),
                  missing: float | None = MISSING_VALUE) -> DataFrame:
    """Valid results of the current store, projected to the given columns."""
    return current.where(valid_filter(missing)).select(*columns)


# Key lists and lookups computed ahead of their join; ``release_pinned``
# frees them, as a streaming job does after each micro-batch.
_PINNED: list[DataFrame] = []


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed and cached, so that Spark plans its joins by the bytes it really has.

    Up to ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the
    other side is never shuffled; beyond it both sides are.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PINNED.append(df)
    df.count()
    return df


def release_pinned() -> None:
    """Unpersist the key lists pinned since the last call."""
    while _PINNED:
        _PINNED.pop().unpersist()


def restrict_to(df: DataFrame, scopes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key equals one of ``scopes`` exactly (a left semi join).

    Keys usually come out of decoded messages, whose size Spark cannot
    estimate in advance, so the distinct key list is computed first.
    """
    keys = list(keys)
    return df.join(pinned(scopes.select(*keys).distinct()), keys, "left_semi")


def lookup_join(df: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join to a lookup table, whose size is measured before Spark chooses how to join."""
    return df.join(pinned(small), list(on), how)


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows: in the given order (a top-n), or in no set order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
