"""A filter of fixed size that spares rows without a partner the shuffle of a join.

Joining few wanted keys with a table of whole texts would shuffle every text.
A bitmap with one bit per hash value tells rows that surely have no partner; it
never exceeds 16 MB, whatever the number of keys, so it can be broadcast.  Rows
it lets through by chance are sorted out by the join that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrial.llm.tables import free_name

BITS = 1 << 27
PIECE_BITS = 1 << 15  # of one value of bitmap_construct_agg


def flag_candidates(rows: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: false only if ``key`` is not in the single column of ``wanted``."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    bit = place(F.col(wanted.columns[0]))
    bits = wanted.groupBy((bit / PIECE_BITS).cast("long").alias("_piece")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(PIECE_BITS))).alias("_bits"))
    at = free_name(rows, "_at")
    joined = rows.withColumn(at, place(key)).join(F.broadcast(bits), (F.col(at) / PIECE_BITS).cast("long") == F.col("_piece"), "left")
    offset = F.pmod(F.col(at), F.lit(PIECE_BITS))
    byte = F.conv(F.hex(F.substring("_bits", (offset / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    flag = F.getbit(byte, F.pmod(offset, F.lit(8)).cast("int")) == 1
    return joined.withColumn(name, F.coalesce(flag, F.lit(False))).drop(at, "_piece", "_bits")
