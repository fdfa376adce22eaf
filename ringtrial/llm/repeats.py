"""Finding repeated windows of a sequence (of words or lines) across a whole corpus.

Winnowing picks the smallest hash in every window as its anchor, so equal
windows always have equal anchors, at the same place within them.  Only anchors
are matched across the corpus; the windows around a shared anchor then tell how
far each match reaches to both sides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtrial.llm.wordhash import minima, window_hashes

CODE_BYTES = 6  # of a window's hash; it is only compared under the same 64-bit anchor
MASK_BITS = 62  # windows in one entry, so that they fit the bits of a long
OCCURRENCES = ("row long, doc_id long, anchor long, start int, codes binary, "
               "open long, known long, spread int")


class Windows(NamedTuple):
    """Windows of one sequence: per entry its anchor, first window and number of windows; and every window's hash."""

    anchors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def row_key():
    """A row's key: equal only for rows with the same id and text."""
    return F.xxhash64("doc_id", "text")


def anchored_windows(units: np.ndarray, length: int, gram: int) -> Windows:
    """All windows of ``length`` units under their anchors.

    An anchor is the smallest hash of ``gram`` consecutive units in a window.
    Neighbouring windows with the same anchor form one entry.
    """
    hashes, grams = window_hashes(units, length), window_hashes(units, gram)
    at = minima(grams, length - gram + 1)
    begin = np.flatnonzero(np.diff(at, prepend=-1))
    within = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    first = np.flatnonzero(within % MASK_BITS == 0)
    return Windows(grams[at[first]], first, np.diff(first, append=len(at)), hashes)


def occurrence_batch(rows: list, doc_ids: list, found: list[Windows], later_only: bool) -> pa.RecordBatch:
    """One batch of OCCURRENCES from the windows of several rows.

    Repeats within the batch are settled here, as a partial aggregate would:
    bits of ``known`` stand for windows already known to be repeated, bits of
    ``open`` for those still to be compared with other batches.  Entries with
    nothing to compare carry no codes, and a ``spread`` other than 0 frees them
    to go to any task.  So of a text that much of the corpus shares, one copy
    per batch goes to the tasks that compare it.
    """
    order = range(len(rows))
    if later_only:
        once = {row: i for i, row in enumerate(rows)}
        order = sorted(once.values(), key=lambda i: (doc_ids[i] is not None, doc_ids[i] or 0, rows[i]))
    order = [i for i in order if len(found[i].anchors)]
    entries = [found[i] for i in order]
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    anchors, starts = join((e.anchors for e in entries), np.uint64), join((e.starts for e in entries), np.int32)
    sizes, hashes = join((e.sizes for e in entries), np.int64), join((e.hashes for e in entries), np.uint64)
    owner = pa.array(np.repeat(np.array(order, np.int64), [len(e.anchors) for e in entries]))
    begin = np.cumsum(sizes) - sizes

    first, times = _first_and_times(hashes)
    bit = np.int64(1) << (np.arange(len(hashes)) - np.repeat(begin, sizes))
    mask = lambda chosen: np.add.reduceat(np.where(chosen, bit, 0), begin) if len(begin) else begin
    opened = mask(first)
    packed = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()
    codes = [packed[a * CODE_BYTES : (a + n) * CODE_BYTES] if o else b""
             for a, n, o in zip(begin.tolist(), sizes.tolist(), opened.tolist(), strict=True)]
    free = np.where(opened == 0, np.arange(1, len(opened) + 1), 0).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(rows, pa.int64()).take(owner), pa.array(doc_ids, pa.int64()).take(owner), pa.array(anchors.view(np.int64)),
        pa.array(starts), pa.array(codes, pa.binary()), pa.array(opened), pa.array(mask(~first if later_only else times > 1)),
        pa.array(free),
    ], ["row", "doc_id", "anchor", "start", "codes", "open", "known", "spread"])


def _first_and_times(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it is the first of its kind, and how many there are."""
    _, index, kind, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(values), bool)
    first[index] = True
    return first, counts[kind]


def repeated_windows(occurrences: DataFrame, later_only: bool) -> DataFrame:
    """Per row the windows that occur elsewhere: ``row, windows`` with an array of (start, mask).

    Bit i of ``mask`` stands for window ``start + i``.  With ``later_only`` (here
    and in ``occurrence_batch``) the first occurrence, by doc_id, row and
    position, is left out; an exact copy of the row it lies in counts as the
    same place.
    """
    # All steps up to the masks keep to one partitioning, by anchor and spread.
    place = ["anchor", "spread"]
    shared = occurrences.withColumn("n", F.count("*").over(Window.partitionBy(*place))).where("n > 1 or known != 0")
    to_compare = F.expr(f"filter(sequence(0, {MASK_BITS - 1}), i -> getbit(open, i) = 1)")
    each = shared.select(*place, "row", "doc_id", "start", "known", "codes", F.explode_outer(to_compare).alias("i")).select(
        *place, "row", "doc_id", "start", "known", "i", F.substring("codes", F.col("i") * CODE_BYTES + 1, F.lit(CODE_BYTES)).alias("code"))
    same = Window.partitionBy(*place, "code")
    times = F.rank().over(same.orderBy("doc_id", "row", F.col("start") + F.col("i"))) if later_only else F.count("*").over(same)
    flagged = each.withColumn("times", times).where("times > 1 or known != 0")
    bits = F.expr("known | if(times > 1 and i is not null, shiftleft(1L, i), 0L)")
    masks = flagged.groupBy(*place, "row", "start").agg(F.bit_or(bits).alias("mask"))
    return masks.groupBy("row").agg(F.collect_list(F.struct("start", "mask")).alias("windows"))


def covered(size: int, length: int, windows: list[dict] | None) -> np.ndarray:
    """Which of ``size`` units lie in one of the windows of ``length`` units."""
    steps = np.zeros(size + 1, np.int32)
    for w in windows or ():
        for i in range(w["mask"].bit_length()):
            if w["mask"] >> i & 1:
                steps[w["start"] + i] += 1
                steps[w["start"] + i + length] -= 1
    return np.cumsum(steps[:-1]) > 0
