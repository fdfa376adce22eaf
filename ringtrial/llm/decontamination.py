"""Finding benchmark items inside training documents.

An item leaks into a document if the document holds most of the item's
shingles.  Items are short and documents long, so their Jaccard similarity says
little; the search asks for containment instead.  Each item is sketched by its
smallest shingle hashes.  Items are partitioned by size, which fixes how many
hashes a sketch needs so that any document with enough of the item's shingles
holds at least one of them.  Hits are then verified on all shingles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.tables import free_name, read_table, stage
from ringtrial.llm.wordhash import text_bytes, window_hashes, word_hashes

BLOCK_CHARS = 4_000_000
FILTER_BITS = 1 << 22
_NO_MARKS = np.arange(256, dtype=np.uint8)
_NO_MARKS[[ord(c) for c in string.punctuation]] = 0x20


def plain_shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Hashes of each text's shingles, without regard to case and ASCII punctuation, in order.

    A text of fewer words is one shingle as a whole.
    """
    for data in text_bytes(pc.utf8_lower(texts.cast(pa.string()))):
        hashes = word_hashes(_NO_MARKS[data])
        yield window_hashes(hashes, min(words, max(1, len(hashes))))


class ItemIndex:
    """Sketches and shingle sets of one block of items."""

    def __init__(self, items: list[tuple[int, str]], words: int, percent: int):
        self.percent = percent
        self.ids, self.sets = [], []
        for (item_id, _), shingles in zip(items, plain_shingles(pa.array([t for _, t in items], pa.string()), words), strict=True):
            if len(shingles):
                self.ids.append(item_id)
                self.sets.append(np.unique(shingles))
        sketches = [self._sketch(s) for s in self.sets]
        owners = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches]) if sketches else np.empty(0, np.int64)
        hashes = np.concatenate(sketches) if sketches else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        self.present = np.zeros(FILTER_BITS, bool)
        self.present[self.hashes & np.uint64(FILTER_BITS - 1)] = True

    def _sketch(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest hashes; as many as a document can lack, for the largest set of the size class, and one more."""
        size_class = 2 ** len(shingles).bit_length() - 1
        return shingles[: size_class * (100 - self.percent) // 100 + 1]

    def find(self, shingles: np.ndarray) -> list[dict]:
        """Items with at least ``percent`` of their shingles in the document."""
        likely = np.unique(shingles[self.present[shingles & np.uint64(FILTER_BITS - 1)]])
        if not len(likely):
            return []
        low, high = np.searchsorted(self.hashes, likely, "left"), np.searchsorted(self.hashes, likely, "right")
        owners = {int(o) for a, b in zip(low, high, strict=True) for o in self.owners[a:b]}
        if not owners:
            return []
        document, found = np.unique(shingles), []
        for o in sorted(owners):
            at = np.minimum(np.searchsorted(document, self.sets[o]), len(document) - 1)
            shared = int((document[at] == self.sets[o]).sum())
            if 100 * shared >= self.percent * len(self.sets[o]):
                found.append({"item_id": self.ids[o], "shared": shared, "size": len(self.sets[o])})
        return found


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded length; the driver holds one block at a time."""
    block, chars = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def leaked_items(items: list[tuple[int, str]], words: int, percent: int) -> Column:
    """The items of one block that the column ``text`` contains."""
    index = ItemIndex(items, words, percent)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int64()), ("size", pa.int64())]))

    @F.arrow_udf("array<struct<item_id: long, shared: long, size: long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.find(s) for s in plain_shingles(texts, words)], kind)

    return find(F.col("text"))


def with_leaks(docs: DataFrame, items: DataFrame, name: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` and a column ``name`` with the items each text contains: ``item_id, shared, size``.

    ``size`` counts the item's distinct shingles and ``shared`` those that the
    document holds.  An item of fewer than ``words`` words proves nothing
    within a longer text and is found only where it is the whole text; NULL
    and empty texts contain nothing.  Documents are read once
    per block of items and never shuffled.
    """
    out = docs.withColumn(name, F.expr("cast(array() as array<struct<item_id: long, shared: long, size: long>>)"))
    for k, block in enumerate(item_blocks(items)):
        if k:
            out = stage(out, "decontamination")
        out = out.withColumn(name, F.concat(F.col(name), leaked_items(block, words, percent)))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no item."""
    name = free_name(docs, "leaks")
    return with_leaks(docs, items, name, words, percent).where(F.size(name) == 0).drop(name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with that item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"), "leaks")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.item_id", F.col("leak.shared").alias("n_shared"), F.col("leak.size").alias("n_shingles"))
