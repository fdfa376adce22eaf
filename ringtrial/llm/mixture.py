"""Mixing the sources of a corpus to target weights.

Each source's words are packed into blocks of fixed length.  A source gets as
many slots of the mixture as its target asks for, and a multinomial draw deals
them out to the output shards, so a shard's counts by source vary around the
target weights while the totals meet them.  A pseudorandom permutation per
source and round maps slots to block numbers: no block comes again before all
others have had their turn.  Slots and blocks then meet in a join on the number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table, stage
from ringtrial.llm.wordhash import BLANK, mix, text_bytes
from ringtrial.functions.numeric import null_safe_join

BLOCK_WORDS = 64
SHARD_BLOCKS = 65_536  # on average
MAX_REPEATS = 3
BUCKET_ROWS = 50_000
WEIGHTS = [5.0, 2.0, 1.0]


@dataclass(frozen=True)
class Mixture:
    """A mixture, and what it was made from.

    ``documents``: ``row`` (a number of its own), ``doc_id``, ``source_no``,
    ``size`` in words.  ``sources``: ``source_no``, ``source``, ``source_size``,
    ``target``.  ``spans``: words ``start`` to ``start + length`` of a document
    (``row``, ``doc_id``) and their place in the output: ``shard``, the block's
    ``place`` in it (ascending, not gapless) and the ``offset`` in the block.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame


def word_counts(texts: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space; none in a NULL."""
    return pa.array([int(np.count_nonzero(np.diff(~BLANK[t], prepend=False, append=False))) // 2 for t in text_bytes(texts)], pa.int64())


def share_out(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources`` with ``target``: all words shared by ``weight``, at most ``max_repeats`` times a source's own.

    What a source can't take goes to the others by weight.  Each pass over the
    sources finds those that the level of words per weight fills.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * float(max_repeats)
    level, filled = 0.0, -1
    while True:
        full = F.col("weight") * level >= most
        taken, free, count = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if count == filled or not free:
            return sources.withColumn("target", F.least(most, F.col("weight") * level))
        level, filled = (total - (taken or 0.0)) / free, count


def permuted(at: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """For each row, where a pseudorandom permutation of ``range(size)`` takes ``at``; all unsigned 64-bit.

    Four Feistel rounds permute the next power of four; numbers beyond
    ``size`` are permuted again until they fall below it.
    """
    half = (np.frexp(size.astype(float))[1].astype(np.uint64) + np.uint64(1)) >> np.uint64(1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = at.copy(), np.arange(len(at))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for k in range(4):
            left, right = right, left ^ (mix(right + seed[todo] + np.uint64(k)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo]]
    return out


def blocks_of_slots(slots: pa.Array, blocks: pa.Array, seeds: pa.Array) -> pa.Array:
    """The numbers of the blocks that slots of a source take."""
    slot, size, seed = (x.to_numpy().astype(np.uint64) for x in (slots, blocks, seeds))
    return pa.array(permuted(slot % size, size, mix(seed + slot // size)).astype(np.int64))


def deal_slots(sources: DataFrame, shards: int) -> DataFrame:
    """Per source and shard its slots there: ``source_no, n_blocks, seed, shard, first, count``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_pylist():
                rng = np.random.Generator(np.random.PCG64(source["seed"] % 2**64))
                count = rng.multinomial(source["slots"], np.full(shards, 1 / shards))
                repeat = lambda name: pa.array(np.full(shards, source[name], np.int64))
                yield pa.RecordBatch.from_arrays([repeat("source_no"), repeat("n_blocks"), repeat("seed"), pa.array(np.arange(shards)),
                                                  pa.array(np.cumsum(count) - count), pa.array(count)],
                                                 ["source_no", "n_blocks", "seed", "shard", "first", "count"])

    return sources.select("source_no", "n_blocks", "seed", "slots").mapInArrow(
        deal, "source_no long, n_blocks long, seed long, shard long, first long, count long").where("count > 0")


def with_starts(documents: DataFrame, rows: int) -> DataFrame:
    """``documents`` with ``start``: the words of its source before each document, in an order that reruns repeat.

    Rows are ordered within buckets of bounded size, and buckets by their number.
    """
    buckets = documents.withColumn("bucket", F.pmod("key", F.lit(rows // BUCKET_ROWS + 1)))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.groupBy("source_no", "bucket").agg(F.sum("size").alias("held")).select(
        "source_no", "bucket", F.coalesce(F.sum("held").over(earlier("bucket").partitionBy("source_no")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("size").over(earlier("doc_id", "key", "row").partitionBy("source_no", "bucket")), F.lit(0))
    return buckets.withColumn("within", within).join(before, ["source_no", "bucket"]).withColumn("start", F.col("before") + F.col("within"))


def in_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """The piece of each document in each block of its source: ``source_no, block, row, doc_id, start, length, offset``."""
    block = lambda at: (at / block_words).cast("long")
    end = F.col("start") + F.col("size")
    pieces = documents.where("size > 0").select("*", F.explode(F.sequence(block(F.col("start")), block(end - 1))).alias("block"))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    return pieces.select("source_no", "block", "row", "doc_id", (first - F.col("start")).alias("start"),
                         (F.least(end, (F.col("block") + 1) * block_words) - first).alias("length"),
                         (first - F.col("block") * block_words).alias("offset"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> Mixture:
    """Mix ``docs`` (``doc_id, text, source``) by ``weights`` (``source, weight``) into as many words as they hold.

    A source without a weight gets nothing; a NULL source is a source.  No word
    is used more than ``max_repeats`` times.  The same rows give the same
    mixture, however they are spread.  NULL and empty texts have no words, and
    repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    documents = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                  F.arrow_udf(word_counts, "long")("text").alias("size"), F.xxhash64("doc_id", "text").alias("key")), "mixture-documents")
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(null_safe_join(sizes, weights.select("source", F.col("weight").cast("double").alias("weight")), ["source"], "left").select(
        F.monotonically_increasing_id().alias("source_no"), "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "mixture-sources")
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = stage(share_out(sources, max_repeats).select(
        "*", blocks.alias("n_blocks"), F.coalesce(F.round(F.try_divide(F.col("target") * blocks, "source_size")), F.lit(0)).cast("long").alias("slots"),
        F.xxhash64("source").alias("seed")), "mixture-targets")
    shards = (sources.agg(F.sum("slots")).first()[0] or 0) // SHARD_BLOCKS + 1

    # A fixed number of partitions: what follows makes many rows of few.
    dealt = deal_slots(sources, shards).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_no", "shard")
    slots = dealt.select("source_no", "n_blocks", "seed", "shard", F.explode(F.sequence("first", F.expr("first + count - 1"))).alias("slot"))
    drawn = slots.select("source_no", "shard", F.xxhash64("seed", "slot").alias("place"), F.arrow_udf(blocks_of_slots, "long")("slot", "n_blocks", "seed").alias("block"))
    documents = null_safe_join(documents, sources.select("source_no", "source"), ["source"]).drop("source")
    # Spark takes the slots for few, as they are made of few rows, and would broadcast them.
    spans = drawn.hint("merge").join(in_blocks(with_starts(documents, documents.count()), block_words), ["source_no", "block"])
    return Mixture(documents.select("row", "doc_id", "source_no", "size"), sources.select("source_no", "source", "source_size", "target"),
                   spans.select("shard", "place", "offset", "row", "doc_id", "start", "length"))


def cycled_weights(docs: DataFrame, weights: list[float] = WEIGHTS) -> DataFrame:
    """The given weights in turn for the sources in order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle: Column = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().select("source", F.get(cycle, place % len(weights)).alias("weight"))


def words_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mixture takes from each document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    mixture = mix_sources(docs, cycled_weights(docs))
    taken = mixture.spans.groupBy("row").agg(F.sum("length").alias("taken"))
    return mixture.documents.join(mixture.sources, "source_no").join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
