"""Set-similarity self-join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The work is cut into tiles by set size:

1. Equal sets share a fingerprint and count as one node.
2. Nodes are tied into candidate groups by signatures of minima under random
   permutations.  Linked sets share a signature but for a chance of one in a
   billion; sets with a common passage only rarely do.
3. A group's nodes are sorted by size and cut into tiles; each pair of tiles
   whose sizes can link is one unit of work.  Within it, hashed bitmaps bound
   every overlap from above by counting bits, and only pairs that pass, and are
   not connected yet, have their sorted sets intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtrial.llm.components import components
from ringtrial.llm.prefilter import flag_candidates
from ringtrial.llm.repeats import row_key
from ringtrial.llm.tables import read_table, slices, stage
from ringtrial.llm.wordhash import mix, text_bytes, window_hashes, word_hashes

TILE_SHINGLES = 1_000_000  # 8 MB of hashes per tile, unless one document has more


def shingle_set(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``words`` words; a shorter text is one shingle of all its words."""
    hashes = word_hashes(data, lower=True)
    return np.unique(window_hashes(hashes, max(1, min(words, len(hashes)))))


def fingerprint(shingles: np.ndarray) -> int:
    """A set's 64-bit fingerprint as a signed number."""
    return int(mix(shingles * np.uint64(0xE7037ED1A0B428DB)).sum(dtype=np.uint64).astype(np.int64))


@lru_cache
def banding(percent: int) -> tuple[int, int]:
    """Minima per signature and number of signatures, such that linked sets share one but for a chance of 1e-9."""
    rows = min(8, max(1, round(math.log(0.3) / math.log(max(percent, 1) / 100.001))))
    return rows, math.ceil(math.log(1e-9) / math.log(1 - (percent / 100.001) ** rows))


@lru_cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(11))
    return rng.integers(0, 2**32, count, np.uint32), rng.integers(0, 2**32, count, np.uint32) | np.uint32(1)


def minhash_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes over groups of minima of the set under random permutations."""
    rows, bands = banding(percent)
    flip, factor = _permutations(rows * bands)
    low = np.full(rows * bands, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        low = np.minimum(low, ((short[at : at + 512, None] ^ flip) * factor).min(axis=0))
    out = np.arange(bands, dtype=np.uint64)
    for column in low.reshape(bands, rows).T:
        out = mix(out ^ column) + column
    return mix(out)


def measure_sets(docs: DataFrame, words: int) -> DataFrame:
    """``row, doc_id, n_shingles, node``: each document's key, set size and fingerprint (NULL for a text without words)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, nodes = [], []
            for data in text_bytes(batch.column(2)):
                s = shingle_set(data, words)
                sizes.append(len(s))
                nodes.append(fingerprint(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                                             ["row", "doc_id", "n_shingles", "node"])

    return docs.select(row_key().alias("row"), "doc_id", "text").mapInArrow(measure, "row long, doc_id long, n_shingles long, node long")


def signature_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``u, v`` that tie all nodes with a signature in common.

    Nodes that share a signature within a batch of rows hang on the smallest of
    them at once, and only that one is compared with other batches.  So a
    signature that much of the corpus shares sends one row per batch to a task.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            signed = {}
            for data in text_bytes(batch.column(0)):
                s = shingle_set(data, words)
                node = fingerprint(s) if len(s) else None
                if node is not None and node not in signed:
                    signed[node] = minhash_signatures(s, percent)
            if signed:
                ordered = np.array(sorted(signed), np.int64)
                signature = np.concatenate([signed[n] for n in ordered.tolist()]).view(np.int64)
                node = np.repeat(ordered, len(signature) // len(ordered))
                _, first, kind = np.unique(signature, return_index=True, return_inverse=True)
                near = node[first][kind]
                # A node that hangs on another is done; its own number spreads such rows over the tasks.
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.where(near == node, signature, node)), pa.array(near)],
                                                 ["node", "signature", "near"])

    signed = docs.select("text").mapInArrow(sign, "node long, signature long, near long")
    leader = F.min("near").over(Window.partitionBy("signature"))
    linked = signed.withColumn("leader", F.when(F.col("near") == F.col("node"), leader).otherwise(F.col("near")))
    return linked.where("node != leader").select(F.col("node").alias("u"), F.col("leader").alias("v")).distinct()


def tile_links(nodes: list[int], sets: list[np.ndarray], first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of two tiles: enough to join all that are linked, each checked exactly.

    ``first`` marks the first tile's sets; only pairs with a set of it count.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    nodes, sets, first = [nodes[i] for i in order], [sets[i] for i in order], first[order]
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(sizes.max() * 2).bit_length())
    bits = min(bits, 1 << 16)
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(sets):
        flags = np.zeros(bits, bool)
        flags[s & np.uint64(bits - 1)] = True
        maps[i] = np.packbits(flags)
    maps = maps.view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        others = np.arange(low, i)
        others = others[(first[others] | first[i]) & (group[others] != group[i])]
        if not len(others):
            continue
        # Each bit set on one side only stands for at least one shingle that the other side lacks.
        lacking = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - lacking, sizes[others] - extra)
        others = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
        while len(others):
            j = int(others[-1])
            shared = np.searchsorted(sets[j], sets[i])
            common = int((sets[j][np.minimum(shared, len(sets[j]) - 1)] == sets[i]).sum())
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
            others = others[:-1]
            others = others[group[others] != group[i]]
    return links


def verified_links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Exactly checked links ``u, v`` within candidate groups.

    ``members`` holds ``grp, node, row, n_shingles``, with the key of a row
    that has the node's text.  Groups are cut by size into tiles of bounded
    content, and two tiles meet only if the smallest set of one can link with
    the largest of the other.
    """
    by_size = Window.partitionBy("grp").orderBy("n_shingles", "node").rowsBetween(Window.unboundedPreceding, 0)
    tiled = stage(members.withColumn("tile", F.floor(F.sum("n_shingles").over(by_size) / TILE_SHINGLES)), "ngram-tiles")
    tiles = tiled.groupBy("grp", "tile").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = tiles.alias("a"), tiles.alias("b")
    meets = a.join(b, (F.col("a.grp") == F.col("b.grp")) & (F.col("a.tile") <= F.col("b.tile"))
                   & (F.col("b.low") * percent <= F.col("a.high") * 100))
    pairs = meets.select("a.grp", F.col("a.tile").alias("t1"), F.col("b.tile").alias("t2"))
    sides = pairs.select("grp", "t1", "t2", F.explode(F.array_distinct(F.array("t1", "t2"))).alias("tile"))
    wanted = flag_candidates(docs.select(row_key().alias("row"), "text"), F.col("row"), tiled.select("row"), "wanted").where("wanted")
    texts = wanted.select("row", "text").dropDuplicates(["row"])
    work = tiled.join(texts, "row").join(sides, ["grp", "tile"])

    def link(table: pa.Table) -> pa.Table:
        sets = [shingle_set(data, words) for data in text_bytes(table["text"].combine_chunks())]
        first = np.array(table["tile"]) == np.array(table["t1"])
        found = tile_links(table["node"].to_pylist(), sets, first, percent) if len(sets) > 1 else []
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    return work.select("grp", "t1", "t2", "tile", "node", "text").groupBy("grp", "t1", "t2").applyInArrow(link, "u long, v long")


def document_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row's class of linked documents: ``row, doc_id, n_shingles, best``.

    ``best`` is the class's first row, as a struct of ``no_id, doc_id, row``:
    that with the smallest ``doc_id``, or one without an id if none has one.
    It is NULL for a text without words.
    """
    measured = stage(measure_sets(docs, words), "ngram-sets")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = stage(measured.where("node is not null").groupBy("node").agg(
        F.min(place).alias("best"), F.first("n_shingles").alias("n_shingles")), "ngram-nodes")
    groups = components(signature_links(docs, words, percent))
    members = nodes.select("node", "best.row", "n_shingles").join(groups.select("node", F.col("component").alias("grp")), "node")
    linked = components(verified_links(members, docs, words, percent))
    classes = nodes.select("node", "best").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = classes.select("node", F.min("best").over(Window.partitionBy("component")).alias("best"))
    return measured.join(named, "node", "left").select("row", "doc_id", "n_shingles", "best")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's class of linked documents: ``doc_id, n_shingles, component_id``.

    Documents link when 100 * |A & B| >= percent * |A | B| over sets of
    distinct ``words``-word shingles, A-Z lower-cased.  ``component_id`` is the
    smallest ``doc_id`` reachable by links, NULL if no document there has one.
    A text with fewer words is one shingle; one without words links with
    nothing and is its own class.
    """
    return document_classes(docs, words, percent).select(
        "doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"))


def one_per_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each class of linked documents: one with the smallest ``doc_id``.

    Of a class without ids one row stays too, and of rows with the same id and
    text one.  Rows without words link nothing and all stay.
    """
    classes = document_classes(docs, words, percent).where("best is not null")
    surplus = stage(classes.groupBy(F.col("row").alias("_row")).agg(
        F.max(F.col("row") != F.col("best.row")).alias("gone"), F.count("*").alias("times")).where("gone or times > 1"), "near-copies")
    rows = docs.select(row_key().alias("_row"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("_filled"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    flagged = flag_candidates(rows, F.col("_row"), surplus.select("_row"), "_flag").withColumn("_flag", F.expr("_flag and coalesce(_filled, false)"))
    # Equal rows become one before the shuffle, so that many of them do not meet in one task.
    single = flagged.where("_flag").select("_row", "_doc").dropDuplicates(["_row"])
    kept = single.join(surplus.where("gone").select("_row"), "_row", "left_anti")
    return flagged.where("not _flag").select("_doc").union(kept.select("_doc")).select("_doc.*")


def shingle_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of ``documents`` with at least 85 % of their 4-word shingles in common."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
