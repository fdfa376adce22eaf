"""Ranked search for the documents that share rare terms with given items.

A document's score for an item is a sum over the item's terms.  Each term has a
list of postings, sorted by what the term adds to a document's score.  Lists are
read in step from the top, never looked up by document (NRA, no random access):
what was read of a document is a lower bound of its score, and the last value
read from each list where it has not turned up yet completes an upper bound.
Reading goes on until the best documents, their order and their scores are
certain.  Documents are searched in shards of bounded size, and a shard starts
from the score that earlier ones have reached.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtrial.llm.decontamination import item_blocks
from ringtrial.llm.tables import read_table, slices, stage
from ringtrial.llm.terms import WORDS_AND_NUMBERS, term_lists

SHARD_POSTINGS = 4_000_000
FIRST_READ = 64  # postings of each list; later reads double
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Item:
    """An item to search for: its id, the numbers of its terms, and how often each occurs in it."""

    item_id: int | None
    terms: np.ndarray
    times: np.ndarray


def number_terms(items: list[tuple[int | None, str]]) -> tuple[dict[bytes, int], list[Item]]:
    """A number for every term of the items, and the items in these numbers."""
    numbers, out = {}, []
    for item_id, text in items:
        found = Counter(numbers.setdefault(t, len(numbers)) for part in term_lists(text.encode(), WORDS_AND_NUMBERS) for t in part)
        out.append(Item(item_id, np.array(list(found), np.int64), np.array(list(found.values()), np.int64)))
    return numbers, out


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: each document's number of terms, and those with a number with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ends, terms, times = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()):
                n, found = 0, Counter()
                for part in term_lists(text.as_py(), WORDS_AND_NUMBERS):
                    n += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                terms += found.keys()
                times += found.values()
                sizes.append(n)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def documents_with_term(found: DataFrame, terms: int) -> np.ndarray:
    """For each term's number, how many documents hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    rows = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


@dataclass(frozen=True)
class Weighting:
    """What a term adds to a document's score, in whole numbers.

    It grows with the term's rarity (``weights``) and its count, and shrinks
    with the document's length against the average.
    """

    weights: np.ndarray
    documents: int
    all_terms: int

    @classmethod
    def of(cls, with_term: np.ndarray, documents: int, all_terms: int) -> Weighting:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term.tolist()]
        return cls(np.array(weights, np.int64), documents, all_terms)

    def impacts(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        length = 75 + 25 * sizes * self.documents // self.all_terms
        return self.weights[terms] * (10**9 * times // (1000 * times + 12 * length))


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the ``most`` highest sums, and all that tie with the last of them, with their exact sums.

    ``lists`` holds (rows, values), each by falling value.  Rows whose sum is
    below ``least`` are left out.
    """
    low = np.zeros(rows, np.int64)
    unseen = np.ones((len(lists), rows), bool)
    open_rows, at, step = np.arange(rows), 0, FIRST_READ
    while True:
        last = np.zeros(len(lists), np.int64)
        for i, (owners, values) in enumerate(lists):
            read = owners[at : at + step]
            low[read] += values[at : at + step]
            unseen[i, read] = False
            if at + step < len(values):
                last[i] = values[at + step - 1]
        at, step = at + step, 2 * step
        reached = low[open_rows]
        if len(reached) > most:
            least = max(least, int(np.partition(reached, -most)[-most]))
        still = np.flatnonzero(last)
        high = reached + (last[still] @ unseen[np.ix_(still, open_rows)] if len(still) else 0)
        kept = high >= least
        open_rows = open_rows[kept]
        if (high == reached)[kept].all():
            return open_rows, reached[kept]


class Ranking:
    """The best documents of one item so far, by falling score and rising id; one without an id comes last."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids, self.known = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def least(self) -> int:
        """The score that a document needs to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        scores, ids, known = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, ids), (self.known, known)))
        order = np.lexsort((ids, ~known, -scores))[: self.most]
        self.scores, self.ids, self.known = scores[order], ids[order], known[order]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows + len(batch.column(2).flatten())
        if size >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_shard(shard: pa.Table, items: list[Item], weighting: Weighting, rankings: list[Ranking]) -> None:
    """Enter a shard's documents into the items' rankings."""
    shard = shard.combine_chunks()
    lengths = np.diff(shard["terms"].chunk(0).offsets.to_numpy()) if shard.num_rows else np.empty(0, np.int64)
    owners = np.repeat(np.arange(shard.num_rows), lengths)
    terms, times = (shard[c].chunk(0).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
    values = weighting.impacts(terms, times, shard["n"].to_numpy()[owners])
    order = np.lexsort((-values, terms))
    owners, values = owners[order], values[order]
    ends = np.searchsorted(terms[order], np.arange(len(weighting.weights) + 1))
    known = np.array(shard["doc_id"].is_valid())
    ids = shard["doc_id"].fill_null(NO_ID).to_numpy()
    for item, ranking in zip(items, rankings, strict=True):
        lists = [(owners[ends[t] : ends[t + 1]], n * values[ends[t] : ends[t + 1]])
                 for t, n in zip(item.terms.tolist(), item.times.tolist(), strict=True) if ends[t] < ends[t + 1]]
        if lists:
            rows, scores = best_rows(lists, shard.num_rows, ranking.most, ranking.least())
            ranking.add(scores, ids[rows], known[rows])


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``most`` highest-scoring documents with a score above 0.

    Ranks start from 1; of equal scores the smaller ``doc_id`` comes first, and a
    row without an id last.  Terms are runs of letters and digits, A-Z
    lower-cased.  NULL texts have no terms; a repeated row of ``docs`` ranks each
    time, while items equal in id and text are searched once.  The documents are
    read once for each block of items (``decontamination.BLOCK_CHARS``).
    """
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items.select("item_id", "text").distinct()):
        out = out.unionByName(_search_block(docs, block, most, kind))
    return out


def _search_block(docs: DataFrame, block: list[tuple[int | None, str]], most: int, kind: str) -> DataFrame:
    numbers, items = number_terms(block)
    found = stage(postings(docs, numbers), "search-postings")
    size = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weighting = Weighting.of(documents_with_term(found, len(numbers)), size["documents"], size["terms"] or 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(most) for _ in items]
        for shard in _shards(batches):
            search_shard(shard, items, weighting, rankings)
        for k, r in enumerate(rankings):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(r.scores), k)), pa.array(r.ids, pa.int64(), mask=~r.known), pa.array(r.scores)], ["item", "doc_id", "score"])

    best = found.mapInArrow(search, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = docs.sparkSession.createDataFrame([(k, i.item_id) for k, i in enumerate(items)], f"item long, item_id {kind}")
    return best.withColumn("rank", place).where(F.col("rank") <= most).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def similar_to_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents of ``documents`` closest to each item of ``benchmark``."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
