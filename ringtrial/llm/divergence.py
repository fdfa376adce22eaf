"""How far the sources of a language differ in their words.

A first pass over the texts finds each language's vocabulary: the terms that
enough of its documents hold.  It is sorted and cut into ranges, and each range
becomes a minimal acyclic transducer.  A second pass streams the words of all
texts through the transducers, which recount them by source and give each
term its ordinal.  Frequencies are whole numbers of billionths, so that sums and
ranks come out the same however the work is spread; ties go by ordinal.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table, slices, stage
from ringtrial.llm.terms import WORDS, term_lists
from ringtrial.llm.transducer import Transducer

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 10**9
HELD_TERMS = 300_000  # distinct terms that a task counts before it hands them on
RANGE_TERMS = 100_000  # on average, and at most per range of the vocabulary
CELLS = 4_000_000  # counts of a term in a source that a task holds at a time
HELD_BYTES = 24_000_000  # of text that a task splits at a time
COUNT_BITS = 40


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")


def terms_by_language(docs: DataFrame) -> DataFrame:
    """``lang, term, documents``: how many documents of a language hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(Counter), 0
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                counts = found[lang]
                held -= len(counts)
                counts.update(set().union(*term_lists(text.as_py(), WORDS)))
                held += len(counts)
            if held > HELD_TERMS:
                yield from rows(found)
                found, held = defaultdict(Counter), 0
        yield from rows(found)

    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()),
                                              pa.array(list(counts.values()), pa.int64())], ["lang", "term", "documents"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, documents long")
    return counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def vocabulary_ranges(terms: DataFrame) -> DataFrame:
    """``range, lang, term, documents``, sorted within and between ranges; a range holds about as many terms as any other."""
    spark = terms.sparkSession
    counted = stage(terms, "divergence-terms")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counted.count() // RANGE_TERMS + 1)
    spread = counted.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
    return stage(spread.select(F.spark_partition_id().alias("range"), "lang", "term", "documents"), "divergence-ranges")


def _words(texts: list[bytes | None], sources: np.ndarray, langs: list[str]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per language its distinct terms, and for each term and source that meet: the term's number, the source, and how often."""
    for lang in dict.fromkeys(langs):
        terms, owners, sizes = [], [], []
        for text, source, of in zip(texts, sources.tolist(), langs, strict=True):
            if of == lang:
                before = len(terms)
                for part in term_lists(text, WORDS):
                    terms += part
                owners.append(source)
                sizes.append(len(terms) - before)
        coded = pa.array(terms, pa.binary()).dictionary_encode()
        pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(np.array(owners, np.int64), sizes), return_counts=True)
        yield lang, coded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, times


def words_by_source(docs: DataFrame, starts: list[tuple[str, bytes, int, bool]], numbers: dict[str, int]) -> DataFrame:
    """``range, lang, term, uses``: how often a task's texts hold a term, by source, for ranges that keep any.

    ``starts`` lists each range's first language and term, its number, and
    whether the vocabulary has terms in it.  One of the ``uses`` is the
    source's number times 2**COUNT_BITS, plus the count.
    """
    def ranges_of(lang: str) -> tuple[list[bytes], list[int]]:
        """First terms and numbers of the ranges that a language lies in; -1 for one without vocabulary."""
        earlier = [(b"", number, used) for of, _, number, used in starts if of < lang][-1:]
        own = [*earlier, *((term, number, used) for of, term, number, used in starts if of == lang)]
        return [term for term, *_ in own], [number if used else -1 for _, number, used in own]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            held.append(batch)
            size += batch.column(2).nbytes
            if size > HELD_BYTES:
                yield from rows(held)
                held, size = [], 0
        if held:
            yield from rows(held)

    def rows(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        sources = np.array([numbers[s] for s in table["source"].to_pylist()], np.int64)
        for lang, terms, at, source, times in _words(table["text"].cast(pa.binary()).to_pylist(), sources, table["lang"].to_pylist()):
            if not len(terms):
                continue
            firsts, places = ranges_of(lang)
            place = np.array([places[bisect_right(firsts, t) - 1] for t in terms.to_pylist()], np.int32)
            ends = np.searchsorted(at, np.arange(len(terms) + 1))
            uses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(source << COUNT_BITS | times))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array([lang] * len(terms), pa.string()), terms, uses],
                                             ["range", "lang", "term", "uses"]).filter(pa.array(place >= 0))

    return docs.select("lang", "source", "text").mapInArrow(count, "range int, lang string, term binary, uses array<long>")


class Recount:
    """The occurrences of one range's vocabulary, by source."""

    def __init__(self, number: int):
        self.number, self.kept, self.machines = number, defaultdict(list), {}
        self.codes, self.counts, self.held = [], [], 0

    def add(self, lang: str, terms: list[bytes], uses: pa.ListArray) -> None:
        """Stream a language's terms with their uses through its transducer; a term that came before is remembered."""
        if not self.machines:
            first = 0
            for of, kept in sorted(self.kept.items()):
                self.machines[of] = Transducer(sorted(kept)), first, {}
                first += len(kept)
        if lang not in self.machines:
            return
        machine, first, places = self.machines[lang]
        ordinals = []
        for term in terms:
            place = places.get(term)
            if place is None:
                ordinal = machine.ordinal(term)
                place = places[term] = -1 if ordinal is None else first + ordinal
            ordinals.append(place)
        each, packed = np.repeat(np.array(ordinals, np.int64), np.diff(uses.offsets.to_numpy())), uses.flatten().to_numpy()
        known = each >= 0
        self.codes.append(each[known] << 32 | packed[known] >> COUNT_BITS)
        self.counts.append(packed[known] & (1 << COUNT_BITS) - 1)
        self.held += int(known.sum())
        if self.held > CELLS:
            self.sum_up()

    def sum_up(self) -> tuple[np.ndarray, np.ndarray]:
        """Term and source in one number, and the count of each."""
        codes, at = np.unique(np.concatenate([np.empty(0, np.int64), *self.codes]), return_inverse=True)
        counts = np.zeros(len(codes), np.int64)
        np.add.at(counts, at, np.concatenate([np.empty(0, np.int64), *self.counts]))
        self.codes, self.counts, self.held = [codes], [counts], 0
        return codes, counts

    def rows(self) -> pa.RecordBatch:
        codes, counts = self.sum_up()
        ordinals = codes >> 32
        langs, terms = [], []
        for lang, kept in sorted(self.kept.items()):
            langs += [lang] * len(kept)
            terms += sorted(kept)
        total = np.zeros(len(terms), np.int64)
        np.add.at(total, ordinals, counts)
        # Ranges are in order, so the range's number before the ordinal makes it one of the whole vocabulary.
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(codes), self.number, np.int32)), pa.array(langs, pa.string()).take(pa.array(ordinals)), pa.array(codes & 0xFFFFFFFF),
            pa.array((self.number << 32) + ordinals), pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(ordinals)),
            pa.array(counts), pa.array(total[ordinals])], RECOUNTED)


RECOUNTED = ["range", "lang", "source_no", "ordinal", "term", "n", "lang_n"]


def recount(vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """The columns RECOUNTED: each kept term's occurrences in a source and in its language.

    Each range's vocabulary and words meet in one task, the vocabulary first:
    it becomes the transducers that the words then stream through.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for first, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(numbers)], strict=True):
                if found is None or found.number != numbers[first]:
                    if found:
                        yield found.rows()
                    found = Recount(int(numbers[first]))
                part = batch.slice(first, end - first)
                known = part.filter(part.column(3).is_null())
                for lang, term in zip(known.column(1).to_pylist(), known.column(2).to_pylist(), strict=True):
                    found.kept[lang].append(term)
                words = part.filter(part.column(3).is_valid())
                for lang in words.column(1).unique():
                    own = words.filter(pc.equal(words.column(1), lang))
                    found.add(lang.as_py(), own.column(2).to_pylist(), own.column(3))
        if found:
            yield found.rows()

    kept = vocabulary.select("range", "lang", "term", F.lit(None).cast("array<long>").alias("uses"))
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = kept.unionAll(words).repartition(parts, "range").sortWithinPartitions("range", F.col("uses").isNotNull())
    return met.mapInArrow(stream, "range int, lang string, source_no long, ordinal long, term string, n long, lang_n long")


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences in billionths, from 1 up; exact for any count."""
    return F.lit(1).cast("long") + F.call_function("div", F.lit(UNIT) * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def _frequencies(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``frequency`` of arrays: UNIT * (counts + 1) // total + 1, three digits at a time so that nothing overflows."""
    rest, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def source_distances(recounted: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source_no, other_no, value``: the summed differences of two sources over the language's vocabulary.

    Each range is compared by itself, in tables of bounded size, and gives one
    sum per pair of sources.
    """
    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("source_no")
        names, total = sources["source_no"].to_numpy(), (sources["total"].to_numpy() + sources["terms"].to_numpy())[:, None]
        _, column = np.unique(counts["ordinal"].to_numpy(), return_inverse=True)
        row, n = np.searchsorted(names, counts["source_no"].to_numpy()), counts["n"].to_numpy()
        values, width = np.zeros((len(names), len(names)), np.int64), max(1, CELLS // len(names))
        for first in range(0, int(column.max(initial=-1)) + 1, width):
            here = (column >= first) & (column < first + width)
            table = np.zeros((len(names), min(width, int(column.max()) + 1 - first)), np.int64)
            table[row[here], column[here] - first] = n[here]
            p = _frequencies(table, total)
            for i in range(len(names)):
                values[i] += ((p[i] - p) ** 2 // p).sum(axis=1)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source_no": names[a], "other_no": names[b], "value": values[a, b]})

    ranges = recounted.select(F.col("lang").alias("of_lang"), F.col("range").alias("of_range")).distinct()
    per_range = ranges.join(groups, F.col("of_lang") == F.col("lang")).select("of_lang", "of_range", "source_no", "total", "terms")
    sums = recounted.select("lang", "range", "ordinal", "source_no", "n").groupBy("lang", "range").cogroup(per_range.groupBy("of_lang", "of_range")).applyInArrow(
        compare, "lang string, source_no long, other_no long, value long")
    return sums.groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))


def telling_terms(recounted: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, ordinal, term, value`` for the terms that a source uses more than its language does."""
    together = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    rows = recounted.join(groups.join(together, "lang"), ["lang", "source_no"])
    shares = rows.select("lang", "source", "ordinal", "term", frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                         frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    return shares.where("p > q").select("lang", "source", "ordinal", "term", F.expr("(p - q) * (p - q) div q").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets the sources of each language apart.

    Part ``pair`` ranks the language's other sources by their distance, and
    ``term`` the ``top_terms`` terms that the source uses more than the language.
    A term counts if at least ``min_documents`` documents of the language hold
    it.  Terms are runs of letters, A-Z lower-cased.  A NULL text, language or
    source counts as an empty one; a source without terms is compared all the
    same, and repeated rows count each time.
    """
    docs = _named(docs)
    ranges = vocabulary_ranges(terms_by_language(docs))
    kept = ranges.where(F.col("documents") >= min_documents)
    # One row per range of the vocabulary, not per term.
    starts = sorted((r["first"]["lang"], bytes(r["first"]["term"]), r["range"], r["used"]) for r in ranges.groupBy("range").agg(
        F.min(F.struct("lang", "term")).alias("first"), F.max(F.col("documents") >= min_documents).alias("used")).toLocalIterator())
    # The result has a row for each pair of sources, so their names are few enough for the driver.
    numbers = {r["source"]: k for k, r in enumerate(docs.select("source").distinct().sort("source").toLocalIterator())}
    names = docs.sparkSession.createDataFrame(list(numbers.items()), "source string, source_no long")
    recounted = stage(recount(kept, words_by_source(docs, starts, numbers)), "divergence-counts")
    totals = recounted.groupBy("lang", "source_no").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stage(docs.select("lang", "source").distinct().join(names, "source").join(totals, ["lang", "source_no"], "left").join(terms, "lang", "left").select(
        "lang", "source", "source_no", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "divergence-groups")

    ranked = lambda *order: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), *order))
    sides = groups.select("lang", "source", "source_no")
    pairs = sides.join(sides.toDF("lang", "other", "other_no"), "lang").where("source_no != other_no").join(
        source_distances(recounted, groups), ["lang", "source_no", "other_no"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    pairs = pairs.withColumn("rank", ranked("other")).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", "rank")
    telling = telling_terms(recounted, groups).withColumn("rank", ranked("ordinal")).where(F.col("rank") <= top_terms).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionAll(telling)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all sources of ``documents``."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
