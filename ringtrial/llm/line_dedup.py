"""Deleting runs of lines that occurred earlier in the corpus.

Line hashes are winnowed: the smallest hash of every few consecutive lines is a
fingerprint that any repeated run must share.  Matching positions are extended
both ways, and of each repeated run only the first occurrence stays.  A line of
a few words (a page's header or footer) is a run by itself; shorter ones
(answers, closing words) go only with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.prefilter import flag_candidates
from ringtrial.llm.repeats import OCCURRENCES, Windows, anchored_windows, covered, occurrence_batch, repeated_windows, row_key
from ringtrial.llm.tables import read_table, slices, stage

RUN_LINES = 3
LONG_LINE_WORDS = 5


def filled_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """A text's lines, and which of them hold a word."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def _with_short_lines(runs: Windows, is_long: np.ndarray, run_lines: int) -> Windows:
    """The entries that reach a short line; where all lines are long, each is compared by itself."""
    short = np.concatenate([[0], np.cumsum(~is_long)])
    kept = short[runs.starts + runs.sizes + run_lines - 1] > short[runs.starts]
    return Windows(runs.anchors[kept], runs.starts[kept], runs.sizes[kept], runs.hashes[np.repeat(kept, runs.sizes)])


def _fingerprints(docs: DataFrame, run_lines: int, long_line_words: int, long_only: bool) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                lines, filled = filled_lines(text or b"")
                words = [lines[i].split() for i in filled]
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, len(words))
                is_long = np.fromiter((len(w) >= long_line_words for w in words), bool, len(words))
                if long_only:
                    at = np.flatnonzero(is_long)
                    found.append(Windows(hashes[at], at, np.ones(len(at), np.int64), hashes[at]))
                else:
                    found.append(_with_short_lines(anchored_windows(hashes, run_lines, 1), is_long, run_lines))
            yield occurrence_batch(batch.column(0).to_pylist(), batch.column(1).to_pylist(), found, later_only=True)

    return docs.select(row_key().alias("row"), "doc_id", "text").mapInArrow(find, OCCURRENCES)


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``docs`` without later repeated runs, plus ``n_lines`` (lines with a word) and ``n_removed``.

    A run is ``run_lines`` or more consecutive lines, blank ones left aside, or
    one line of ``long_line_words`` or more words; white space within lines
    does not count.  The first occurrence, by doc_id and position, stays.  A
    text that loses nothing stays as it is, NULL included; an exact copy of a
    row (same id and text) is no later occurrence.  Columns of ``docs`` other
    than ``text`` and ``n_chars`` pass through, whatever their names.
    """
    runs = repeated_windows(_fingerprints(docs, run_lines, long_line_words, long_only=False), later_only=True)
    single = repeated_windows(_fingerprints(docs, run_lines, long_line_words, long_only=True), later_only=True)
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    rows = docs.select(row_key().alias("_row"), "text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_rest"))
    marked = stage(runs.select(F.col("row").alias("_row"), F.col("windows").alias("_runs")).join(
        single.select(F.col("row").alias("_row"), F.col("windows").alias("_single")), "_row", "full"), "repeated-lines")
    # Only texts that may have repeated lines are shuffled to meet them.
    flagged = flag_candidates(rows, F.col("_row"), marked.select("_row"), "_flag")
    untouched = flagged.where("not _flag").withColumns({c: F.lit(None).cast(marked.schema[c].dataType) for c in ("_runs", "_single")})
    joined = flagged.where("_flag").join(marked, "_row", "left").unionByName(untouched)

    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("struct<text: string, n_lines: long, n_removed: long>")
    def strip(texts: pa.Array, run_windows: pa.Array, single_windows: pa.Array) -> pa.Array:
        return pa.array((_stripped(t.as_py(), r.as_py(), s.as_py(), run_lines)
                         for t, r, s in zip(texts, run_windows, single_windows, strict=True)), kind)

    # Taken as nondeterministic, a text is stripped once; else a filter on the counts would strip it again in a second worker.
    done = joined.select("_rest", strip.asNondeterministic()("text", "_runs", "_single").alias("_new"))
    columns = [F.col("_new.text") if c == "text" else F.length("_new.text").cast("long").alias(c) if c == "n_chars"
               else F.col(f"_rest.`{c}`") for c in docs.columns]
    return done.select(*columns, "_new.n_lines", "_new.n_removed")


def _stripped(text: str | None, runs: list[dict] | None, single: list[dict] | None, run_lines: int) -> dict:
    """A text without the lines in the given windows, and how many lines it had and lost."""
    lines, filled = filled_lines((text or "").encode())
    gone = covered(len(filled), run_lines, runs) | covered(len(filled), 1, single)
    if gone.any():
        drop = {filled[k] for k in np.flatnonzero(gone)}
        text = b"\n".join(line for i, line in enumerate(lines) if i not in drop).decode()
    return {"text": text, "n_lines": len(filled), "n_removed": int(gone.sum())}


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` after deletion of later repeated runs of lines."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
