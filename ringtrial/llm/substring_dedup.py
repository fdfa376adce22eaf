"""Removing word sequences that occur more than once in a corpus.

Every window of the minimum length is hashed and counted over the whole corpus;
a word goes if it lies in a window that occurs twice.  Windows are shuffled
under winnowed anchor phrases: equal windows have equal anchors, so each is
compared only with others of its phrase.  This finds the words that a greedy
parse into copied factors of at least that length would, without comparing
every document with every other, which is quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.repeats import OCCURRENCES, anchored_windows, covered, occurrence_batch, repeated_windows, row_key
from ringtrial.llm.tables import read_table, slices
from ringtrial.llm.wordhash import text_bytes, word_hashes

PHRASE_WORDS = 8


def index_phrases(docs: DataFrame, length: int) -> DataFrame:
    """Every anchor phrase with its windows of ``length`` words."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [anchored_windows(word_hashes(t), length, PHRASE_WORDS) for t in text_bytes(batch.column(2))]
            yield occurrence_batch(batch.column(0).to_pylist(), batch.column(1).to_pylist(), found, later_only=False)

    return docs.select(row_key().alias("row"), "doc_id", "text").mapInArrow(index, OCCURRENCES)


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without repeated sequences of at least ``length`` words.

    All occurrences go, the first too, in one document or in several.  Kept
    words are joined by one blank.  A NULL text has no words; exact copies of a
    row repeat each other.
    """
    repeated = repeated_windows(index_phrases(docs, length), later_only=False)
    rows = docs.select(row_key().alias("row"), "doc_id", "text").join(repeated, "row", "left")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, windows in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                gone = covered(len(words), length, windows) if windows else np.zeros(len(words), bool)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                texts.append(b" ".join(compress(words, ~gone) if n_removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return rows.select("doc_id", "text", "windows").mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without word sequences of 35 or more words that occur twice, as counts and digests."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
