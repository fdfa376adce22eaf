"""Quality rules judged per document and per host.

Each document is measured with plain column expressions and held against two
rules.  Failures are counted per host (here the ``source`` column), the hosts'
failure rates are shrunk towards a beta prior fitted to all hosts, and a host
whose shrunken rate is too high takes its remaining documents with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table, stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE = 0.5

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the array.

    Windows are sorted by hash with their positions; equal neighbours are
    repeats.  Their sorted positions cover min(3, gap) words each.
    """
    def from_windows(windows: Column) -> Column:
        same = lambda i, j: (F.get(windows, i)["h"] == F.get(windows, j)["h"]).eqNullSafe(True)
        starts = F.array_sort(F.transform(
            F.filter(windows, lambda w, i: (i > 0) & same(i, i - 1) | same(i, i + 1)), lambda w: w["i"]))
        return let(starts, lambda s: F.aggregate(
            s, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3).cast("long"), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"]))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.cast("long").alias("i")))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(windows), from_windows))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and each document's counts; a NULL or blank text counts as no words.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return docs.select(
        "doc_id", "source",
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
    ).select("doc_id", "source", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the overall failure rate; its weight follows from how
    much the hosts' rates vary beyond chance (method of moments), between 1
    and 1000 documents.  A NULL host is a host of its own.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("fails"))
    total = hosts.agg(F.sum("n").alias("all_n"), F.sum("fails").alias("all_fails"), F.count("*").alias("hosts"),
                      F.sum(F.col("fails") * F.col("fails") / F.col("n")).alias("squares"))
    mean = F.col("all_fails") / F.col("all_n")
    within = mean * (1 - mean)
    # Weighted variance between hosts: sum n (rate - mean)^2 / sum n, less what chance alone gives.
    between = F.col("squares") / F.col("all_n") - mean * mean - within * F.col("hosts") / F.col("all_n")
    weight = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), within / between - 1))).otherwise(1000.0)
    prior = total.select(mean.alias("prior_rate"), weight.alias("prior_weight"))
    shrunk = (F.col("fails") + F.col("prior_rate") * F.col("prior_weight")) / (F.col("n") + F.col("prior_weight"))
    return hosts.join(F.broadcast(prior)).select(host, "n", "fails", shrunk.alias("host_failure"))


def judge(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
          max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measures, ``base_failed``, the host's shrunken failure rate, and ``kept``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = stage(measure(docs).withColumn("base_failed", failed), "host-rules")
    rates = host_rates(judged).select(F.col("source").alias("host"), "host_failure")
    return judged.join(rates, F.col("source").eqNullSafe(F.col("host"))).drop("host").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_failure") <= max_host_failure))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its measures and verdict."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_failure")
