"""Stages of the corpus pipeline that have to work together, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_of_near_copies_one_whole_text_stays(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choices("abcde", k=5)) for _ in range(8))
    shared = [line() for _ in range(39)]
    copies = [(i, "\n".join([*shared, line()])) for i in range(5)]
    others = [(10, "\n".join([shared[0], line(), line()])), (11, line()), (12, None), (13, "")]
    docs = spark.createDataFrame([*copies, *others], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_lines, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {0, 10, 11, 12, 13} and left[0] == copies[0][1]
    assert left[10] == "\n".join(others[0][1].split("\n")[1:])


def test_lines_are_stripped_once_whatever_is_asked_of_their_counts(spark):
    docs = spark.createDataFrame([(1, "a b c d e\nf"), (2, "a b c d e\ng")], "doc_id long, text string")
    plan = corpus_pipeline.drop_lines(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
