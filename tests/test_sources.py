"""Readers, lookups, legacy identifiers and the per-batch statistics job."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ringtrial.operators.current import lookup_join, preview
from ringtrial.plans.messages import batch_statistics
from ringtrial.sources import messages as msg
from ringtrial.sources.tables import conform_types, read_csv, read_delimited


def test_csv_delimited_and_typed_reads(spark, scratch_dir):
    csv = os.path.join(scratch_dir, "results.csv")
    pd.DataFrame({"ptindex": ["0001", "0002"], "result": [" 1.5", "阴性"]}).to_csv(csv, index=False)
    text = read_csv(spark, csv)
    assert text.dtypes == [("ptindex", "string"), ("result", "string")]
    assert {r.ptindex for r in text.collect()} == {"0001", "0002"}

    lines = os.path.join(scratch_dir, "lines.txt")
    with open(lines, "w", encoding="utf-8") as fh:
        fh.write("1 2.5 a\n2 3.5 b\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", T.DoubleType()),
                           T.StructField("name", T.StringType())])
    rows = read_delimited(spark, lines, " ", schema).collect()
    assert [(r.id, r.x, r.name) for r in rows] == [(1, 2.5, "a"), (2, 3.5, "b")]

    raw = spark.createDataFrame([("7", "2.50", "x")], "ID string, VALUE string, NAME string")
    typed = conform_types(raw, T.StructType([T.StructField("id", T.LongType()),
                                             T.StructField("value", T.DoubleType())]))
    assert typed.dtypes == [("id", "bigint"), ("value", "double"), ("NAME", "string")]


def test_lookup_join_and_preview(spark):
    big = spark.range(100).withColumn("k", F.col("id") % 3)
    small = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    joined = lookup_join(big, small, ["k"])
    assert joined.count() == 67
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert lookup_join(big, small, ["k"]).count() == 67
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    top = preview(big, 3, [F.desc("id")]).collect()
    assert [r.id for r in top] == [99, 98, 97]


def test_explode_json_array(spark):
    # Text made up for the test.
    df = spark.createDataFrame([(1, '[{"a": 1, "b": "x"}, {"a": 2, "b": "y"}]'), (2, "not json")],
                               "id int, js string")
    out = msg.explode_json_array(df, "js", "a int, b string").collect()
    assert [(r.id, r.a, r.b) for r in out] == [(1, 1, "x"), (1, 2, "y")]


def test_gbk_results_csv_keeps_codes_and_names(spark, scratch_dir):
    # A results file made up for the test, in the legacy GBK encoding.
    path = os.path.join(scratch_dir, "results_gbk.csv")
    with open(path, "w", encoding="gbk") as fh:
        fh.write("PTIndex,LabIndex,PTMaterialIndex,itemindex,result\n0001,00100022,001,0125,阴性\n")
    previous = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        row = read_csv(spark, path, encoding="GBK").first()
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", previous)
    assert (row.PTIndex, row.itemindex, row.result) == ("0001", "0125", "阴性")
