"""Groups that hold most of the rows, or far more targets than others, take several tasks."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from compare import assert_same_rows
from ringtrial.operators.current import latest_per_key, release_pinned, restrict_to
from ringtrial import session
from ringtrial.operators.distribution import X, describe, describe_trimmed, spread, trim, value_counts, value_range


def groups() -> dict[str | None, list[float | None]]:
    rng = random.Random(8)
    return {
        "hot": [rng.gauss(5, 0.5) for _ in range(20_001)],
        "even": [rng.gauss(-3, 40) for _ in range(1_000)],
        "ties": [1.0, 1.0, 2.0, 2.0, 2.0, 1.0],
        "apart": [-1e12, -1e-9, 0.0, 1e300],
        "one": [7.25, None],
        "none": [None],
        None: [4.0, -0.0, 0.0, 1e-7],
    }


def test_a_large_group_is_ranked_in_small_ranges(spark):
    rows = spark.createDataFrame([(x,) for x in groups()["hot"]], "x double")
    largest = rows.groupBy(value_range(F.col("x"))).count().agg(F.max("count")).first()[0]
    assert largest < 50
    ordered = value_counts(rows, [], "x").orderBy(X).select(value_range(F.col(X)).alias("r")).collect()
    assert [r.r for r in ordered] == sorted(r.r for r in ordered)


def test_trimmed_figures_come_from_one_sorted_pass_over_several_tasks(spark):
    rows = spark.createDataFrame([(k, x) for k, xs in groups().items() for x in xs if k != "apart"], "k string, x double")
    hist = value_counts(rows, ["k"], "x")
    got = describe_trimmed(hist, ["k"], (0, 2, 3))
    want = describe(trim(hist, ["k"], (0, 2, 3)), ["k", "discard_nsd"])
    assert_same_rows(got.toPandas(), want.toPandas(), want.columns)
    # Small as they are, the groups are not joined into one task.
    assert got.select(F.spark_partition_id()).distinct().count() > 1


def test_spark_broadcasts_a_key_list_by_its_size(spark):
    rows = spark.range(1000).withColumnRenamed("id", "k")
    keys = spark.createDataFrame([(3,), (3,), (5,), (None,)], "k long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit, join in (("10MB", "BroadcastHashJoin"), ("1", "SortMergeJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            found = restrict_to(rows, keys, ["k"])
            assert sorted(r.k for r in found.collect()) == [3, 5]
            assert join in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        release_pinned()


def test_sorts_are_shared_by_more_tasks_as_tables_grow(spark, scratch_dir, monkeypatch):
    spark.range(10_000).selectExpr("id % 100 AS g", "rand(1) AS x").write.parquet(f"{scratch_dir}/t")
    hist = value_counts(spark.read.parquet(f"{scratch_dir}/t"), ["g"], "x")
    assert spread(hist, ["g"]).rdd.getNumPartitions() == 8
    monkeypatch.setattr(session, "BYTES_PER_TASK", 4000)
    assert spread(hist, ["g"]).rdd.getNumPartitions() >= 20


def test_the_latest_write_per_key_is_chosen_in_more_tasks_as_tables_grow(spark, scratch_dir, monkeypatch):
    spark.range(10_000).selectExpr("id % 5000 AS k", "lpad(id, 9, '0') AS pos", "id AS v").write.parquet(f"{scratch_dir}/t")
    monkeypatch.setattr(session, "BYTES_PER_TASK", 4000)
    latest = latest_per_key(spark.read.parquet(f"{scratch_dir}/t"), ["k"])
    assert latest.select("k", F.spark_partition_id().alias("task")).select("task").distinct().count() >= 20
    assert latest.where("v = k + 5000").count() == latest.count() == 5000
