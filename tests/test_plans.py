"""Plan properties: results ignore input order and partitioning; the main jobs stay on the JVM."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import folder
from ringtrial.plans import evaluation as pe
from ringtrial.plans import statistics as ps

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "AggregateInPandas",
                "MapInPandas", "PythonUDF")


def test_statistics_ignore_row_order_and_partitioning(spark, scratch_dir):
    d = folder("sf0.01")
    shuffled = f"{scratch_dir}/tables"
    store = spark.read.parquet(f"{d}/report_store.parquet")
    store.repartition(7, F.rand(seed=3)).write.parquet(f"{shuffled}/report_store.parquet")
    for t in ("group_members", "eval_requests"):
        shutil.copy(f"{d}/{t}.parquet", f"{shuffled}/{t}.parquet")
    cols = ps.STATISTICS_COLUMNS
    assert_same_rows(ps.statistics_table(spark, shuffled).toPandas(), ps.statistics_table(spark, d).toPandas(), cols)
    rates = pe.PASS_RATE_COLUMNS
    assert_same_rows(pe.pass_rates(spark, shuffled).toPandas(), pe.pass_rates(spark, d).toPandas(), rates)


def test_main_jobs_run_no_python(spark):
    d = folder("sf0.001")
    for df in (ps.statistics_table(spark, d), pe.group_statistics(spark, d), pe.lab_scores(spark, d),
               pe.pass_rates(spark, d)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), plan[:2000]


def test_statistics_table_reads_the_store_once(spark):
    d = folder("sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ps.statistics_table(spark, d)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
