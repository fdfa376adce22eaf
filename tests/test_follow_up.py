"""What remains to do after an evaluation: missing results, reports that the store lacks, legacy ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import folder
from ringtrial.plans import evaluation as pe
from ringtrial.plans import statistics as ps
from ringtrial.schemas import CELL

IDS = "center_id int, plan_id long, spec_id int, times_id long, item_id int, batch_id long, lab_id long"


def test_each_missing_result_has_its_first_reason(spark):
    reports = [(lot, lab, kind, x, pos) for lot, lab, kind, x, pos in [
        (1, 10, 1, 5.0, "1"), (1, 11, 2, 1.0, "1"), (1, 12, 1, 999.0, "1"), (1, 13, 1, float("nan"), "1"), (1, 14, 1, 5.0, "1"), (1, 14, 1, None, "2"),
        (2, 77, 1, 4.0, "1")]]
    store = spark.createDataFrame([(1, 1, 1, 1, 1, lot, lab, kind, x, pos) for lot, lab, kind, x, pos in reports],
                                  f"{IDS}, item_type int, report_data double, pos string").withColumn("item_precision", F.lit(1))
    labs = [10, 11, 12, 13, 14, 15, 15]
    members = spark.createDataFrame([(8, "g", lab, 1, 1) for lab in labs] + [(9, "h", 10, 1, 1), (9, "h", 10, 2, 1)],
                                    "group_id long, group_name string, lab_id long, times_id long, item_id int")
    got = {(r.batch_id, r.group_id, r.lab_id): r.reason for r in pe.missing_results(store, members).collect()}
    assert got == {(1, 8, 11): "not_quantitative", (1, 8, 12): "not_reported", (1, 8, 13): "not_reported", (1, 8, 14): "not_reported",
                   (1, 8, 15): "no_report", (2, 9, 10): "no_report", **{(2, 8, lab): "no_report" for lab in labs}}


def test_missing_and_valid_results_make_up_all_members(spark):
    d = folder("odd")
    both = pe.missing_member_results(spark, d).select(*CELL, "group_id", "lab_id").unionAll(
        pe.results_with_groups(spark, d).select(*CELL, "group_id", "lab_id"))
    lots = ps.current_reports_table(spark, d).select("times_id", "item_id", "batch_id", "center_id", "plan_id", "spec_id").distinct()
    members = spark.read.parquet(f"{d}/group_members.parquet").select("group_id", "lab_id", "times_id", "item_id").distinct()
    want = members.join(lots, ["times_id", "item_id"]).select(*both.columns)
    assert both.exceptAll(want).count() == want.exceptAll(both).count() == 0


def test_every_row_of_the_evaluation_tables_has_a_legacy_id(spark):
    d = folder("odd")
    ids = pe.evaluation_result_ids(spark, d)
    assert ids.where("legacy_id is null").count() == 0
    for name in ("group_statistics", "lab_scores", "pass_rates", "evaluation_progress"):
        want = getattr(pe, name)(spark, d)
        keys = [c for c in pe.RESULT_ID_COLUMNS if c in want.columns]
        got = ids.where(F.col("result_table") == name).select(*keys)
        assert got.exceptAll(want.select(*keys)).count() == want.select(*keys).exceptAll(got).count() == 0
