"""Writes that were cut short, messages in unusual spellings, and targets around zero."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from ringtrial.operators.offline import offline_statistics
from ringtrial.operators.robust import register_sql_aggregates
from ringtrial.sources import messages as msg


def test_whole_numbers_of_a_report_are_read_by_one_expression(spark):
    messages = spark.createDataFrame([("p", {"lab_id": " 12", "item_id": "3000000000", "times_id": "3000000000"})], "pos string, image map<string,string>")
    rows = msg.report_rows(messages)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 4
    assert tuple(rows.select("lab_id", "item_id", "times_id", "plan_id").first()) == (12, None, 3_000_000_000, None)


def test_each_odd_message_gets_its_own_reason(spark):
    keys = {k: "7" for k in ("CENTER_ID", "PLAN_ID", "SPEC_ID", "TIMES_ID", "ITEM_ID", "BATCH_ID", "LAB_ID")}
    envelope = lambda after: json.dumps({"table": "a.b", "op_type": "I", "pos": "1", "after": after})
    # Made-up messages: deliberately odd spellings.
    cases = {
        envelope(keys | {"lab_id": "8", "REPORT_DATA": "1.5"}): None,
        "\n" + envelope(keys | {"REPORT_DATA": "\t2　"}) + "\n": None,
        envelope(keys) + " and more": "unreadable",
        envelope(keys) + " x}": "unreadable",
        envelope(keys) + envelope(keys): "unreadable",
        f"{envelope(keys)}, {envelope(keys)}": "unreadable",
        f"[{envelope(keys)}]": "unreadable",
        envelope("x"): "no_image",
        envelope(keys | {"ITEM_ID": "3000000000"}): "bad_key",
        envelope(keys | {"REPORT_DATA": "two"}): "bad_measurement",
    }
    rows = msg.classify_reports(spark.createDataFrame([(v,) for v in cases], "value string"))
    assert {r.value: r.reason for r in rows.collect()} == cases
    accepted = msg.report_rows(msg.accepted(rows)).select("lab_id", "report_data").collect()
    assert sorted((r.lab_id, r.report_data) for r in accepted) == [(7, 2.0), (8, 1.5)]


def test_sql_aggregates_take_a_value_alone(spark):
    register_sql_aggregates(spark)
    spark.createDataFrame([(1.0,), (2.0,), (None,), (10.0,)], "x double").createOrReplaceTempView("measured")
    row = spark.sql("SELECT middle_value(x) AS m, a_mean(x) AS a, niqr(x) AS n FROM measured").first()
    assert row.m == 2.0 and row.a > 0 and row.n > 0


def test_a_number_too_large_for_the_report_costs_only_its_own_figures(spark):
    results = spark.createDataFrame([("a", "1e31"), ("a", "2"), ("b", "2e11"), ("c", "1"), ("c", "3")], "k string, result string")
    found = {(r.k, r.discard_nsd): r for r in offline_statistics(results, ["k"]).collect()}
    assert len(found) == 9 and found["a", 0].mean is None and found["a", 2].n == 2
    assert found["b", 0].mean is None and found["b", 0].max_result == 2e11
    assert found["c", 3].mean == 2
