"""Queries without a plain-SQL statement, checked by their properties or a brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import folder
from ringtrial.operators.robust import iterated_algorithm_a
from ringtrial.plans import evaluation as pe
from ringtrial.plans import messages as pm
from ringtrial.plans import reports as pr
from ringtrial.plans import statistics as ps
from ringtrial.schemas import CELL
from ringtrial.sources import messages as msg


def cell_values(spark, d):
    v = ps.valid(spark, d, [*CELL, "report_data"]).toPandas()
    return {k: np.sort(g["report_data"].to_numpy()) for k, g in v.groupby(CELL)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quartiles_are_values_within_one_percent_of_rank(spark, tables):
    d = folder(tables)
    exact = cell_values(spark, d)
    out = pr.approx_cell_quartiles(spark, d).toPandas()
    assert len(out) == len(exact)
    for _, r in out.iterrows():
        xs = exact[tuple(r[c] for c in CELL)]
        n = len(xs)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["q2"]), (0.75, r["q3"])):
            want_rank = math.ceil(p * n)
            ranks = np.nonzero(xs == q)[0] + 1
            assert len(ranks), f"{q} is not a result of its cell"
            assert min(abs(ranks - want_rank)) <= max(0.01 * n, 1)


def test_iterated_consensus_equals_brute_force_per_cell(spark):
    d = folder("sf0.01")
    exact = cell_values(spark, d)
    out = pr.iterated_robust_consensus(spark, d).toPandas()
    assert len(out) == len(exact)
    for _, r in out.iterrows():
        xs = exact[tuple(r[c] for c in CELL)]
        m, s, steps = iterated_algorithm_a(xs, np.ones(len(xs), dtype=np.int64))
        assert r["n"] == len(xs) and r["steps"] == steps
        assert r["robust_mean"] == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r["robust_sd"] == pytest.approx(s, rel=1e-9, abs=1e-9)
        assert steps <= 100


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pass_and_fail_rates_sum_to_one_hundred(spark, tables):
    rates = pe.pass_rates(spark, folder(tables))
    bad = rates.where(F.abs(F.col("qualified_percent") + F.col("unqualified_percent") - 100) > 1e-9)
    assert bad.count() == 0


def test_accepted_plus_rejected_is_every_message(spark):
    d = folder("odd")
    changes = spark.read.parquet(f"{d}/report_changes.parquet")
    classified = msg.classify_reports(changes)
    assert msg.accepted(classified).count() + pm.rejected_messages(spark, d).count() == changes.count()


def test_dirty_messages_decode_or_get_one_reason(spark):
    # Messages made up for the test: lower-case keys, quoted ids, padded and
    # textual measurements, a truncated text, an update and a missing image.
    values = [
        '{"table":"S.T","op_type":"i","pos":"01","after":{"center_id":"1","PLAN_ID":2,"Spec_Id":3,'
        '"TIMES_ID":4,"ITEM_ID":5,"BATCH_ID":6,"LAB_ID":7,"REPORT_DATA":" 12.5 ","ITEM_TYPE":1}}',
        '{"table":"S.T","op_type":"I","pos":"02","after":{"CENTER_ID":1,"PLAN_ID":2,"SPEC_ID":3,'
        '"TIMES_ID":4,"ITEM_ID":5,"BATCH_ID":6,"LAB_ID":8,"REPORT_DATA":"阴性"}}',
        '{"table":"S.T","op_type":"I","pos":"03","after":{"CENTER_ID":1,"PLAN_ID":2,"SPEC_ID":3,',
        '{"table":"S.T","op_type":"U","pos":"04","after":{"CENTER_ID":1}}',
        '{"table":"S.T","op_type":"I","pos":"05"}',
        '{"table":"S.T","op_type":"I","pos":"06","after":{"CENTER_ID":1,"PLAN_ID":"x2","SPEC_ID":3,'
        '"TIMES_ID":4,"ITEM_ID":5,"BATCH_ID":6,"LAB_ID":9}}',
        '{"table":"T","op_type":"I","pos":"07","after":{"CENTER_ID":1,"PLAN_ID":2,"SPEC_ID":3,'
        '"TIMES_ID":4,"ITEM_ID":5,"BATCH_ID":6,"LAB_ID":10,"REPORT_DATA":null}}',
    ]
    df = spark.createDataFrame(
        [(i, 0, "t", None, v) for i, v in enumerate(values)],
        "kafka_offset bigint, kafka_partition int, topic string, kafka_ts timestamp_ntz, value string",
    )
    c = msg.classify_reports(df)
    reasons = {r.kafka_offset: r.reason for r in c.select("kafka_offset", "reason").collect()}
    assert reasons == {0: None, 1: "bad_measurement", 2: "unreadable", 3: "not_insert", 4: "no_image",
                       5: "bad_key", 6: None}
    rows = {r.lab_id: r for r in msg.report_rows(msg.accepted(c)).collect()}
    assert rows[7].report_data == 12.5 and rows[7].spec_id == 3 and rows[7].item_type == 1
    assert rows[10].report_data is None and rows[10].item_precision is None
    dest = {r.d for r in msg.accepted(c).select(msg.destination().alias("d")).collect()}
    assert dest == {"T_BUCKET"}


def test_offline_extract_keeps_leading_zeros_and_parses_padded_numbers(spark):
    # Extract rows made up for the test.
    results = spark.createDataFrame(
        [("01", "L1", "001", "0007", " 1.5 "), ("01", "L2", "001", "0007", "2,5"),
         ("01", "L3", "001", "0007", "<0.1"), ("01", "L4", "001", "7", "3.0"),
         ("01", "L5", "001", "0007", "2.5")],
        "ptindex string, labindex string, ptmaterialindex string, itemindex string, result string",
    )
    analytes = spark.createDataFrame([("0007", "02", " Glucose "), ("7", "99", "other")],
                                     "itemindex string, speciality string, cname string")
    specs = spark.createDataFrame([("02", "Chemistry ")], "code string, cname string")
    from ringtrial.operators.offline import enrich, offline_statistics
    e = enrich(results, analytes, specs)
    assert e.count() == 4
    out = offline_statistics(e, ["ptindex", "ptmaterialindex", "itemindex"], ["speciality_name", "item_name"])
    r = out.where("discard_nsd = 0").first()
    assert (r.n, str(r.mean), r.item_name, r.speciality_name) == (2, "2.00", "Glucose", "Chemistry")


def test_drill_down_takes_an_explicit_analyte(spark):
    d = folder("sf0.01")
    pick = ps.valid(spark, d, [*CELL, "report_data"]).select("spec_id", "item_id").first()
    rows = ps.drill_down_item(spark, d, pick.spec_id, pick.item_id)
    assert rows.where((F.col("spec_id") != pick.spec_id) | (F.col("item_id") != pick.item_id)).count() == 0
    assert rows.where("discard_nsd = 0").count() >= rows.where("discard_nsd = 3").count()


ENVELOPE_SQL = """
SELECT kafka_partition, kafka_offset, readable,
       CASE WHEN readable THEN jt ->> 'table' END AS source_table,
       CASE WHEN readable THEN jt ->> 'op_type' END AS op_type,
       CASE WHEN readable THEN jt ->> 'op_ts' END AS op_ts,
       CASE WHEN readable THEN jt ->> 'current_ts' END AS current_ts,
       CASE WHEN readable THEN jt ->> 'pos' END AS pos,
       CASE WHEN readable AND json_type(jt -> 'after') = 'OBJECT' THEN
           list_transform(json_keys(jt -> 'after'),
               lambda k: [lower(k), json_extract_string(jt -> 'after', '$."' || k || '"')]) END AS image
FROM (SELECT *, coalesce(json_type(jt) = 'OBJECT', false) AS readable
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jt FROM report_changes))
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_envelopes_and_images_match_an_independent_decoding(spark, tables):
    from conftest import duck
    d = folder(tables)
    got = pm.decode_change_envelopes(spark, d).toPandas()
    want = duck(d).execute(ENVELOPE_SQL).df()

    def key(row, image):
        items = None if image is None else tuple(sorted((k, v) for k, v in image))
        fields = [clean(getattr(row, f)) for f in ("source_table", "op_type", "op_ts", "current_ts", "pos")]
        return (int(row.kafka_partition), int(row.kafka_offset), bool(row.readable), *fields, items)

    def clean(v):
        if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        return v

    def pairs(image):
        if image is None or image is pd.NA or (isinstance(image, float) and math.isnan(image)):
            return None
        return [(a, clean(b)) for a, b in image]

    g = sorted((key(r, None if r.image is None else list(r.image.items())) for r in got.itertuples()),
               key=repr)
    w = sorted((key(r, pairs(r.image)) for r in want.itertuples()), key=repr)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a == b
