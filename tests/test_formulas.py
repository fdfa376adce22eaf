"""Small hand-checkable cases for each statistic and each deliberate choice."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ringtrial.operators import robust
from ringtrial.operators import statistics as stats
from ringtrial.operators.current import latest_per_key
from ringtrial.operators.distribution import describe, value_counts
from ringtrial.schemas import CELL

CELL_VALUES = dict(center_id=1, plan_id=10, spec_id=2, times_id=30, item_id=4, batch_id=50)


def cell_rows(spark, values, **extra):
    rows = []
    for i, v in enumerate(values):
        row = dict(CELL_VALUES, lab_id=100 + i, report_data=v)
        for k, col in extra.items():
            row[k] = col[i]
        rows.append(row)
    schema = ("center_id int, plan_id bigint, spec_id int, times_id bigint, item_id int, batch_id bigint, "
              "lab_id bigint, report_data double")
    for k in extra:
        schema += f", {k} int"
    return spark.createDataFrame(rows, schema)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_quartiles_use_rank_p_times_n_plus_one(spark):
    d = one(describe(value_counts(cell_rows(spark, [1.0, 2.0, 3.0, 4.0]), CELL, "report_data"), CELL,
                     plain=False, quartiles=True))
    assert (d.q1, d.q2, d.q3) == (1.25, 2.5, 3.75)
    assert d.niqr == pytest.approx(0.7413 * 2.5)


def test_quartiles_are_null_below_three_values(spark):
    d = one(describe(value_counts(cell_rows(spark, [1.0, 2.0]), CELL, "report_data"), CELL,
                     plain=False, quartiles=True))
    assert d.q1 is None and d.q2 is None and d.niqr is None


def test_quartiles_of_three_values_do_not_read_past_the_end(spark):
    d = one(describe(value_counts(cell_rows(spark, [5.0, 1.0, 3.0]), CELL, "report_data"), CELL,
                     plain=False, quartiles=True))
    assert (d.q1, d.q2, d.q3) == (1.0, 3.0, 5.0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=3, max_size=40))
def test_weighted_quartiles_equal_numpy_weibull(values):
    xs = np.array(values, dtype=float)
    uniq, counts = np.unique(xs, return_counts=True)
    for p in (0.25, 0.5, 0.75):
        want = np.quantile(xs, p, method="weibull")
        assert robust.weighted_quartile(uniq, counts, p) == pytest.approx(want)
    assert robust.weighted_median(uniq, counts) == pytest.approx(np.median(xs))


def test_median_of_even_count_is_mean_of_middle_values_and_lower_median_the_lower(spark):
    d = one(describe(value_counts(cell_rows(spark, [4.0, 1.0, 3.0, 2.0]), CELL, "report_data"), CELL,
                     lower_median=True))
    assert d.median == 2.5 and d.lower_median == 2.0


def test_one_step_algorithm_a(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    d = one(describe(value_counts(cell_rows(spark, values), CELL, "report_data"), CELL,
                     plain=False, robust=True))
    m = 3.0
    r = 1.5 * 1.483 * np.median(np.abs(np.array(values) - m))
    w = np.clip(values, m - r, m + r)
    assert d.robust_mean == pytest.approx(w.mean())
    assert d.robust_sd == pytest.approx(1.134 * w.std(ddof=1))


def test_algorithm_a_with_zero_spread_returns_median_and_zero(spark):
    d = one(describe(value_counts(cell_rows(spark, [5.0, 5.0, 5.0, 9.0]), CELL, "report_data"), CELL,
                     plain=False, robust=True))
    assert (d.robust_mean, d.robust_sd) == (5.0, 0.0)


def test_summary_of_one_value_has_zero_sd_and_cv(spark):
    d = one(stats.summarize(cell_rows(spark, [7.5]), CELL))
    assert (d.statistics_count, d.statistics_sd, d.statistics_cv) == (1, 0.0, 0.0)


def test_equal_values_survive_every_trim(spark):
    # 0.1 three times: rounding in the mean must not trim the group away.
    out = stats.trimmed_statistics(cell_rows(spark, [0.1, 0.1, 0.1]), CELL)
    counts = {r.discard_nsd: r.statistics_count for r in out.collect()}
    assert counts == {0: 3, 2: 3, 3: 3}


def test_value_exactly_on_the_limit_is_kept(spark):
    # mean 0.9 and SD 0.05 put 0.8 and 1.0 exactly on the 2 SD limits.
    values = [0.8, 0.85, 0.9, 0.9, 0.9, 0.95, 1.0]
    rows = cell_rows(spark, values)
    m, s = np.mean(values), np.std(values, ddof=1)
    out = {r.discard_nsd: r.statistics_count for r in stats.trimmed_statistics(rows, CELL).collect()}
    inside = sum(1 for v in values if m - 2 * s - 1e-12 <= v <= m + 2 * s + 1e-12)
    assert out[2] == inside


def test_trim_levels_nest(spark):
    values = [10.0, 10.5, 9.8, 10.1, 30.0, 9.9, 10.2, -5.0, 10.0, 10.3]
    out = {r.discard_nsd: r.statistics_count for r in stats.trimmed_statistics(cell_rows(spark, values), CELL).collect()}
    assert out[2] <= out[3] <= out[0] == len(values)


def test_null_peer_id_is_a_group_of_its_own_at_every_level(spark):
    rows = cell_rows(spark, [1.0, 2.0, 3.0], method_id=[None, None, 7])
    tagged = stats.tag_groups(rows, [(4, "method_id")])
    out = stats.trimmed_statistics(tagged, [*CELL, "group_type", "group_id"])
    got = {(r.group_id, r.discard_nsd): r.statistics_count for r in out.collect()}
    assert got == {(-1, 0): 2, (-1, 2): 2, (-1, 3): 2, (7, 0): 1, (7, 2): 1, (7, 3): 1}


def test_latest_write_wins_and_copies_collapse(spark):
    df = spark.createDataFrame(
        [(1, "0002", 5.0), (1, "0001", 4.0), (1, "0002", 5.0), (2, "0001", None)],
        "k int, pos string, x double",
    )
    got = {(r.k, r.pos, r.x) for r in latest_per_key(df, ["k"], "pos").collect()}
    assert got == {(1, "0002", 5.0), (2, "0001", None)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-200, 200), min_size=1, max_size=30))
def test_iterated_algorithm_a_matches_expanded_brute_force(values):
    xs = np.array(values, dtype=float) / 10
    uniq, counts = np.unique(xs, return_counts=True)
    m, s, steps = robust.iterated_algorithm_a(uniq, counts)
    bm, bs = np.median(xs), 1.483 * np.median(np.abs(xs - np.median(xs)))
    n = 0
    while bs > 0 and n < 100:
        w = np.clip(xs, bm - 1.5 * bs, bm + 1.5 * bs)
        nm, ns = w.mean(), (1.134 * w.std(ddof=1) if len(xs) > 1 else 0.0)
        n += 1
        done = abs(nm - bm) <= 1e-9 * abs(bm) and abs(ns - bs) <= 1e-9 * abs(bs)
        bm, bs = nm, ns
        if done:
            break
    assert steps == n
    assert m == pytest.approx(bm) and s == pytest.approx(bs)
