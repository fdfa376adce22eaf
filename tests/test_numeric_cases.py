"""Hand-computed cases: summary, robust figures, quartiles, trims, bands and a small sweep (to 1e-6)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from ringtrial.operators import statistics as stats
from ringtrial.operators.distribution import describe, value_counts
from ringtrial.schemas import CELL
from test_formulas import cell_rows, one

V76 = [float(v) for v in """
198.6 204.6 210 210.6 214.1 219.5 229.2 231.4 235.4 236.4 238 239 243.1 245 248 249.5 249.8 252.8 253.4
255 256.3 257.2 258 259.7 259.9 260.1 261.4 262 262.4 262.6 262.9 263.2 263.6 265.2 268.2 270.8 275.9 276
277.7 278.5 279 281.1 283.4 284.5 284.6 284.8 285.1 286.6 286.8 287.6 287.8 290.2 290.6 296.5 296.6 299 300
301 301.2 301.6 302.3 302.3 302.3 303.6 308.8 311.7 313.3 318.4 319.5 331.2 332.7 343.1 350.9 354.2 361.4 361.5
""".split()]

# values, mean, median, sd, robust mean, robust sd, q1, q3, niqr, n at 2 SD, n at 3 SD
CASES = {
    "one": ([5.0], 5, 5, 0, 5, 0, None, None, None, 1, 1),
    "two": ([1.0, 3.0], 2, 2, 1.414214, 2, 1.603718, None, None, None, 2, 2),
    "three": ([1.0, 2.0, 4.0], 2.333333, 2, 1.527525, 2.333333, 1.732214, 1, 4, 2.2239, 3, 3),
    "four": ([1.0, 2.0, 3.0, 4.0], 2.5, 2.5, 1.290994, 2.5, 1.463988, 1.25, 3.75, 1.85325, 4, 4),
    "zero_mean": ([-1.0, 0.0, 1.0], 0, 0, 1, 0, 1.134, -1, 1, 1.4826, 3, 3),
    "equal": ([0.1, 0.1, 0.1], 0.1, 0.1, 0, 0.1, 0, 0.1, 0.1, 0, 3, 3),
    "zero_mad": ([5.0, 5.0, 5.0, 5.0, 9.0], 5.8, 5, 1.788854, 5, 0, 5, 7, 1.4826, 5, 5),
    "outlier2": ([float(v) for v in range(1, 10)] + [50.0], 9.5, 5.5, 14.462595, 5.606125, 3.646571,
                 2.75, 8.25, 4.07715, 9, 10),
    "outlier3": ([float(v) for v in range(1, 12)] + [100.0], 13.833333, 6.5, 27.319102, 6.597792, 4.286499,
                 3.25, 9.75, 4.81845, 11, 11),
    "v76": (V76, 276.186842, 276.85, 36.24329, 275.640538, 34.568339, 253.8, 300.75, 34.804035, 71, 76),
}


def close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b))


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, name):
    values, mean, median, sd, rmean, rsd, q1, q3, niqr, n2, n3 = CASES[name]
    rows = cell_rows(spark, values)
    s = one(stats.summarize(rows, CELL))
    assert close(s.statistics_avg, mean) and close(s.statistics_median, median) and close(s.statistics_sd, sd)
    if mean == 0:
        assert s.statistics_cv == 0
    r = one(describe(value_counts(rows, CELL, "report_data"), CELL, plain=False, quartiles=True, robust=True))
    assert close(r.robust_mean, rmean) and close(r.robust_sd, rsd)
    assert close(r.q1, q1) and close(r.q3, q3) and close(r.niqr, niqr)
    counts = {t.discard_nsd: t.statistics_count for t in stats.trimmed_statistics(rows, CELL).collect()}
    assert (counts[2], counts[3]) == (n2, n3)
