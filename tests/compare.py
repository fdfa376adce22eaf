"""Order-insensitive comparison of two result tables with a tolerance for floating point."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def same(a, b, rel: float = 1e-7, abs_tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-7, abs_tol: float = 1e-7) -> None:
    columns = columns or list(got.columns)
    assert set(columns) <= set(want.columns), f"missing columns {set(columns) - set(want.columns)}"
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row counts differ: got {len(g)}, want {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(columns, rg, rw):
            assert same(a, b, rel, abs_tol), f"row {i} column {c}: got {a!r}, want {b!r}\n got {rg}\nwant {rw}"
