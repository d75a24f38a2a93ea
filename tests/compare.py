"""Comparing a Spark result with an expected one, row for row, in any order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value, rel: float):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, _norm(v, rel)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v, rel)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, rel) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), rel)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 if not isinstance(v, tuple) else (False, "tuple", repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9, approx_columns: dict[str, float] | None = None) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    approx = approx_columns or {}
    exact_idx = [i for i, c in enumerate(a_cols) if c not in approx]
    a_norm = sorted((tuple(_norm(v, rel) for v in r) for r in a_rows),
                    key=lambda r: _sort_key([r[i] for i in exact_idx]))
    e_norm = sorted((tuple(_norm(v, rel) for v in r) for r in e_rows),
                    key=lambda r: _sort_key([r[i] for i in exact_idx]))
    for a, e in zip(a_norm, e_norm):
        for i, col in enumerate(a_cols):
            tol = approx.get(col, rel)
            assert _close(a[i], e[i], tol), f"column {col} differs: {a[i]!r} != {e[i]!r}\nrow {a}\nvs  {e}"
