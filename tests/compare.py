"""Helpers: run reference SQL in DuckDB over a folder of tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per stored Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        else:
            out.append((2, str(v)))
    return out


def same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both row lists hold the same rows in any order, else a description of the first difference."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for (ka, va), (ke, ve) in zip(ra, re_):
            if va is None or ve is None:
                if va is not ve:
                    return f"row {i}: {ra} vs {re_}"
            elif ka == "f" and ke == "f":
                if not math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {ra} vs {re_}"
            elif va != ve:
                return f"row {i}: {ra} vs {re_}"
    return None
