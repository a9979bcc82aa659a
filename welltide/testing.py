"""Helpers to compare a query's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pandas as pd


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table file of ``base`` registered as a view of its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(base).glob("*.parquet")):
        if path.is_file():
            con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not hasattr(value, "item")):
        return tuple(_norm(v, digits) for v in list(value))
    if hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0:
        return tuple(_norm(v, digits) for v in value.tolist())
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def canonical_rows(df: pd.DataFrame, columns: list[str], digits: int = 6,
                   date_columns: frozenset[str] = frozenset()) -> list[tuple]:
    """Rows as sorted tuples of comparable values: floats rounded, NaN and NULL made explicit."""
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    is_date = [c in date_columns for c in columns]
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v.date() if d and isinstance(v, dt.datetime) else v, digits)
                          for v, d in zip(rec, is_date)))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def date_columns(df) -> frozenset[str]:
    return frozenset(f.name for f in df.schema.fields if f.dataType.typeName() == "date")


def spark_rows(df, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=cols)
    return cols, canonical_rows(pdf, cols, digits, date_columns(df))


def mismatch(spark_df, base: str, sql: str, digits: int = 6) -> str | None:
    """``None`` when both sides hold the same rows, else a short description of the difference."""
    cols, left = spark_rows(spark_df, digits)
    ref = duckdb_result(base, sql)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return f"reference lacks columns {missing}"
    right = canonical_rows(ref, cols, digits, date_columns(spark_df))
    if left == right:
        return None
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:3]
    only_r = [r for r in right if r not in ls][:3]
    return (f"rows {len(left)} vs {len(right)}; only in query: {only_l}; "
            f"only in reference: {only_r}")
