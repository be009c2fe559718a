"""Helpers to compare Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "trade_flows",
    "country_codes",
    "goods_list",
    "goods_codes",
    "bloc_members",
    "alias_overrides",
    "release_dates",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.001")), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]


def sort_key(row: tuple):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = norm_rows(s_rows)
    d = norm_rows(d_rows)
    if not ordered:
        s = sorted(s, key=sort_key)
        d = sorted(d, key=sort_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for i, (a, b) in enumerate(zip(s, d)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
