"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("ods_category", "ods_user", "ods_product", "ods_order", "ods_landing")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, ref_cols: list[str], ref_rows: list[tuple]) -> None:
    assert sorted(df.columns) == sorted(ref_cols), (df.columns, ref_cols)
    got = Counter(spark_rows(df, ref_cols))
    want = Counter(tuple(_norm(v) for v in r) for r in ref_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
