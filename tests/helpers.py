"""Comparison helpers: run reference SQL in DuckDB and compare multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "canvas_courses", "canvas_assignments", "canvas_students", "canvas_submissions",
    "peer_reviews", "peer_review_comments", "criteria", "rubrics", "upload_ledger",
    "comment_codes", "comment_arrivals",
)


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close_rows(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 9):
    cols, expected = duck_rows(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_rows = spark_rows(spark_df)
    got = normalized(got_rows, digits)
    want = normalized(expected, digits)
    missing = want - got
    extra = got - want
    if missing or extra:
        # Floats may differ in the last bits: pair the leftovers up with a tolerance.
        left = sorted(missing.elements(), key=_sort_key)
        right = sorted(extra.elements(), key=_sort_key)
        if len(left) == len(right) and all(_close_rows(a, b) for a, b in zip(left, right)):
            return
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
