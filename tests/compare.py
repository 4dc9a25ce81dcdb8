"""Comparing Spark results with reference answers as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["claims", "claim_uploads", "model_replies", "score_log", "adjuster_decisions", "claimant_links",
          "reply_usage"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date, int, str)):
        return value
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True, default=str)
    return str(value)


def canon(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    got = spark_df.select(*cols).collect()
    a, b = canon(got), canon(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
