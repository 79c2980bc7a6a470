"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter
import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ["churn_extracts", "profile_extracts", "feature_history", "online_values",
                  "kv_pairs", "feature_requests", "retrieval_log", "materialization_log",
                  "registration_requests", "feature_groups", "feature_catalog", "churn_files",
                  "burst_history", "burst_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in row) for row in df.collect())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"expected {sum(expected.values())} rows, got {sum(got.values())}; "
            f"missing {missing}; unexpected {extra}")
