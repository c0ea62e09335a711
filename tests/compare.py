"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["bundle_files", "staged_resources", "processed_files", "directory_files",
          "resource_routes", "value_sets"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, json_cols=False):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df, json_columns=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_columns:
            if d[c] is not None:
                d[c] = json.dumps(json.loads(d[c]), sort_keys=True)
        out.append(tuple(norm(d[c]) for c in df.columns))
    return out


def duck_rows(con, sql, columns, json_columns=()):
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    rows = []
    for r in res.fetchall():
        d = dict(zip(names, r))
        for c in json_columns:
            if d[c] is not None:
                d[c] = json.dumps(json.loads(d[c]), sort_keys=True)
        rows.append(tuple(norm(d[c]) for c in columns))
    return rows


def assert_same(df, con, sql, json_columns=()):
    got = sorted(spark_rows(df, json_columns), key=repr)
    want = sorted(duck_rows(con, sql, df.columns, json_columns), key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n spark: {g}\n duck:  {w}"
