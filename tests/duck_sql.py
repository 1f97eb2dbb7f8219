"""Helpers that run SQL on DuckDB over the same Parquet tables and compare results."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("stream_catalog", "shard_listing", "change_records", "record_pages", "reader_progress",
          "read_requests", "item_schemas")


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def sql_rows(base_dir, sql, columns):
    con = duck(base_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return norm_rows([tuple(r[i] for i in idx) for r in rel.fetchall()])


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])
