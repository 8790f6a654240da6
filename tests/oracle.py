"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canon(value):
    """A JSON-comparable form: timestamps as UTC text, rows as dicts, floats rounded."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return {k: canon(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: canon(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canon(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, (canon(v) for v in row))) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[dict]]:
    cols = df.columns
    return cols, [{c: canon(row[c]) for c in cols} for row in df.collect()]


def _parse(rows: list[dict], json_cols: list[str]) -> list[dict]:
    for row in rows:
        for c in json_cols:
            if row[c] is not None:
                row[c] = canon(json.loads(row[c]))
    return rows


def assert_same(df, sql: str, table_dir: str, key: list[str] | None = None,
                json_cols: list[str] | None = None) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows.

    ``json_cols`` hold JSON text and are compared after parsing.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, table_dir)
    s_rows, d_rows = _parse(s_rows, json_cols or []), _parse(d_rows, json_cols or [])
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(json.dumps(r, sort_keys=True, ensure_ascii=False) for r in s_rows)
    d = Counter(json.dumps(r, sort_keys=True, ensure_ascii=False) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:3]
        only_d = list((d - s).elements())[:3]
        raise AssertionError(
            f"{sum((s - d).values())} rows only in Spark, {sum((d - s).values())} only in SQL\n"
            f"spark: {only_s}\nsql: {only_d}")
    if key:
        keys = Counter(tuple(json.dumps(r[k]) for k in key) for r in s_rows)
        assert max(keys.values(), default=1) == 1, "key repeats"
    return len(s_rows)
