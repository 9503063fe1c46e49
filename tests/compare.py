"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "requests", "source_tables", "channel_rules", "templates", "dashboard_archive"]


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Twice, so that a tie at the ninth digit doesn't depend on the order that a sum was taken in.
        return float(f"{float(f'{v:.12g}'):.9g}")
    if isinstance(v, (np.floating,)):
        return norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__fields__") or (isinstance(v, tuple) and hasattr(v, "asDict")):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(rows, json_columns: set[int]) -> list[tuple]:
    out = [tuple(norm(v, i in json_columns) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, sf_dir: str, sql: str, json_columns: tuple[str, ...] = ()) -> None:
    cols, expected = duck(sf_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    idx = {cols.index(c) for c in json_columns}
    got = rows_of(spark_df.collect(), idx)
    want = rows_of(expected, idx)
    if got != want:
        missing = sorted(set(want) - set(got), key=repr)[:5]
        extra = sorted(set(got) - set(want), key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing {missing}\nextra {extra}")
