"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["panel_rows", "example_preds", "model_preds", "live_rows", "round_scores",
          "run_files", "dataset_catalogs"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(values, places):
    out = [tuple(_norm(v, places) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql_text: str, root: str, places: int = 6, rel: float = 1e-6):
    """Same columns, same row count and the same values within tolerance."""
    con = duck(root)
    res = con.execute(sql_text)
    d_cols = [c[0] for c in res.description]
    d_rows = res.fetchall()
    s_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == d_cols, (spark_df.columns, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = rows_of(s_rows, 9)
    b = rows_of(d_rows, 9)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (ra, rb)
            else:
                assert x == y, (ra, rb)
