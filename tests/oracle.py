"""Comparing a Spark result with a DuckDB statement over the same feed folder."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEEDS = ("fixture_feed", "player_match_stats", "team_aliases", "venues", "results_feed")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for feed in FEEDS:
        path = os.path.join(data_dir, f"{feed}.parquet")
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        text = pd.Timestamp(v).isoformat(sep=" ")
        return text[:-9] if text.endswith(" 00:00:00") else text
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (not isinstance(x, (str, bytes)) and pd.isna(x))
                                  if not isinstance(x, (list, dict)) else False) else _norm(x)
                         for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in ((float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x)
                           for x in row))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same multiset of rows (column order from the Spark side), floats within tolerance."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (c, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
