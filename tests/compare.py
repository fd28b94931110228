"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pandas as pd
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal,)):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, _rows([r.asDict() for r in df.collect()], cols)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    recs = [dict(zip(cols, row)) for row in res.fetchall()]
    return cols, _rows(recs, cols)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_set, d_set = s_rows, d_rows
        only_s = [r for r in s_set if r not in d_set][:5]
        only_d = [r for r in d_set if r not in s_set][:5]
        raise AssertionError(f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
                             f"only in spark {only_s}; only in sql {only_d}")
