"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("log_records", "scenario_catalog", "log_requests", "error_count_docs", "request_count_docs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return "<null>"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return str(int(f)) if f.is_integer() else repr(round(f, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return repr(sorted((str(k), _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_norm_value(x) for x in v])
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    return str(v)


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows)


def spark_rows(sdf) -> pd.DataFrame:
    """Collect a Spark frame as pandas with Python objects for nested values."""
    rows = sdf.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=sdf.columns)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None) -> str | None:
    """None when both hold the same multiset of rows, else a short description."""
    columns = columns or list(spark_pdf.columns)
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return f"columns missing from oracle: {missing}"
    a, b = normalized(spark_pdf, columns), normalized(duck_pdf, columns)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb)[:3]
    only_b = sorted(sb - sa)[:3]
    return f"rows {len(a)} vs {len(b)}; only in spark {only_a}; only in oracle {only_b}"
