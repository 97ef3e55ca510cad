"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["study_records", "job_defs", "job_runs", "exporters", "run_listings"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        v = float(v)
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) if not isinstance(x, tuple)
                 else (False, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=lambda r: repr(_key(r)))
    e = sorted(rows_of(expected), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            numeric = (int, float)
            if (isinstance(x, float) or isinstance(y, float)) and isinstance(x, numeric) \
                    and isinstance(y, numeric) and not isinstance(x, bool) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (actual.columns[i], ra, re_)
            else:
                assert x == y, (actual.columns[i], ra, re_)


def assert_same_rows_in_duckdb(parquet_dir: str, data_dir: str, sql: str, float_digits: int = 6):
    """Compare a large Spark result written as Parquet with the SQL result
    inside DuckDB: equal row counts and no row left over either way, with
    doubles rounded to ``float_digits`` decimals."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW actual_raw AS SELECT * FROM read_parquet('{parquet_dir}/*.parquet')")
    con.execute(f"CREATE VIEW expected_raw AS {sql}")
    cols = con.execute("DESCRIBE actual_raw").fetchall()
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected_raw").fetchall()]
    assert [c[0] for c in cols] == exp_cols, ([c[0] for c in cols], exp_cols)

    def proj(view):
        out = []
        for name, typ, *_ in cols:
            q = f'"{name}"'
            if typ in ("DOUBLE", "FLOAT"):
                out.append(f"round({q}, {float_digits}) AS {q}")
            elif typ.startswith("TIMESTAMP"):
                out.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
            else:
                out.append(q)
        return f"SELECT {', '.join(out)} FROM {view}"

    n_a = con.execute("SELECT count(*) FROM actual_raw").fetchall()[0][0]
    n_e = con.execute("SELECT count(*) FROM expected_raw").fetchall()[0][0]
    assert n_a == n_e, f"row counts differ: {n_a} vs {n_e}"
    extra = con.execute(f"SELECT count(*) FROM ({proj('actual_raw')} EXCEPT ALL {proj('expected_raw')})").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM ({proj('expected_raw')} EXCEPT ALL {proj('actual_raw')})").fetchall()[0][0]
    assert extra == 0 and missing == 0, f"{extra} rows only in the job result, {missing} only in the SQL result"
