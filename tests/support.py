"""Helpers shared by the tests: a local session, test-data folders and result comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd

TABLES = ("face_vectors", "query_faces", "photo_files")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_session():
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.master("local[8]")
        .appName("vecmatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="vecmatch-test-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is not None else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, keys, tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys``; an empty list means equal."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    cols = list(expected.columns)
    a_rows = {tuple(_norm(r[k]) for k in keys): r for _, r in actual.iterrows()}
    e_rows = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    missing = set(e_rows) - set(a_rows)
    extra = set(a_rows) - set(e_rows)
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(extra, key=str)[:3]}")
    bad = 0
    for key in set(a_rows) & set(e_rows):
        for c in cols:
            if not _close(_norm(a_rows[key][c]), _norm(e_rows[key][c]), tol):
                bad += 1
                if bad <= 3:
                    problems.append(f"{key} {c}: {str(_norm(a_rows[key][c]))[:80]} vs {str(_norm(e_rows[key][c]))[:80]}")
    if bad > 3:
        problems.append(f"... {bad} differing values in all")
    return problems
