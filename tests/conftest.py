"""Shared fixtures: one local Spark session, a checkpoint folder and DuckDB views of the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("image_files", "class_folders", "run_configs", "batch_metrics", "eval_logits", "checkpoints", "run_classes", "saved_stats")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pixelfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(ckpt))
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(ckpt))
    yield session


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame, key) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    return out.sort_values(list(key)).reset_index(drop=True) if key else out.reset_index(drop=True)


def _naive_utc(v):
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    return v


def _same(a, b, rel) -> bool:
    a, b = _naive_utc(a), _naive_utc(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rel: float = 1e-9):
    """Row-by-row comparison after sorting by ``key``; NULL equals NaN only to itself."""
    assert list(actual.columns) == list(expected.columns) or set(actual.columns) == set(expected.columns)
    expected = expected[list(actual.columns)]
    a, b = _normalize(actual, key), _normalize(expected, key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i in range(len(a)):
        for c in a.columns:
            va, vb = a.at[i, c], b.at[i, c]
            va = None if va is pd.NaT else va
            vb = None if vb is pd.NaT else vb
            assert _same(va, vb, rel), f"row {i} column {c}: {va!r} != {vb!r}\n{a.iloc[i].to_dict()}"


def compare_with_sql(spark_df, duck, sql: str, key, rel: float = 1e-9):
    actual = spark_df.toPandas()
    expected = duck.sql(sql).df()
    assert_frames_match(actual, expected, key, rel)
    return actual
