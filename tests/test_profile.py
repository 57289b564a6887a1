"""Header probe and profile queries against DuckDB, plus hand-worked cases."""

from __future__ import annotations

import math

import pytest

from conftest import assert_frames_match, compare_with_sql
from pixelfold.operators import profile as P
from pixelfold.plans import profile_jobs as J

CASES = [
    ("dimension_stats", J.dimension_stats_query, J.DIMENSION_STATS_SQL, None),
    ("most_common_size", J.most_common_size_query, J.MOST_COMMON_SIZE_SQL, None),
    ("channel_distribution", J.channel_distribution_query, J.CHANNEL_DISTRIBUTION_SQL, ["channels"]),
    ("flag_small_images", J.flag_small_images_query, J.FLAG_SMALL_IMAGES_SQL, ["filepath"]),
    ("sample_per_class", J.sample_per_class_query, J.SAMPLE_PER_CLASS_SQL, ["filepath"]),
    ("class_counts", J.class_counts_query, J.CLASS_COUNTS_SQL, ["label"]),
    ("class_distribution", J.class_distribution_query, J.CLASS_DISTRIBUTION_SQL, ["label"]),
    ("class_balance", J.class_balance_query, J.CLASS_BALANCE_SQL, None),
    ("class_exemplars", J.class_exemplars_query, J.CLASS_EXEMPLARS_SQL, ["label"]),
    ("profile_dataset", J.profile_dataset, J.PROFILE_DATASET_SQL, ["label"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, folder, name, query, sql, key):
    compare_with_sql(query(spark, folder), duck, sql, key)


def test_probe_matches_duckdb(spark, duck, folder):
    got = J.probe_images_query(spark, folder).toPandas()
    got["has_error"] = got.pop("error").notna()
    assert_frames_match(got, duck.sql(J.PROBE_IMAGES_SQL).df(), ["filepath"])
    assert (got.has_error == ~got.readable).all()


def test_unreadable_matches_duckdb(spark, duck, folder):
    got = J.unreadable_images_query(spark, folder).toPandas()
    assert got.error.notna().all()
    assert_frames_match(got.drop(columns="error"), duck.sql(J.UNREADABLE_IMAGES_SQL).df(), ["filepath"])


def test_quality_report_runs(spark, folder):
    row = J.quality_report_query(spark, folder).collect()[0]
    assert row["formats"] == sorted(row["formats"])
    assert row["varying_sizes"] == (row["n_sizes"] > 3)


def test_balance_hand_worked(spark):
    counts = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "label string, n bigint")
    row = P.class_balance(counts).collect()[0]
    assert row["mean_n"] == 20 and math.isclose(row["std_n"], 8.164966, rel_tol=1e-6)
    assert row["imbalance_ratio"] == 3
    empty = spark.createDataFrame([("a", 10), ("e", 0)], "label string, n bigint")
    assert P.class_balance(empty).collect()[0]["imbalance_ratio"] == float("inf")


def test_small_flag_is_strict(spark):
    meta = spark.createDataFrame(
        [("p1", 99, 200, True), ("p2", 100, 100, True)], "filepath string, width int, height int, readable boolean"
    )
    flags = {r["filepath"]: r["is_small"] for r in P.flag_small_images(meta, 100).collect()}
    assert flags == {"p1": True, "p2": False}


def test_approx_class_counts_within_three_percent(spark, duck, folder):
    got = {r["label"]: r["n_approx"] for r in J.approx_class_counts_query(spark, folder).collect()}
    exact = dict(duck.sql(f"SELECT label, count(DISTINCT filepath) FROM ({J.MANIFEST_SQL}) GROUP BY label").fetchall())
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.03 * n, (label, got[label], n)


def test_approx_unique_sizes_within_five_percent(spark, duck, folder):
    row = J.approx_unique_sizes_query(spark, folder).first()
    sizes = duck.execute(f"SELECT count(DISTINCT (width, height)) FROM ({J.METADATA_SQL}) WHERE readable").fetchone()[0]
    contents = duck.execute(
        f"""SELECT count(DISTINCT i.content) FROM ({J.METADATA_SQL}) md
            JOIN ({J.MANIFEST_SQL}) m USING (filepath)
            JOIN image_files i ON i.path = m.filepath AND i.modification_time = m.modification_time
            WHERE md.readable"""
    ).fetchone()[0]
    assert abs(row["unique_sizes_approx"] - sizes) <= 0.05 * sizes
    assert abs(row["unique_contents_approx"] - contents) <= 0.05 * contents


def test_approx_counts_ignore_repeats(spark):
    # Made-up listing: one path listed three times and rewritten, one root-level file.
    root = "file:/data/photos/"
    rows = [
        (root + "A/x.png", 1), (root + "A/x.png", 1), (root + "A/x.png", 2),
        (root + "A/y.PNG", 1), (root + "B/deep/z.bmp", 1), (root + "top.png", 1),
    ]
    df = spark.createDataFrame(rows, "path string, v int")
    from pixelfold.sources.listing import filter_extensions, with_labels

    got = dict(P.approx_class_counts(with_labels(filter_extensions(df), root)).collect())
    assert got == {"A": 2, "B": 1}


def test_approx_class_counts_sketch_path(spark):
    # Made-up paths: 20,000 distinct files in one class, each listed twice, and 7 in another.
    from pyspark.sql import functions as F

    big = spark.range(40_000).select(
        F.lit("big").alias("label"), F.concat(F.lit("p/"), (F.col("id") % 20_000).cast("string")).alias("path")
    )
    small = spark.range(7).select(F.lit("small").alias("label"), F.col("id").cast("string").alias("path"))
    got = dict(P.approx_class_counts(big.unionByName(small), rsd=0.01, exact_below=100).collect())
    assert got["small"] == 7
    assert abs(got["big"] - 20_000) <= 0.03 * 20_000
