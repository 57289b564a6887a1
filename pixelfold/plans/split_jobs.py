"""Manifest, split and audit queries over the image listing.

Each function takes ``(spark, folder)`` and returns a DataFrame; the SQL constants beside them
state the same results in DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.paths import IMAGE_EXTENSIONS
from pixelfold.operators import splits as S
from pixelfold.plans.common import DATASET_ROOT, MANIFEST_SQL, SEED, image_manifest, listing
from pixelfold.session import fresh_dir
from pixelfold.sources.listing import filter_extensions, validate_manifest, with_labels

# DuckDB: the exact 70/15/15 quotas per class.
QUOTAS_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
sizes AS (SELECT label, count(*)::HUGEINT AS n FROM m GROUP BY label),
t AS (SELECT *, sum(n) OVER () AS nn, (sum(n) OVER () * 7) // 10 AS k FROM sizes),
t2 AS (SELECT *, (n * k) // nn AS base, (n * k) % nn AS rem FROM t),
t3 AS (SELECT *, k - sum(base) OVER () AS short,
              row_number() OVER (ORDER BY rem DESC, label) AS rk FROM t2),
tr AS (SELECT label, n, base + CASE WHEN rk <= short THEN 1 ELSE 0 END AS train_n FROM t3),
r AS (SELECT *, n - train_n AS rest, sum(n - train_n) OVER () AS mm FROM tr),
r2 AS (SELECT *, mm // 2 AS v FROM r),
r3 AS (SELECT *, CASE WHEN mm > 0 THEN (rest * v) // mm ELSE 0 END AS vbase,
              CASE WHEN mm > 0 THEN (rest * v) % mm ELSE 0 END AS vrem FROM r2),
r4 AS (SELECT *, v - sum(vbase) OVER () AS vshort,
              row_number() OVER (ORDER BY vrem DESC, label) AS vrk FROM r3)
SELECT label, n::BIGINT AS original, train_n::BIGINT AS train,
       (vbase + CASE WHEN vrk <= vshort THEN 1 ELSE 0 END)::BIGINT AS val,
       (rest - vbase - CASE WHEN vrk <= vshort THEN 1 ELSE 0 END)::BIGINT AS test
FROM r4
"""

SPLIT_COUNT_REPORT_SQL = f"SELECT * FROM ({QUOTAS_SQL}) ORDER BY label"

SPLIT_PROPORTION_REPORT_SQL = f"""
WITH q AS ({QUOTAS_SQL})
SELECT label,
       original / sum(original) OVER () AS original,
       CASE WHEN sum(train) OVER () > 0 THEN train / sum(train) OVER () END AS train,
       CASE WHEN sum(val) OVER () > 0 THEN val / sum(val) OVER () END AS val,
       CASE WHEN sum(test) OVER () > 0 THEN test / sum(test) OVER () END AS test
FROM q
"""

SPLIT_SIZES_SQL = f"""
WITH q AS ({QUOTAS_SQL})
SELECT 'train' AS split, sum(train)::BIGINT AS n FROM q
UNION ALL SELECT 'val', sum(val)::BIGINT FROM q
UNION ALL SELECT 'test', sum(test)::BIGINT FROM q
"""

LOW_SAMPLE_CLASSES_SQL = f"""
WITH q AS ({QUOTAS_SQL})
SELECT label, 'val' AS split, val AS n FROM q WHERE val < 5
UNION ALL SELECT label, 'test', test FROM q WHERE test < 5
"""

VALIDATE_MANIFEST_SQL = f"""
SELECT count(*)::BIGINT AS n_images, count(DISTINCT label)::BIGINT AS n_classes
FROM ({MANIFEST_SQL})
"""

SCAN_IMAGE_FOLDER_SQL = f"SELECT filepath, label FROM ({MANIFEST_SQL})"

FILTER_EXTENSIONS_SQL = """
SELECT DISTINCT path AS filepath, lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS extension
FROM image_files
WHERE regexp_matches(path, '\\.[^./]*$')
  AND lower(regexp_extract(path, '\\.([^./]*)$', 1)) IN ('jpg','jpeg','png','bmp','gif')
"""

LABEL_FROM_PATH_SQL = f"""
SELECT DISTINCT path AS filepath, split_part(substr(path, {len(DATASET_ROOT) + 1}), '/', 1) AS label
FROM image_files
WHERE starts_with(path, '{DATASET_ROOT}') AND instr(substr(path, {len(DATASET_ROOT) + 1}), '/') > 1
"""


def manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    return image_manifest(spark, folder)


def scan_image_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Image files under the class folders as ``filepath, label``."""
    return image_manifest(spark, folder, recursive=recursive).select("filepath", "label")


def filter_extensions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed paths with an image extension, as ``filepath, extension``."""
    paths = listing(spark, folder).select("path").distinct()
    kept = filter_extensions(paths, IMAGE_EXTENSIONS)
    return kept.select(F.col("path").alias("filepath"), "extension")


def label_from_path_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed paths inside a class folder, with their label."""
    paths = listing(spark, folder).select("path").distinct()
    return with_labels(paths, DATASET_ROOT).select(F.col("path").alias("filepath"), "label")


def validate_manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate_manifest(image_manifest(spark, folder))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return S.train_val_test_split(image_manifest(spark, folder).select("filepath", "label"), seed=SEED)


def train_val_test_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact stratified 70/15/15 split: ``filepath, label, split``."""
    return _split(spark, folder).select("filepath", "label", "split")


def stratified_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way stratified holdout with 70% training rows: ``filepath, label, split``."""
    m = image_manifest(spark, folder).select("filepath", "label")
    return S.stratified_split(m, seed=SEED).select("filepath", "label", "split")


def seeded_shuffle_query(spark: SparkSession, folder: str) -> DataFrame:
    m = image_manifest(spark, folder).select("filepath", "label")
    return S.seeded_shuffle(m, seed=SEED).select("filepath", "label", "position")


def split_count_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_count_report(_split(spark, folder))


def split_proportion_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_proportion_report(_split(spark, folder))


def split_sizes_query(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_sizes(_split(spark, folder))


def low_sample_classes_query(spark: SparkSession, folder: str) -> DataFrame:
    return S.low_sample_classes(S.split_count_report(_split(spark, folder)), threshold=5)


def assign_batches_query(spark: SparkSession, folder: str) -> DataFrame:
    return S.assign_batches(_split(spark, folder), epochs=20, batch_size=32, seed=SEED)


def split_and_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: split the manifest 70/15/15, write the split table, audit it and warn.

    Writes ``split`` (one row per path), ``count_report``, ``proportion_report`` and
    ``low_sample_classes`` under ``output``; a warning is logged for every class with fewer than
    five rows in validation or test. Returns the written split table.
    """
    import logging

    out = output or fresh_dir(spark, "split_and_audit")
    splits = _split(spark, folder).select("filepath", "label", "split")
    splits.write.mode("errorifexists").parquet(f"{out}/split")
    saved = spark.read.parquet(f"{out}/split")
    counts = S.split_count_report(saved)
    counts.write.mode("errorifexists").parquet(f"{out}/count_report")
    S.split_proportion_report(saved).write.mode("errorifexists").parquet(f"{out}/proportion_report")
    low = S.low_sample_classes(spark.read.parquet(f"{out}/count_report"), threshold=5)
    low.write.mode("errorifexists").parquet(f"{out}/low_sample_classes")
    log = logging.getLogger("pixelfold.split_and_audit")
    for row in spark.read.parquet(f"{out}/low_sample_classes").toLocalIterator():
        log.warning("class %r has only %d rows in %s", row["label"], row["n"], row["split"])
    return saved



# DuckDB: what the audit finds for an exact split.
SPLIT_MEMBERSHIP_AUDIT_SQL = f"""
WITH q AS ({QUOTAS_SQL}),
t AS (SELECT *, original - train AS rest, sum(original) OVER () AS nn, sum(original - train) OVER () AS mm FROM q),
g AS (SELECT label, original AS n, abs(train - original * ((nn * 7) // 10) / nn) AS a, abs(val - rest * (mm // 2) / mm) AS b FROM t)
SELECT label, n, 0::BIGINT AS n_missing, 0::BIGINT AS n_repeated, 0::BIGINT AS n_foreign, greatest(a, b)::DOUBLE AS max_gap, greatest(a, b) <= 1 AS passed FROM g
"""


def split_membership_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the saved split against the manifest, class by class."""
    return S.membership_audit(image_manifest(spark, folder), split_and_audit(spark, folder))
