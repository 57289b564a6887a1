"""Shared inputs of the jobs over a folder of tables.

Every job reads its tables from a folder holding ``<name>.parquet`` files: the file listing
``image_files``, the ``class_folders`` table, the per-batch log ``batch_metrics``, run settings
``run_configs``, each run's class names ``run_classes``, saved channel statistics ``saved_stats``,
logged classifier outputs ``eval_logits`` and network weights ``checkpoints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.functions.paths import IMAGE_EXTENSIONS
from pixelfold.session import table_path
from pixelfold.sources.listing import current_files, filter_extensions, manifest, read_class_folders, read_listing, with_labels

# Folder of the labelled photo collection, as it appears in the listing's paths.
DATASET_ROOT = "file:/mnt/datasets/pest_photos/train/"

SEED = 42

# DuckDB: the manifest (latest row per path, labelled, image extensions only).
MANIFEST_SQL = f"""
WITH listed AS (
  SELECT path, modification_time, length,
         lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS extension,
         regexp_matches(path, '\\.[^./]*$') AS has_dot,
         substr(path, {len(DATASET_ROOT) + 1}) AS rel
  FROM image_files
  WHERE starts_with(path, '{DATASET_ROOT}')
),
kept AS (
  SELECT * FROM listed
  WHERE has_dot AND extension IN ('jpg','jpeg','png','bmp','gif') AND instr(rel, '/') > 1
)
SELECT path AS filepath, split_part(rel, '/', 1) AS label,
       max(modification_time) AS modification_time,
       arg_max(length, modification_time) AS length,
       any_value(extension) AS extension
FROM kept GROUP BY path, split_part(rel, '/', 1)
"""


# DuckDB: the class names that the runs were trained on.
MODEL_CLASSES_SQL = "(SELECT any_value(classes) FROM run_classes)"


def model_classes(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Class names of the classifier; position i of a logits array scores the i-th.

    They belong to the trained runs, not to the listing: a class keeps its position when the
    collection holds no pictures of it. Runs trained on different lists can't be evaluated together.
    """
    known = table(spark, folder, "run_classes").select("classes").filter("classes is not null")
    lists = known.distinct().limit(2).collect()
    if len(lists) != 1:
        raise ValueError("the runs share no single list of classes")
    return tuple(lists[0]["classes"])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing(spark, table_path(folder, "image_files"))


def class_folders(spark: SparkSession, folder: str) -> DataFrame:
    return read_class_folders(spark, table_path(folder, "class_folders"))


def labelled_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed image file under :data:`DATASET_ROOT` with its label, repeats included.

    No shuffle: for counts that ignore repeats (distinct sketches) this is all that is needed.
    """
    return with_labels(filter_extensions(listing(spark, folder), IMAGE_EXTENSIONS), DATASET_ROOT)


def image_manifest(
    spark: SparkSession,
    folder: str,
    with_header: bool = False,
    recursive: bool = True,
    with_digest: bool = False,
) -> DataFrame:
    """The manifest of the folder's listing under :data:`DATASET_ROOT`."""
    return manifest(
        listing(spark, folder),
        DATASET_ROOT,
        IMAGE_EXTENSIONS,
        recursive=recursive,
        with_header=with_header,
        with_digest=with_digest,
    )


def current_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest's rows with their file bytes, straight from the scan."""
    return current_files(listing(spark, folder), DATASET_ROOT, IMAGE_EXTENSIONS)
