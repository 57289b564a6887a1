"""Ingesting the labelled folder listing into a manifest table.

The job takes ``(spark, folder)`` like every other job; the manifest table lives under the shared
checkpoint folder unless a location is given, and a rerun against the same location upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.plans.common import DATASET_ROOT, MANIFEST_SQL, listing
from pixelfold.session import fresh_dir
from pixelfold.sources.manifest_table import upsert_manifest


def ingest_image_folder(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Job: the folder's listing upserted into the manifest table at ``table``; returns the table.

    One row per current image file: ``filepath, label, modification_time, length, extension``.
    """
    return upsert_manifest(listing(spark, folder), DATASET_ROOT, table or fresh_dir(spark, "manifest"))

# DuckDB: the manifest table after ingesting the folder's listing once.
INGEST_IMAGE_FOLDER_SQL = MANIFEST_SQL
