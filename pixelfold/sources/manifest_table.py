"""The manifest as a table on shared storage, kept up to date by upserts.

Each run writes a complete new version of the table (see :mod:`pixelfold.sources.versions`), so
readers take the highest complete version and never see a half-written table. A run that is
stopped midway leaves a folder without the marker, which later runs skip, so rerunning after a
stop gives the same table with no duplicate paths. Nothing is deleted.

An upsert merges the new listing's manifest rows into the current version by ``filepath``, and
the row with the newest modification time wins. The merge shuffles once on ``filepath``, a key
with no hot values, and the partial aggregation collapses repeats of a path before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.paths import IMAGE_EXTENSIONS
from pixelfold.sources.listing import filter_extensions, manifest, with_labels
from pixelfold.sources.versions import current_version, next_version_dir

MANIFEST_COLUMNS = ("filepath", "label", "modification_time", "length", "extension")


def read_manifest_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a manifest table; an error if none has been written."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no complete manifest table under {table}")
    return spark.read.parquet(version).select(*MANIFEST_COLUMNS)


def upsert_manifest(
    listing: DataFrame,
    root: str,
    table: str,
    extensions: Sequence[str] = IMAGE_EXTENSIONS,
) -> DataFrame:
    """Merges the manifest of ``listing`` into the table at ``table`` and returns the new version.

    Fails, writing nothing, when the listing holds no image file under ``root``: the check reads
    only as far as the first matching file. Rows already in the table whose path the listing does
    not mention are kept.
    """
    spark = listing.sparkSession
    if with_labels(filter_extensions(listing, extensions), root).isEmpty():
        raise ValueError(f"the listing holds no image files under {root}")
    fresh = manifest(listing, root, extensions).select(*MANIFEST_COLUMNS)
    table = table.rstrip("/")
    previous = current_version(spark, table)
    merged = fresh
    if previous is not None:
        merged = spark.read.parquet(previous).select(*MANIFEST_COLUMNS).unionByName(fresh)
    payload = F.struct(*[F.col(c) for c in MANIFEST_COLUMNS if c != "filepath"])
    newest = merged.groupBy("filepath").agg(F.max_by(payload, F.col("modification_time")).alias("row"))
    out = newest.select("filepath", *[f"row.{c}" for c in MANIFEST_COLUMNS if c != "filepath"])
    target = next_version_dir(spark, table)
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*MANIFEST_COLUMNS)
