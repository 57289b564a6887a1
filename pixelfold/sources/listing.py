"""Folder listings and the image manifest.

A listing has one row per listed file: ``path, modification_time, length, content``. It comes
either from a table written earlier (``read_listing``) or straight from a folder through Spark's
``binaryFile`` source (``read_folder``). The manifest keeps, for every path, the most recently
modified row, labels it by its first folder under the dataset root and keeps image extensions
only. Path filters run before the de-duplicating shuffle. Jobs on file bytes use ``current_files``, which finds
the rows to read from paths and times alone, so the bytes go from the scan straight to the decoder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.headers import HEADER_BYTES
from pixelfold.functions.paths import IMAGE_EXTENSIONS, extension, folder_depth, label_from_path
from pixelfold.session import fresh_dir

# Paths listed more than once that are broadcast, about 200 bytes each.
MOST_REPEATED = 5_000_000

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CLASS_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A listing table, read with its declared schema."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def read_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a folder tree with the ``binaryFile`` source, as a listing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_class_folders(spark: SparkSession, path: str) -> DataFrame:
    """The class folder table (name, path, created_at)."""
    return spark.read.schema(CLASS_FOLDER_SCHEMA).parquet(path)


def filter_extensions(
    files: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS, path_col: str = "path"
) -> DataFrame:
    """Files whose lower-cased extension is listed, with that extension; the path is unchanged."""
    wanted = [e.lower().lstrip(".") for e in extensions]
    ext = extension(path_col)
    return files.withColumn("extension", ext).filter(F.col("extension").isin(*wanted))


def with_labels(files: DataFrame, root: str, path_col: str = "path", recursive: bool = True) -> DataFrame:
    """Adds ``label`` (first folder under ``root``) and drops files that sit in the root itself.

    With ``recursive=False`` only files directly inside a class folder are kept.
    """
    out = files.withColumn("label", label_from_path(path_col, root)).filter(F.col("label").isNotNull())
    if not recursive:
        out = out.filter(folder_depth(path_col, root) == 1)
    return out


def manifest(
    listing: DataFrame,
    root: str,
    extensions: Sequence[str] = IMAGE_EXTENSIONS,
    recursive: bool = True,
    with_content: bool = False,
    with_header: bool = False,
    with_digest: bool = False,
) -> DataFrame:
    """One row per current image file: ``filepath, label, modification_time, length, extension``.

    For every path the row with the latest modification time wins; identical re-listed rows
    collapse to one. ``with_header`` adds the first bytes of the file as ``header`` (enough for
    the header probe), ``with_digest`` a 64-bit hash of the bytes as ``digest`` (computed before
    the shuffle, so equal files can be counted without moving their bytes) and ``with_content``
    adds the whole ``content``. The aggregation is partial
    on the map side, so a path listed many times still costs one row per partition.
    """
    files = with_labels(filter_extensions(listing, extensions), root, recursive=recursive)
    payload = [F.col("modification_time"), F.col("length")]
    if with_header:
        payload.append(F.substring("content", 1, HEADER_BYTES).alias("header"))
    if with_digest:
        payload.append(F.xxhash64("content").alias("digest"))
    if with_content:
        payload.append(F.col("content"))
    # Grouped by the path alone (label and extension follow from it), so the result is
    # hash-partitioned by ``filepath`` and later joins on it do not move the rows again.
    latest = files.groupBy(F.col("path").alias("filepath")).agg(
        F.max_by(F.struct(*payload), F.col("modification_time")).alias("latest")
    )
    latest = latest.withColumn("label", label_from_path("filepath", root)).withColumn(
        "extension", extension("filepath")
    )
    cols = ["filepath", "label", "latest.modification_time", "latest.length", "extension"]
    if with_header:
        cols.append("latest.header")
    if with_digest:
        cols.append("latest.digest")
    if with_content:
        cols.append("latest.content")
    return latest.select(*cols)


def current_files(
    listing: DataFrame, root: str, extensions: Sequence[str] = IMAGE_EXTENSIONS, most_repeated: int = MOST_REPEATED
) -> DataFrame:
    """The rows of :func:`manifest` with their ``content``, which isn't shuffled. ``listing`` must be read from Parquet.

    A first pass over paths and times finds the paths that are listed more than once, and which row of each is current.
    They are few in most listings and are broadcast to the scan of the bytes; a listing with more than ``most_repeated``
    of them takes the way through the shuffle. Where the scan has fewer tasks than the cluster has cores, as with a
    small listing in one file, rows are dealt out once so that all cores decode.
    """
    spark = listing.sparkSession
    row = F.struct("modification_time", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = with_labels(filter_extensions(listing.select("*", row.alias("version")), extensions), root)
    repeated = files.groupBy(F.col("path").alias("repeated_path")).agg(F.max("version").alias("current"), F.count("*").alias("n")).filter("n > 1").drop("n")
    target = fresh_dir(spark, "repeated_paths")
    repeated.write.parquet(target)
    repeated = spark.read.schema(repeated.schema).parquet(target)
    if repeated.count() > most_repeated:
        return manifest(listing, root, extensions, with_content=True)
    current = files.join(F.broadcast(repeated), F.col("path") == F.col("repeated_path"), "left").filter("current IS NULL OR version = current")
    if listing.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        current = current.repartition(spark.sparkContext.defaultParallelism, "path")
    return current.select(F.col("path").alias("filepath"), "label", "modification_time", "length", "extension", "content")


def validate_manifest(manifest_df: DataFrame) -> DataFrame:
    """One row ``n_images, n_classes``; evaluating it fails when the manifest is empty."""
    stats = manifest_df.agg(
        F.count(F.lit(1)).alias("n_images"), F.count_distinct("label").alias("n_classes")
    )
    guard = F.when(
        F.col("n_images") == 0, F.raise_error(F.lit("the manifest holds no image files"))
    )
    return stats.select(
        F.coalesce(guard.cast("bigint"), F.col("n_images")).alias("n_images"),
        F.col("n_classes").cast("bigint").alias("n_classes"),
    )
