"""Per-class counts of image files, kept current while files arrive.

The input is a stream of listed files (any frame with a ``path`` column: the ``binaryFile``
source over the photo folder, or listing rows landing as Parquet files). A file's label and its
image-ness follow from its path alone, so a rewritten file keeps its label; the count of a class
is therefore the number of distinct image paths seen under it. Spark's state store remembers
every path once (partitioned by path across the state store's shards, so no class becomes a hot
key) and a streaming aggregation keeps one count per class. Both live in the checkpoint, so a
restarted query continues without counting any path twice.

Each micro-batch writes the full, small count table as a new version of ``<output>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pixelfold.functions.paths import IMAGE_EXTENSIONS
from pixelfold.sources.listing import LISTING_SCHEMA, filter_extensions, with_labels
from pixelfold.sources.versions import current_version, version_dir

# The fixed schema of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_listing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows (``path, modification_time, length, content``) landing as Parquet files."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def read_folder_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Files appearing anywhere under ``root``, as listing rows, through the ``binaryFile`` source."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def class_count_stream(files: DataFrame, root: str, extensions: Sequence[str] = IMAGE_EXTENSIONS) -> DataFrame:
    """Streaming ``label, n``: distinct image paths per class among the files seen so far."""
    labelled = with_labels(filter_extensions(files.select("path"), extensions), root)
    first_sightings = labelled.dropDuplicates(["path"])
    return first_sightings.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def _write_counts(output: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(version_dir(output, batch_id))

    return run


def start_class_counts(
    files: DataFrame,
    root: str,
    output: str,
    checkpoint: str,
    extensions: Sequence[str] = IMAGE_EXTENSIONS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the count stream; every micro-batch writes the complete table of counts."""
    counts = class_count_stream(files, root, extensions)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_counts(output.rstrip("/")))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts written by the stream: ``label, n``."""
    version = current_version(spark, output)
    if version is None:
        return spark.createDataFrame([], "label string, n bigint")
    return spark.read.parquet(version).select("label", F.col("n").cast("bigint"))
