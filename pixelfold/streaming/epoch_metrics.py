"""The per-run, per-epoch training history, maintained from the batch log as it arrives.

Workers deliver batch events at least once and sometimes hours late. The stream

1. drops re-delivered events by ``event_id`` with Spark's state store, keeping each id only as
   long as the event-time watermark on ``logged_at`` allows (``lateness``, 6 hours by default),
   so the state is bounded by the events of that window;
2. reduces every micro-batch to additive partial sums per (run, epoch, attempt, phase, shard)
   and writes them to ``<output>/partials/batch=<id>``, overwriting that folder if the
   micro-batch is replayed, so a restart never counts an event twice;
3. folds the partials into the history and writes it as a new version of ``<output>/history``.

The partials are tiny next to the log (one row per worker and epoch touched by a micro-batch).
Every ``compact_every`` micro-batches they are folded into a compacted version under
``<output>/compacted``, so step 3 reads one compacted table plus the few micro-batches since,
however long the stream has run. Progress, offsets and de-duplication state
live in the checkpoint folder; a stopped query resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pixelfold.operators import history as H
from pixelfold.sources.versions import current_version, glob_paths, version_dir, version_number

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("phase", T.StringType()),
        T.StructField("batch_idx", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("n_correct", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def read_batch_log_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of batch events landing in ``landing``, as a stream in arrival order."""
    reader = spark.readStream.schema(BATCH_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _batch_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("/batch=", 1)[1])


def folded_partials(spark: SparkSession, output: str, upto: int) -> DataFrame:
    """All partials of micro-batches ``<= upto``: the newest compaction plus the batches after it."""
    compacted = current_version(spark, f"{output}/compacted")
    done = version_number(compacted) if compacted else -1
    later = [p for p in glob_paths(spark, f"{output}/partials/batch=*") if done < _batch_number(p) <= upto]
    paths = later + ([compacted] if compacted else [])
    return H.merge_partials(spark.read.parquet(*paths).select(*PARTIAL_COLUMNS))


PARTIAL_COLUMNS = ("run", "epoch", "attempt", "phase", "shard", "loss_sum", "loss_n", "hits", "hits_n", "first_logged", "last_logged")


def _write_batch(output: str, compact_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = H.batch_partials(batch, deduplicate=False)
        partials.write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id:012d}")
        merged = folded_partials(spark, output, batch_id)
        compacted = current_version(spark, f"{output}/compacted")
        already = compacted is not None and version_number(compacted) >= batch_id
        if compact_every and (batch_id + 1) % compact_every == 0 and not already:
            merged.write.mode("overwrite").parquet(version_dir(f"{output}/compacted", batch_id))
            merged = spark.read.parquet(version_dir(f"{output}/compacted", batch_id))
        H.history_from_partials(merged).write.mode("overwrite").parquet(version_dir(f"{output}/history", batch_id))

    return run


def start_epoch_history(
    events: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "6 hours",
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Starts the history stream over ``events`` (a streaming frame of batch-log rows).

    With ``available_now`` the query processes what has arrived and stops; otherwise it runs
    on a ``processing_time`` trigger until stopped.
    """
    unique = events.withWatermark("logged_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    writer = unique.writeStream.foreachBatch(_write_batch(output.rstrip("/"), compact_every)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """The latest history written by the stream: ``run, epoch, train_loss, val_loss, val_acc, epoch_seconds``."""
    version = current_version(spark, f"{output.rstrip('/')}/history")
    if version is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in HISTORY_TYPES))
    return spark.read.parquet(version).select(*H.HISTORY_COLUMNS)


HISTORY_TYPES = (
    ("run", "string"),
    ("epoch", "int"),
    ("train_loss", "double"),
    ("val_loss", "double"),
    ("val_acc", "double"),
    ("epoch_seconds", "double"),
)
