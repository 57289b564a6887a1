"""Per-channel image statistics on a 0-1 scale, exact and cached.

Each Arrow batch is decoded, optionally resized, and reduced inside its task to three rows of
integer sums (pixel count, sum, sum of squares per channel); only those rows are shuffled, and
the final sums are taken as ``decimal(38,0)`` so they stay exact at any scale. Mean and
population std are formed from the sums at the end: ``mean = S / (255 N)`` and
``std = sqrt(Q / (255^2 N) - mean^2)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions import imaging as K
from pixelfold.functions.codecs import DecodeError, decode, to_rgb
from pixelfold.session import arrow_map

SUM_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.LongType()),
        T.StructField("q", T.LongType()),
    ]
)

STATS_COLUMNS = ("channel", "mean", "std", "n_pixels")


def _summer(size: tuple[int, int] | None, placeholder: int | None, from_bytes: bool):
    # A placeholder is a black square: it adds pixels to the count and nothing to the sums.
    black = np.zeros((placeholder or 1, placeholder or 1, 3), dtype=np.uint8)

    def decoded(batch: pa.RecordBatch, n: np.ndarray) -> Iterator[np.ndarray]:
        for b in batch.column("content"):
            try:
                yield to_rgb(*decode(b.as_py() or b""))
            except DecodeError:
                if placeholder is not None:
                    side = size if size is not None else black.shape[:2]
                    n += side[0] * side[1]

    def images_of_rows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for h, w, d in zip(*(batch.column(c) for c in ("height", "width", "data"))):
            yield np.frombuffer(d.as_py(), np.uint8).reshape(h.as_py(), w.as_py(), 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(3, dtype=np.int64)
        s = np.zeros(3, dtype=np.int64)
        q = np.zeros(3, dtype=np.int64)
        for batch in batches:
            for img in (decoded(batch, n) if from_bytes else images_of_rows(batch)):
                # Whole numbers below 2^53, so sums of doubles are exact.
                v = K.resized_planes(img, *(size or img.shape[:2])).reshape(3, -1)
                n += v.shape[1]
                s += v.sum(axis=1).astype(np.int64)
                q += np.array([plane @ plane for plane in v]).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {
                "channel": pa.array([0, 1, 2], pa.int32()),
                "n": pa.array(n.tolist(), pa.int64()),
                "s": pa.array(s.tolist(), pa.int64()),
                "q": pa.array(q.tolist(), pa.int64()),
            }
        )

    return run


def _finish(partials: DataFrame) -> DataFrame:
    dec = "decimal(38,0)"
    agg = partials.groupBy("channel").agg(
        F.sum(F.col("n").cast(dec)).alias("N"),
        F.sum(F.col("s").cast(dec)).alias("S"),
        F.sum(F.col("q").cast(dec)).alias("Q"),
    )
    n = F.col("N").cast("double")
    mean = F.col("S").cast("double") / (255.0 * n)
    second = F.col("Q").cast("double") / (255.0 * 255.0 * n)
    return agg.select(
        "channel",
        F.when(n > 0, mean).alias("mean"),
        F.when(n > 0, F.sqrt(F.greatest(second - mean * mean, F.lit(0.0)))).alias("std"),
        F.col("N").cast("bigint").alias("n_pixels"),
    )


def channel_stats(images: DataFrame, size: tuple[int, int] | None = (256, 256)) -> DataFrame:
    """``channel, mean, std, n_pixels`` of decoded images, each resized to ``size`` first.

    Every task emits three partial rows per partition, whatever its number of images.
    """
    partials = arrow_map(images.select("height", "width", "data"), _summer(size, None, False), SUM_SCHEMA)
    return _finish(partials)


def channel_stats_of_files(
    files: DataFrame, size: tuple[int, int] | None = (256, 256), placeholder: int | None = 224
) -> DataFrame:
    """Like :func:`channel_stats`, decoding file bytes in the same pass.

    Undecodable files count as black ``placeholder`` squares (resized like the others), or are
    skipped when ``placeholder`` is None.
    """
    partials = arrow_map(files.select("content"), _summer(size, placeholder, True), SUM_SCHEMA)
    return _finish(partials)


def fingerprint(files: DataFrame, key: str = "filepath", version: str = "modification_time") -> DataFrame:
    """One row, ``fingerprint``: an order-free digest of the ``(key, version)`` pairs.

    Built from the row count, the sum and the xor of per-row 64-bit hashes, all partial
    aggregates; any added, removed or rewritten file changes it.
    """
    h = F.xxhash64(F.col(key), F.col(version).cast("string"))
    agg = files.agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(h.cast("decimal(38,0)")).alias("s"),
        F.bit_xor(h).alias("x"),
    )
    return agg.select(
        F.concat_ws("-", F.col("c").cast("string"), F.coalesce(F.col("s"), F.lit(0)).cast("string"),
                    F.coalesce(F.col("x"), F.lit(0)).cast("string")).alias("fingerprint")
    )


def completed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a ``_SUCCESS`` marker, in name order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = glob.getFileSystem(conf).globStatus(glob)
    return sorted(str(st.getPath().getParent().toString()) for st in (found or []))


def cached_channel_stats(
    files: DataFrame,
    cache: str,
    size: tuple[int, int] | None = (256, 256),
    placeholder: int | None = 224,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Statistics of ``files`` (``filepath, modification_time, content``), cached by fingerprint.

    ``listed`` may give the same files without ``content``; a saved result is then found without
    reading any file bytes.

    Results live under ``cache/fingerprint=<digest>/<write time>-<run id>``: a completed entry with the same
    digest is read back, otherwise the statistics are computed and written to a new run folder.
    A changed input set has a new digest, so it never reads an old result. Nothing is deleted:
    an interrupted write leaves a folder without ``_SUCCESS``, which is ignored.
    """
    import time
    import uuid

    spark = files.sparkSession
    # Other sizes and placeholders give other statistics of the same files.
    settings = "native" if size is None else f"{size[0]}x{size[1]}"
    fp = f"{fingerprint(files if listed is None else listed).first()['fingerprint']}-{settings}-{placeholder}"
    where = f"{cache.rstrip('/')}/fingerprint={fp}"
    done = completed_dirs(spark, f"{where}/*")
    if not done:
        # write time first in the name, so the newest entry sorts last
        target = f"{where}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        stats = channel_stats_of_files(files, size, placeholder).withColumn("fingerprint", F.lit(fp))
        stats.write.mode("errorifexists").parquet(target)
        done = [target]
    return spark.read.parquet(done[0]).select(*STATS_COLUMNS, "fingerprint")


def stats_lists(stats: DataFrame) -> tuple[list[float], list[float]]:
    """Means and stds in channel order, from the three-row statistics table."""
    rows = sorted(stats.select("channel", "mean", "std").collect(), key=lambda r: r["channel"])
    if len(rows) != 3:
        raise ValueError("channel statistics need exactly three channels")
    return [float(r["mean"]) for r in rows], [float(r["std"]) for r in rows]


def run_stats_or_default(runs: DataFrame, saved: DataFrame) -> DataFrame:
    """``run, channel, mean, std, is_default`` for channels 0 to 2 of every run in ``runs``.

    ``saved`` has ``run`` and the lists ``mean`` and ``std``. A run that lacks either list takes the
    common defaults for photos for both.
    """
    from pixelfold.operators.transforms import DEFAULT_MEAN, DEFAULT_STD

    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
    whole = saved.filter("mean is not null and std is not null")
    stats = whole.groupBy(F.col("run").alias("of")).agg(F.max(F.struct("mean", "std")).alias("stats"))
    rows = runs.select("run").distinct().join(stats, F.col("run") == F.col("of"), "left").select(
        "run", F.col("stats").isNull().alias("is_default"),
        F.coalesce("stats.mean", numbers(DEFAULT_MEAN)).alias("means"), F.coalesce("stats.std", numbers(DEFAULT_STD)).alias("stds"),
    )
    rows = rows.select("run", "is_default", "stds", F.posexplode("means").alias("channel", "mean"))
    return rows.select("run", "channel", "mean", F.get("stds", "channel").alias("std"), "is_default")


def channel_stats_or_default(spark: SparkSession, cache: str) -> DataFrame:
    """``channel, mean, std``: statistics saved under ``cache`` by :func:`cached_channel_stats`,
    else the common defaults for photos (:data:`pixelfold.operators.transforms.DEFAULT_MEAN` and
    ``DEFAULT_STD``).

    When several inputs were cached, the one written last wins (folders are named by write time).
    """
    from pixelfold.operators.transforms import DEFAULT_MEAN, DEFAULT_STD

    done = completed_dirs(spark, f"{cache.rstrip('/')}/fingerprint=*/*")
    if done:
        newest = max(done, key=lambda p: p.rsplit("/", 1)[1])
        return spark.read.parquet(newest).select("channel", "mean", "std")
    rows = [(c, float(m), float(s)) for c, (m, s) in enumerate(zip(DEFAULT_MEAN, DEFAULT_STD))]
    return spark.createDataFrame(rows, "channel int, mean double, std double")
