"""Dataset profile: class balance, image sizes and bands, unreadable files and exemplars.

All reports work on the image metadata (manifest plus header fields from
:func:`pixelfold.sources.images.probe_images`), never on pixels, so their shuffles carry a few
small columns per file. Per-class reports aggregate partially on the map side, so a class that
holds a third of the files costs one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions.headers import band_kind


def class_list(manifest: DataFrame, class_names: DataFrame | None = None, label: str = "label") -> DataFrame:
    """Every class: the given class folder names plus every manifest label."""
    labels = manifest.select(label).distinct()
    if class_names is not None:
        labels = labels.unionByName(class_names.select(F.col("name").alias(label))).distinct()
    return labels


def class_counts(manifest: DataFrame, class_names: DataFrame | None = None, label: str = "label") -> DataFrame:
    """``label, n``: files per class, 0 for class folders without files."""
    counts = manifest.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    if class_names is None:
        return counts
    names = class_names.select(F.col("name").alias(label)).distinct()
    return names.join(counts, label, "full").select(
        label, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def class_distribution(counts: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, pct, total_images, n_classes`` over the per-class counts."""
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(everything)
    return counts.select(
        label,
        "n",
        F.when(total > 0, 100.0 * F.col("n") / total).alias("pct"),
        total.cast("bigint").alias("total_images"),
        F.count(F.lit(1)).over(everything).cast("bigint").alias("n_classes"),
    )


def class_balance(counts: DataFrame) -> DataFrame:
    """One row: ``min_n, max_n, mean_n, std_n`` (population) and ``imbalance_ratio``."""
    agg = counts.agg(
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        F.avg("n").cast("double").alias("mean_n"),
        F.stddev_pop("n").alias("std_n"),
    )
    ratio = F.when(F.col("min_n") > 0, F.col("max_n") / F.col("min_n")).when(
        F.col("min_n") == 0, F.lit(float("inf"))
    )
    return agg.select(
        F.col("min_n").cast("bigint"), F.col("max_n").cast("bigint"), "mean_n", "std_n",
        ratio.cast("double").alias("imbalance_ratio"),
    )


def readable(meta: DataFrame) -> DataFrame:
    return meta.filter(F.col("readable"))


def dimension_stats(meta: DataFrame) -> DataFrame:
    """``unique_sizes, min_width, max_width, min_height, max_height`` over readable images."""
    r = readable(meta)
    return r.agg(
        F.count_distinct("width", "height").alias("unique_sizes"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    )


def most_common_size(meta: DataFrame) -> DataFrame:
    """The most frequent ``width, height`` with its count ``n``; ties go to the smaller size."""
    sizes = readable(meta).groupBy("width", "height").agg(F.count(F.lit(1)).alias("n"))
    return sizes.orderBy(F.desc("n"), "width", "height").limit(1)


def channel_distribution(meta: DataFrame) -> DataFrame:
    """``channels, kind, n``: readable images per band count."""
    per = readable(meta).groupBy("channels").agg(F.count(F.lit(1)).alias("n"))
    return per.select("channels", band_kind("channels").alias("kind"), "n")


def flag_small_images(meta: DataFrame, min_side: int = 100) -> DataFrame:
    """``filepath, width, height, is_small`` for readable images; small is a side below ``min_side``."""
    r = readable(meta)
    return r.select(
        "filepath", "width", "height",
        ((F.col("width") < min_side) | (F.col("height") < min_side)).alias("is_small"),
    )


def unreadable_images(meta: DataFrame) -> DataFrame:
    """``filepath, label, error`` for files that do not open as images."""
    return meta.filter(~F.col("readable")).select("filepath", "label", "error")


def sample_per_class(meta: DataFrame, k: int = 2, label: str = "label") -> DataFrame:
    """The ``k`` readable rows of each class with the smallest paths.

    ``row_number() <= k`` over a window lets Spark insert a per-partition group limit before the
    shuffle, so only ``k`` rows per class and partition move.
    """
    w = Window.partitionBy(label).orderBy("filepath")
    return readable(meta).withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= k).drop("_k")


def class_exemplars(meta: DataFrame, class_names: DataFrame | None = None, label: str = "label") -> DataFrame:
    """Per class: size, first file and that file's size and mode, with a status.

    ``status`` is ``no images`` for an empty class, ``load error`` when the first file does not
    open, else ``ok``.
    """
    first = F.min(F.struct("filepath", "width", "height", "mode", "readable")).alias("first")
    per = meta.groupBy(label).agg(F.count(F.lit(1)).alias("n"), first)
    classes = class_list(meta, class_names, label)
    joined = classes.join(per, label, "left")
    status = (
        F.when(F.coalesce("n", F.lit(0)) == 0, "no images")
        .when(~F.col("first.readable"), "load error")
        .otherwise("ok")
    )
    return joined.select(
        label,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("first.filepath").alias("filepath"),
        F.col("first.width").alias("width"),
        F.col("first.height").alias("height"),
        F.col("first.mode").alias("mode"),
        status.alias("status"),
    )


def class_profile(meta: DataFrame, class_names: DataFrame | None = None, min_side: int = 100, label: str = "label") -> DataFrame:
    """Per class: ``n, pct, n_unreadable, n_small, first_filepath`` in one aggregation."""
    ok = F.col("readable")
    small = ok & ((F.col("width") < min_side) | (F.col("height") < min_side))
    per = meta.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~ok).alias("n_unreadable"),
        F.count_if(small).alias("n_small"),
        F.min(F.when(ok, F.col("filepath"))).alias("first_filepath"),
    )
    joined = class_list(meta, class_names, label).join(per, label, "left")
    everything = Window.partitionBy(F.lit(0))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    total = F.sum(n).over(everything)
    return joined.select(
        label,
        n.alias("n"),
        F.when(total > 0, 100.0 * n / total).alias("pct"),
        F.coalesce("n_unreadable", F.lit(0)).cast("bigint").alias("n_unreadable"),
        F.coalesce("n_small", F.lit(0)).cast("bigint").alias("n_small"),
        "first_filepath",
    )


def quality_report(sample: DataFrame, min_side: int = 100, max_sizes: int = 3, lighting_threshold: float = 80.0) -> DataFrame:
    """Flags over a per-class sample with header fields and ``pixel_std`` (NULL if not measured).

    ``varying_sizes`` when more than ``max_sizes`` sizes occur, ``varying_quality`` when more
    than one format does, ``lighting_variation`` when some image's std exceeds the threshold.
    """
    return sample.agg(
        F.count_distinct("width", "height").alias("n_sizes"),
        F.array_sort(F.collect_set("format")).alias("formats"),
        F.coalesce(F.bool_or(F.col("pixel_std") > lighting_threshold), F.lit(False)).alias("lighting_variation"),
        F.count_if((F.col("width") < min_side) | (F.col("height") < min_side)).alias("n_small"),
    ).select(
        "n_sizes",
        "formats",
        (F.col("n_sizes") > max_sizes).alias("varying_sizes"),
        (F.size("formats") > 1).alias("varying_quality"),
        "lighting_variation",
        "n_small",
    )


# Below this estimate a sketch is replaced by an exact count: a few files sharing a sketch
# register would otherwise be a large relative error, and exact counting of so few values is
# cheap.
EXACT_BELOW = 1000

# The small-class list is joined by broadcast only below this many classes.
MAX_BROADCAST_CLASSES = 1_000_000


def approx_class_counts(
    files: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW, label: str = "label", key: str = "path"
) -> DataFrame:
    """``label, n_approx``: estimated distinct files per class.

    Each class gets a HyperLogLog++ sketch; repeated listings of a path fall into the same
    register, so no de-duplicating shuffle is needed and each task sends one small sketch per
    class, whatever the class size. Classes estimated below ``exact_below`` files are then
    counted exactly over their own rows only, a shuffle bounded by ``exact_below`` distinct
    paths per small class. ``rsd`` is the sketch's target relative standard deviation.
    """
    est = files.groupBy(label).agg(F.approx_count_distinct(key, rsd).alias("n_est")).cache()
    small = est.filter(F.col("n_est") < exact_below).select(label)
    if small.count() <= MAX_BROADCAST_CLASSES:
        small = F.broadcast(small)
    exact = files.join(small, label).groupBy(label).agg(F.count_distinct(key).alias("n_exact"))
    return est.join(exact, label, "left").select(
        label, F.coalesce("n_exact", "n_est").cast("bigint").alias("n_approx")
    )


def approx_unique_sizes(
    meta: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW, digest: str = "digest"
) -> DataFrame:
    """``unique_sizes_approx, unique_contents_approx`` over readable images.

    Both are sketch estimates; an estimate below ``exact_below`` is replaced by an exact count,
    which then shuffles at most that many distinct values per task. Contents are counted
    through a 64-bit digest of the bytes, so the file bytes never leave the task that read them.
    """
    spark = meta.sparkSession
    ok = readable(meta).select("width", "height", digest).cache()
    size = F.struct("width", "height")
    est = ok.agg(
        F.approx_count_distinct(size, rsd).alias("sizes"), F.approx_count_distinct(digest, rsd).alias("contents")
    ).first()
    sizes, contents = int(est["sizes"]), int(est["contents"])
    if sizes < exact_below:
        sizes = ok.select("width", "height").distinct().count()
    if contents < exact_below:
        contents = ok.select(digest).distinct().count()
    ok.unpersist()
    return spark.createDataFrame(
        [(sizes, contents)], "unique_sizes_approx bigint, unique_contents_approx bigint"
    )
