"""Queries and jobs over decoded pixels: loading, transforms, statistics and preprocessing.

Each function takes ``(spark, folder)``. The collection's photos are thumbnails, so the
preprocessing sizes are scaled down from full-size photos: shorter side 36 (256 for photos) and
crop 32 (224). Channel statistics keep the 256 x 256 squash of full-size preprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions import imaging as K
from pixelfold.operators import splits as S
from pixelfold.operators import stats as ST
from pixelfold.operators import transforms as TR
from pixelfold.plans.common import SEED, current_image_files, image_manifest, table
from pixelfold.session import checkpoint_root, fresh_dir
from pixelfold.sources.images import load_images

RESIZE = 36
CROP = 32
STATS_SIZE = (256, 256)
PLACEHOLDER = 224


def decoded(spark: SparkSession, folder: str, on_error: str = "placeholder") -> DataFrame:
    """Every manifest image as RGB, black placeholders for undecodable files."""
    return load_images(current_image_files(spark, folder), on_error=on_error, placeholder=PLACEHOLDER)


def load_images_query(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: decode every manifest image and persist the pixel table."""
    out = output or fresh_dir(spark, "decoded_images")
    decoded(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def to_tensor_query(spark: SparkSession, folder: str) -> DataFrame:
    return TR.to_tensor(decoded(spark, folder)).select("filepath", "shape", "values")


def normalize_query(spark: SparkSession, folder: str) -> DataFrame:
    t = TR.to_tensor(decoded(spark, folder)).select("filepath", "shape", "values")
    return TR.normalize(t, TR.DEFAULT_MEAN, TR.DEFAULT_STD)


def denormalize_query(spark: SparkSession, folder: str) -> DataFrame:
    return TR.denormalize(normalize_query(spark, folder), TR.DEFAULT_MEAN, TR.DEFAULT_STD)


def center_crop_query(spark: SparkSession, folder: str) -> DataFrame:
    return TR.center_crop(decoded(spark, folder), CROP).select("filepath", "height", "width", "data")


def resize_shorter_side_query(spark: SparkSession, folder: str) -> DataFrame:
    return TR.resize_shorter_side(decoded(spark, folder), RESIZE).select("filepath", "height", "width", "data")


def resize_exact_query(spark: SparkSession, folder: str) -> DataFrame:
    return TR.resize_exact(decoded(spark, folder), CROP, CROP).select("filepath", "height", "width", "data")


def random_horizontal_flip_query(spark: SparkSession, folder: str) -> DataFrame:
    out = TR.random_horizontal_flip(decoded(spark, folder), seed=SEED, epoch=0, p=0.5)
    return out.select("filepath", "flipped", "data")


def random_resized_crop_query(spark: SparkSession, folder: str) -> DataFrame:
    out = TR.random_resized_crop(decoded(spark, folder), CROP, seed=SEED, epoch=1)
    return out.select("filepath", "height", "width", "data")


def apply_transforms_query(spark: SparkSession, folder: str) -> DataFrame:
    """A composed list of caller steps: shorter-side resize, centre crop and a mirror."""
    steps = [TR.shorter_side_step(RESIZE), TR.center_crop_step(CROP), lambda img, row: K.hflip(img)]
    return TR.apply_transforms(decoded(spark, folder), steps).select("filepath", "height", "width", "data")


def channel_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every manifest image (placeholders included) after a 256 x 256 resize."""
    return ST.channel_stats_of_files(current_image_files(spark, folder), STATS_SIZE, PLACEHOLDER)


def approx_channel_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of decodable images at native size.

    The sums are exact and cost one decode per file, well inside the allowed error.
    """
    return ST.channel_stats_of_files(current_image_files(spark, folder), None, None)


def stats_cache_dir(spark: SparkSession) -> str:
    """A stable cache folder under the shared checkpoint folder, reused across runs."""
    return f"{checkpoint_root(spark)}/pixelfold/channel_stats_cache"


def cached_channel_stats_query(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    files = current_image_files(spark, folder).select("filepath", "modification_time", "content")
    listed = image_manifest(spark, folder)
    return ST.cached_channel_stats(files, cache or stats_cache_dir(spark), STATS_SIZE, PLACEHOLDER, listed)


# DuckDB: saved channel statistics of every run, or the defaults for photos.
CHANNEL_STATS_OR_DEFAULT_SQL = """
SELECT r.run, c.channel::INTEGER AS channel,
       CASE WHEN s.run IS NULL THEN [0.485, 0.456, 0.406]::DOUBLE[] ELSE s.mean END[c.channel + 1] AS mean,
       CASE WHEN s.run IS NULL THEN [0.229, 0.224, 0.225]::DOUBLE[] ELSE s.std END[c.channel + 1] AS std,
       s.run IS NULL AS is_default
FROM (SELECT DISTINCT run FROM run_configs) r
CROSS JOIN (SELECT unnest([0, 1, 2]) AS channel) c
LEFT JOIN (SELECT DISTINCT * FROM saved_stats WHERE mean IS NOT NULL AND std IS NOT NULL) s ON s.run = r.run
"""


def channel_stats_or_default_query(spark: SparkSession, folder: str) -> DataFrame:
    """The channel statistics that each run normalizes with: its saved ones if whole, else the defaults."""
    return ST.run_stats_or_default(table(spark, folder, "run_configs"), table(spark, folder, "saved_stats"))


def split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows with their 70/15/15 split and file bytes.

    The split is made on metadata. What reaches the rows with bytes is where each class's parts end.
    """
    splits = S.train_val_test_split(image_manifest(spark, folder).select("filepath", "label"), seed=SEED)
    bounds = S.split_bounds(splits, seed=SEED)
    target = fresh_dir(spark, "split_bounds")
    bounds.write.parquet(target)
    return S.with_split(current_image_files(spark, folder), spark.read.schema(bounds.schema).parquet(target), seed=SEED)


def training_channel_stats(spark: SparkSession, folder: str, cache: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """Statistics of the training split after a 256 x 256 resize, cached by the train set's fingerprint.

    ``files`` may give the result of :func:`split_files` where a job needs it anyway.
    """
    train = (split_files(spark, folder) if files is None else files).filter(F.col("split") == "train")
    files = train.select("filepath", "modification_time", "content")
    listed = train.select("filepath", "modification_time")
    stats = ST.cached_channel_stats(files, cache or stats_cache_dir(spark), STATS_SIZE, PLACEHOLDER, listed)
    return stats.select(*ST.STATS_COLUMNS)


def flag_lighting_variation_query(spark: SparkSession, folder: str, threshold: float = 80.0) -> DataFrame:
    """Population std of the stored samples of multi-band images, flagged above ``threshold``."""
    imgs = load_images(current_image_files(spark, folder), on_error="drop", keep=["filepath"], stored_stats=True)
    multi = imgs.filter(F.col("stored_bands") > 1)
    mean = F.col("stored_sum") / F.col("stored_count")
    std = F.sqrt(F.greatest(F.col("stored_sumsq") / F.col("stored_count") - mean * mean, F.lit(0.0)))
    return multi.select("filepath", std.alias("pixel_std")).withColumn(
        "high_variation", F.col("pixel_std") > threshold
    )


def preprocessing_preview_query(spark: SparkSession, folder: str) -> DataFrame:
    """The collection's first image before and after preprocessing. Only that file is decoded."""
    first = image_manifest(spark, folder).agg(F.min("filepath")).first()[0]
    files = current_image_files(spark, folder).filter(F.col("filepath") == F.lit(first))
    return TR.preprocessing_preview(load_images(files, placeholder=PLACEHOLDER), TR.DEFAULT_MEAN, TR.DEFAULT_STD, RESIZE, CROP)


def preprocess_eval_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test rows, resized, centre-cropped and normalized by training statistics."""
    files = split_files(spark, folder)
    mean, std = ST.stats_lists(training_channel_stats(spark, folder, files=files))
    rows = files.filter(F.col("split") != "train")
    images = load_images(rows, placeholder=PLACEHOLDER, keep=["filepath", "label", "split"])
    return TR.preprocess_eval(images, mean, std, RESIZE, CROP)


def preprocess_train_query(spark: SparkSession, folder: str, epoch: int = 1) -> DataFrame:
    """Training rows with a fresh seeded crop and flip for ``epoch``, normalized."""
    files = split_files(spark, folder)
    mean, std = ST.stats_lists(training_channel_stats(spark, folder, files=files))
    rows = files.filter(F.col("split") == "train")
    images = load_images(rows, placeholder=PLACEHOLDER, keep=["filepath", "label"])
    return TR.preprocess_train(images, mean, std, CROP, seed=SEED, epoch=epoch)


def prepare_eval_tensors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: write the preprocessed validation and test tensors as a table for scoring."""
    out = output or fresh_dir(spark, "eval_tensors")
    preprocess_eval_query(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
