"""Jobs over a delivery of camera photos: decoded images, and the classes that a trained network sees in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.paths import label_from_path
from pixelfold.operators import model as M
from pixelfold.operators import transforms as TR
from pixelfold.operators.checkpoints import load_weights
from pixelfold.operators.splits import extended_split
from pixelfold.plans.common import SEED, table
from pixelfold.plans.image_jobs import CROP, RESIZE
from pixelfold.plans.model_jobs import SCORING_RUN, final_epoch
from pixelfold.plans.split_jobs import split_and_audit
from pixelfold.session import fresh_dir
from pixelfold.sources.camera import decode_photos
from pixelfold.sources.listing import filter_extensions, with_labels
from pixelfold.sources.versions import current_version, next_version_dir

# Folder of the delivered photos, as it appears in the listing's paths.
CAMERA_ROOT = "file:/mnt/datasets/pest_photos/cameras/"


def camera_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery's image files, sorted into class folders or not."""
    return filter_extensions(table(spark, folder, "camera_files"))


def load_camera_photos(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decodes every photo in a class folder to RGB and writes the images with their labels.

    A file that fails to load keeps its row as a black image; ``failed`` beside the images names it with the reason.
    """
    out = output or fresh_dir(spark, "camera_photos")
    sorted_files = camera_files(spark, folder).filter(label_from_path("path", CAMERA_ROOT).isNotNull())
    images, _ = decode_photos(sorted_files, f"{out}/decoded")
    images = images.withColumn("label", label_from_path("filepath", CAMERA_ROOT))
    columns = ["filepath", "label", *[c for c in images.columns if c not in ("filepath", "label")]]
    images.select(*columns).write.parquet(f"{out}/images")
    return spark.read.parquet(f"{out}/images")


def extend_split(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Adds the delivery's sorted photos to the saved 70/15/15 split; no picture changes its part.

    ``output`` is a table of versions. It starts with the split of the collection, and each delivery makes a new version with
    its photos divided among themselves. A delivery that is already in the table changes nothing.
    """
    target = output or fresh_dir(spark, "extended_split")
    version = current_version(spark, target)
    saved = spark.read.parquet(version) if version else split_and_audit(spark, folder).withColumn("is_new", F.lit(False))
    photos = with_labels(camera_files(spark, folder), CAMERA_ROOT).withColumnRenamed("path", "filepath")
    added = extended_split(saved, photos, seed=SEED).withColumn("is_new", F.lit(True)).persist()
    try:
        if version is None or not added.isEmpty():
            version = next_version_dir(spark, target)
            saved.unionByName(added).write.mode("errorifexists").parquet(version)
    finally:
        added.unpersist()
    return spark.read.parquet(version)


def run_vocabulary(spark: SparkSession, folder: str, run: str) -> list[str]:
    """The class names of one run's outputs, in order."""
    found = table(spark, folder, "run_classes").filter((F.col("run") == run) & F.col("classes").isNotNull()).select("classes").first()
    if found is None:
        raise ValueError(f"no class names for run {run!r}")
    return found["classes"]


def classify_camera_photos(spark: SparkSession, folder: str, output: str | None = None, run: str = SCORING_RUN) -> DataFrame:
    """Predicts the class of every delivered photo with a run's newest checkpoint and writes the predictions.

    ``label`` is the photo's folder, null for photos that nobody has sorted; the network doesn't see it. Files that fail to
    load keep their row without a prediction.
    """
    out = output or fresh_dir(spark, "camera_classes")
    checkpoints, classes = table(spark, folder, "checkpoints"), run_vocabulary(spark, folder, run)
    weights = load_weights(checkpoints, run, final_epoch(checkpoints, run))
    if len(classes) != len(weights["fc2.bias"]):
        raise ValueError(f"{run} scores {len(weights['fc2.bias'])} classes but names {len(classes)}")
    images, failed = decode_photos(camera_files(spark, folder), f"{out}/decoded")
    tensors = TR.preprocess_eval(images.filter("NOT is_placeholder"), resize=RESIZE, crop=CROP)
    scored = M.score_images(tensors, weights, CROP, keep=["filepath"]).withColumn("top_logit", F.array_max("logits"))
    names = F.array(*[F.lit(c) for c in classes])
    seen = scored.select("filepath", F.get(names, (F.array_position("logits", F.col("top_logit")) - 1).cast("int")).alias("pred_label"), F.col("top_logit").cast("double").alias("top_logit"))
    unseen = failed.select("filepath", F.lit(None).cast("string").alias("pred_label"), F.lit(None).cast("double").alias("top_logit"))
    rows = seen.unionByName(unseen).select("filepath", label_from_path("filepath", CAMERA_ROOT).alias("label"), "pred_label", "top_logit")
    rows.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
