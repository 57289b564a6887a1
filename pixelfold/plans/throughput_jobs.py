"""How many images per second each stage of the work on pixels handles."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import model as M
from pixelfold.operators import stats as ST
from pixelfold.operators import transforms as TR
from pixelfold.operators.checkpoints import load_weights
from pixelfold.plans.common import current_image_files, table
from pixelfold.plans.image_jobs import CROP, PLACEHOLDER, RESIZE, STATS_SIZE
from pixelfold.plans.model_jobs import SCORING_RUN, final_epoch
from pixelfold.sources.images import load_images, probe_images


def decode_throughput(spark: SparkSession, folder: str, run: str = SCORING_RUN) -> DataFrame:
    """``stage, n_images, seconds, images_per_second`` of decoding, statistics, preprocessing and scoring.

    Each stage starts from the bytes of all readable images of the manifest and runs to its finished result, of which
    nothing is kept. Images are counted as they enter the stage.
    """
    checkpoints = table(spark, folder, "checkpoints")
    weights = load_weights(checkpoints, run, final_epoch(checkpoints, run))
    files = probe_images(current_image_files(spark, folder), "content").filter("readable").select("filepath", "content")

    def decoded(rows: DataFrame) -> DataFrame:
        return load_images(rows, placeholder=PLACEHOLDER, keep=["filepath"])

    def preprocessed(rows: DataFrame) -> DataFrame:
        return TR.preprocess_eval(decoded(rows), resize=RESIZE, crop=CROP)

    stages = {
        "decode": decoded,
        "statistics": lambda rows: ST.channel_stats_of_files(rows, STATS_SIZE, PLACEHOLDER),
        "preprocess": preprocessed,
        "score": lambda rows: M.score_images(preprocessed(rows), weights, CROP, keep=["filepath"]),
    }
    measured = []
    for stage, result in stages.items():
        entered, began = Observation(), time.perf_counter()
        result(files.observe(entered, F.count(F.lit(1)).alias("n"))).write.format("noop").mode("overwrite").save()
        seconds, n = time.perf_counter() - began, entered.get["n"]
        measured.append((stage, n, seconds, n / seconds))
    return spark.createDataFrame(measured, "stage string, n_images long, seconds double, images_per_second double")
