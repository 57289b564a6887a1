"""Pictures that are listed under several names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that share the copies of one picture.
SHARES = 64


def duplicate_report(pictures: DataFrame, shares: int = SHARES) -> DataFrame:
    """Every path whose picture has another: ``filepath, label, first_filepath, n_paths, n_labels, in_other_class``.

    ``pictures`` has one row per path, ``filepath, label, digest``, where equal digests mean equal bytes. Copies are counted
    per picture and class before any of their rows meet, and the counts are dealt to ``shares`` tasks per picture, so a
    picture with a million copies is no burden for one task.
    """
    per_class = pictures.groupBy("digest", "label").agg(F.min("filepath").alias("first"), F.count("*").alias("n"))
    copied = per_class.groupBy("digest").agg(F.min("first").alias("first_filepath"), F.sum("n").alias("n_paths"), F.count("*").alias("n_labels")).filter("n_paths > 1")
    dealt = copied.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    shared = pictures.withColumn("share", F.pmod(F.hash("filepath"), F.lit(shares)))
    return shared.join(dealt, ["digest", "share"]).select(
        "filepath", "label", "first_filepath", "n_paths", "n_labels", (F.col("n_labels") > 1).alias("in_other_class")
    )
