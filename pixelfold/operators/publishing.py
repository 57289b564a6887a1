"""Choosing the model to publish: the best run whose saved weights are sound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.operators.checkpoints import distinct_tensors
from pixelfold.operators.history import best_accuracy


def sound_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """``run, epoch`` of every run whose newest checkpoint has only finite values, as many per tensor as its shape says."""
    rows = distinct_tensors(checkpoints)
    newest = rows.groupBy("run").agg(F.max("epoch").alias("epoch"))
    size = F.aggregate("shape", F.lit(1).cast("bigint"), lambda n, side: n * side)
    finite = F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    sound = F.coalesce((size == F.size("values")) & finite, F.lit(False))
    return rows.join(newest, ["run", "epoch"]).groupBy("run", "epoch").agg(F.bool_and(sound).alias("sound")).filter("sound").drop("sound")


def best_model(history: DataFrame, checkpoints: DataFrame, run_classes: DataFrame) -> DataFrame:
    """The tensors of the best run's newest checkpoint: ``run, epoch, tensor, shape, values, classes, best_val_acc``.

    Runs without a validation accuracy, class names or sound weights don't take part. The highest accuracy at any epoch
    wins, of equal ones the run that sorts first. Without any such run there are no rows.
    """
    names = run_classes.filter("classes IS NOT NULL").groupBy("run").agg(F.first("classes").alias("classes"))
    candidates = best_accuracy(history).filter("best_val_acc IS NOT NULL").join(sound_checkpoints(checkpoints), "run").join(names, "run")
    # One row per run: a short list.
    best = candidates.orderBy(F.desc("best_val_acc"), "run").limit(1)
    tensors = distinct_tensors(checkpoints).select("run", "epoch", "tensor", "shape", "values")
    return tensors.join(F.broadcast(best), ["run", "epoch"]).select("run", F.col("epoch").cast("int"), "tensor", "shape", "values", "classes", "best_val_acc")
