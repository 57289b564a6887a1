"""Saved network weights: validation, parameter counts and loading for scoring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.functions.logits import has_nan

# A model is broadcast to the scoring tasks only below this many parameters.
MAX_BROADCAST_PARAMS = 50_000_000


def distinct_tensors(checkpoints: DataFrame) -> DataFrame:
    """One row per (run, epoch, tensor); repeated rows collapse to one."""
    return checkpoints.dropDuplicates(["run", "epoch", "tensor"])


def parameter_counts(checkpoints: DataFrame) -> DataFrame:
    """``run, epoch, n_tensors, n_params, shapes_ok, has_nan`` per saved checkpoint."""
    rows = distinct_tensors(checkpoints)
    numel = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, x: acc * x)
    return rows.groupBy("run", "epoch").agg(
        F.count(F.lit(1)).alias("n_tensors"),
        F.sum(F.size("values")).cast("bigint").alias("n_params"),
        F.bool_and(numel == F.size("values")).alias("shapes_ok"),
        F.bool_or(has_nan("values")).alias("has_nan"),
    )


def final_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """``run, epoch`` of every run's latest saved epoch."""
    return checkpoints.groupBy("run").agg(F.max("epoch").alias("epoch"))


def load_weights(checkpoints: DataFrame, run: str, epoch: int) -> dict[str, np.ndarray]:
    """The tensors of one checkpoint as NumPy arrays, after a size check.

    A checkpoint is a few tensors whose size is fixed by the network, not by the data, so it is
    collected once and shipped to the scoring tasks in their closure.
    """
    one = distinct_tensors(checkpoints).filter((F.col("run") == run) & (F.col("epoch") == epoch))
    size = one.agg(F.sum(F.size("values"))).first()[0]
    if size is None:
        raise ValueError(f"no checkpoint for run {run!r} at epoch {epoch}")
    if size > MAX_BROADCAST_PARAMS:
        raise ValueError(f"checkpoint of {size} parameters is too large to broadcast")
    weights = {}
    for row in one.select("tensor", "shape", "values").collect():
        weights[row["tensor"]] = np.asarray(row["values"], dtype=np.float32).reshape(row["shape"])
    return weights
