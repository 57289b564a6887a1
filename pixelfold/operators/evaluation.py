"""Metrics over classifier outputs: predictions, losses and accuracies.

Every operator works on rows of ``run, path, label_idx, logits`` and stays in built-in Spark
expressions (array functions and aggregates), so scoring tables of any size are reduced with a
partial-plus-final aggregation keyed by run or class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.functions.logits import argmax, cross_entropy, has_nan
from pixelfold.functions.paths import label_from_path
from pixelfold.operators.labels import vocabulary_index, vocabulary_label


def scored_rows(logged: DataFrame, root: str, classes: Sequence[str]) -> DataFrame:
    """Logged outputs once each, with ``label`` and ``label_idx`` from the file's class folder.

    A retried scoring task repeats whole rows; those collapse to one. Scores whose length
    differs from the vocabulary's fail the job: their positions would name the wrong classes. The
    check sits in ``logits``, which every metric reads.
    """
    rows = logged.distinct().withColumn("label", label_from_path("path", root))
    n = len(classes)
    wrong = F.col("logits").isNotNull() & (F.size("logits") != n)
    message = F.concat(
        F.lit("logits hold "), F.size("logits").cast("string"), F.lit(f" scores but the class vocabulary has {n} names")
    )
    checked = F.when(wrong, F.raise_error(message).cast("array<float>")).otherwise(F.col("logits"))
    return rows.withColumn("logits", checked).withColumn("label_idx", vocabulary_index("label", classes))


def newest_scores(scored: DataFrame) -> DataFrame:
    """One row per ``run, path``: a retry may have logged other scores for the same picture.

    The latest ``scored_at`` wins; ties go to the later epoch, then to the greater logits.
    """
    newest = F.max(F.struct("scored_at", "epoch", "logits", "label", "label_idx")).alias("newest")
    return scored.groupBy("run", "path").agg(newest).select("run", "path", "newest.*")


def predict_class(scored: DataFrame) -> DataFrame:
    """Adds ``pred_idx``: position of the largest logit; NULL for NULL or NaN scores."""
    return scored.withColumn("pred_idx", argmax("logits"))


def with_loss(scored: DataFrame) -> DataFrame:
    """Adds ``loss``: the cross-entropy of the logits against ``label_idx``."""
    return scored.withColumn("loss", cross_entropy("logits", "label_idx"))


def with_hit(scored: DataFrame) -> DataFrame:
    """Adds ``hit``: the top-1 prediction is the label; a NaN score is always a miss."""
    hit = (argmax("logits") == F.col("label_idx")) & ~has_nan("logits")
    return scored.withColumn("hit", F.coalesce(hit, F.lit(False)))


def accuracy(scored: DataFrame, by: Sequence[str] = ("run",)) -> DataFrame:
    """``by..., n, correct, accuracy`` over rows with scores."""
    rows = with_hit(scored.filter(F.col("logits").isNotNull()))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("correct")
    )
    return agg.withColumn("accuracy", F.col("correct") / F.col("n"))


def evaluate_scores(scored: DataFrame, by: Sequence[str] = ("run",)) -> DataFrame:
    """``by..., n, loss, accuracy``: rows, mean cross-entropy and top-1 accuracy."""
    rows = with_hit(with_loss(scored.filter(F.col("logits").isNotNull())))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("loss"),
        F.count_if("hit").alias("correct"),
    )
    return agg.select(*by, "n", "loss", (F.col("correct") / F.col("n")).alias("accuracy"))


def decode_predictions(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """``run, path, pred_idx, pred_label`` for every run and path with usable scores."""
    rows = scored.filter(F.col("logits").isNotNull() & ~has_nan("logits"))
    rows = predict_class(newest_scores(rows))
    return rows.select("run", "path", "pred_idx", vocabulary_label("pred_idx", classes).alias("pred_label"))


def class_confusion(logged: DataFrame, run_classes: DataFrame, root: str) -> DataFrame:
    """``run, label, pred_label, n, share``: how often a run takes one class for another.

    ``run_classes`` has ``run`` and ``classes``, the names of the run's outputs in order. Runs
    without such a list and rows without usable scores are left out. ``share`` is the part of the
    run's rows of that label.
    """
    rows = logged.distinct().filter(F.col("logits").isNotNull() & ~has_nan("logits"))
    names = run_classes.filter("classes is not null").distinct()
    rows = rows.join(names, "run").select(
        "run", label_from_path("path", root).alias("label"), F.get("classes", argmax("logits")).alias("pred_label")
    )
    counts = rows.groupBy("run", "label", "pred_label").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("run", "label")))


def compare_runs(logged: DataFrame, run_classes: DataFrame, root: str, critical: float = 3.841) -> DataFrame:
    """``run_a, run_b, n, only_a, only_b, acc_diff, chi2, differs`` for every two runs that scored a common picture.

    This is McNemar's test on paired predictions: ``only_a`` and ``only_b`` count the pictures that one run alone names
    rightly, and ``critical`` is the value of chi-square beyond which the difference isn't chance (5% by default). A run that
    scored a picture several times must be right every time. Rows without usable scores, runs without class names and
    pictures in no class folder are left out.

    Pictures with the same outcome in the same runs are counted together first, so pairs of runs are formed once for each
    pattern of outcomes instead of once for each picture.
    """
    usable = F.size("logits") > 0
    rows = logged.filter(usable & ~F.exists("logits", lambda x: x.isNull() | F.isnan(x))).withColumn("label", label_from_path("path", root))
    names = run_classes.filter("classes is not null").distinct()
    right = F.coalesce(F.get("classes", argmax("logits")) == F.col("label"), F.lit(False))
    outcomes = rows.filter("label is not null").join(names, "run").groupBy("path", "run").agg(F.min(right).alias("right"))
    patterns = outcomes.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("run", "right"))).alias("runs"))
    patterns = patterns.groupBy("runs").agg(F.count("*").alias("n"))
    first = patterns.select("runs", "n", F.posexplode("runs").alias("place", "a"))
    pairs = first.select("n", "a", F.explode(F.slice("runs", F.col("place") + 2, F.size("runs"))).alias("b"))
    only = lambda one, other: F.sum(F.when(F.col(f"{one}.right") & ~F.col(f"{other}.right"), F.col("n")).otherwise(0))
    counts = pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.sum("n").alias("n"), only("a", "b").alias("only_a"), only("b", "a").alias("only_b")
    )
    gap, either = F.col("only_a") - F.col("only_b"), F.col("only_a") + F.col("only_b")
    chi2 = F.when(either > 0, gap * gap / either).otherwise(0.0)
    return counts.withColumn("acc_diff", gap / F.col("n")).withColumn("chi2", chi2).withColumn("differs", F.col("chi2") > critical)
