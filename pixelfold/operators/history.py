"""Training histories from per-batch logs, and the run comparisons built on them.

The batch log holds one row per (run, attempt, worker, epoch, phase, mini-batch). Delivery is at
least once, so a re-delivered event repeats the whole row; a restarted run logs some epochs in
two attempts, and only the latest attempt of an epoch counts. The log is de-duplicated once by
``event_id`` (a uniform key, so no task gets a hot group), then reduced by a partial-plus-final
aggregation to one row per (run, epoch, attempt, phase, shard). Everything after that works on
this small table: picking the latest attempt, combining phases and workers, ranking runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("run", "epoch", "train_loss", "val_loss", "val_acc", "epoch_seconds")
METRICS = ("train_loss", "val_loss", "val_acc")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def batch_partials(batches: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per (run, epoch, attempt, phase, shard) of the de-duplicated log.

    Sums are kept separately for rows with a loss and rows with a hit count, so the final ratios
    skip NULLs exactly as a per-row filter would; a NaN loss propagates into its sum. Pass
    ``deduplicate=False`` for events that are already unique by ``event_id``.
    """
    events = batches.dropDuplicates(["event_id"]) if deduplicate else batches
    has_loss = F.col("loss").isNotNull()
    has_hits = F.col("n_correct").isNotNull()
    return events.groupBy(
        "run", "epoch", "attempt", F.lower("phase").alias("phase"), "shard"
    ).agg(
        F.sum(F.when(has_loss, F.col("loss") * F.col("n"))).alias("loss_sum"),
        F.sum(F.when(has_loss, F.col("n"))).alias("loss_n"),
        F.sum(F.when(has_hits, F.col("n_correct"))).alias("hits"),
        F.sum(F.when(has_hits, F.col("n"))).alias("hits_n"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Folds partials of disjoint event sets (for example one set per stream micro-batch)."""
    return partials.groupBy("run", "epoch", "attempt", "phase", "shard").agg(
        F.sum("loss_sum").alias("loss_sum"),
        F.sum("loss_n").alias("loss_n"),
        F.sum("hits").alias("hits"),
        F.sum("hits_n").alias("hits_n"),
        F.min("first_logged").alias("first_logged"),
        F.max("last_logged").alias("last_logged"),
    )


def latest_attempt(partials: DataFrame) -> DataFrame:
    """Keeps the partials of the highest attempt of every (run, epoch)."""
    w = Window.partitionBy("run", "epoch")
    return partials.withColumn("_top", F.max("attempt").over(w)).filter(
        F.col("attempt") == F.col("_top")
    ).drop("_top")


def history_from_partials(partials: DataFrame) -> DataFrame:
    """``run, epoch, train_loss, val_loss, val_acc, epoch_seconds`` from latest-attempt partials."""
    latest = latest_attempt(partials)
    train = F.col("phase") == "train"
    val = F.col("phase") == "val"
    agg = latest.groupBy("run", "epoch").agg(
        F.sum(F.when(train, F.col("loss_sum"))).alias("tl"),
        F.sum(F.when(train, F.col("loss_n"))).alias("tn"),
        F.sum(F.when(val, F.col("loss_sum"))).alias("vl"),
        F.sum(F.when(val, F.col("loss_n"))).alias("vn"),
        F.sum(F.when(val, F.col("hits"))).alias("vh"),
        F.sum(F.when(val, F.col("hits_n"))).alias("vhn"),
        F.min("first_logged").alias("t0"),
        F.max("last_logged").alias("t1"),
    )
    seconds = (F.unix_micros("t1") - F.unix_micros("t0")) / 1_000_000.0
    return agg.select(
        "run",
        F.col("epoch").cast("int"),
        _ratio(F.col("tl"), F.col("tn")).cast("double").alias("train_loss"),
        _ratio(F.col("vl"), F.col("vn")).cast("double").alias("val_loss"),
        _ratio(F.col("vh").cast("double"), F.col("vhn")).alias("val_acc"),
        seconds.cast("double").alias("epoch_seconds"),
    )


def epoch_history(batches: DataFrame) -> DataFrame:
    """One history row per (run, epoch) present in the batch log."""
    return history_from_partials(batch_partials(batches))


def epoch_loss(batches: DataFrame) -> DataFrame:
    """Size-weighted mean loss per (run, epoch, phase): ``sum(loss * n) / sum(n)``."""
    latest = latest_attempt(batch_partials(batches))
    agg = latest.groupBy("run", "epoch", "phase").agg(
        F.sum("loss_sum").alias("ls"), F.sum("loss_n").alias("n")
    )
    return agg.select(
        "run",
        F.col("epoch").cast("int"),
        "phase",
        _ratio(F.col("ls"), F.col("n")).cast("double").alias("loss"),
        F.col("n").cast("bigint"),
    )


def epoch_accuracy(batches: DataFrame) -> DataFrame:
    """Validation accuracy per (run, epoch, shard), to spot a lagging worker."""
    latest = latest_attempt(batch_partials(batches)).filter(
        (F.col("phase") == "val") & F.col("hits_n").isNotNull()
    )
    agg = latest.groupBy("run", "epoch", "shard").agg(
        F.sum("hits_n").alias("n"), F.sum("hits").alias("correct")
    )
    return agg.select(
        "run",
        F.col("epoch").cast("int"),
        F.col("shard").cast("int"),
        F.col("n").cast("bigint"),
        F.col("correct").cast("bigint"),
        _ratio(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
    )


def nan_as_null(history: DataFrame, columns=METRICS) -> DataFrame:
    """Replaces NaN metrics by NULL, so a diverged run reaches no threshold and tops no ranking."""
    out = history
    for c in columns:
        out = out.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    return out


def combine_runs(history: DataFrame, configs: DataFrame) -> DataFrame:
    """Every history row with its run's optimizer, rate and momentum."""
    cfg = configs.select("run", "optimizer", "lr", "momentum")
    return history.join(F.broadcast(cfg), "run").select(
        "run", "epoch", "optimizer", "lr", "momentum", *HISTORY_COLUMNS[2:]
    )


def metric_curves(history: DataFrame, metrics=METRICS) -> DataFrame:
    """Long series ``run, epoch, metric, value``: the data behind comparison plots."""
    return history.unpivot(["run", "epoch"], list(metrics), "metric", "value").select(
        "run", "epoch", "metric", F.col("value").cast("double")
    )


def final_accuracy(history: DataFrame) -> DataFrame:
    """``run, final_val_acc``: accuracy at each run's greatest epoch."""
    return history.groupBy("run").agg(F.max_by("val_acc", "epoch").alias("final_val_acc"))


def best_accuracy(history: DataFrame) -> DataFrame:
    """``run, best_val_acc``: the highest non-NaN accuracy of each run."""
    return nan_as_null(history).groupBy("run").agg(F.max("val_acc").alias("best_val_acc"))


def epoch_at_threshold(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``run, epoch``: the first epoch whose accuracy is at or above ``threshold``."""
    h = nan_as_null(history)
    return h.groupBy("run").agg(
        F.min(F.when(F.col("val_acc") >= threshold, F.col("epoch"))).cast("int").alias("epoch")
    )


def loss_stability(history: DataFrame, last_n: int = 5) -> DataFrame:
    """``run, loss_std``: population std of the validation loss over the last ``last_n`` epochs."""
    h = nan_as_null(history)
    w = Window.partitionBy("run").orderBy(F.desc("epoch"))
    tail = h.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= last_n)
    return tail.groupBy("run").agg(F.stddev_pop("val_loss").alias("loss_std"))


def run_timing(history: DataFrame) -> DataFrame:
    """``run, total_seconds, seconds_per_epoch``, dividing by each run's own epoch count."""
    agg = history.groupBy("run").agg(
        F.sum("epoch_seconds").alias("total_seconds"), F.count(F.lit(1)).alias("_e")
    )
    return agg.select(
        "run", "total_seconds", (F.col("total_seconds") / F.col("_e")).alias("seconds_per_epoch")
    )


def run_summary(history: DataFrame, threshold: float = 0.5, last_n: int = 5) -> DataFrame:
    """One row per run with every leaderboard measure, in one pass over the history."""
    h = nan_as_null(history)
    w = Window.partitionBy("run").orderBy(F.desc("epoch"))
    h = h.withColumn("_k", F.row_number().over(w))
    agg = h.groupBy("run").agg(
        F.max_by("val_acc", "epoch").alias("final_val_acc"),
        F.max("val_acc").alias("best_val_acc"),
        F.min(F.when(F.col("val_acc") >= threshold, F.col("epoch"))).cast("int").alias("epoch_at_50"),
        F.stddev_pop(F.when(F.col("_k") <= last_n, F.col("val_loss"))).alias("loss_stability"),
        F.sum("epoch_seconds").alias("total_seconds"),
        F.count(F.lit(1)).alias("_e"),
    )
    return agg.select(
        "run",
        (F.col("final_val_acc") * 100).alias("final_val_acc_pct"),
        (F.col("best_val_acc") * 100).alias("best_val_acc_pct"),
        "epoch_at_50",
        "loss_stability",
        "total_seconds",
        (F.col("total_seconds") / F.col("_e")).alias("seconds_per_epoch"),
    )


LEADERBOARD_COLUMNS = (
    "run",
    "rank",
    "final_val_acc_pct",
    "best_val_acc_pct",
    "epoch_at_50",
    "loss_stability",
    "total_seconds",
    "seconds_per_epoch",
)


def _ranked(summary: DataFrame) -> DataFrame:
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("best_val_acc_pct"), F.asc("run"))
    return summary.withColumn("rank", F.row_number().over(w).cast("int")).select(*LEADERBOARD_COLUMNS)


def run_leaderboard(history: DataFrame, threshold: float = 0.5, last_n: int = 5) -> DataFrame:
    """Runs ranked by best accuracy as numbers, NULLs last, ties by run; one row per run.

    The ranking window has no partition key; it runs over the per-run summary, one row per run.
    """
    return _ranked(run_summary(history, threshold, last_n))


def leaderboard_report(history: DataFrame, configs: DataFrame, threshold: float = 0.5, last_n: int = 5) -> DataFrame:
    """The leaderboard over every configured run, including runs that logged nothing."""
    summary = run_summary(history, threshold, last_n)
    runs = configs.select("run").distinct()
    return _ranked(runs.join(summary, "run", "left"))
