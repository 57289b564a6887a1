"""Queries over the per-batch training log and the run settings.

Each function takes ``(spark, folder)``; the SQL constants state the same results in DuckDB over
views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators import history as H
from pixelfold.plans.common import table
from pixelfold.session import fresh_dir

# DuckDB: de-duplicated events, latest attempt per (run, epoch).
LATEST_EVENTS_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (phase), lower(phase) AS phase FROM batch_metrics
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT * FROM ev
QUALIFY attempt = max(attempt) OVER (PARTITION BY run, epoch)
"""

# DuckDB: one history row per (run, epoch).
HISTORY_SQL = f"""
WITH ev AS ({LATEST_EVENTS_SQL})
SELECT run, epoch::INTEGER AS epoch,
  CASE WHEN sum(n) FILTER (WHERE phase = 'train' AND loss IS NOT NULL) > 0 THEN
    sum(loss * n) FILTER (WHERE phase = 'train' AND loss IS NOT NULL)
    / sum(n) FILTER (WHERE phase = 'train' AND loss IS NOT NULL) END AS train_loss,
  CASE WHEN sum(n) FILTER (WHERE phase = 'val' AND loss IS NOT NULL) > 0 THEN
    sum(loss * n) FILTER (WHERE phase = 'val' AND loss IS NOT NULL)
    / sum(n) FILTER (WHERE phase = 'val' AND loss IS NOT NULL) END AS val_loss,
  CASE WHEN sum(n) FILTER (WHERE phase = 'val' AND n_correct IS NOT NULL) > 0 THEN
    sum(n_correct) FILTER (WHERE phase = 'val' AND n_correct IS NOT NULL)::DOUBLE
    / sum(n) FILTER (WHERE phase = 'val' AND n_correct IS NOT NULL) END AS val_acc,
  (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS epoch_seconds
FROM ev GROUP BY run, epoch
"""

# DuckDB: history with NaN metrics as NULL.
CLEAN_HISTORY_SQL = f"""
SELECT run, epoch,
  CASE WHEN NOT isnan(train_loss) THEN train_loss END AS train_loss,
  CASE WHEN NOT isnan(val_loss) THEN val_loss END AS val_loss,
  CASE WHEN NOT isnan(val_acc) THEN val_acc END AS val_acc,
  epoch_seconds
FROM ({HISTORY_SQL})
"""

TRAINING_HISTORY_FROM_LOGS_SQL = HISTORY_SQL

EPOCH_LOSS_SQL = f"""
WITH ev AS ({LATEST_EVENTS_SQL})
SELECT run, epoch::INTEGER AS epoch, phase,
  CASE WHEN sum(n) FILTER (WHERE loss IS NOT NULL) > 0 THEN
    sum(loss * n) FILTER (WHERE loss IS NOT NULL) / sum(n) FILTER (WHERE loss IS NOT NULL) END AS loss,
  sum(n) FILTER (WHERE loss IS NOT NULL)::BIGINT AS n
FROM ev GROUP BY run, epoch, phase
"""

EPOCH_ACCURACY_SQL = f"""
WITH ev AS ({LATEST_EVENTS_SQL})
SELECT run, epoch::INTEGER AS epoch, shard::INTEGER AS shard, sum(n)::BIGINT AS n,
       sum(n_correct)::BIGINT AS correct, sum(n_correct)::DOUBLE / sum(n) AS accuracy
FROM ev WHERE phase = 'val' AND n_correct IS NOT NULL
GROUP BY run, epoch, shard
"""

COMBINE_RUNS_SQL = f"""
SELECT h.run, h.epoch, c.optimizer, c.lr, c.momentum, h.train_loss, h.val_loss, h.val_acc,
       h.epoch_seconds
FROM ({HISTORY_SQL}) h JOIN run_configs c USING (run)
"""

METRIC_CURVES_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT run, epoch, 'train_loss' AS metric, train_loss AS value FROM h
UNION ALL SELECT run, epoch, 'val_loss', val_loss FROM h
UNION ALL SELECT run, epoch, 'val_acc', val_acc FROM h
"""

FINAL_ACCURACY_SQL = f"""
SELECT run, arg_max(val_acc, epoch) AS final_val_acc FROM ({HISTORY_SQL}) GROUP BY run
"""

BEST_ACCURACY_SQL = f"SELECT run, max(val_acc) AS best_val_acc FROM ({CLEAN_HISTORY_SQL}) GROUP BY run"

EPOCH_AT_THRESHOLD_SQL = f"""
SELECT run, min(epoch) FILTER (WHERE val_acc >= 0.5)::INTEGER AS epoch
FROM ({CLEAN_HISTORY_SQL}) GROUP BY run
"""

LOSS_STABILITY_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY epoch DESC) AS k FROM ({CLEAN_HISTORY_SQL})
)
SELECT run, stddev_pop(val_loss) FILTER (WHERE k <= 5) AS loss_std FROM t GROUP BY run
"""

RUN_TIMING_SQL = f"""
SELECT run, sum(epoch_seconds) AS total_seconds, sum(epoch_seconds) / count(*) AS seconds_per_epoch
FROM ({HISTORY_SQL}) GROUP BY run
"""

_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY epoch DESC) AS k FROM ({CLEAN_HISTORY_SQL})
)
SELECT run,
  100 * arg_max(val_acc, epoch) AS final_val_acc_pct,
  100 * max(val_acc) AS best_val_acc_pct,
  min(epoch) FILTER (WHERE val_acc >= 0.5)::INTEGER AS epoch_at_50,
  stddev_pop(val_loss) FILTER (WHERE k <= 5) AS loss_stability,
  sum(epoch_seconds) AS total_seconds,
  sum(epoch_seconds) / count(*) AS seconds_per_epoch
FROM t GROUP BY run
"""

RUN_LEADERBOARD_SQL = f"""
SELECT run,
  (row_number() OVER (ORDER BY best_val_acc_pct DESC NULLS LAST, run))::INTEGER AS rank,
  final_val_acc_pct, best_val_acc_pct, epoch_at_50, loss_stability, total_seconds,
  seconds_per_epoch
FROM ({_SUMMARY_SQL})
"""

LEADERBOARD_REPORT_SQL = f"""
SELECT c.run,
  (row_number() OVER (ORDER BY s.best_val_acc_pct DESC NULLS LAST, c.run))::INTEGER AS rank,
  s.final_val_acc_pct, s.best_val_acc_pct, s.epoch_at_50, s.loss_stability, s.total_seconds,
  s.seconds_per_epoch
FROM (SELECT DISTINCT run FROM run_configs) c LEFT JOIN ({_SUMMARY_SQL}) s USING (run)
"""


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return H.epoch_history(table(spark, folder, "batch_metrics"))


def epoch_loss_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.epoch_loss(table(spark, folder, "batch_metrics"))


def epoch_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.epoch_accuracy(table(spark, folder, "batch_metrics"))


def combine_runs_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.combine_runs(_history(spark, folder), table(spark, folder, "run_configs"))


def metric_curves_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.metric_curves(_history(spark, folder))


def final_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.final_accuracy(_history(spark, folder))


def best_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.best_accuracy(_history(spark, folder))


def epoch_at_threshold_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.epoch_at_threshold(_history(spark, folder), threshold=0.5)


def loss_stability_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.loss_stability(_history(spark, folder), last_n=5)


def run_timing_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_timing(_history(spark, folder))


def run_leaderboard_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_leaderboard(_history(spark, folder))


def leaderboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured run ranked by best validation accuracy."""
    return H.leaderboard_report(_history(spark, folder), table(spark, folder, "run_configs"))


def training_history_from_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: the per-batch log to one history row per (run, epoch), written as a table.

    Re-delivered events are dropped and only the latest attempt of every epoch is kept. Returns
    the written table.
    """
    out = output or fresh_dir(spark, "training_history")
    _history(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
