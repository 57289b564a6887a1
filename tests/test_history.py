"""History and leaderboard queries against DuckDB, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import compare_with_sql
from pixelfold.operators import history as H
from pixelfold.plans import history_jobs as J

CASES = [
    ("epoch_loss", J.epoch_loss_query, J.EPOCH_LOSS_SQL, ["run", "epoch", "phase"]),
    ("epoch_accuracy", J.epoch_accuracy_query, J.EPOCH_ACCURACY_SQL, ["run", "epoch", "shard"]),
    ("combine_runs", J.combine_runs_query, J.COMBINE_RUNS_SQL, ["run", "epoch"]),
    ("metric_curves", J.metric_curves_query, J.METRIC_CURVES_SQL, ["run", "epoch", "metric"]),
    ("final_accuracy", J.final_accuracy_query, J.FINAL_ACCURACY_SQL, ["run"]),
    ("best_accuracy", J.best_accuracy_query, J.BEST_ACCURACY_SQL, ["run"]),
    ("epoch_at_threshold", J.epoch_at_threshold_query, J.EPOCH_AT_THRESHOLD_SQL, ["run"]),
    ("loss_stability", J.loss_stability_query, J.LOSS_STABILITY_SQL, ["run"]),
    ("run_timing", J.run_timing_query, J.RUN_TIMING_SQL, ["run"]),
    ("run_leaderboard", J.run_leaderboard_query, J.RUN_LEADERBOARD_SQL, ["run"]),
    ("leaderboard_report", J.leaderboard_report, J.LEADERBOARD_REPORT_SQL, ["run"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, folder, name, query, sql, key):
    compare_with_sql(query(spark, folder), duck, sql, key)


def test_history_written(spark, duck, folder, tmp_path):
    out = J.training_history_from_logs(spark, folder, str(tmp_path / "history"))
    compare_with_sql(out, duck, J.TRAINING_HISTORY_FROM_LOGS_SQL, ["run", "epoch"])


def _log(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    full = []
    for i, (run, attempt, epoch, phase, n, loss, hits) in enumerate(rows):
        ts = t0 + dt.timedelta(seconds=i)
        full.append((i if run != "dup" else 0, run, attempt, 0, epoch, phase, 0, n, loss, hits, ts, ts))
    schema = (
        "event_id bigint, run string, attempt int, shard int, epoch int, phase string, batch_idx int, "
        "n int, loss double, n_correct int, logged_at timestamp, received_at timestamp"
    )
    return spark.createDataFrame(full, schema)


def test_size_weighted_loss_and_latest_attempt(spark):
    rows = [
        ("r", 1, 1, "train", 32, 1.0, None),
        ("r", 1, 1, "TRAIN", 8, 3.0, None),
        ("r", 1, 1, "val", 10, 2.0, 5),
        ("r", 1, 2, "val", 10, 9.0, 1),
        ("r", 2, 2, "val", 10, 4.0, 7),
        ("r", 2, 2, "Val", 10, None, None),
    ]
    h = {(r["run"], r["epoch"]): r for r in H.epoch_history(_log(spark, rows)).collect()}
    assert math.isclose(h[("r", 1)]["train_loss"], 1.4)
    assert h[("r", 1)]["val_acc"] == 0.5
    assert h[("r", 2)]["val_loss"] == 4.0 and h[("r", 2)]["val_acc"] == 0.7
    assert h[("r", 2)]["train_loss"] is None


def test_duplicate_events_count_once(spark):
    rows = [("dup", 1, 1, "val", 10, 1.0, 10), ("dup", 1, 1, "val", 10, 1.0, 10)]
    h = H.epoch_history(_log(spark, rows)).collect()
    assert len(h) == 1 and h[0]["val_acc"] == 1.0


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "run string, epoch int, train_loss double, val_loss double, val_acc double, epoch_seconds double"
    )


def test_threshold_and_stability(spark):
    rows = [("a", e + 1, 1.0, v, acc, 1.0) for e, (v, acc) in enumerate([(5.0, 0.2), (0.9, 0.5), (0.8, 0.4), (0.7, 0.4), (0.6, 0.4), (0.5, 0.4)])]
    rows += [("b", 1, 1.0, 2.0, 0.1, 2.0), ("b", 2, 1.0, 1.0, 0.2, 4.0)]
    rows += [("nan", 1, float("nan"), float("nan"), float("nan"), 1.0)]
    hist = _history(spark, rows)
    at = {r["run"]: r["epoch"] for r in H.epoch_at_threshold(hist, 0.5).collect()}
    assert at == {"a": 2, "b": None, "nan": None}
    std = {r["run"]: r["loss_std"] for r in H.loss_stability(hist, 5).collect()}
    assert math.isclose(std["a"], 0.141421356, rel_tol=1e-6) and math.isclose(std["b"], 0.5)
    assert std["nan"] is None
    timing = {r["run"]: r["seconds_per_epoch"] for r in H.run_timing(hist).collect()}
    assert timing["b"] == 3.0


def test_leaderboard_sorts_numbers_not_text(spark):
    rows = [("x", 1, 1.0, 1.0, 0.095, 1.0), ("y", 1, 1.0, 1.0, 0.85, 1.0), ("z", 1, 1.0, 1.0, 1.0, 1.0)]
    rows += [("nan", 1, 1.0, 1.0, float("nan"), 1.0)]
    board = H.run_leaderboard(_history(spark, rows)).orderBy("rank").collect()
    assert [r["run"] for r in board] == ["z", "y", "x", "nan"]
    assert board[-1]["best_val_acc_pct"] is None
