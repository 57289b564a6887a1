"""Streaming history and class counts: duplicates, late events, rewrites and restarts."""

from __future__ import annotations

import datetime as dt
import math

from pixelfold.operators import history as H
from pixelfold.sources.listing import LISTING_SCHEMA
from pixelfold.streaming import class_counts as CC
from pixelfold.streaming import epoch_metrics as EM

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _event(eid, run, attempt, epoch, phase, batch, n, loss, hits, logged_min, received_min, shard=0):
    return (eid, run, attempt, shard, epoch, phase, batch, n, loss, hits, _at(logged_min), _at(received_min))


# Made-up batch log: a re-delivered event, a mixed-case phase, an event 5 hours late, an epoch
# redone by a second attempt, a NULL loss and a NULL hit count.
EVENTS = [
    [
        _event(1, "r", 1, 1, "train", 0, 32, 2.0, None, 0, 0.1),
        _event(2, "r", 1, 1, "train", 1, 8, 1.0, None, 1, 1.1),
        _event(3, "r", 1, 1, "val", 0, 10, 1.5, 5, 2, 2.1),
        _event(3, "r", 1, 1, "val", 0, 10, 1.5, 5, 2, 2.1),
        _event(4, "r", 1, 2, "Train", 0, 32, 3.0, None, 60, 60.1),
    ],
    [
        _event(4, "r", 1, 2, "Train", 0, 32, 3.0, None, 60, 60.1),
        _event(5, "r", 2, 2, "train", 0, 32, 0.5, None, 120, 120.1),
        _event(6, "r", 2, 2, "VAL", 0, 16, None, 4, 121, 121.1),
        _event(7, "r", 2, 2, "val", 1, 4, 2.0, None, 122, 122.1),
        _event(8, "r", 1, 1, "val", 1, 10, 0.5, 10, 3, 303.0),
    ],
]


def _land_events(spark, folder, rows):
    spark.createDataFrame(rows, EM.BATCH_LOG_SCHEMA).coalesce(1).write.parquet(folder)


def _history(spark, output):
    return {(r["run"], r["epoch"]): r.asDict() for r in EM.read_history(spark, output).collect()}


def test_history_stream_survives_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land_events(spark, f"{landing}/a", EVENTS[0])
    EM.start_epoch_history(EM.read_batch_log_stream(spark, f"{landing}/*"), out, ckpt).awaitTermination()
    first = _history(spark, out)
    assert first[("r", 1)]["train_loss"] == (2.0 * 32 + 1.0 * 8) / 40
    _land_events(spark, f"{landing}/b", EVENTS[1])
    EM.start_epoch_history(EM.read_batch_log_stream(spark, f"{landing}/*"), out, ckpt).awaitTermination()
    got = _history(spark, out)
    e1, e2 = got[("r", 1)], got[("r", 2)]
    assert e1["val_loss"] == (1.5 * 10 + 0.5 * 10) / 20
    assert e1["val_acc"] == 15 / 20
    assert e1["epoch_seconds"] == 180.0
    assert e2["train_loss"] == 0.5
    assert e2["val_loss"] == 2.0
    assert e2["val_acc"] == 4 / 16
    assert e2["epoch_seconds"] == 120.0
    static = spark.createDataFrame(EVENTS[0] + EVENTS[1], EM.BATCH_LOG_SCHEMA)
    batch = {(r["run"], r["epoch"]): r.asDict() for r in H.epoch_history(static).collect()}
    assert got == batch


def test_history_stream_replayed_file_counts_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land_events(spark, f"{landing}/a", EVENTS[0])
    EM.start_epoch_history(EM.read_batch_log_stream(spark, f"{landing}/*"), out, ckpt).awaitTermination()
    before = _history(spark, out)
    # the same events delivered again in a new file
    _land_events(spark, f"{landing}/again", EVENTS[0])
    EM.start_epoch_history(EM.read_batch_log_stream(spark, f"{landing}/*"), out, ckpt).awaitTermination()
    assert _history(spark, out) == before


def test_history_stream_compacts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(EVENTS + EVENTS[:1]):
        _land_events(spark, f"{landing}/{i}", rows)
    stream = EM.read_batch_log_stream(spark, f"{landing}/*", files_per_trigger=1)
    EM.start_epoch_history(stream, out, ckpt, compact_every=2).awaitTermination()
    static = spark.createDataFrame(EVENTS[0] + EVENTS[1], EM.BATCH_LOG_SCHEMA)
    batch = {(r["run"], r["epoch"]): r.asDict() for r in H.epoch_history(static).collect()}
    assert _history(spark, out) == batch
    assert (tmp_path / "out" / "compacted" / "v=00000001" / "_SUCCESS").exists()


def test_history_stream_keeps_nan(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = [_event(1, "d", 1, 1, "train", 0, 32, float("nan"), None, 0, 0), _event(2, "d", 1, 1, "train", 1, 32, 1.0, None, 1, 1)]
    _land_events(spark, f"{landing}/a", rows)
    EM.start_epoch_history(EM.read_batch_log_stream(spark, f"{landing}/*"), out, ckpt).awaitTermination()
    assert math.isnan(_history(spark, out)[("d", 1)]["train_loss"])


ROOT = "file:/data/photos/"


def _land_files(spark, folder, rows):
    spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.parquet(folder)


def test_class_counts_count_each_path_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up listing rows: a path listed twice, a text file and a root-level image.
    _land_files(spark, f"{landing}/a", [
        (ROOT + "Ant/a.png", _at(0), 1, b"a"),
        (ROOT + "Ant/a.png", _at(0), 1, b"a"),
        (ROOT + "Ant/b.JPEG", _at(0), 1, b"b"),
        (ROOT + "Bee/x/c.bmp", _at(0), 1, b"c"),
        (ROOT + "Bee/readme.txt", _at(0), 1, b"t"),
        (ROOT + "top.png", _at(0), 1, b"t"),
    ])
    CC.start_class_counts(CC.read_listing_stream(spark, f"{landing}/*"), ROOT, out, ckpt).awaitTermination()
    assert dict(CC.read_counts(spark, out).collect()) == {"Ant": 2, "Bee": 1}
    # after a restart: a rewrite of a counted path and one new file
    _land_files(spark, f"{landing}/b", [
        (ROOT + "Ant/a.png", _at(9), 2, b"a2"),
        (ROOT + "Bee/d.gif", _at(9), 1, b"d"),
    ])
    CC.start_class_counts(CC.read_listing_stream(spark, f"{landing}/*"), ROOT, out, ckpt).awaitTermination()
    assert dict(CC.read_counts(spark, out).collect()) == {"Ant": 2, "Bee": 2}


def test_class_counts_from_a_folder(spark, tmp_path):
    photos = tmp_path / "photos"
    for rel in ("Ant/a.png", "Ant/sub/b.bmp", "Bee/c.PNG", "Bee/notes.txt", "d.png"):
        p = photos / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(b"made-up bytes")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = CC.read_folder_stream(spark, str(photos))
    CC.start_class_counts(files, "file:" + str(photos) + "/", out, ckpt).awaitTermination()
    assert dict(CC.read_counts(spark, out).collect()) == {"Ant": 2, "Bee": 1}
