"""The manifest table: first load, reruns, upserts, stops and the empty-listing guard."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import compare_with_sql
from pixelfold.plans import ingest_jobs as J
from pixelfold.sources.listing import LISTING_SCHEMA
from pixelfold.sources.manifest_table import read_manifest_table, upsert_manifest

ROOT = "file:/data/photos/"


def _listing(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _t(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, 0, 0)


# Made-up listing rows: a rewritten path, an identical re-listing, a root-level file, a text
# file, an upper-case extension and a deep sub-folder.
FIRST = [
    (ROOT + "Ant/a.png", _t(1), 3, b"old"),
    (ROOT + "Ant/a.png", _t(5), 4, b"newr"),
    (ROOT + "Ant/b.JPG", _t(2), 2, b"bb"),
    (ROOT + "Ant/b.JPG", _t(2), 2, b"bb"),
    (ROOT + "Bee/day1/c.bmp", _t(3), 1, b"c"),
    (ROOT + "loose.png", _t(3), 1, b"l"),
    (ROOT + "Bee/notes.txt", _t(3), 1, b"t"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_load_keeps_newest_row_per_path(spark, tmp_path):
    out = upsert_manifest(_listing(spark, FIRST), ROOT, str(tmp_path / "m"))
    assert _rows(out) == [
        (ROOT + "Ant/a.png", "Ant", _t(5), 4, "png"),
        (ROOT + "Ant/b.JPG", "Ant", _t(2), 2, "jpg"),
        (ROOT + "Bee/day1/c.bmp", "Bee", _t(3), 1, "bmp"),
    ]


def test_rerun_and_upsert(spark, tmp_path):
    table = str(tmp_path / "m")
    first = _rows(upsert_manifest(_listing(spark, FIRST), ROOT, table))
    assert _rows(upsert_manifest(_listing(spark, FIRST), ROOT, table)) == first
    later = [
        (ROOT + "Ant/b.JPG", _t(9), 7, b"rewrite"),
        (ROOT + "Ant/a.png", _t(2), 9, b"stale"),
        (ROOT + "Cat/d.gif", _t(9), 1, b"d"),
    ]
    got = {r[0]: r for r in upsert_manifest(_listing(spark, later), ROOT, table).collect()}
    assert len(got) == 4
    assert got[ROOT + "Ant/b.JPG"][2:4] == (_t(9), 7)
    assert got[ROOT + "Ant/a.png"][2:4] == (_t(5), 4)
    assert got[ROOT + "Bee/day1/c.bmp"][1] == "Bee"
    assert _rows(read_manifest_table(spark, table)) == sorted(got.values())


def test_empty_manifest_fails_and_writes_nothing(spark, tmp_path):
    table = tmp_path / "m"
    rows = [(ROOT + "loose.png", _t(1), 1, b"x"), (ROOT + "Ant/readme.txt", _t(1), 1, b"x")]
    with pytest.raises(ValueError):
        upsert_manifest(_listing(spark, rows), ROOT, str(table))
    assert not table.exists()


def test_ingest_matches_duckdb(spark, duck, folder, tmp_path):
    compare_with_sql(J.ingest_image_folder(spark, folder, str(tmp_path / "m")), duck, J.INGEST_IMAGE_FOLDER_SQL, ["filepath"])
