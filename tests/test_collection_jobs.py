"""Camera photos, the published model, the split audit and the report of copies."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import compare_with_sql
from pyspark.sql import functions as F

from pixelfold.functions.codecs import decode, to_rgb
from pixelfold.operators.duplicates import duplicate_report
from pixelfold.operators.publishing import best_model
from pixelfold.operators.splits import membership_audit, train_val_test_split
from pixelfold.plans import camera_jobs, profile_jobs, split_jobs, throughput_jobs
from pixelfold.sources.camera import decode_photos


def encoded(spark, kind: str, color: int, width: int = 40, height: int = 24) -> bytes:
    """A picture of one colour, made by the JVM's encoder."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y in range(height):
        for x in range(width):
            image.setRGB(x, y, color)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def test_photos_of_all_formats_decode_and_broken_ones_are_reported(spark, tmp_path):
    # Made up for the test: deliberately cut and damaged files, and names that file systems treat in special ways.
    files = {f"file:/p/{kind} ü%20.x": encoded(spark, kind, 0xC86432) for kind in ("jpg", "gif", "png", "bmp")}
    cut = {f"cut {k[8:11]}": v[: len(v) * 2 // 3] for k, v in files.items()}
    jpeg = files["file:/p/jpg ü%20.x"]
    bad = cut | {"empty": b"", "none": None, "text": b"a note", "no picture": b"\xff\xd8junk\xff\xda\xff\xd9", "damaged": files["file:/p/png ü%20.x"][:40] + b"IEND"}
    whole = files | {"_hidden/.name": jpeg + b"\0" * 50, "long/" + "é" * 300: jpeg}
    rows = spark.createDataFrame(list((whole | bad).items()), "path string, content binary").repartition(3)
    images, failed = decode_photos(rows, str(tmp_path / "out"))
    got = {r.filepath: r for r in images.collect()}
    assert len(got) == images.count() == len(whole) + len(bad)
    for path in whole:
        r = got[path]
        assert (r.height, r.width, r.is_placeholder, len(r.data)) == (24, 40, False, 24 * 40 * 3) and r.format is not None
        assert np.allclose([r.mean_red, r.mean_green, r.mean_blue], [200, 100, 50], atol=3)
    assert {p for p, r in got.items() if r.is_placeholder} == set(bad) and len(got["empty"].data) == 224 * 224 * 3
    reasons = {r.filepath: r.problem for r in failed.collect()}
    assert reasons == {**dict.fromkeys(cut, "cut off"), "empty": "empty", "none": "empty", "text": "no image", "no picture": "not decodable", "damaged": "not decodable"}


def test_stored_bands_become_rgb(spark, folder, tmp_path):
    """Gray, palette and transparent files give the pixels of the decoder for single images."""
    files = spark.read.parquet(f"{folder}/image_files.parquet").dropDuplicates(["path"]).limit(150)
    images, _ = decode_photos(files, str(tmp_path / "out"))
    contents, kinds = {r.path: r.content for r in files.collect()}, set()
    for r in images.filter("NOT is_placeholder").collect():
        stored, mode, palette = decode(bytes(contents[r.filepath]))
        kinds.add(mode)
        assert bytes(r.data) == to_rgb(stored, mode, palette).tobytes()
    assert len(kinds) > 2


def test_no_photos(spark, tmp_path):
    images, failed = decode_photos(spark.createDataFrame([], "path string, content binary"), str(tmp_path / "out"))
    assert images.count() == failed.count() == 0


def test_every_camera_photo_gets_a_row(spark, folder):
    loaded, named = camera_jobs.load_camera_photos(spark, folder), camera_jobs.classify_camera_photos(spark, folder)
    files = camera_jobs.camera_files(spark, folder)
    assert loaded.filter("label IS NULL").count() == 0 and named.count() == files.count() == named.select("filepath").distinct().count()
    broken = {r.filepath for r in loaded.filter("is_placeholder").collect()}
    blank = {r.filepath for r in named.filter("pred_label IS NULL AND top_logit IS NULL AND label IS NOT NULL").collect()}
    assert broken == blank and 0 < len(broken) < loaded.count()


def test_deliveries_join_the_split_and_move_nothing(spark, folder, tmp_path, monkeypatch):
    table, every = str(tmp_path / "split"), camera_jobs.camera_files(spark, folder)
    half = every.filter(F.crc32("path") % 2 == 0)
    versions = []
    for delivery in (half, every, every):
        monkeypatch.setattr(camera_jobs, "camera_files", lambda *_, d=delivery: d)
        versions.append({r.filepath: (r.label, r.split, r.is_new) for r in camera_jobs.extend_split(spark, folder, table).collect()})
    first, second, third = versions
    old = {r.filepath: (r.label, r.split, False) for r in split_jobs.train_val_test_split_query(spark, folder).collect()}
    assert old.items() <= first.items() < second.items() and second == third
    sorted_paths = {r.path for r in every.collect() if r.path.removeprefix(camera_jobs.CAMERA_ROOT).count("/")}
    assert second.keys() - old.keys() == sorted_paths
    for added in (first.keys() - old.keys(), second.keys() - first.keys()):
        n, parts = len(added), [second[path][1] for path in added]
        left = n - 7 * n // 10
        assert [parts.count(s) for s in ("train", "val", "test")] == [7 * n // 10, left // 2, left - left // 2]


def test_best_model_needs_sound_weights_and_names(spark):
    history = spark.createDataFrame([("a", 1, 0.9), ("b", 1, 0.8), ("b", 2, 0.1), ("c", 1, 0.8), ("d", 1, None), ("e", 1, 1.0), ("f", 1, 0.95)], "run string, epoch int, val_acc double")
    history = history.selectExpr("*", "0D AS train_loss", "0D AS val_loss")
    nan = float("nan")
    rows = [(r, 1, "w", [2], [1.0, 2.0]) for r in "bcde"] + [("b", 2, "w", [2], [3.0, 4.0])] * 2 + [("a", 1, "w", [2], [1.0, nan]), ("f", 1, "w", [3], [1.0, 2.0])]
    saved = spark.createDataFrame(rows, "run string, epoch int, tensor string, shape array<int>, values array<float>")
    names = spark.createDataFrame([(r, ["x", "y"]) for r in "abcdf"], "run string, classes array<string>")
    assert [(r.run, r.epoch, r["values"], r.best_val_acc) for r in best_model(history, saved, names).collect()] == [("b", 2, [3.0, 4.0], 0.8)]
    assert best_model(history, saved.filter("run = 'a'"), names).isEmpty()


def test_audit_reports_planted_faults(spark):
    listed = spark.createDataFrame([(f"{c}{i}", c) for c, n in (("a", 40), ("b", 7)) for i in range(n)], "filepath string, label string")
    split = train_val_test_split(listed).select("filepath", "label", "split")
    assert all(r.passed for r in membership_audit(listed, split).collect())
    extra = spark.createDataFrame([("a1", "a", "test"), ("zz", "b", "val"), ("new", "c", "val")], "filepath string, label string, split string")
    got = {r.label: (r.n, r.n_missing, r.n_repeated, r.n_foreign, r.passed) for r in membership_audit(listed, split.filter("filepath <> 'b3'").union(extra)).collect()}
    assert got == {"a": (40, 0, 1, 0, False), "b": (7, 1, 0, 1, False), "c": (0, 0, 0, 1, False)}


def test_split_audit_and_copies_match_their_sql(spark, folder, duck):
    compare_with_sql(split_jobs.split_membership_audit(spark, folder), duck, split_jobs.SPLIT_MEMBERSHIP_AUDIT_SQL, ["label"])
    compare_with_sql(profile_jobs.duplicate_content_report(spark, folder), duck, profile_jobs.DUPLICATE_CONTENT_REPORT_SQL, ["filepath"])


def test_copies_within_and_across_classes(spark):
    rows = [("b", "x", "1"), ("a", "x", "1"), ("c", "x", "2"), ("d", "y", "2"), ("e", "y", "3")]
    got = {tuple(r) for r in duplicate_report(spark.createDataFrame(rows, "filepath string, label string, digest string")).collect()}
    assert got == {("a", "x", "a", 2, 1, False), ("b", "x", "a", 2, 1, False), ("c", "x", "c", 2, 2, True), ("d", "y", "c", 2, 2, True)}


def test_every_stage_handles_every_readable_image(spark, folder):
    rows = throughput_jobs.decode_throughput(spark, folder).collect()
    assert [r.stage for r in rows] == ["decode", "statistics", "preprocess", "score"]
    assert {r.n_images for r in rows} == {profile_jobs.image_metadata(spark, folder).filter("readable").count()}
    assert all(r.seconds > 0 and r.images_per_second == pytest.approx(r.n_images / r.seconds) for r in rows)
