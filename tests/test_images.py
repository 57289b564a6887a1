"""Decoders, header probe, transforms and channel statistics on images the tests build."""

from __future__ import annotations

import datetime as dt
import math
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pixelfold.functions import imaging as K
from pixelfold.functions.codecs import DecodeError, decode, to_rgb
from pixelfold.operators import stats as ST
from pixelfold.operators import transforms as TR
from pixelfold.sources.images import _decoder, load_images, probe_images
from pixelfold.sources.listing import manifest

ROOT = "file:/data/pests/"


def _chunk(name: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body) & 0xFFFFFFFF)


def _filter_rows(px: np.ndarray, kinds) -> bytes:
    h, w, b = px.shape
    out = bytearray()
    prev = np.zeros(w * b, dtype=np.int32)
    for y in range(h):
        row = px[y].reshape(-1).astype(np.int32)
        k = kinds[y % len(kinds)]
        left = np.concatenate([np.zeros(b, np.int32), row[:-b]])
        corner = np.concatenate([np.zeros(b, np.int32), prev[:-b]])
        if k == 0:
            f = row
        elif k == 1:
            f = row - left
        elif k == 2:
            f = row - prev
        elif k == 3:
            f = row - (left + prev) // 2
        else:
            p = left + prev - corner
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - corner)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, corner))
            f = row - pred
        out.append(k)
        out.extend((f & 0xFF).astype(np.uint8).tobytes())
        prev = row
    return bytes(out)


def png(px: np.ndarray, ctype: int, kinds=(0,), palette: np.ndarray | None = None) -> bytes:
    h, w = px.shape[:2]
    head = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", head)
    if palette is not None:
        body += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    body += _chunk(b"IDAT", zlib.compress(_filter_rows(px, kinds)))
    return body + _chunk(b"IEND", b"")


def bmp(rgb: np.ndarray, top_down: bool = False) -> bytes:
    h, w = rgb.shape[:2]
    stride = (w * 3 + 3) // 4 * 4
    rows = rgb[:, :, ::-1]
    if not top_down:
        rows = rows[::-1]
    data = b"".join(r.tobytes() + b"\0" * (stride - w * 3) for r in rows)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(data), 0, 0, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + 40 + len(data), 0, 0, 54) + info + data


RNG = np.random.default_rng(7)
RGB = RNG.integers(0, 256, (5, 7, 3), dtype=np.uint8)
GRAY = RNG.integers(0, 256, (4, 6, 1), dtype=np.uint8)
RGBA = RNG.integers(0, 256, (3, 5, 4), dtype=np.uint8)
LA = RNG.integers(0, 256, (6, 3, 2), dtype=np.uint8)
PAL = RNG.integers(0, 256, (16, 3), dtype=np.uint8)
IDX = RNG.integers(0, 16, (4, 4, 1), dtype=np.uint8)


@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_png_filters_round_trip(kinds):
    stored, mode, _ = decode(png(RGB, 2, kinds))
    assert mode == "RGB" and np.array_equal(stored, RGB)
    stored, mode, _ = decode(png(RGBA, 6, kinds))
    assert mode == "RGBA" and np.array_equal(stored, RGBA)


def test_modes_to_rgb():
    s, m, p = decode(png(GRAY, 0))
    assert m == "L" and np.array_equal(to_rgb(s, m, p), np.repeat(GRAY, 3, axis=2))
    s, m, p = decode(png(LA, 4, (4,)))
    assert m == "LA" and np.array_equal(to_rgb(s, m, p), np.repeat(LA[:, :, :1], 3, axis=2))
    s, m, p = decode(png(IDX, 3, palette=PAL))
    assert m == "P" and np.array_equal(to_rgb(s, m, p), PAL[IDX[:, :, 0]])
    s, m, p = decode(png(RGBA, 6))
    assert np.array_equal(to_rgb(s, m, p), RGBA[:, :, :3])
    for top_down in (False, True):
        s, m, p = decode(bmp(RGB, top_down))
        assert m == "RGB" and np.array_equal(s, RGB)


def test_broken_files_fail_to_decode():
    full = png(RGB, 2)
    for bad in (full[:45], b"\xff\xd8\xff\xe0" + b"junk" * 10, b"", bmp(RGB)[:70]):
        with pytest.raises(DecodeError):
            decode(bad)


def _listing(spark, files):
    t = dt.datetime(2026, 3, 1)
    rows = [(ROOT + p, t, len(b), b) for p, b in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _files():
    return [
        ("a/rgb.png", png(RGB, 2, (0, 1, 2, 3, 4))),
        ("a/UP.PNG", png(RGB, 2)),
        ("a/sub/n.png", png(GRAY, 0)),
        ("a/pal.jpg", png(IDX, 3, palette=PAL)),
        ("a/la.png", png(LA, 4)),
        ("a/rgba.png", png(RGBA, 6)),
        ("a/j.bmp", bmp(RGB)),
        ("a/bad.jpg", b"\xff\xd8\xff\xe0" + b"not really a jpeg"),
        ("a/trunc.png", png(RGB, 2)[:50]),
        ("a/notes.txt", b"label,count\n"),
        ("root.png", png(RGB, 2)),
        ("b c+d%/x.png", png(RGB, 2)),
    ]


def test_manifest_probe_and_decode(spark):
    files = _listing(spark, _files())
    m = manifest(files, ROOT, with_header=True, with_content=True)
    got = {r["filepath"][len(ROOT):]: r for r in probe_images(m).collect()}
    assert set(got) == {p for p, _ in _files()} - {"a/notes.txt", "root.png"}
    assert got["b c+d%/x.png"]["label"] == "b c+d%" and got["a/sub/n.png"]["label"] == "a"
    assert (got["a/pal.jpg"]["channels"], got["a/pal.jpg"]["mode"]) == (1, "P")
    assert (got["a/la.png"]["channels"], got["a/rgba.png"]["channels"]) == (2, 4)
    assert (got["a/j.bmp"]["format"], got["a/j.bmp"]["width"], got["a/j.bmp"]["height"]) == ("BMP", 7, 5)
    assert got["a/trunc.png"]["readable"] and not got["a/bad.jpg"]["readable"]
    assert got["a/bad.jpg"]["error"] is not None and got["a/rgb.png"]["error"] is None
    images = {r["filepath"][len(ROOT):]: r for r in load_images(m).collect()}
    assert images["a/trunc.png"]["is_placeholder"] and images["a/bad.jpg"]["is_placeholder"]
    assert images["a/bad.jpg"]["height"] == 224 and set(images["a/bad.jpg"]["data"]) == {0}
    rgb = np.frombuffer(images["a/rgb.png"]["data"], np.uint8).reshape(5, 7, 3)
    assert np.array_equal(rgb, RGB) and not images["a/rgb.png"]["is_placeholder"]
    dropped = load_images(m, on_error="drop").count()
    assert dropped == len(images) - 2
    with pytest.raises(Exception):
        load_images(m, on_error="fail").collect()
    flat = manifest(files, ROOT, recursive=False).select("filepath").collect()
    assert ROOT + "a/sub/n.png" not in {r[0] for r in flat}


def _images(spark, arrays):
    rows = [(f"p{i}", a.shape[0], a.shape[1], 3, a.tobytes()) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "filepath string, height int, width int, channels int, data binary")


def test_flip_twice_is_identity(spark):
    imgs = _images(spark, [RGB, RGB[::-1].copy(), np.zeros((2, 3, 3), np.uint8)])
    once = TR.random_horizontal_flip(imgs, seed=1)
    twice = TR.map_images(once, [TR.flip_step()], context=["flipped"])
    base = {r["filepath"]: r["data"] for r in imgs.collect()}
    for r in twice.collect():
        assert r["data"] == base[r["filepath"]]
    for r in once.collect():
        h = 2 if r["filepath"] == "p2" else 5
        a = np.frombuffer(base[r["filepath"]], np.uint8).reshape(h, -1, 3)
        b = np.frombuffer(r["data"], np.uint8).reshape(a.shape)
        assert np.array_equal(b, a[:, ::-1] if r["flipped"] else a)


def test_flip_share_is_near_half(spark):
    rows = spark.range(2000).selectExpr("cast(id as string) as filepath")
    share = TR.flip_flags(rows, seed=42).selectExpr("avg(cast(flipped as int))").first()[0]
    assert 0.45 < share < 0.55


def test_tensor_normalize_round_trip(spark):
    imgs = _images(spark, [RGB, RGBA[:, :, :3].copy()])
    t = TR.to_tensor(imgs)
    for r, arr in zip(t.orderBy("filepath").collect(), [RGB, RGBA[:, :, :3]]):
        assert r["shape"] == [3, arr.shape[0], arr.shape[1]]
        expected = np.transpose(arr, (2, 0, 1)).astype(np.float32) / 255
        assert np.allclose(np.array(r["values"], np.float32), expected.ravel(), atol=1e-7)
    back = TR.denormalize(TR.normalize(t)).orderBy("filepath").collect()
    for r, arr in zip(back, [RGB, RGBA[:, :, :3]]):
        assert r["shape"] == [arr.shape[0], arr.shape[1], 3]
        assert np.allclose(np.array(r["values"]), (arr.astype(np.float32) / 255).ravel(), atol=1e-5)
    with pytest.raises(ValueError):
        TR.normalize(t, std=(1.0, 0.0, 1.0))


def test_image_tasks_work_in_slices_of_limited_size():
    # Damaged files, made up for the test: each becomes a placeholder of 150 kB.
    files = pa.RecordBatch.from_pydict({"filepath": [str(i) for i in range(300)], "content": [b"x"] * 300})
    decoded = list(_decoder(["filepath"], "placeholder", 224, False)([files]))
    assert [k for b in decoded for k in b["filepath"].to_pylist()] == [str(i) for i in range(300)]
    assert max(b.nbytes for b in decoded) < 10 << 20
    whole = pa.Table.from_batches(decoded).combine_chunks().to_batches()
    tensors = list(TR._mapper(["filepath"], [], [], True)(whole))
    assert sum(b.num_rows for b in tensors) == 300 and max(b.nbytes for b in tensors) < 10 << 20


def test_normalize_passes_missing_tensors_on(spark):
    rows = [("a", [3, 1, 1], [0.5, float("nan"), 1.0]), ("b", None, None), ("c", [3, 0, 4], [])]
    tensors = spark.createDataFrame(rows, "filepath string, shape array<int>, values array<float>")
    once = {r.filepath: r["values"] for r in TR.normalize(tensors, (0.5, 0.5, 0.5), (0.5, 0.5, 0.5)).collect()}
    assert once["a"][::2] == [0.0, 1.0] and math.isnan(once["a"][1]) and once["b"] is None and once["c"] == []
    back = {r.filepath: (r["shape"], r["values"]) for r in TR.denormalize(tensors, (0, 0, 0), (1, 1, 1)).collect()}
    assert back == {"a": ([1, 1, 3], [0.5, 1.0, 1.0]), "b": ([None, None, 3], []), "c": ([0, 4, 3], [])}


def test_crop_and_resize_sizes(spark):
    assert K.shorter_side_size(480, 640, 256) == (256, 341)
    assert (K.crop_offset(341, 224), K.crop_offset(256, 224)) == (58, 16)
    small = K.center_crop(np.full((2, 3, 3), 9, np.uint8), 4)
    assert small.shape == (4, 4, 3) and small[0].sum() == 0 and small[1, 3].sum() == 0 and small[1, 0, 0] == 9
    imgs = _images(spark, [RGB, GRAY.repeat(3, axis=2)])
    sizes = {(r["height"], r["width"]) for r in TR.resize_shorter_side(imgs, 10).collect()}
    assert sizes == {(10, 14), (10, 15)}
    flat = np.full((9, 9, 3), 77, np.uint8)
    assert np.all(K.resize(flat, 4, 5) == 77)


def test_channel_stats_black_and_white(spark):
    imgs = _images(spark, [np.zeros((4, 4, 3), np.uint8), np.full((4, 4, 3), 255, np.uint8)])
    rows = ST.channel_stats(imgs, size=(8, 8)).collect()
    assert len(rows) == 3
    for r in rows:
        assert math.isclose(r["mean"], 0.5) and math.isclose(r["std"], 0.5) and r["n_pixels"] == 128


def test_channel_stats_match_brute_force(spark):
    arrays = [RGB, RGBA[:, :, :3].copy(), np.repeat(GRAY, 3, axis=2)]
    got = {r["channel"]: r for r in ST.channel_stats(_images(spark, arrays), size=None).collect()}
    allpx = np.concatenate([a.reshape(-1, 3) for a in arrays]).astype(np.float64) / 255
    for c in range(3):
        assert math.isclose(got[c]["mean"], allpx[:, c].mean(), rel_tol=1e-12)
        assert math.isclose(got[c]["std"], allpx[:, c].std(), rel_tol=1e-9)


@pytest.mark.parametrize("side", [(5, 7), (40, 24), (256, 256)])
def test_pixels_for_sums_equal_resized_images(side):
    img = np.random.default_rng(3).integers(0, 256, (*side, 3)).astype(np.uint8)
    planes = K.resized_planes(img, 256, 256)
    assert planes.shape == (3, 256, 256) and (planes.transpose(1, 2, 0) == K.resize(img, 256, 256)).all()


def test_stats_cache_reuses_and_recomputes(spark, tmp_path):
    t = dt.datetime(2026, 3, 1)
    rows = [("p1", t, png(RGB, 2)), ("p2", t, png(GRAY, 0))]
    files = spark.createDataFrame(rows, "filepath string, modification_time timestamp, content binary")
    cache = str(tmp_path / "cache")
    first = ST.cached_channel_stats(files, cache, size=None).collect()
    again = ST.cached_channel_stats(files, cache, size=None).collect()
    assert sorted(first) == sorted(again)
    assert len(ST.completed_dirs(spark, f"{cache}/*/*")) == 1
    changed = spark.createDataFrame(rows[:1], "filepath string, modification_time timestamp, content binary")
    other = ST.cached_channel_stats(changed, cache, size=None).collect()
    assert other[0]["fingerprint"] != first[0]["fingerprint"]
    assert len(ST.completed_dirs(spark, f"{cache}/*/*")) == 2


def test_stats_or_default(spark, tmp_path):
    cache = str(tmp_path / "cache")
    default = {r["channel"]: (r["mean"], r["std"]) for r in ST.channel_stats_or_default(spark, cache).collect()}
    assert default == {0: (0.485, 0.229), 1: (0.456, 0.224), 2: (0.406, 0.225)}
    t = dt.datetime(2026, 3, 1)
    rows = [("p1", t, png(RGB, 2)), ("p2", t, png(GRAY, 0))]
    files = spark.createDataFrame(rows, "filepath string, modification_time timestamp, content binary")
    ST.cached_channel_stats(files, cache, size=None).collect()
    latest = ST.cached_channel_stats(files.limit(1), cache, size=None).collect()
    got = sorted((r["channel"], r["mean"], r["std"]) for r in ST.channel_stats_or_default(spark, cache).collect())
    assert got == sorted((r["channel"], r["mean"], r["std"]) for r in latest)


def _tensor_rows(df):
    return {r["filepath"]: np.asarray(r["values"], np.float32) for r in df.collect()}


MEAN3, STD3 = (0.5, 0.4, 0.3), (0.2, 0.25, 0.3)


def test_preprocess_eval_matches_kernels(spark):
    arrays = [RGB, np.repeat(GRAY, 3, axis=2), RGBA[..., :3].copy()]
    got = _tensor_rows(TR.preprocess_eval(_images(spark, arrays), MEAN3, STD3, resize=6, crop=4))
    for i, a in enumerate(arrays):
        want = K.normalize(K.to_tensor(K.center_crop(K.resize_shorter_side(a, 6), 4)), MEAN3, STD3)
        assert np.allclose(got[f"p{i}"], want.ravel(), atol=1e-6)


def test_resize_exact_properties(spark):
    flat = np.full((9, 5, 3), 77, np.uint8)
    rows = {r["filepath"]: r for r in TR.resize_exact(_images(spark, [flat, RGB]), 4, 6).collect()}
    assert all((r["height"], r["width"]) == (4, 6) for r in rows.values())
    assert set(rows["p0"]["data"]) == {77}
    same = TR.resize_exact(_images(spark, [RGB]), RGB.shape[0], RGB.shape[1]).first()
    assert same["data"] == RGB.tobytes()


def test_preprocess_train_is_repeatable_per_epoch(spark):
    imgs = _images(spark, [RGB, RGB.copy(), np.repeat(GRAY, 3, axis=2)] * 4)
    a = _tensor_rows(TR.preprocess_train(imgs, MEAN3, STD3, size=4, seed=3, epoch=1))
    b = _tensor_rows(TR.preprocess_train(imgs, MEAN3, STD3, size=4, seed=3, epoch=1))
    c = _tensor_rows(TR.preprocess_train(imgs, MEAN3, STD3, size=4, seed=3, epoch=2))
    assert all(np.array_equal(a[k], b[k]) for k in a)
    assert any(not np.array_equal(a[k], c[k]) for k in a)
    assert all(v.size == 3 * 4 * 4 for v in a.values())


def test_random_resized_crop_sizes(spark):
    out = TR.random_resized_crop(_images(spark, [RGB, LA[..., :1].repeat(3, axis=2)]), 3, seed=5, epoch=0).collect()
    assert {(r["height"], r["width"]) for r in out} == {(3, 3)}


def test_apply_transforms_none_and_steps(spark):
    imgs = _images(spark, [RGB])
    assert TR.apply_transforms(imgs, None) is imgs
    out = TR.apply_transforms(imgs, lambda img, row: K.hflip(img)).first()
    assert out["data"] == RGB[:, ::-1].copy().tobytes()


def test_lighting_variation_matches_brute_force(spark):
    # made-up image files: a noisy RGB picture, a flat one and a gray one (skipped: one band)
    noisy = RNG.integers(0, 256, (6, 6, 3), dtype=np.uint8)
    flat = np.full((4, 4, 3), 90, np.uint8)
    rows = [(f"a/{n}.png", png(a, c)) for n, a, c in (("noisy", noisy, 2), ("flat", flat, 2), ("gray", GRAY, 0))]
    files = spark.createDataFrame(rows, "filepath string, content binary")
    imgs = load_images(files, on_error="drop", keep=["filepath"], stored_stats=True).collect()
    got = {r["filepath"]: r for r in imgs if r["stored_bands"] > 1}
    assert set(got) == {"a/noisy.png", "a/flat.png"}
    for name, arr in (("a/noisy.png", noisy), ("a/flat.png", flat)):
        r = got[name]
        mean = r["stored_sum"] / r["stored_count"]
        std = math.sqrt(max(r["stored_sumsq"] / r["stored_count"] - mean * mean, 0.0))
        assert std == pytest.approx(float(arr.astype(np.float64).std()), rel=1e-9)


def test_preview_shows_the_first_file(spark):
    from conftest import data_dir
    from pixelfold.plans import image_jobs
    from pixelfold.plans.common import image_manifest

    small = data_dir("sf0.001")
    first = image_manifest(spark, small).orderBy("filepath").first()["filepath"]
    got = image_jobs.preprocessing_preview_query(spark, small).collect()
    assert [(r["filepath"], r["after_shape"], r["display_shape"]) for r in got] == [(first, [3, 32, 32], [32, 32, 3])]


def test_saved_statistics_are_found_from_the_listing(spark, tmp_path):
    from conftest import data_dir
    from pixelfold.plans import image_jobs

    runs = [image_jobs.cached_channel_stats_query(spark, data_dir("sf0.001"), str(tmp_path)).orderBy("channel").collect() for _ in range(2)]
    assert runs[0] == runs[1] and len(list(tmp_path.glob("fingerprint=*/*"))) == 1
