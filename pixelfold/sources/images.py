"""Image headers and decoded pixels as DataFrame columns.

``probe_images`` reads only header bytes with built-in expressions. ``load_images`` decodes
file bytes to RGB inside ``mapInArrow``: each task receives Arrow batches of file bytes, decodes
them with the NumPy helpers and returns batches of pixels, so bytes cross into Python once and
no pixel ever enters a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions.batches import PORTION_BYTES, portions
from pixelfold.functions.codecs import DecodeError, decode, to_rgb
from pixelfold.functions.headers import probe_columns
from pixelfold.session import arrow_map

PROBE_COLUMNS = ("width", "height", "channels", "mode", "format", "readable", "error")

IMAGE_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("is_placeholder", T.BooleanType()),
]

STORED_FIELDS = [
    T.StructField("stored_bands", T.IntegerType()),
    T.StructField("stored_count", T.LongType()),
    T.StructField("stored_sum", T.LongType()),
    T.StructField("stored_sumsq", T.LongType()),
]

ON_ERROR = ("placeholder", "drop", "fail")


def probe_images(files: DataFrame, content: str = "header") -> DataFrame:
    """Adds ``width, height, channels, mode, format, readable, error`` from header bytes."""
    cols = probe_columns(content)
    return files.select("*", *[cols[c].alias(c) for c in PROBE_COLUMNS])


def rgb_batch(images: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Arrow columns ``height, width, channels, data`` for a list of RGB arrays."""
    return {
        "height": pa.array([im.shape[0] for im in images], pa.int32()),
        "width": pa.array([im.shape[1] for im in images], pa.int32()),
        "channels": pa.array([3] * len(images), pa.int32()),
        "data": pa.array([im.tobytes() for im in images], pa.binary()),
    }


def images_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    """RGB arrays from a batch with ``height, width, data`` columns."""
    hs = batch.column("height").to_pylist()
    ws = batch.column("width").to_pylist()
    ds = batch.column("data").to_pylist()
    return [np.frombuffer(d, dtype=np.uint8).reshape(h, w, 3) for h, w, d in zip(hs, ws, ds)]


def _decoder(keep: Sequence[str], on_error: str, placeholder: int, stored_stats: bool):
    black = np.zeros((placeholder, placeholder, 3), dtype=np.uint8)

    def rows(part: pa.RecordBatch, kept: list, images: list, flags: list, stats: list) -> pa.RecordBatch:
        idx = pa.array(kept, pa.int64())
        cols = {k: part.column(k).take(idx) for k in keep}
        cols.update(rgb_batch(images))
        cols["is_placeholder"] = pa.array(flags, pa.bool_())
        if stored_stats:
            for i, field in enumerate(STORED_FIELDS):
                cols[field.name] = pa.array([s[i] for s in stats], pa.int64() if i else pa.int32())
        return pa.RecordBatch.from_pydict(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in portions(batch, "content")):
            held, size = ([], [], [], []), 0
            for i, b in enumerate(part.column("content")):
                try:
                    stored, mode, palette = decode(b.as_py() or b"")
                    img = to_rgb(stored, mode, palette)
                    bad = False
                except DecodeError as exc:
                    if on_error == "fail":
                        raise ValueError(f"cannot decode {part.column(keep[0])[i]}: {exc}") from None
                    if on_error == "drop":
                        continue
                    stored, img, bad = None, black, True
                measured = None
                if stored_stats:
                    measured = (None, None, None, None)
                    if stored is not None:
                        v = stored.astype(np.int64)
                        measured = (stored.shape[2], v.size, int(v.sum()), int((v * v).sum()))
                for values, value in zip(held, (i, img, bad, measured)):
                    values.append(value)
                size += img.size
                if size >= PORTION_BYTES:
                    yield rows(part, *held)
                    held, size = ([], [], [], []), 0
            yield rows(part, *held)

    return run


def load_images(
    files: DataFrame,
    on_error: str = "placeholder",
    placeholder: int = 224,
    keep: Sequence[str] = ("filepath", "label"),
    stored_stats: bool = False,
) -> DataFrame:
    """Decodes ``content`` to RGB: ``keep..., height, width, channels, data, is_placeholder``.

    An undecodable file becomes a black ``placeholder x placeholder`` image flagged by
    ``is_placeholder`` (the default), is left out (``drop``) or fails the job (``fail``).
    ``stored_stats`` adds the band count and integer sums of the file's stored samples
    (alpha included), NULL for undecodable files.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    keep = list(keep)
    fields = [files.schema[k] for k in keep] + IMAGE_FIELDS + (STORED_FIELDS if stored_stats else [])
    source = files.select(*keep, F.col("content"))
    return arrow_map(source, _decoder(keep, on_error, placeholder, stored_stats), T.StructType(fields))
