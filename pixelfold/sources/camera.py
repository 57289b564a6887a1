"""Photos in any format that the JVM decodes (JPEG, GIF, PNG, BMP), from a listing with file bytes.

Spark's ``image`` source decodes files, so the listing's bytes are written to a folder first, each photo by the task
that holds it. The file's name carries the photo's path and format: what the source decodes needs no join with the
listing, and neither file bytes nor pixels are shuffled. Files that are empty, cut off or no image aren't written.
The source's own errors would end the job, so it skips files it can't decode; their paths are found afterwards by
comparing names with what was decoded.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.session import arrow_map, opened

SIGNATURES = {b"\xff\xd8": "JPEG", b"GIF8": "GIF", b"\x89PNG\r\n\x1a\n": "PNG", b"BM": "BMP"}
#: Longest file name that is written; longer paths continue in folders.
NAME_CHARS = 200
PLACEHOLDER = 224

REPORT = "filepath string, bytes long, format string, problem string"
PIXELS = "filepath string, format string, height int, width int, is_placeholder boolean, mean_red double, mean_green double, mean_blue double, data binary"


def photo_format(content: bytes) -> str | None:
    return next((name for mark, name in SIGNATURES.items() if content.startswith(mark)), None)


def is_whole(content: bytes, kind: str) -> bool:
    """Whether the pixel data comes to its end. Bytes after the end don't matter."""
    if kind == "JPEG":  # an embedded preview has an end mark too, but it comes before the picture's scan
        return content.rfind(b"\xff\xd9") > content.rfind(b"\xff\xda")
    if kind == "GIF":
        return content.rstrip(b"\0\r\n ").endswith(b";")
    if kind == "PNG":
        return b"IEND" in content
    start, width, height, bits = (int.from_bytes(content[a:b], "little", signed=s) for a, b, s in ((10, 14, False), (18, 22, True), (22, 26, True), (28, 30, False)))
    return len(content) >= start + (width * bits + 31) // 32 * 4 * abs(height)


def file_lander(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = opened(folder)
        made: set[str] = set()
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                path, content = path.as_py(), content.as_py() or b""
                kind = photo_format(content)
                problem = "empty" if not content else "no image" if kind is None else None if is_whole(content, kind) else "cut off"
                rows.append({"filepath": path, "bytes": len(content), "format": kind, "problem": problem})
                if problem:
                    continue
                code = base64.urlsafe_b64encode(path.encode()).decode().rstrip("=")
                parts = ["p" + code[i : i + NAME_CHARS] for i in range(0, len(code), NAME_CHARS)]
                place = "/".join([top, kind, uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:3], *parts[:-1]])
                if place not in made:
                    store.create_dir(place, recursive=True)
                    made.add(place)
                # A repeated task replaces whole files; names with a leading dot are not read.
                with store.open_output_stream(part := f"{place}/.{uuid.uuid4().hex}", compression=None) as out:
                    out.write(content)
                store.move(part, f"{place}/{parts[-1]}")
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("filepath", pa.string()), ("bytes", pa.int64()), ("format", pa.string()), ("problem", pa.string())]))

    return run


def to_rgb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blue-green-red pixels, with or without alpha, or gray ones, to red-green-blue, with the mean of each."""
    for batch in batches:
        pixels, means = [], []
        for height, width, channels, data in zip(*(batch[c].to_pylist() for c in ("height", "width", "channels", "data"))):
            stored = np.frombuffer(data, np.uint8).reshape(height, width, channels)
            rgb = np.repeat(stored, 3, axis=2) if channels == 1 else stored[:, :, 2::-1]
            pixels.append(rgb.tobytes())
            means.append(rgb.mean(axis=(0, 1)))
        red, green, blue = (pa.array(m, pa.float64()) for m in np.array(means).reshape(-1, 3).T)
        no = pa.array([False] * len(pixels))
        columns = [batch["filepath"], batch["format"], batch["height"], batch["width"], no, red, green, blue, pa.array(pixels, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["filepath", "format", "height", "width", "is_placeholder", "mean_red", "mean_green", "mean_blue", "data"])


def read_photo_folder(spark, folder: str) -> DataFrame:
    """The landed photos as RGB images; files that can't be decoded are left out."""
    found = spark.read.format("image").option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true").option("dropInvalid", "true").load(folder)
    name = F.regexp_extract("image.origin", r"/([A-Z]+)/[0-9a-f]{3}((?:/p[\w-]+)+)$", 1)
    code = F.translate(F.regexp_replace(F.regexp_extract("image.origin", r"/[0-9a-f]{3}((?:/p[\w-]+)+)$", 1), "/p", ""), "-_", "+/")
    padded = F.rpad(code, (F.ceil(F.length(code) / 4) * 4).cast("int"), F.lit("="))
    rows = found.select(
        F.unbase64(padded).cast("string").alias("filepath"), name.alias("format"), "image.height", "image.width", F.col("image.nChannels").alias("channels"), "image.data"
    )
    return arrow_map(rows, to_rgb, PIXELS)


def decode_photos(files: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Decodes ``path, content`` and writes the images and a report below ``output``, a new folder.

    Returns the images (one row per listed path, with a black 224 x 224 one for every file that is empty, no image, cut
    off or can't be decoded) and the failures: ``filepath, bytes, format, problem``. Gray is replicated, palettes are
    looked up, alpha is dropped, and of an animation the first frame counts. Paths must be distinct.
    """
    spark, landing = files.sparkSession, f"{output}/files-{uuid.uuid4().hex}"
    store, top = opened(landing)
    store.create_dir(top, recursive=True)
    arrow_map(files.select("path", "content"), file_lander(landing), REPORT).write.parquet(f"{output}/listed")
    listed = spark.read.parquet(f"{output}/listed")
    read_photo_folder(spark, landing).write.parquet(f"{output}/photos")
    store.delete_dir(top)  # made above, for the reader only
    decoded = spark.read.schema(PIXELS).parquet(f"{output}/photos").select("filepath")
    failed = listed.join(decoded, "filepath", "left_anti").withColumn("problem", F.coalesce("problem", F.lit("not decodable")))
    failed.write.parquet(f"{output}/failed")
    failed = spark.read.parquet(f"{output}/failed")
    zero, side = F.lit(0.0), F.lit(PLACEHOLDER)
    black = failed.select(
        "filepath", F.lit(None).cast("string").alias("format"), side.alias("height"), side.alias("width"), F.lit(True).alias("is_placeholder"),
        zero.alias("mean_red"), zero.alias("mean_green"), zero.alias("mean_blue"), F.lit(bytes(PLACEHOLDER * PLACEHOLDER * 3)).alias("data"),
    )
    return spark.read.schema(PIXELS).parquet(f"{output}/photos").unionByName(black), failed
