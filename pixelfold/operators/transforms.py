"""Image transforms as Spark jobs over decoded image rows.

Images are rows with ``height, width, data`` (row-major RGB bytes); tensors are rows with
``shape`` (``[3, H, W]``) and ``values`` (``array<float>``, channel-first). Pixel work runs in
``mapInArrow`` with NumPy, one Arrow batch at a time; a chain of steps is fused into a single
pass, because Catalyst does not merge Python functions. Batches are handled in slices of limited
size, so a task's memory doesn't depend on how many rows Spark puts in a batch. Random choices come from a hash of
``(seed, epoch, key)``, never from task order, so they survive re-partitioning and retries.
None of these transforms shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelfold.functions import imaging as K
from pixelfold.functions.batches import portions
from pixelfold.functions.hashing import unit_draw
from pixelfold.session import arrow_map
from pixelfold.sources.images import images_of, rgb_batch

#: Bytes of pixels that are transformed at a time; as tensors they take four times as much.
PIXEL_BYTES = 2 << 20

ImageStep = Callable[[np.ndarray, dict], np.ndarray]

TENSOR_FIELDS = [
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
]

# Mean and std per channel used when no training statistics exist yet.
DEFAULT_MEAN = (0.485, 0.456, 0.406)
DEFAULT_STD = (0.229, 0.224, 0.225)


def tensor_batch(tensors: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Arrow ``shape`` and ``values`` columns for a list of float32 arrays."""
    sizes = np.array([t.size for t in tensors], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    flat = np.concatenate([t.ravel() for t in tensors]) if tensors else np.zeros(0, np.float32)
    values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.astype(np.float32), pa.float32()))
    shapes = pa.array([list(t.shape) for t in tensors], pa.list_(pa.int32()))
    return {"shape": shapes, "values": values}


def _rows_of(batch: pa.RecordBatch, names: Sequence[str]) -> list[dict]:
    cols = {n: batch.column(n).to_pylist() for n in names}
    return [{n: cols[n][i] for n in names} for i in range(batch.num_rows)]


def _mapper(keep: Sequence[str], context: Sequence[str], steps: Sequence[ImageStep], tensor_out: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in portions(batch, "data", PIXEL_BYTES)):
            images = images_of(batch)
            rows = _rows_of(batch, context)
            outs = []
            for img, row in zip(images, rows):
                for step in steps:
                    img = step(img, row)
                if tensor_out and img.dtype == np.uint8:
                    img = K.to_tensor(img)
                outs.append(img)
            cols = {k: batch.column(k) for k in keep}
            cols.update(tensor_batch(outs) if tensor_out else rgb_batch(outs))
            yield pa.RecordBatch.from_pydict(cols)

    return run


def map_images(
    images: DataFrame,
    steps: Sequence[ImageStep],
    keep: Sequence[str] | None = None,
    context: Sequence[str] = (),
    tensor_out: bool = False,
) -> DataFrame:
    """Runs ``steps`` in order on every image in one Arrow pass.

    Each step takes the ``H x W x 3`` array and a dict of the ``context`` columns of its row.
    The result keeps the ``keep`` columns and replaces the pixels (or gives ``shape, values``
    with ``tensor_out``).
    """
    pixel_cols = {"height", "width", "channels", "data"}
    if keep is None:
        keep = [c for c in images.columns if c not in pixel_cols]
    keep = list(keep)
    needed = list(dict.fromkeys(keep + list(context) + ["height", "width", "data"]))
    source = images.select(*needed)
    fields = [source.schema[k] for k in keep]
    if tensor_out:
        fields += TENSOR_FIELDS
    else:
        fields += [
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("channels", T.IntegerType()),
            T.StructField("data", T.BinaryType()),
        ]
    return arrow_map(source, _mapper(keep, list(context), list(steps), tensor_out), T.StructType(fields))


def apply_transforms(images: DataFrame, steps: ImageStep | Sequence[ImageStep] | None, **kwargs) -> DataFrame:
    """Any caller-supplied step, or composed list of steps; ``None`` passes images through."""
    if steps is None:
        return images
    if callable(steps):
        steps = [steps]
    return map_images(images, list(steps), **kwargs)


def resize_step(height: int, width: int) -> ImageStep:
    return lambda img, row: K.resize(img, height, width)


def shorter_side_step(size: int) -> ImageStep:
    return lambda img, row: K.resize_shorter_side(img, size)


def center_crop_step(size: int) -> ImageStep:
    return lambda img, row: K.center_crop(img, size)


def flip_step(flag: str = "flipped") -> ImageStep:
    return lambda img, row: K.hflip(img) if row[flag] else img


def random_crop_step(size: int, seed: int, epoch: int, key: str = "filepath") -> ImageStep:
    return lambda img, row: K.random_resized_crop(img, size, K.keyed_rng(seed, epoch, "crop", row[key]))


def resize_exact(images: DataFrame, height: int = 256, width: int = 256) -> DataFrame:
    """Antialiased bilinear resize to a fixed size, ignoring the aspect ratio."""
    return map_images(images, [resize_step(height, width)])


def resize_shorter_side(images: DataFrame, size: int = 256) -> DataFrame:
    """The shorter side becomes ``size``; the longer ``floor(size * long / short)``."""
    return map_images(images, [shorter_side_step(size)])


def center_crop(images: DataFrame, size: int = 224) -> DataFrame:
    """The central ``size x size`` square, zero-padding smaller sides first."""
    return map_images(images, [center_crop_step(size)])


def flip_flags(images: DataFrame, seed: int = 42, epoch: int = 0, p: float = 0.5, key: str = "filepath") -> DataFrame:
    """Adds ``flipped``: a draw fixed by ``(seed, epoch, key)``, true with probability ``p``."""
    return images.withColumn("flipped", unit_draw(seed, F.lit(epoch), F.lit("flip"), F.col(key)) < p)


def random_horizontal_flip(images: DataFrame, seed: int = 42, epoch: int = 0, p: float = 0.5, key: str = "filepath") -> DataFrame:
    """Mirrors rows left to right where the seeded draw says so; adds ``flipped``."""
    flagged = flip_flags(images, seed, epoch, p, key)
    return map_images(flagged, [flip_step()], context=["flipped"])


def random_resized_crop(images: DataFrame, size: int = 224, seed: int = 42, epoch: int = 0, key: str = "filepath") -> DataFrame:
    """A seeded crop of 8-100% of the area at aspect 3/4-4/3, resized to ``size x size``."""
    return map_images(images, [random_crop_step(size, seed, epoch, key)], context=[key])


def to_tensor(images: DataFrame) -> DataFrame:
    """``shape = [3, H, W]`` and ``values`` = bytes / 255 in channel, row, column order."""
    return map_images(images, [], tensor_out=True)


def _map_tensors(tensors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Gives each tensor to ``change`` as a ``3 x H x W`` array of doubles. Rows without values or shape pass None on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in portions(batch, "values", PIXEL_BYTES)):
            shapes, lists, ends, outs = part["shape"].to_pylist(), part["values"], [0], []
            for shape, values in zip(shapes, lists):
                if shape is not None and values.is_valid:
                    outs.append(change(values.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(shape)).astype(np.float32).ravel())
                ends.append(ends[-1] + (len(outs[-1]) if shape is not None and values.is_valid else 0))
            flat = np.concatenate(outs) if outs else np.zeros(0, np.float32)
            missing = pa.array([s is None for s in shapes]).to_numpy(zero_copy_only=False) | lists.is_null().to_numpy(zero_copy_only=False)
            changed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array(missing))
            yield part.set_column(part.schema.get_field_index("values"), "values", changed)

    fields = [T.StructField(f.name, T.ArrayType(T.FloatType())) if f.name == "values" else f for f in tensors.schema]
    return arrow_map(tensors, run, T.StructType(fields))


def normalize(tensors: DataFrame, mean: Sequence[float] = DEFAULT_MEAN, std: Sequence[float] = DEFAULT_STD) -> DataFrame:
    """``(x - mean[c]) / std[c]`` per channel."""
    if any(s == 0 for s in std):
        raise ValueError("a channel has a standard deviation of zero")
    m, s = (np.array(v, np.float64).reshape(3, 1, 1) for v in (mean, std))
    return _map_tensors(tensors, lambda t: (t - m) / s)


def denormalize(tensors: DataFrame, mean: Sequence[float] = DEFAULT_MEAN, std: Sequence[float] = DEFAULT_STD) -> DataFrame:
    """``min(1, max(0, v * std[c] + mean[c]))``, reordered to ``[H, W, 3]``."""
    m, s = (np.array(v, np.float64).reshape(3, 1, 1) for v in (mean, std))
    shown = _map_tensors(tensors, lambda t: np.fmin(1.0, np.maximum(0.0, t * s + m)).transpose(1, 2, 0))
    return shown.withColumn("values", F.coalesce("values", F.array().cast("array<float>"))).withColumn(
        "shape", F.array(F.col("shape")[1], F.col("shape")[2], F.lit(3))
    )


def _normalize_step(mean, std):
    return lambda t: K.normalize(t, mean, std)


def preprocess_eval(images: DataFrame, mean=DEFAULT_MEAN, std=DEFAULT_STD, resize: int = 256, crop: int = 224) -> DataFrame:
    """Shorter-side resize, centre crop, 0-1 scale and normalization in one pass."""
    steps = [shorter_side_step(resize), center_crop_step(crop)]
    return _to_normalized(images, steps, mean, std, context=())


def preprocess_train(
    images: DataFrame,
    mean=DEFAULT_MEAN,
    std=DEFAULT_STD,
    size: int = 224,
    seed: int = 42,
    epoch: int = 0,
    key: str = "filepath",
) -> DataFrame:
    """Random resized crop, random flip, 0-1 scale and normalization, drawn afresh per epoch."""
    flagged = flip_flags(images, seed, epoch, 0.5, key)
    steps = [random_crop_step(size, seed, epoch, key), flip_step()]
    return _to_normalized(flagged, steps, mean, std, context=(key, "flipped"))


def _to_normalized(images: DataFrame, steps, mean, std, context) -> DataFrame:
    if any(s == 0 for s in std):
        raise ValueError("a channel has a standard deviation of zero")
    norm = _normalize_step(mean, std)

    def final(img, row):
        return norm(K.to_tensor(img))

    return map_images(images, [*steps, final], context=list(context), tensor_out=True, keep=[c for c in images.columns if c not in {"height", "width", "channels", "data", "flipped"}])


def preprocessing_preview(
    images: DataFrame, mean=DEFAULT_MEAN, std=DEFAULT_STD, resize: int = 256, crop: int = 224, key: str = "filepath"
) -> DataFrame:
    """The first image (smallest key) before and after evaluation preprocessing.

    Gives ``before_height, before_width``, the preprocessed tensor's ``after_shape`` and the
    display image's ``display_shape``; the row is picked by a global top-1, which keeps one row
    per partition before its single merge. No row for empty input.
    """
    first = images.orderBy(key).limit(1)
    before = first.select(key, F.col("height").alias("before_height"), F.col("width").alias("before_width"))
    after = preprocess_eval(first.select(key, "height", "width", "data"), mean, std, resize, crop)
    shown = denormalize(after, mean, std)
    return before.join(
        shown.select(key, F.col("shape").alias("display_shape")).join(
            after.select(key, F.col("shape").alias("after_shape")), key
        ),
        key,
    ).select(key, "before_height", "before_width", "after_shape", "display_shape")
