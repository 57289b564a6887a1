"""NumPy image kernels used inside Arrow batch functions: resampling, crops, flips, tensors.

Images are ``height x width x 3`` uint8 arrays; tensors are ``3 x height x width`` float32.
The resampling filter is the antialiased triangle (bilinear) filter that widens its support by
the scale factor when shrinking, the behaviour of the common imaging libraries.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np


def _axis_weights(n_in: int, n_out: int) -> np.ndarray:
    """``n_out x n_in`` weights of the antialiased triangle filter along one axis."""
    scale = n_in / n_out
    width = max(scale, 1.0)
    support = width
    w = np.zeros((n_out, n_in), dtype=np.float64)
    for i in range(n_out):
        center = (i + 0.5) * scale
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), n_in)
        j = np.arange(lo, hi)
        k = 1.0 - np.abs((j + 0.5 - center) / width)
        k = np.clip(k, 0.0, None)
        total = k.sum()
        if total > 0:
            w[i, lo:hi] = k / total
        else:
            w[i, min(max(int(center), 0), n_in - 1)] = 1.0
    return w


_WEIGHTS: dict[tuple[int, int], np.ndarray] = {}


def axis_weights(n_in: int, n_out: int) -> np.ndarray:
    key = (n_in, n_out)
    if key not in _WEIGHTS:
        if len(_WEIGHTS) > 4096:
            _WEIGHTS.clear()
        _WEIGHTS[key] = _axis_weights(n_in, n_out)
    return _WEIGHTS[key]


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Antialiased bilinear resize to ``height x width``, ignoring the aspect ratio."""
    h, w = img.shape[:2]
    if (h, w) == (height, width):
        return img
    wy = axis_weights(h, height)
    wx = axis_weights(w, width)
    c = img.shape[2]
    rows = wy @ img.reshape(h, w * c).astype(np.float64)
    cols = rows.reshape(height, w, c).transpose(0, 2, 1) @ wx.T
    out = cols.transpose(0, 2, 1)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def resized_planes(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """The values of :func:`resize` as doubles, channel first: for sums, which need no bytes."""
    h, w, c = img.shape
    if (h, w) == (height, width):
        return img.transpose(2, 0, 1).astype(np.float64)
    rows = axis_weights(h, height) @ img.reshape(h, w * c).astype(np.float64)
    out = np.ascontiguousarray(rows.reshape(height, w, c).transpose(2, 0, 1)).reshape(c * height, w) @ axis_weights(w, width).T
    return np.rint(out, out=out).reshape(c, height, width)


def shorter_side_size(height: int, width: int, size: int) -> tuple[int, int]:
    """Target ``(height, width)`` with the shorter side at ``size`` and the ratio kept."""
    if height <= width:
        return size, (size * width) // height
    return (size * height) // width, size


def resize_shorter_side(img: np.ndarray, size: int) -> np.ndarray:
    h, w = img.shape[:2]
    th, tw = shorter_side_size(h, w, size)
    return resize(img, th, tw)


def crop_offset(side: int, size: int) -> int:
    """Start of a centred crop: ``round((side - size) / 2)``, halves to even."""
    return int(round((side - size) / 2.0))


def center_crop(img: np.ndarray, size: int) -> np.ndarray:
    """The central ``size x size`` square; smaller sides are first zero-padded."""
    h, w = img.shape[:2]
    if h < size or w < size:
        ph, pw = max(size - h, 0), max(size - w, 0)
        img = np.pad(img, ((ph // 2, ph - ph // 2), (pw // 2, pw - pw // 2), (0, 0)))
        h, w = img.shape[:2]
    top, left = crop_offset(h, size), crop_offset(w, size)
    return np.ascontiguousarray(img[top : top + size, left : left + size])


def hflip(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1])


def keyed_rng(seed: int, *parts) -> np.random.Generator:
    """A random generator fixed by the seed and the row's key, independent of partitioning."""
    text = ":".join([str(seed), *[str(p) for p in parts]])
    return np.random.default_rng(int(hashlib.md5(text.encode("utf-8")).hexdigest()[:16], 16))


def random_crop_box(
    height: int,
    width: int,
    rng: np.random.Generator,
    scale=(0.08, 1.0),
    ratio=(3 / 4, 4 / 3),
    tries: int = 10,
) -> tuple[int, int, int, int]:
    """``(top, left, h, w)`` of a crop covering a random share of the area at a random aspect.

    Ten draws of area share and log-uniform aspect; the first that fits wins, else a centre crop
    clamped to the allowed aspect range.
    """
    area = height * width
    lo, hi = math.log(ratio[0]), math.log(ratio[1])
    for _ in range(tries):
        target = area * rng.uniform(scale[0], scale[1])
        aspect = math.exp(rng.uniform(lo, hi))
        w = int(round(math.sqrt(target * aspect)))
        h = int(round(math.sqrt(target / aspect)))
        if 0 < w <= width and 0 < h <= height:
            top = int(rng.integers(0, height - h + 1))
            left = int(rng.integers(0, width - w + 1))
            return top, left, h, w
    in_ratio = width / height
    if in_ratio < ratio[0]:
        w, h = width, int(round(width / ratio[0]))
    elif in_ratio > ratio[1]:
        h, w = height, int(round(height * ratio[1]))
    else:
        w, h = width, height
    return (height - h) // 2, (width - w) // 2, h, w


def random_resized_crop(img: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    top, left, h, w = random_crop_box(img.shape[0], img.shape[1], rng)
    return resize(img[top : top + h, left : left + w], size, size)


def to_tensor(img: np.ndarray) -> np.ndarray:
    """``3 x H x W`` float32 on a 0-1 scale."""
    return (np.transpose(img, (2, 0, 1)).astype(np.float32) / np.float32(255.0)).astype(np.float32)


def normalize(t: np.ndarray, mean, std) -> np.ndarray:
    m = np.asarray(mean, dtype=np.float32).reshape(3, 1, 1)
    s = np.asarray(std, dtype=np.float32).reshape(3, 1, 1)
    return ((t - m) / s).astype(np.float32)


def denormalize(t: np.ndarray, mean, std) -> np.ndarray:
    """Back to ``H x W x 3`` on a 0-1 scale, clipped."""
    m = np.asarray(mean, dtype=np.float32).reshape(3, 1, 1)
    s = np.asarray(std, dtype=np.float32).reshape(3, 1, 1)
    x = np.clip(t * s + m, 0.0, 1.0).astype(np.float32)
    return np.ascontiguousarray(np.transpose(x, (1, 2, 0)))
