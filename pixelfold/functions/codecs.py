"""Small NumPy decoders for the image formats of the collection: 8-bit PNG and 24-bit BMP.

These are per-file helpers called inside Arrow batch functions on the executors. They return the
stored samples (height x width x bands) and the file's mode; :func:`to_rgb` turns them into RGB.
Anything they cannot decode fully (cut data, bad compression, other bit depths, interlacing)
raises :class:`DecodeError`, so the caller can substitute a placeholder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG colour type -> (bands, mode).
PNG_MODES = {0: (1, "L"), 2: (3, "RGB"), 3: (1, "P"), 4: (2, "LA"), 6: (4, "RGBA")}


class DecodeError(ValueError):
    """The bytes are not a fully decodable PNG or BMP image."""


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    rows = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:].copy()
    if not kinds.any():
        return data.reshape(height, width, bpp)
    if kinds.max() > 4:
        raise DecodeError("bad PNG filter type")
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = data[y]
        kind = kinds[y]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif kind == 2:
            cur = line + prior
        else:
            cur = np.zeros(stride, dtype=np.int32)
            f = line.astype(np.int32)
            up = prior.astype(np.int32)
            for x in range(0, stride, bpp):
                left = cur[x - bpp : x] if x else np.zeros(bpp, dtype=np.int32)
                above = up[x : x + bpp]
                if kind == 3:
                    pred = (left + above) // 2
                else:
                    corner = up[x - bpp : x] if x else np.zeros(bpp, dtype=np.int32)
                    p = left + above - corner
                    pa, pb, pc = np.abs(p - left), np.abs(p - above), np.abs(p - corner)
                    pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, above, corner))
                cur[x : x + bpp] = (f[x : x + bpp] + pred) & 0xFF
            cur = cur.astype(np.uint8)
        out[y] = cur
        prior = out[y]
    return out.reshape(height, width, bpp)


def decode_png(b: bytes) -> tuple[np.ndarray, str, np.ndarray | None]:
    """Stored samples, mode and palette (``n x 3``, or None) of a PNG file."""
    if len(b) < 33 or b[:8] != PNG_SIGNATURE or b[12:16] != b"IHDR":
        raise DecodeError("not a PNG file")
    width, height, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", b[16:29])
    if ctype not in PNG_MODES:
        raise DecodeError("unsupported PNG colour type")
    if depth != 8 or interlace != 0:
        raise DecodeError("unsupported PNG bit depth or interlacing")
    if width == 0 or height == 0:
        raise DecodeError("empty PNG image")
    bands, mode = PNG_MODES[ctype]
    palette = None
    idat = []
    pos = 8
    while pos + 8 <= len(b):
        (length,) = struct.unpack(">I", b[pos : pos + 4])
        name = b[pos + 4 : pos + 8]
        body = b[pos + 8 : pos + 8 + length]
        if name == b"IDAT":
            idat.append(body)
        elif name == b"PLTE":
            palette = np.frombuffer(body[: len(body) // 3 * 3], dtype=np.uint8).reshape(-1, 3)
        elif name == b"IEND":
            break
        pos += 12 + length
    if mode == "P" and palette is None:
        raise DecodeError("palette PNG without PLTE")
    need = height * (width * bands + 1)
    try:
        raw = zlib.decompressobj().decompress(b"".join(idat), need)
    except zlib.error as exc:
        raise DecodeError(f"corrupt PNG data: {exc}") from None
    if len(raw) < need:
        raise DecodeError("PNG pixel data is cut short")
    return _unfilter(raw, height, width, bands), mode, palette


def decode_bmp(b: bytes) -> tuple[np.ndarray, str, None]:
    """Stored samples (as RGB) and mode of an uncompressed 24- or 32-bit BMP file."""
    if len(b) < 54 or b[:2] != b"BM" or struct.unpack("<I", b[14:18])[0] != 40:
        raise DecodeError("not a BMP file with a 40-byte info header")
    offset = struct.unpack("<I", b[10:14])[0]
    width, height = struct.unpack("<ii", b[18:26])
    bits, compression = struct.unpack("<HI", b[28:34])
    if compression != 0 or bits not in (24, 32):
        raise DecodeError("unsupported BMP encoding")
    if width <= 0 or height == 0:
        raise DecodeError("empty BMP image")
    rows = abs(height)
    step = bits // 8
    stride = (width * step + 3) // 4 * 4
    if offset + stride * rows > len(b):
        raise DecodeError("BMP pixel data is cut short")
    grid = np.frombuffer(b, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    pixels = grid[:, : width * step].reshape(rows, width, step)[:, :, 2::-1]
    if height > 0:
        pixels = pixels[::-1]
    return np.ascontiguousarray(pixels), "RGB", None


def decode(b: bytes) -> tuple[np.ndarray, str, np.ndarray | None]:
    """Stored samples, mode and palette of a PNG or BMP file."""
    if b[:8] == PNG_SIGNATURE:
        return decode_png(b)
    if b[:2] == b"BM":
        return decode_bmp(b)
    raise DecodeError("not a PNG or BMP image")


def to_rgb(stored: np.ndarray, mode: str, palette: np.ndarray | None) -> np.ndarray:
    """Height x width x 3 RGB: gray replicated, palette looked up, alpha dropped."""
    if mode == "RGB":
        return stored
    if mode == "RGBA":
        return np.ascontiguousarray(stored[:, :, :3])
    if mode in ("L", "LA"):
        return np.repeat(stored[:, :, :1], 3, axis=2)
    if mode == "P":
        lut = np.zeros((256, 3), dtype=np.uint8)
        lut[: len(palette)] = palette[:256]
        return lut[stored[:, :, 0]]
    raise DecodeError(f"unknown mode {mode}")
