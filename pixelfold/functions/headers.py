"""Image header parsing as Spark column expressions.

Only the first bytes of a file are inspected, so the probe stays inside whole-stage code
generation and never decodes pixels. A file is readable when it is a PNG with its signature and
an IHDR chunk, or a BMP with a 40-byte info header; everything else (JPEG or GIF signatures with
junk behind them, text files, empty files) is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])

# PNG colour type -> (bands, mode): gray, RGB, palette, gray+alpha, RGBA.
PNG_COLOR_TYPES = {0: (1, "L"), 2: (3, "RGB"), 3: (1, "P"), 4: (2, "LA"), 6: (4, "RGBA")}

# Band count -> name used by the channel report; anything else is "Other".
BAND_KINDS = {1: "Grayscale", 3: "RGB", 4: "RGBA"}

# How many leading bytes the probe needs.
HEADER_BYTES = 64


def _byte(content: Column, pos: int) -> Column:
    """Unsigned byte at 1-based position ``pos``."""
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("int")


def _be32(content: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(content, pos, 4)), 16, 10).cast("bigint")


def _le32(content: Column, pos: int) -> Column:
    value = (
        _byte(content, pos).cast("bigint")
        + _byte(content, pos + 1).cast("bigint") * 256
        + _byte(content, pos + 2).cast("bigint") * 65536
        + _byte(content, pos + 3).cast("bigint") * 16777216
    )
    return value


def _le32_signed(content: Column, pos: int) -> Column:
    v = _le32(content, pos)
    return F.when(v >= 2147483648, v - 4294967296).otherwise(v)


def probe_columns(content: str | Column) -> dict[str, Column]:
    """Header fields of an image file's bytes.

    Returns columns ``width, height, channels, mode, format, readable, error``; the measures
    are NULL for unreadable files and ``error`` is non-NULL exactly then.
    """
    c = F.col(content) if isinstance(content, str) else content
    size = F.coalesce(F.length(c), F.lit(0))
    is_png = (
        (size >= 29)
        & (F.substring(c, 1, 8) == F.lit(PNG_SIGNATURE))
        & (F.substring(c, 13, 4) == F.lit(b"IHDR"))
    )
    color_type = _byte(c, 26)
    png_ok = is_png & color_type.isin(*PNG_COLOR_TYPES)
    is_bmp = (size >= 30) & (F.substring(c, 1, 2) == F.lit(b"BM")) & (_le32(c, 15) == 40)

    png_bands = F.lit(None).cast("int")
    png_mode = F.lit(None).cast("string")
    for ct, (bands, mode) in PNG_COLOR_TYPES.items():
        png_bands = F.when(color_type == ct, F.lit(bands)).otherwise(png_bands)
        png_mode = F.when(color_type == ct, F.lit(mode)).otherwise(png_mode)

    width = F.when(png_ok, _be32(c, 17)).when(is_bmp, F.abs(_le32_signed(c, 19)))
    height = F.when(png_ok, _be32(c, 21)).when(is_bmp, F.abs(_le32_signed(c, 23)))
    readable = png_ok | is_bmp
    error = (
        F.when(readable, F.lit(None).cast("string"))
        .when(size == 0, F.lit("empty file"))
        .when(is_png, F.lit("unsupported PNG colour type"))
        .when(F.substring(c, 1, 3) == F.lit(bytes([0xFF, 0xD8, 0xFF])), F.lit("undecodable JPEG data"))
        .when(F.substring(c, 1, 4) == F.lit(b"GIF8"), F.lit("undecodable GIF data"))
        .otherwise(F.lit("not a PNG or BMP image"))
    )
    return {
        "width": width.cast("int"),
        "height": height.cast("int"),
        "channels": F.when(png_ok, png_bands).when(is_bmp, F.lit(3)).cast("int"),
        "mode": F.when(png_ok, png_mode).when(is_bmp, F.lit("RGB")),
        "format": F.when(png_ok, F.lit("PNG")).when(is_bmp, F.lit("BMP")),
        "readable": readable,
        "error": error,
    }


def band_kind(channels: str | Column) -> Column:
    """Grayscale, RGB or RGBA by band count, else Other."""
    ch = F.col(channels) if isinstance(channels, str) else channels
    out = F.lit("Other")
    for bands, name in BAND_KINDS.items():
        out = F.when(ch == bands, F.lit(name)).otherwise(out)
    return out
