"""Column expressions over file paths: extension, label and path relative to the dataset root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions kept by default: the union of the image types the workflow reads.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "gif")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extension(path: str | Column) -> Column:
    """Lower-cased text after the last dot of the file name; NULL when the name has no dot."""
    ext = F.regexp_extract(_col(path), r"\.([^./]*)$", 1)
    has_dot = _col(path).rlike(r"\.[^./]*$")
    return F.when(has_dot, F.lower(ext))


def relative_path(path: str | Column, root: str) -> Column:
    """The part of ``path`` below ``root``; NULL for paths outside the root."""
    prefix = root if root.endswith("/") else root + "/"
    p = _col(path)
    return F.when(F.startswith(p, F.lit(prefix)), F.substring(p, len(prefix) + 1, 1 << 30))


def label_from_path(path: str | Column, root: str) -> Column:
    """The first folder under ``root``, exact text; NULL for files directly in the root."""
    rel = relative_path(path, root)
    return F.when(F.instr(rel, "/") > 1, F.substring_index(rel, "/", 1))


def folder_depth(path: str | Column, root: str) -> Column:
    """Number of folders between ``root`` and the file name."""
    rel = relative_path(path, root)
    return F.size(F.split(rel, "/")) - 1
