"""Seeded hashes that order and sample rows independently of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *parts: str | Column) -> Column:
    """md5 hex of ``seed:part1:part2...``; equal in Spark and DuckDB, fixed by its inputs only."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def unit_draw(seed: int, *parts: str | Column) -> Column:
    """A uniform draw in [0, 1) from the first 52 bits of the seeded hash."""
    h = seeded_hash(seed, *parts)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(1 << 52)
