"""Exact row positions in a sort order without funnelling a group into one task.

``row_number()`` over a window partitioned by a class puts the whole class in one task; a class
may hold a third of the rows. Here the rows are range-partitioned on ``(group, order)``, sorted
inside each partition and numbered there; a small table of per-(group, partition) counts gives
the offset of every partition within its group. The count table is bounded by groups times
partitions, so it is broadcast after a size check.

The numbered rows are checkpointed to the shared checkpoint folder before the counts are taken:
both the counts and the final join must see the same partition of every row, and a recomputed
shuffle may deliver rows in another order. Checkpointing also cuts the lineage, so a lost
executor does not re-run the upstream scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.session import checkpoint_root

# Broadcast the per-partition count table only below this many rows.
MAX_BROADCAST_ROWS = 2_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    out: str = "position",
    num_partitions: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in ``order`` within its ``groups``.

    ``order`` must make rows unique within a group; positions are then fixed by the data alone,
    whatever the input partitioning. ``max_groups`` is a known upper bound on the number of
    groups; without it the count table is measured before it is broadcast.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(list(groups)) + _cols(order)
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    group_cols = list(groups)
    counts = ranged.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*group_cols, "_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    if not group_cols:
        n_rows = n_parts
    elif max_groups is not None:
        n_rows = max_groups * n_parts
    else:
        n_rows = counts.count()
    if n_rows <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [*group_cols, "_pid"])
    return joined.withColumn(
        out, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint")
    ).drop("_pid", "_local", "_offset", "_first")
