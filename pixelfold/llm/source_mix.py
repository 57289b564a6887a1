"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a rate: how often its words should appear in the mix. The whole part of the rate
goes to every document; the fraction is settled document by document. Two documents with open
fractions meet, and words move at random from one to the other until one of them is taken in full
or not at all. The sum of words never changes, and each document keeps its rate as its expected number of copies.

Documents meet inside small groups chosen by a hash of the row. Each group leaves one open document
per source at most, and those meet in the next levels of a tree. A few hundred documents of every
source wait for the root. There the largest open document meets all smaller ones together, which
share the words that it gives or takes, then the next largest, and so on. The last one is rounded, and a few
others make up for that, so a source ends near its target however uneven its documents are.
Hashes alone decide who meets whom, so a rerun, a retry or another cluster gives the same mix.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelfold.llm.common import saved, table, word_count
from pixelfold.session import ship_package

#: No source is repeated more often than this.
MAX_RATE = 3
ROWS_PER_GROUP = 1024
#: Groups whose open documents meet in one group of the next level.
FAN_IN = 16
#: Documents of a source, on average, that wait for the root of the tree.
WAITING = 512
#: Share of the open words by which a source may miss its target before more documents are exchanged.
NEAR = 0.001


def target_sizes(sources: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight. A source whose share is above ``max_rate``
    times its size stops there, and the others share the excess by weight. With sources in order of
    size per weight, the level of the others is the highest that any start of that order gives.
    The windows run over one row per source.
    """
    every = Window.partitionBy()
    smaller = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(smaller), F.lit(0))
    left = F.sum("source_size").over(every) - max_rate * before("source_size")
    level = (left / (F.sum("weight").over(every) - before("weight"))).cast("double")
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(max_rate * F.col("source_size").cast("double"), F.max("level").over(every) * F.col("weight")))
        .drop("level")
    )


def settle(sizes: list[int], words: list[float], draw) -> list[float]:
    """Moves words between neighbours until at most one document is neither empty nor full.

    ``words`` are the open words of each document, between 0 and its size.
    """
    words, open_at = list(words), -1
    for i, size in enumerate(sizes):
        if not 0 < words[i] < size:
            continue
        if open_at < 0:
            open_at = i
            continue
        j = open_at
        to_i, to_j = min(size - words[i], words[j]), min(sizes[j] - words[j], words[i])
        if draw() * (to_i + to_j) < to_j:
            giver, taker, moved = j, i, to_i
        else:
            giver, taker, moved = i, j, to_j
        fills = sizes[taker] - words[taker] <= moved
        words[giver] = 0.0 if words[giver] <= moved else words[giver] - moved
        words[taker] = float(sizes[taker]) if fills else words[taker] + moved
        open_at = next((k for k in (i, j) if 0 < words[k] < sizes[k]), -1)
    return words


def settle_all(sizes: list[int], words: list[float], draw) -> list[float]:
    """Settles every document, the largest first, against all smaller ones together.

    What is left open when the smaller ones have no words or no room left is rounded with its fraction as the chance.
    """
    order = np.argsort(-np.array(sizes, np.int64), kind="stable")
    size, words = np.array(sizes, float)[order], np.array(words, float)[order]
    for i in range(len(size)):
        if not 0 < words[i] < size[i]:
            continue
        rest = words[i + 1 :]
        is_open = (rest > 0) & (rest < size[i + 1 :])
        room = np.where(is_open, size[i + 1 :] - rest, 0.0)
        held = np.where(is_open, rest, 0.0)
        gain, loss = min(size[i] - words[i], held.sum()), min(words[i], room.sum())
        if gain + loss > 0 and draw() * (gain + loss) < loss:
            rest -= held * (gain / held.sum()) if gain < held.sum() else held
            words[i] = size[i] if size[i] - words[i] <= gain else words[i] + gain
        elif gain + loss > 0:
            rest += room * (loss / room.sum()) if loss < room.sum() else room
            words[i] = 0.0 if words[i] <= loss else words[i] - loss
        if 0 < words[i] < size[i]:
            words[i] = size[i] if draw() * size[i] < words[i] else 0.0
    settled = np.empty_like(words)
    settled[order] = words
    return settled.tolist()


def balanced(sizes: list[int], words: list[float], total: float) -> list[float]:
    """Brings settled documents back to ``total`` words after the last one was rounded.

    From the largest document on, one is taken or left out instead wherever that comes nearer to the total. Where this
    doesn't come near, as one large document stands in the way, that one is exchanged first. These few documents make up
    for the rounding of one, which otherwise shows in sources with few or very uneven documents.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    change = [-size if w > 0 else size for size, w in zip(sizes, words)]
    over = sum(words) - total
    best, best_changed = abs(over), []
    for first in [None, *order]:
        if best <= NEAR * total:
            break
        left, changed = (over, []) if first is None else (over + change[first], [first])
        for i in order:
            if i != first and abs(left + change[i]) < abs(left):
                left += change[i]
                changed.append(i)
        if abs(left) < best:
            best, best_changed = abs(left), changed
    return [w + change[i] if i in best_changed else w for i, w in enumerate(words)]


def settle_group(seed: int, level: int, last: bool):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("meets", "ascending"), ("size", "ascending")])
        draw = np.random.default_rng([seed, level, key[0].as_py(), zlib.crc32((key[1].as_py() or "").encode())]).random
        sizes, open_words = rows["size"].to_pylist(), rows["open"].to_pylist()
        # Documents of a source without a fraction, or at its limit, are open for no word and stay so.
        if sum(open_words) > 0:
            open_words = balanced(sizes, settle_all(sizes, open_words, draw), sum(open_words)) if last else settle(sizes, open_words, draw)
        return rows.set_column(rows.schema.get_field_index("open"), "open", pa.array(open_words, pa.float64()))

    return run


def assign_copies(docs: DataFrame, weights: DataFrame | None = None, max_rate: float = MAX_RATE, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` and may repeat rows, which are then settled one
    by one. ``weights`` has ``source`` and ``weight``; without it sources weigh 1, 2, 3, repeating,
    in code-point order with null last. Returns the rows with ``source_size``, ``target`` and
    ``copies``. Documents of size 0 get the whole part of their source's rate.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = saved(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "source-mix")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        w = weights.select(F.col("source").alias("named"), "weight")
        sources = sources.join(w, sources["source"].eqNullSafe(w["named"]), "left").drop("named").fillna(0, ["weight"])
    targets = saved(target_sizes(sources, max_rate).withColumnRenamed("source", "of"), "source-mix")

    groups = max(1, math.ceil(docs.count() / ROWS_PER_GROUP))
    rate = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    rows = (
        docs.join(targets, docs["source"].eqNullSafe(targets["of"]))
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("open", F.greatest(rate - F.col("whole"), F.lit(0.0)) * F.col("size"))
        .withColumn("meets", F.xxhash64("doc_id", "size", F.lit(seed)))
        .withColumn("node", F.pmod("meets", F.lit(groups)))
        .withColumn("waits", F.lit(groups == 1) | (F.pmod(F.xxhash64("meets"), "rows") < WAITING))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "open", "meets", "node", "waits")
    )
    rows, waiting = rows.filter(~F.col("waits")), rows.filter("waits").withColumn("node", F.lit(0).cast("long"))
    settled, level = [], 0
    is_open = (F.col("open") > 0) & (F.col("open") < F.col("size"))
    while True:
        last = groups == 1
        if last:
            rows = rows.unionByName(waiting)
        done = rows.groupBy("node", "source").applyInArrow(settle_group(seed, level, last), rows.schema)
        done = saved(done, "source-mix")
        settled.append(done.filter(~is_open))
        if last:
            break
        groups, level = math.ceil(groups / FAN_IN), level + 1
        rows = done.filter(is_open).withColumn("node", F.floor(F.col("node") / FAN_IN))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    taken = F.col("whole") + F.when((F.col("size") > 0) & (F.col("open") >= F.col("size")), 1).otherwise(0)
    return out.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return assign_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it, columns unchanged.

    Rows that share ``doc_id`` and ``source`` count as one document of their joint size and are
    taken equally often.
    """
    units = docs.groupBy("doc_id", "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    taken = assign_copies(units, **options).filter("copies > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return rows.join(taken, same).select("row", copies).select("row.*")
