"""Documents that share most of their five-word shingles, linked into classes.

Texts with equal shingle sets are one node. Nodes that agree on a band of MinHash values meet in a
bucket. There a pair is first judged by its signatures, a few values at a time: it is dropped as soon
as the posterior probability that its Jaccard similarity reaches the threshold falls below a
tolerance. What is left is verified on the whole shingle sets.

A bucket of n nodes isn't expanded into n² pairs. All its nodes are compared with the bucket's first
and last node, and the confirmed pairs are joined into components. Buckets that still hold several
components are then compared in blocks of nodes, two by two. A comparison returns no more links than
it takes to join the components. Pairs left out are those already known to be in one class.

Links are counted once the classes are known, as near texts always share a class. Large classes are
compared in blocks too, and each comparison returns counts instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import packed, saved, table
from pixelfold.llm.shingles import SETS_SCHEMA, SIGNATURE, SKETCH_SCHEMA, sketch, whole_sets
from pixelfold.session import arrow_map, ship_package

THRESHOLD = 0.8
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
#: 25 bands of 5 values: a pair at the threshold meets with probability 0.99995.
BANDS, BAND_VALUES = 25, 5
#: Values compared between two looks at the posterior.
STEP = 16
#: Tasks over which the partners of one node or bucket are spread.
SALTS = 16
PAIRS_PER_TASK = 256
#: Texts and bytes of shingles in one block of a class.
BLOCK_NODES, BLOCK_BYTES = 512, 1 << 25
#: Shingles that are compared at a time.
WIDTH = 4096

PAIR = "a string, b string"


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Matches that a pair needs after 16, 32, ... compared values.

    With a uniform prior, m matches in n values leave a Beta(m + 1, n - m + 1) posterior, whose tail
    above t equals the chance of at most m successes in n + 1 draws with chance t.
    """
    tail = lambda m, n: sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))
    return [next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(STEP, SIGNATURE + 1, STEP)]


def pruned(threshold: float, tolerance: float):
    needed = least_matches(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, SIGNATURE) for c in ("of_a", "of_b"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
            for i, least in enumerate(needed):
                part = slice(i * STEP, (i + 1) * STEP)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def verified(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True)) if min(len(x), len(y)) >= threshold * max(len(x), len(y)) else 0
                keep.append(both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS))


def every_salt() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))


def with_values(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Adds a node column for both ends. ``a`` may be in very many pairs: they are spread over tasks, and
    its value is copied once for each."""
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n")).select("a", F.least(1 + F.floor(F.col("n") / PAIRS_PER_TASK), F.lit(SALTS)).alias("parts"))
    pairs = pairs.withColumn("salt", salt("b")).join(sizes.select("a", "parts", every_salt().alias("salt")), ["a", "salt"])
    pairs = pairs.select("a", "b", (F.col("salt") % F.col("parts")).alias("salt"))
    firsts = sizes.join(values, F.col("a") == F.col("node")).select("a", F.col(column).alias("of_a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("salt"))
    pairs = pairs.join(values, F.col("b") == F.col("node")).select("a", "b", "salt", F.col(column).alias("of_b"))
    return pairs.join(firsts, ["a", "salt"]).select("a", "b", "of_a", "of_b")


def sets_for(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, shingles`` of the texts with one of ``keys``. Written first, the keys have a known size: where they are few,
    they go to the texts and the texts stay in place."""
    keys = saved(keys.distinct(), "jaccard-join")
    return arrow_map(texts.join(keys, "key", "left_semi").select("text"), whole_sets, SETS_SCHEMA)


def confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The pairs that reach the threshold. Shingle sets are made anew from the few texts that need it,
    which takes less room than keeping them for all."""
    likely = saved(arrow_map(with_values(saved(pairs, "jaccard-join"), nodes, "signature"), pruned(threshold, tolerance), PAIR), "jaccard-join")
    asked = likely.select("a").union(likely.select("b")).distinct().join(nodes, F.col("a") == F.col("node")).select(F.col("first").alias("key"))
    sets = saved(sets_for(asked, texts), "jaccard-join")
    return saved(arrow_map(with_values(likely, sets, "shingles"), verified(threshold), PAIR).distinct(), "jaccard-join")


def components(pairs: DataFrame) -> DataFrame:
    """``node, class``: the least node that a chain of pairs reaches, for every node in a pair."""
    edges = pairs.select("a", "b").union(pairs.select("b", "a")).select(F.col("a").alias("node"), F.col("b").alias("to"))
    labels = saved(edges.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("class")), "jaccard-join")
    while True:
        heard = edges.join(labels, "node").groupBy(F.col("to").alias("node")).agg(F.min("class").alias("heard"))
        new = saved(labels.join(heard, "node").select("node", F.least("class", "heard").alias("class"), (F.col("heard") < F.col("class")).alias("moved")), "jaccard-join")
        labels = new.select("node", "class")
        if new.filter("moved").isEmpty():
            return labels


def bucketed(nodes: DataFrame) -> DataFrame:
    """``node, bucket``: 25 rows per node."""
    width = 4 * BAND_VALUES
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    return nodes.select("node", F.explode(keys).alias("bucket"))


def met_first(members: DataFrame) -> DataFrame:
    """Every node of a bucket with the bucket's least and greatest node."""
    ends = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).filter("least < greatest")
    ends = ends.select("bucket", "least", "greatest", every_salt().alias("salt"))
    met = members.withColumn("salt", salt("node")).join(ends, ["bucket", "salt"])
    met = met.select("node", "least", F.explode(F.array("least", "greatest")).alias("a"))
    return met.filter("a != node and (a = least or node != least)").select("a", F.col("node").alias("b")).distinct()


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, class, group``: nodes of buckets that hold several components. Such buckets with a node in common are one group."""
    members = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("greatest"), F.min("node").alias("first")).filter("least < greatest")
    members = saved(members.join(mixed.select("bucket", "first"), "bucket").select("node", "class", "first").distinct(), "jaccard-join")
    groups = components(members.select(F.col("first").alias("a"), F.col("node").alias("b")))
    return saved(members.select("node", "class").distinct().join(groups.withColumnRenamed("class", "group"), "node"), "jaccard-join")


def in_blocks(members: DataFrame) -> DataFrame:
    """``low, high, block`` for every comparison of two blocks that a node of a group takes part in.

    Nodes of a group's largest component are in blocks of their own, which aren't compared with each other.
    """
    sizes = members.groupBy("group", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("group").agg(F.max_by("class", F.struct("n", "class")).alias("largest"))
    members = members.join(largest, "group").withColumn("main", F.col("class") == F.col("largest")).drop("largest")
    count = lambda main: F.ceil(F.greatest(F.count(F.when(main, 1)) / BLOCK_NODES, F.coalesce(F.sum(F.when(main, F.length("shingles"))), F.lit(0)) / BLOCK_BYTES))
    blocks = members.groupBy("group").agg(count(~F.col("main")).alias("others"), count(F.col("main")).alias("mains"))
    members = members.join(blocks, "group")
    place = F.when(F.col("main"), F.col("others") + F.pmod(F.xxhash64("node"), "mains")).otherwise(F.pmod(F.xxhash64("node"), "others"))
    met = F.sequence(F.lit(0).cast("long"), F.col("others") + F.when(F.col("main"), 0).otherwise(F.col("mains")) - 1)
    members = members.withColumn("block", place).withColumn("other", F.explode(met))
    return members.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "class", "signature", "shingles")


def joined_in_blocks(threshold: float, tolerance: float):
    """Links that join the components of two blocks, or of one block: for every node the first that a chain of near pairs reaches."""
    needed = least_matches(threshold, tolerance)[-1]

    def run(met: pa.Table) -> pa.Table:
        block, (_, known) = np.array(met["block"]), np.unique(np.array(met["class"]), return_inverse=True)
        signatures = np.frombuffer(b"".join(met["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        matches = np.zeros((len(block), len(block)), np.uint8)
        for values in signatures.T:
            matches += values[:, None] == values
        likely = (matches >= needed) & (known[:, None] != known)
        if met["low"][0] != met["high"][0]:
            likely &= block[:, None] != block
        asked = np.flatnonzero(likely.any(axis=1))
        nodes = met["node"].take(pa.array(asked))
        if not len(asked):
            return pa.table({"a": nodes, "b": nodes})
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in met["shingles"].take(pa.array(asked))]
        sizes, both = np.array([len(s) for s in sets]), common_shingles(sets)
        near = likely[np.ix_(asked, asked)] & (both >= threshold * (sizes[:, None] + sizes - both))
        first, before = np.arange(len(asked)), None
        while before is None or (first != before).any():
            before = first
            first = np.minimum(first, np.where(near, first, len(asked)).min(axis=1))
        moved = np.flatnonzero(first != np.arange(len(asked)))
        return pa.table({"a": nodes.take(pa.array(first[moved])), "b": nodes.take(pa.array(moved))})

    return run


def met_across(members: DataFrame, classes: DataFrame, nodes: DataFrame, texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``a, b``: links between different components that share a bucket, as many as it takes to join them."""
    open_nodes = unsettled(members, classes)
    asked = saved(open_nodes.join(nodes.select("node", "first", "signature"), "node"), "jaccard-join")
    whole = saved(asked.join(sets_of(asked, texts), "node"), "jaccard-join")
    ship_package(members.sparkSession)
    return saved(in_blocks(whole).groupBy("group", "low", "high").applyInArrow(joined_in_blocks(threshold, tolerance), PAIR), "jaccard-join")


def sets_of(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, shingles`` of nodes with their ``first`` text's key."""
    return sets_for(asked.select(F.col("first").alias("key")), texts).dropDuplicates(["node"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two different sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), WIDTH):
        low, high = np.searchsorted(column, [start, start + WIDTH])
        held = np.zeros((len(sets), WIDTH), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        both += held @ held.T
    return both


def near_in_blocks(threshold: float):
    """``node, near`` for two blocks of a class, or for one block and itself."""

    def run(met: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in met["shingles"]]
        sizes, block = np.array([len(s) for s in sets]), np.array(met["block"])
        both = common_shingles(sets)
        near = both >= threshold * (sizes[:, None] + sizes - both)
        near &= ~np.eye(len(sets), dtype=bool) if met["low"][0] == met["high"][0] else block[:, None] != block
        return pa.table({"node": met["node"], "near": near.sum(axis=1)})

    return run


def link_counts(classes: DataFrame, nodes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``node, near``: how many different texts are near each node of ``classes``."""
    sizes = classes.groupBy("class").agg(F.count("*").alias("n"))
    pairs = classes.join(sizes.filter("n = 2"), "class").select("node", F.lit(1).cast("long").alias("near"))
    larger = saved(classes.join(sizes.filter("n > 2"), "class"), "jaccard-join")
    members = saved(larger.join(sets_of(larger.join(nodes, "node"), texts), "node"), "jaccard-join")
    blocks = members.groupBy("class").agg(F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum(F.length("shingles")) / BLOCK_BYTES)).alias("blocks"))
    members = members.join(blocks, "class").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("class", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "shingles")
    ship_package(classes.sparkSession)
    counted = met.groupBy("class", "low", "high").applyInArrow(near_in_blocks(threshold), "node string, near long")
    return pairs.union(counted.groupBy("node").agg(F.sum("near").alias("near")))


def row_key(doc_id: Column, text: Column) -> Column:
    """The ``doc_id``, or a hash of the text where it is missing."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))


def classified(docs: DataFrame, threshold: float, tolerance: float, links: bool = False) -> DataFrame:
    """``id, key, class_id, class_key`` and, if asked for, ``n_links`` for every row of ``doc_id, text``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    sketches = saved(arrow_map(texts, sketch, SKETCH_SCHEMA), "jaccard-join")
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.min("key").alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    )
    nodes = saved(nodes, "jaccard-join")
    members = bucketed(nodes)
    near = confirmed(met_first(members), nodes, texts, threshold, tolerance)
    across = met_across(members, components(near), nodes, texts, threshold, tolerance)
    linked = components(near.union(across))
    known = saved(nodes.drop("signature").join(linked, "node", "left").withColumn("class", F.coalesce("class", "node")), "jaccard-join")
    classes = known.groupBy("class").agg(F.min("first_id").alias("class_id"), F.min("first").alias("class_key"))
    known = known.join(classes, "class").select("node", "class_id", "class_key", "copies")
    columns = ["id", "key", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_key", "key").alias("class_key")]
    if links:
        known = known.join(link_counts(linked, nodes, texts, threshold), "node", "left")
        columns.append(F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).cast("long").alias("n_links"))
    return sketches.select("id", "key", "node").join(known, "node", "left").select(*columns)


def near_classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``doc_id, text``.

    ``class_id`` is the least ``doc_id`` of the class. ``n_links`` counts the document's copies and all
    different texts that are near it. Documents without words are alone in their class, with no links.
    Repeated rows are copies of each other.
    """
    return classified(docs, threshold, tolerance, links=True).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_classes(table(spark, folder, "documents").select("doc_id", "text"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One document of each class, with its columns unchanged: that with the least ``doc_id``. Of
    repeated rows one stays. Different texts under one ``doc_id`` stay or go together."""
    kept = classified(docs, threshold, tolerance).filter("key = class_key").select("key").distinct()
    rows = packed(docs, key=row_key(F.col("doc_id"), F.col("text")), digest=F.xxhash64("text"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key", "digest"]).select("row.*")
