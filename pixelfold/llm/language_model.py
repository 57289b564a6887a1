"""Log-probability of texts under a hashed maximum-entropy model.

The model first predicts a word's class, then the word within its class. A class holds the words with
one kind of ending. A softmax over the classes adds up weights of hashed features: the word before, the
two words before as a pair, and the second word before by itself. Within a class words have their
smoothed relative frequency.

Tasks train on their own documents by gradient updates in small batches. After each pass the changes
are averaged feature by feature over the tasks that met the feature. The feature table grows with the
square root of the training words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.arrow_words import portions, split_words
from pixelfold.llm.common import saved, table, words
from pixelfold.llm.shingles import WordHashes
from pixelfold.session import arrow_map

CLASSES = 64
PASSES = 2
RATE = 0.3
BATCH = 4096
#: Words whose classes are weighed at a time, few enough for a core's cache, and bytes of text that are read at a time.
AT_ONCE = 256
PORTION_BYTES = 2 << 20
FOLDS, HELD_OUT = 7, 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_class(word: Column) -> Column:
    """Class 0 is the end of a text; words fall into the others by their last two characters."""
    return (F.crc32(F.encode(F.substring(word, -2, 2), "UTF-8")) % (CLASSES - 1) + 1).cast("int")


class Reader:
    """Turns texts into classes and hashed features."""

    def __init__(self, features: int):
        self.hashes, self.mask, self.classes = WordHashes(), np.uint64(features - 1), {}

    def class_of(self, word: str) -> int:
        ending = word[-2:]
        if ending not in self.classes:
            self.classes[ending] = zlib.crc32(ending.encode("utf-8", "replace")) % (CLASSES - 1) + 1
        return self.classes[ending]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
        """Where each text starts, with the end of the last; class of every word and of each text's end, with three features for
        each; where each text's words start in the last item, the words."""
        starts, found = split_words(pc.ascii_lower(texts.cast(pa.string())))
        words = found.dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy(zero_copy_only=False)
        hashes = np.fromiter((self.hashes[w] for w in distinct), np.uint64, len(distinct))
        classes = np.fromiter((self.class_of(w) for w in distinct), np.int64, len(distinct))
        # Each text's words come after two places for the words before its first.
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        line = np.zeros(len(which) + 2 * len(texts), np.uint64)
        line[np.arange(len(which)) + 2 * text + 2] = hashes[which]
        at = starts + np.arange(len(texts) + 1)
        two = np.arange(at[-1]) + np.repeat(np.arange(len(texts)), np.diff(at))
        one, two = line[two + 1], line[two]
        target = np.zeros(at[-1], np.int64)
        target[np.arange(len(which)) + text] = classes[which]
        mixed = np.stack([one * np.uint64(0x9E3779B97F4A7C15), (one * np.uint64(3) + two) * np.uint64(0xC2B2AE3D27D4EB4F), (two + np.uint64(1)) * np.uint64(0x165667B19E3779F9)])
        return at, target, ((mixed >> np.uint64(31)) & self.mask).astype(np.int64), starts, words

    def groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Classes and features of whole texts that have ``BATCH`` of them together. The last texts may have fewer."""
        held, size = [], 0
        for part in (part for batch in batches for part in portions(batch, most=PORTION_BYTES)):
            at, target, features, _, _ = self.read(part["text"])
            begin = 0
            while begin < at[-1]:
                full = np.searchsorted(at, begin + BATCH - size)
                end = at[min(full, len(at) - 1)]
                held.append((target[begin:end], features[:, begin:end]))
                begin, size = end, size + end - begin
                if size >= BATCH:
                    yield np.concatenate([t for t, _ in held]), np.concatenate([f for _, f in held], axis=1)
                    held, size = [], 0
        if held:
            yield np.concatenate([t for t, _ in held]), np.concatenate([f for _, f in held], axis=1)


def exponents(bias: np.ndarray, weights: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The classes' weights less the greatest, their exponentials and the sum of those."""
    one, two, three = features
    logits = weights.take(one, axis=0)
    logits += weights.take(two, axis=0)
    logits += weights.take(three, axis=0)
    logits += bias
    logits -= logits.max(axis=1, keepdims=True)
    shares = np.exp(logits)
    return logits, shares, shares.sum(axis=1, keepdims=True)


def trainer(model):
    """One pass over a task's texts; returns the change and the number of uses of every feature met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, start = model.value
        weights, uses, reader = start.copy(), np.zeros(len(start), np.int64), Reader(len(start))

        def update(target: np.ndarray, features: np.ndarray) -> None:
            error = np.empty((len(target), len(bias)), np.float32)
            for i in range(0, len(target), AT_ONCE):
                _, shares, total = exponents(bias, weights, features[:, i : i + AT_ONCE])
                np.divide(shares, -total, out=error[i : i + AT_ONCE])
            error[np.arange(len(target)), target] += 1
            for used in features:
                order = np.argsort(used, kind="stable")
                ids, first, n = np.unique(used[order], return_index=True, return_counts=True)
                uses[ids] += n
                weights[ids] += np.add.reduceat(error.take(order, axis=0), first) * (RATE / np.sqrt(n * (1 + uses[ids] / 64)))[:, None].astype(np.float32)

        for target, features in reader.groups(batches):
            for i in range(0, len(target), BATCH):
                update(target[i : i + BATCH], features[:, i : i + BATCH])
        met = np.flatnonzero(uses)
        for i in range(0, len(met), 1024):
            ids = met[i : i + 1024]
            change = ((weights[ids] - start[ids]) * uses[ids, None]).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * CLASSES, pa.int32()), pa.array(change.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(uses[ids]), lists], ["feature", "uses", "change"])

    return run


def word_counts(starts: np.ndarray, words: pa.DictionaryArray) -> pa.ListArray:
    """The distinct words of each text with their counts."""
    size = len(words.dictionary) or 1
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pairs, times = np.unique(text * size + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(starts)) * size)
    counted = pa.StructArray.from_arrays([words.dictionary.take(pa.array(pairs % size)), pa.array(times, pa.int64())], ["word", "times"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counted)


def scorer(model):
    """``number, doc_id, class_score, words`` (distinct words with their counts) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = model.value
        reader, number = Reader(len(weights)), TaskContext.get().partitionId() << 40
        for part in (part for batch in batches for part in portions(batch, most=PORTION_BYTES)):
            at, target, features, starts, words = reader.read(part["text"])
            scores = np.empty(len(target))
            for i in range(0, len(target), AT_ONCE):
                logits, _, total = exponents(bias, weights, features[:, i : i + AT_ONCE])
                scores[i : i + AT_ONCE] = logits[np.arange(len(logits)), target[i : i + AT_ONCE]] - np.log(total[:, 0])
            numbers = pa.array(np.arange(number, number + part.num_rows))
            number += part.num_rows
            class_scores = pa.array(np.add.reduceat(scores, at[:-1]) / math.log(10))
            yield pa.RecordBatch.from_arrays([numbers, part["doc_id"], class_scores, word_counts(starts, words)], ["number", "doc_id", "class_score", "words"])

    return run


def train(texts: DataFrame, class_sizes: np.ndarray, passes: int = PASSES):
    """A broadcast of bias and weights. The driver holds one feature table."""
    spark = texts.sparkSession
    features = 1 << max(8, math.ceil(math.log2(class_sizes.sum() + 2) / 2) + 2)
    bias = np.log((class_sizes + 1) / (class_sizes.sum() + CLASSES)).astype(np.float32)
    weights = np.zeros((features, CLASSES), np.float32)
    for _ in range(passes):
        changes = arrow_map(texts, trainer(spark.sparkContext.broadcast((bias, weights))), "feature long, uses long, change array<float>")
        sums = [F.sum(F.get("change", F.lit(i))) for i in range(CLASSES)]
        mean = changes.groupBy("feature").agg(F.sum("uses").alias("uses"), F.array(*sums).alias("change")).toArrow().combine_chunks()
        if mean.num_rows:
            change = np.array(mean["change"].combine_chunks().flatten()).reshape(-1, CLASSES)
            weights = weights.copy()
            weights[np.array(mean["feature"])] += (change / np.array(mean["uses"])[:, None]).astype(np.float32)
    return spark.sparkContext.broadcast((bias, weights))


def score_texts(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of
    ``doc_id, text``.

    The model learns from the rows that aren't held out. Every text ends with an end token, so null and
    empty texts have one token. Rows without an id are training rows; repeated rows are scored each.
    """
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % FOLDS == HELD_OUT
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.filter(~held_out)
    lowered = texts.select(F.explode(words(F.translate("text", UPPER, LOWER))).alias("word"))
    counts = saved(lowered.groupBy("word").agg(F.count("*").alias("c")).withColumn("class", word_class(F.col("word"))), "language-model")
    ends = texts.count()
    sizes, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    sizes[0], distinct[0] = ends, min(ends, 1)
    for row in counts.groupBy("class").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():
        sizes[row["class"]], distinct[row["class"]] = row["n"], row["v"]
    n, v = int(sizes.sum()), int(distinct.sum())
    scored = saved(arrow_map(docs, scorer(train(texts, sizes, passes)), "number long, doc_id long, class_score double, words array<struct<word: string, times: long>>"), "language-model")
    room = F.array(*[F.lit(float(x)) for x in sizes + distinct + 1])
    c, times = F.coalesce("c", F.lit(0)), F.col("times")
    per_text = (
        scored.select("number", F.explode("words").alias("w")).select("number", "w.word", "w.times").join(counts.select("word", "c"), "word", "left")
        .groupBy(F.col("number").alias("of")).agg(
            F.sum("times").alias("n"), F.sum(F.when(c > 0, times).otherwise(0)).alias("known"),
            F.sum(times * F.log10((c + 1) / F.lit(float(n + v + 1)))).alias("base"), F.sum(times * F.log10((c + 1) / F.get(room, word_class(F.col("word"))))).alias("inside"),
        )
    )
    end_base, end_inside = math.log10((ends + 1) / (n + v + 1)), math.log10((ends + 1) / (sizes[0] + distinct[0] + 1))
    some = lambda name: F.coalesce(name, F.lit(0))
    return scored.drop("words").join(per_text, F.col("number") == F.col("of"), "left").select(
        "doc_id", held_out.alias("held_out"), (some("n") + 1).cast("long").alias("n_tokens"), (some("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (some("base") + end_base).alias("base_score"), (F.col("class_score") + some("inside") + end_inside).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the model and under word frequencies alone."""
    return score_texts(table(spark, folder, "documents"))
