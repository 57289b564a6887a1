"""Runs of words that repeat with a fixed period: where they are, and the texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, as long as at least two periods, and not
extended by its neighbours. Every run is found from the longest Lyndon words, in one of two opposite orders of
the words, that start at its positions (Bannai and others, 2017): each such word is a candidate for one period
and is extended in both directions by the longest common extensions of a suffix tree of the text and one of its
reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.arrow_words import joined, portions, split_words
from pixelfold.llm.suffix_tree import SuffixTree
from pixelfold.session import arrow_map

#: Runs of fewer words are ordinary prose.
LEAST_WORDS = 12
#: Bytes of text that are searched at a time.
PORTION_BYTES = 4 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the empty one, the next that sorts before it."""
    values, found, open_ = rank.tolist(), np.empty(len(rank) - 1, np.int64), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs(codes: np.ndarray, least: int = 2) -> np.ndarray:
    """``start, length, period`` of all runs of at least ``least`` codes, by start and then period. Codes are
    integers from 1 on."""
    n = len(codes)
    tree, reversal = SuffixTree(codes.tolist()), SuffixTree(codes[::-1].tolist())
    found, at = [], np.arange(n)
    for rank in (tree.rank, tree.reverse_rank()):
        after = next_smaller(rank)
        period = after - at
        back = reversal.shared(n - at, n - after)
        length = period + tree.shared(at, after) + back
        real = (length >= 2 * period) & (length >= least)
        found.append(np.stack([at - back, length, period], 1)[real])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeated_parts(codes: np.ndarray, texts: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Positions of the stretches that can hold runs of at least ``least`` words; ``texts`` tells the words of
    different texts apart.

    In a run of length L >= 2p, L - p >= L/2 words equal the one a period on, so each of its words lies in a window
    of least/2 words that occurs twice in the run. Words outside such windows are cut out, then the same is
    done within each remaining stretch until nothing changes. No run is lost or shortened.
    """
    width = max(1, (least + 1) // 2)
    at, part = np.arange(len(codes)), texts
    while len(at) >= least:
        held = codes[at].astype(np.uint64)
        mixed = part.astype(np.uint64)[: len(at) - width + 1].copy()
        for i in range(width):
            mixed = (mixed ^ held[i : len(at) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        inside = np.flatnonzero(part[: len(mixed)] == part[width - 1 :])
        _, which, counts = np.unique(mixed[inside], return_inverse=True, return_counts=True)
        starts = inside[counts[which] > 1]
        change = np.zeros(len(at) + 1, np.int64)
        change[starts] += 1
        change[starts + width] -= 1
        covered = np.cumsum(change[:-1]) > 0
        kept, owner = at[covered], part[covered]
        breaks = np.ones(len(kept), bool)
        breaks[1:] = (np.diff(kept) > 1) | (np.diff(owner) != 0)
        before, at, part = len(at), kept, np.cumsum(breaks)
        if len(at) == before:
            break
    if len(at) >= least:
        yield from (p for p in np.split(at, np.flatnonzero(np.diff(part)) + 1) if len(p) >= least)


def run_finder(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", PORTION_BYTES):
                starts, words = split_words(part["text"])
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
                found, texts, kept = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)], np.ones(len(codes), bool)
                for stretch in repeated_parts(codes, owner, least):
                    _, own_codes = np.unique(codes[stretch], return_inverse=True)
                    rows = runs(own_codes + 1, least) + [stretch[0], 0, 0]
                    for start, length, period in rows.tolist():
                        kept[start + period : start + length] = False
                    text = owner[stretch[0]]
                    found.append(rows - [starts[text], 0, 0])
                    texts.append(np.full(len(rows), text))
                rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(RUN))
                ends = np.searchsorted(np.concatenate(texts), np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
                left = joined(words.filter(pa.array(kept)), np.concatenate(([0], np.cumsum(kept)))[starts])
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, left], ["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row with ``doc_id, text``.

    ``runs`` lists ``start, length, period`` of all runs of at least ``least`` words, numbered from 0, by start and then
    period. ``collapsed`` is the text without the words that any run repeats after its first period, with single
    spaces between words. Words are separated by white space. A null or empty text has no runs and an empty
    ``collapsed``; repeated rows are searched as often as they appear, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return arrow_map(rows, run_finder(least), "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
