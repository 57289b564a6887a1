"""Benchmark items inside documents, found although some words were changed, added or left out.

The random walk of Chakraborty, Goldenberg and Koucký turns edit distance into Hamming distance: it
reads a text from the left, writes the current word at every step, and moves on or stays by a random
bit that depends on the step and the word. Two similar texts fall into step again soon after an edit.
So a few sampled steps of the walk serve as a hash for the Hamming distance. Walks start at every word
of an item and at every second word of the documents; several walks with different random bits and
samples reach the target recall. Each hit is then verified by its exact edit distance.

The allowed edits always leave some words of an item side by side. Walks start only where a document has
such words of any item near by, which loses nothing and spares most of the text.

Documents are read once for each block of items and never shuffled. A task holds one block of items
and one stretch of a document at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import table
from pixelfold.session import arrow_map

#: An item is found if at least this share of its words stands in the document unedited.
SIMILARITY = 0.8
WALKS, SAMPLED = 10, 4
#: Steps of each walk. It advances by half a word per step on average, so short walks serve short items
#: and heavily edited ones, and long walks are rarely misled by common phrases.
STEPS = (8, 8, 8, 12, 12, 12, 16, 16, 20, 24)
STRIDE = 2
#: Shorter items are common phrases rather than test items.
MIN_ITEM_WORDS = 5
ITEMS_PER_BLOCK = 5000
STRETCH = 1 << 18
#: Words of candidates that are compared with an item at a time.
COMPARED_WORDS = 1 << 17
#: Entries of the table of word sequences. Those that collide only cause needless walks.
SEQUENCES = 1 << 22
WORD = re.compile(r"\w+")

HITS = "doc_id long, item_id long, distance int, start_word long, end_word long"
HITS_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()), ("start_word", pa.int64()), ("end_word", pa.int64())])


class Items:
    """A block of items, their vocabulary, and a table of their sampled walks."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 5):
        split = [(i, WORD.findall((text or "").lower())) for i, text in items]
        split = [(i, words) for i, words in split if len(words) >= MIN_ITEM_WORDS]
        self.ids = [i for i, _ in split]
        #: 0 stands for all words that no item has.
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.words = [np.array([self.vocabulary[w] for w in words], np.int64) for _, words in split]
        random = np.random.default_rng(seed)
        self.bits = random.integers(0, 1 << 32, (WALKS, len(self.vocabulary) + 1), dtype=np.int64)
        self.samples = [{0} | set(random.choice(np.arange(1, n), SAMPLED - 1, replace=False).tolist()) for n in STEPS]
        item = np.concatenate([np.full(len(w), n) for n, w in enumerate(self.words)] or [np.empty(0, int)])
        offset = np.concatenate([np.arange(len(w)) for w in self.words] or [np.empty(0, int)])
        # Zeros behind each item keep its walks from running into the next one.
        room = max(STEPS)
        line = np.concatenate([np.append(w, np.zeros(room, np.int64)) for w in self.words] or [np.zeros(room, np.int64)])
        begins = np.cumsum([0] + [len(w) + room for w in self.words[:-1]]) if self.words else np.empty(0, int)
        starts = begins[item] + offset if len(item) else np.empty(0, int)
        most = [int((1 - SIMILARITY) * len(w) + 1e-9) for w in self.words]
        #: Words in a row that the allowed edits leave of every item, and how far an item extends to either side of them.
        self.side_by_side = min((-(-(len(w) - k) // (k + 1)) for w, k in zip(self.words, most)), default=1)
        self.reach = max((len(w) + k for w, k in zip(self.words, most)), default=0)
        self.known = np.zeros(SEQUENCES, bool)
        self.known[self.sequences(line)[0]] = True
        self.tables = []
        for walk in range(WALKS):
            codes, whole = self.walk(line, starts, walk)
            order = np.argsort(codes[whole], kind="stable")
            self.tables.append((codes[whole][order], item[whole][order], offset[whole][order]))

    def sequences(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the table of all sequences of vocabulary words, and where they begin."""
        n = max(0, len(line) - self.side_by_side + 1)
        code, whole = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(self.side_by_side):
            word = line[i : i + n]
            code = (code ^ word) * 0x5851F42D4C957F2D
            code ^= code >> 31
            whole &= word > 0
        at = np.flatnonzero(whole)
        return code[at] & (SEQUENCES - 1), at

    def starts(self, line: np.ndarray) -> np.ndarray:
        """Every second word that the vocabulary has and that stands near a sequence of an item."""
        code, at = self.sequences(line)
        at = at[self.known[code]]
        starts = np.flatnonzero(line[::STRIDE]) * STRIDE
        following = np.append(at, len(line) + 2 * self.reach + 1)[np.searchsorted(at, starts - self.reach)]
        return starts[following <= starts + self.reach]

    def walk(self, line: np.ndarray, starts: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """The sampled words of the walks from ``starts`` as one number each, and which walks sampled
        only words of the vocabulary."""
        at, code, whole = starts.copy(), np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
        bits, samples = self.bits[walk], self.samples[walk]
        for step in range(max(samples) + 1):
            word = line[at]
            if step in samples:
                code = (code ^ word) * 0x5851F42D4C957F2D
                code ^= code >> 31
                whole &= word > 0
            at += (bits[word] >> step) & 1
        return code, whole

    def candidates(self, line: np.ndarray) -> np.ndarray:
        """Distinct rows of item, the place of a shared walk, and the place where the item would begin
        to within four words. ``line`` ends with zeros enough for the longest walk."""
        starts, found = self.starts(line), [np.empty((0, 3), np.int64)]
        for walk, (codes, item, offset) in enumerate(self.tables):
            if not len(codes):
                continue
            code, whole = self.walk(line, starts, walk)
            code, at = code[whole], starts[whole]
            low, high = np.searchsorted(codes, code), np.searchsorted(codes, code, "right")
            times = high - low
            hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at, times)
            found.append(np.stack([item[hit], (at - offset[hit]) // 4, at], axis=1))
        rows = np.concatenate(found)
        _, first = np.unique(rows[:, :2], axis=0, return_index=True)
        return rows[first]


def windows(line: np.ndarray, start: np.ndarray, length: np.ndarray, step: int = 1) -> np.ndarray:
    """One row for each part of the line, forwards or backwards from its start. Zeros, which no item holds, fill the shorter ones."""
    places = np.arange(length.max(initial=0))
    return np.where(places < length[:, None], line.take(start[:, None] + step * places, mode="clip"), 0)


def best_places(items: list[np.ndarray], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item the least edit distance in words to any stretch of its row of ``parts``, and that stretch's end.

    Items stand in ascending order of length, so those that are through come first.
    """
    lengths, steps = np.array([len(item) for item in items], np.int64), np.arange(parts.shape[1] + 1, dtype=np.int32)
    words = np.zeros((len(items), lengths.max(initial=0)), np.int64)
    words[np.arange(words.shape[1]) < lengths[:, None]] = np.concatenate(items) if items else []
    distance, end = np.zeros((2, len(items)), np.int64)
    row, done = np.zeros((len(items), len(steps)), np.int32), 0
    for i in range(words.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (parts[done:] != words[done:, i : i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        if through := int(np.searchsorted(lengths, i + 1, "right")) - done:
            distance[done : done + through], end[done : done + through] = row[:through].min(axis=1), row[:through].argmin(axis=1)
            row, done = row[through:], done + through
    return distance, end


def item_hits(items: Items, lines: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """``distance, start, end`` of the best place of every item in every line that holds it, by the
    numbers of line and item. The lines are walked as one, with zeros between them."""
    gap = np.zeros(max(STEPS), np.int64)
    whole = np.concatenate([part for line in lines for part in (line, gap)] or [gap])
    begins = np.cumsum([0] + [len(line) + len(gap) for line in lines])
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    found = items.candidates(whole)
    in_item, likely = np.zeros(len(items.vocabulary) + 1, bool), [np.empty((4, 0), np.int64)]
    # Candidates come in the order of their items, so one table of the current item's words serves them all.
    cuts = np.flatnonzero(np.diff(found[:, 0], prepend=-1, append=-1)).tolist()
    for first, last in zip(cuts, cuts[1:]):
        words = items.words[found[first, 0]]
        allowed = int((1 - SIMILARITY) * len(words) + 1e-9)
        in_item[:] = False
        in_item[words] = True
        at_once = max(1, COMPARED_WORDS // (len(words) + 3 * allowed + 12))
        for some in range(first, last, at_once):
            item, place, at = found[some : min(last, some + at_once)].T
            n = np.searchsorted(begins, at, "right") - 1
            start = np.maximum(begins[n], 4 * place - allowed - 4)
            length = np.minimum(begins[n + 1] - len(gap), 4 * place + len(words) + 2 * allowed + 8) - start
            enough = np.count_nonzero(in_item[windows(whole, start, length)], axis=1) >= len(words) - allowed
            likely.append(np.stack([item, n, start, length])[:, enough])
    item, n, start, length = np.concatenate(likely, axis=1)
    sizes = np.array([len(words) for words in items.words], np.int64)[item]
    order = np.argsort(sizes, kind="stable")
    while len(order):
        # As many as fit beside the longest of them.
        fit = max(1, int(np.searchsorted(np.arange(1, len(order) + 1) * np.maximum.accumulate(length[order]), COMPARED_WORDS, "right")))
        some, order = order[:fit], order[fit:]
        distance, end = best_places([items.words[i] for i in item[some]], windows(whole, start[some], length[some]))
        hit = distance <= ((1 - SIMILARITY) * sizes[some] + 1e-9).astype(np.int64)
        some, distance, end = some[hit], distance[hit], end[hit]
        back = best_places([items.words[i][::-1] for i in item[some]], windows(whole, start[some] + end - 1, end, -1))[1]
        end += start[some] - begins[n[some]]
        for line, i, *place in np.stack([n[some], item[some], distance, end - back, end], axis=1).tolist():
            best[line, i] = min(best.get((line, i), tuple(place)), tuple(place))
    return best


def search(block: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block)
        overlap = 2 * max((len(w) for w in items.words), default=0)
        known = items.vocabulary.get

        def stretches() -> Iterator[tuple[int, int, int, np.ndarray]]:
            """Number of the row, its id, place in the text, words."""
            row = 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    words = WORD.findall((text.as_py() or "").lower())
                    for start in range(0, len(words), STRETCH):
                        part = words[start : start + STRETCH + overlap]
                        yield row, doc_id.as_py(), start, np.fromiter(map(known, part, repeat(0)), np.int64, len(part))
                    row += 1

        def hits(held: list[tuple[int, int, int, np.ndarray]]) -> Iterator[tuple]:
            for (n, item), (distance, a, b) in sorted(item_hits(items, [line for *_, line in held]).items()):
                row, doc_id, start, _ = held[n]
                yield row, item, distance, start + a, start + b, doc_id

        def output(found: dict) -> pa.RecordBatch:
            rows = [(doc_id, items.ids[item], distance, a, b) for (_, item), (distance, a, b, doc_id) in found.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), HITS_ARROW)], schema=HITS_ARROW)

        held, size, found = [], 0, {}
        for stretch in stretches():
            if size >= STRETCH:
                # Only a text that continues in the next stretch can still find a better place.
                for row, item, *hit in hits(held):
                    found[row, item] = min(found.get((row, item), tuple(hit)), tuple(hit), key=lambda h: h[:3])
                if found and held[-1][0] != stretch[0]:
                    yield output(found)
                    found = {}
                held, size = [], 0
            held.append(stretch)
            size += len(stretch[-1])
        for row, item, *hit in hits(held):
            found[row, item] = min(found.get((row, item), tuple(hit)), tuple(hit), key=lambda h: h[:3])
        if found:
            yield output(found)

    return run


def blocks(benchmark: DataFrame, size: int = ITEMS_PER_BLOCK) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's rows in lists of bounded length, one in memory at a time."""
    held: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, start_word, end_word``: the best place of every item in every
    document that holds it with at most a fifth of its words edited.

    Words are runs of letters and digits in lower case. Null and empty texts hold nothing, and items
    under five words are never found. Each repeated row of a document has its own results.
    """
    out = None
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in blocks(benchmark):
        found = arrow_map(docs, search(block), HITS)
        out = found if out is None else out.unionByName(found)
    return docs.sparkSession.createDataFrame([], HITS) if out is None else out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged. Rows that share a
    ``doc_id`` go together; a row without one goes only if its own text holds an item."""
    key = lambda doc_id, text: F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))
    leaks = contaminated(docs.select(key("doc_id", "text").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(leaks, key("row.doc_id", "row.text") == F.col("leaked"), "left_anti").select("row.*")
