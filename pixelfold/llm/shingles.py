"""Word shingles and MinHash signatures, computed in Arrow batches with NumPy."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
SIGNATURE = 128
#: Distinct words whose hashes a task remembers.
REMEMBERED_WORDS = 1 << 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RANDOM = np.random.default_rng(2718)
MULTIPLIERS = _RANDOM.integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, computed at first use."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = h = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return h


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all five-word windows. A text of one to four words is one shingle
    by itself; a text without words has none."""
    found = WORD.findall(text or "")
    words = np.fromiter((hashes[w] for w in found), np.uint64, len(found))
    if not len(words):
        return words
    width = min(WORDS_PER_SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set: the least of each of 128 random orders."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[i : i + 2048, None] * MULTIPLIERS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


SKETCH_SCHEMA = "id long, key long, node string, signature binary"
SKETCH_ARROW = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("node", pa.string()), ("signature", pa.binary())])
SETS_SCHEMA = "node string, shingles binary"
SETS_ARROW = pa.schema([("node", pa.string()), ("shingles", pa.binary())])


def node_of(shingles: np.ndarray) -> str | None:
    """A name that equal sets share; null for the empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=12).hexdigest() if len(shingles) else None


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, key, text`` to ``id, key, node, signature``; the last two are null for texts without words."""
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(text.as_py(), hashes) for text in batch["text"]]
        nodes, signatures = [node_of(s) for s in sets], [signature(s).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], pa.array(nodes, pa.string()), pa.array(signatures, pa.binary())], schema=SKETCH_ARROW)


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text`` to ``node, shingles``."""
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            sets = [shingle_set(text.as_py(), hashes) for text in batch["text"].slice(start, 256)]
            yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.string()), pa.array([s.tobytes() for s in sets], pa.binary())], schema=SETS_ARROW)
