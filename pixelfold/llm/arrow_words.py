"""Words of Arrow text columns as flat arrays, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelfold.functions.batches import portions

__all__ = ["joined", "portions", "split_words", "word_bytes"]

def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Where each text's words start, with the end of the last, and all words in order.

    Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
    A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    offsets, found = lists.offsets.to_numpy().astype(np.int64), lists.flatten()
    offsets -= offsets[0]
    # Separators at the ends of a text leave empty words.
    real = pc.binary_length(found).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(real)))
    return before[offsets], found if real.all() else found.filter(pa.array(real))


def word_bytes(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes in one array, and where each starts, with the end of the last."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def joined(words: pa.StringArray, offsets: np.ndarray) -> pa.StringArray:
    """One text per list of words, with single spaces between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
