"""A minimal acyclic transducer from words to token ids, in one memory-mapped file.

Words are read byte by byte. States with equal continuations are one state, so words share their endings
as well as their beginnings. Each arc puts out the number of listed words that come before those behind it;
the sum over a word's path is its place in sorted order, and the ids of that place are the word's ids.
"""

from __future__ import annotations

import numpy as np

HEADER = 6
FINAL = np.uint32(1)


def compiled(entries: dict[bytes, list[int]]) -> bytes:
    """The file's content for non-empty words and their ids. Words are added in sorted order; what no later
    word can change is merged with an equal state at once (Daciuk and others, 2000)."""
    register: dict[tuple, int] = {}
    arcs_of: list[tuple] = []
    final: list[bool] = []
    behind: list[int] = []

    def settled(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if (known := register.get(key)) is None:
            known = register[key] = len(arcs_of)
            arcs_of.append(key[1])
            final.append(key[0])
            behind.append(key[0] + sum(behind[target] for _, target in key[1]))
        return known

    words = sorted(entries)
    path: list[list] = [[False, []]]  # per byte of the last word: whether a word ends here, settled arcs
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            done = settled(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        last = word
    root = settled(path[0])

    keys, targets, before = [], [], []
    for state, arcs in enumerate(arcs_of):
        skipped = int(final[state])
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(skipped)
            skipped += behind[target]
    ends = np.cumsum([0] + [len(entries[w]) for w in words])
    ids = [i for w in words for i in entries[w]]
    head = [root, len(final), len(keys), len(words), len(ids), max(map(len, words), default=0)]
    return b"".join(np.asarray(part, np.uint32).tobytes() for part in (head, keys, targets, before, final, ends, ids))


class Lexicon:
    """Looks up many words at once, one byte of all of them per step."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint32, "r")
        self.root, states, arcs, words, ids, self.longest = data[:HEADER].tolist()
        cuts = np.cumsum([HEADER, arcs, arcs, arcs, states, words + 1, ids])
        self.keys, self.targets, self.before, self.final, self.ends, self.ids = (data[a:b] for a, b in zip(cuts, cuts[1:]))

    def places(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, -1 for words that it doesn't list. Word i is
        ``data[at[i]:at[i + 1]]``."""
        lengths = np.diff(at)
        state, place = np.full(len(lengths), self.root, np.uint32), np.zeros(len(lengths), np.int64)
        missing = (lengths > self.longest) | (lengths == 0) | (len(self.keys) == 0)
        going = np.flatnonzero(~missing)
        for step in range(self.longest):
            going = going[lengths[going] > step]
            if not len(going):
                break
            wanted = state[going] << np.uint32(8) | data[at[going] + step]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[arc] == wanted
            missing[going[~known]] = True
            going, arc = going[known], arc[known]
            state[going] = self.targets[arc]
            place[going] += self.before[arc]
        missing[~missing] = self.final[state[~missing]] != FINAL
        place[missing] = -1
        return place
