"""Context-mixing arithmetic coder for blocks of token ids.

Each id of a block has a code of hexadecimal digits, shorter for frequent ids, and is coded bit by bit along
it. Three adaptive counters predict each bit: one knows the bits of this id so far, one also the id before,
one the two ids before. Their predictions are mixed with weights that follow the counters' success, and the
mix drives a binary arithmetic coder.

A block is cut into lanes that NumPy codes side by side: at each step all lanes whose id has a further digit
code one bit with the same counters and then update them. The decoder takes the same steps. All arithmetic is
on integers, so every machine decodes the same. Each block starts afresh and has a checksum.
"""

from __future__ import annotations

import struct
import zlib
from heapq import heapify, heappop, heappush

import numpy as np

BLOCK_IDS = 1 << 19
LANE_IDS = 256
TABLE_BITS = 22
#: Bits of a digit. Their counters lie side by side, so they cost one access to memory.
DIGIT_BITS = 4
#: More digits than the code of any id in a block can have.
MOST_DIGITS = 15
#: How slowly the counters of each order follow, as a power of two.
PACE = (5, 3, 2)
#: ids, lanes, bytes of the codes, bytes of payload, checksum of the ids
HEADER = struct.Struct("<IIIII")
_X = np.arange(-2048, 2048)
SQUASH = np.clip(np.rint(4096 / (1 + np.exp(-_X / 256))), 1, 4095).astype(np.uint32)
STRETCH = np.clip(np.searchsorted(SQUASH, np.arange(4096)) - 2048, -2047, 2047).astype(np.float64)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Digits of each value's code, so that all values together take the fewest (Huffman, 1952)."""
    ways = 1 << DIGIT_BITS
    heap = [(n, i) for i, n in enumerate(counts.tolist())]
    heap += [(0, len(heap) + i) for i in range((1 - len(heap)) % (ways - 1))]
    above = [0] * len(heap)
    heapify(heap)
    while len(heap) > 1:
        joined = [heappop(heap) for _ in range(ways)]
        for _, i in joined:
            above[i] = len(above)
        heappush(heap, (sum(n for n, _ in joined), len(above)))
        above.append(0)
    digits = [0] * len(above)
    for i in range(len(above) - 2, -1, -1):
        digits[i] = digits[above[i]] + 1
    return np.maximum(digits[: len(counts)], 1).astype(np.int64)


class Codes:
    """The codes of a block's distinct ids, which stand in the order of their codes."""

    def __init__(self, ids: np.ndarray, of_length: np.ndarray):
        self.ids, self.longest = ids, int(np.flatnonzero(of_length).max(initial=0))
        #: For each number of digits the first code, the place of its id, and the end of the codes. Longer codes begin with what follows.
        self.first, self.place, self.end, code = [0], [0], [0], 0
        for n in of_length[1:].tolist():
            self.place.append(self.place[-1] + int(of_length[len(self.place) - 1]))
            self.first.append(code << DIGIT_BITS)
            code = self.first[-1] + n
            self.end.append(code)
        self.lengths = np.repeat(np.arange(len(of_length)), of_length)
        self.codes = np.arange(len(ids)) + (np.array(self.first) - np.array(self.place))[self.lengths]

    def packed(self) -> bytes:
        steps = np.diff(self.ids, prepend=0).astype("<i4")
        return zlib.compress(np.bincount(self.lengths, minlength=MOST_DIGITS + 1).astype("<i4").tobytes() + steps.tobytes())


def codes_of(ids: np.ndarray) -> tuple[Codes, np.ndarray]:
    """Codes for a block, and the place of each of its ids among them."""
    distinct, which, counts = np.unique(ids, return_inverse=True, return_counts=True)
    lengths = code_lengths(counts) if len(ids) else np.zeros(0, np.int64)
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Codes(distinct[order], np.bincount(lengths, minlength=MOST_DIGITS + 1)), place[which]


def unpacked(data: bytes) -> Codes:
    try:
        values = np.frombuffer(zlib.decompress(data), "<i4").astype(np.int64)
    except zlib.error:
        raise ValueError("a block of token ids is damaged") from None
    return Codes(np.cumsum(values[MOST_DIGITS + 1 :]), values[: MOST_DIGITS + 1])


class Mixer:
    """Predicts the next bit of every lane, and learns from it.

    Weights and inputs are whole numbers kept as floats, far below 2^53, so their products and sums are exact.
    """

    def __init__(self, lanes: int, digits: int):
        self.counters = np.full(3 << TABLE_BITS, 1 << 15, np.uint16)
        self.weights = np.full((digits * DIGIT_BITS, 3), float(1 << 14))
        self.before = np.zeros((2, lanes), np.int64)
        self.first = (np.arange(3) << TABLE_BITS)[:, None]
        self.pace = np.array(PACE, np.int32)[:, None]

    def begin_id(self) -> None:
        one, two = self.before
        self.context = np.stack([np.zeros_like(one), (one + 1) * 0x2545F4914F6CDD1D, ((one + 1) * 0x2545F491 + two + 1) * 0x1B873593CC9E2D51])
        self.node = np.ones(len(one), np.int64)
        self.depth = 0

    def begin_digit(self, lanes: np.ndarray) -> None:
        """The next bits are those of a digit in these lanes."""
        mixed = (self.context.take(lanes, axis=1) + self.node[lanes]) * 0x5851F42D4C957F2D
        self.slot = ((mixed >> 40) & ((1 << TABLE_BITS) - (1 << DIGIT_BITS))) + self.first
        self.inner = np.ones(len(lanes), np.int64)

    def predict(self) -> np.ndarray:
        self.at = self.slot + self.inner
        self.now = self.counters.take(self.at, mode="clip")
        self.inputs = STRETCH.take(self.now >> 4, mode="clip")
        mix = (self.weights[self.depth] @ self.inputs).astype(np.int64) >> 15
        self.chance = SQUASH.take(mix + 2048, mode="clip")
        return self.chance

    def learn(self, bit: np.ndarray) -> None:
        now = self.now.astype(np.int32)
        self.counters[self.at] = (now + ((bit * np.int32(65535) - now) >> self.pace)).astype(np.uint16)
        error = bit * 4096.0 - self.chance
        self.weights[self.depth] += np.floor(self.inputs @ error / (32 * len(bit)))
        self.inner = 2 * self.inner + bit
        self.depth += 1

    def end_digit(self, lanes: np.ndarray) -> None:
        self.node[lanes] = (self.node[lanes] - 1 << DIGIT_BITS) + self.inner

    def end_id(self, places: np.ndarray) -> None:
        self.before = np.stack([places, self.before[0]])


def encode(ids: np.ndarray) -> bytes:
    """One block. Ids are below 2^31."""
    n = len(ids)
    lanes = max(1, -(-n // LANE_IDS))
    steps = -(-n // lanes)
    codes, places = codes_of(ids)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = places
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    low, high = np.zeros(lanes, np.uint32), np.full(lanes, 0xFFFFFFFF, np.uint32)
    mixer, owners, out = Mixer(lanes, codes.longest), [], []
    for now in grid:
        mixer.begin_id()
        going, code, left = np.arange(lanes), codes.codes[now], codes.lengths[now] * DIGIT_BITS
        while len(going):
            mixer.begin_digit(going)
            lows, highs = low[going], high[going]
            for _ in range(DIGIT_BITS):
                left -= 1
                bit = ((code >> left) & 1).astype(np.int32)
                middle = lows + ((highs - lows) >> 12) * mixer.predict()
                highs = np.where(bit, middle, highs)
                lows = np.where(bit, lows, middle + 1)
                mixer.learn(bit)
                while len(full := np.flatnonzero((lows ^ highs) < 1 << 24)):
                    owners.append(going[full].astype(np.int32))
                    out.append((lows[full] >> 24).astype(np.uint8))
                    lows[full] <<= 8
                    highs[full] = highs[full] << 8 | 255
            low[going], high[going] = lows, highs
            mixer.end_digit(going)
            more = np.flatnonzero(left)
            going, code, left = going[more], code[more], left[more]
        mixer.end_id(now)
    for shift in (24, 16, 8, 0):
        owners.append(np.arange(lanes, dtype=np.int32))
        out.append(((high >> shift) & 255).astype(np.uint8))
    owner, table = np.concatenate(owners), codes.packed()
    payload = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + np.concatenate(out)[np.argsort(owner, kind="stable")].tobytes()
    return HEADER.pack(n, lanes, len(table), len(payload), zlib.crc32(ids.astype("<u4").tobytes())) + table + payload


def decode(block: bytes) -> np.ndarray:
    """The ids of one block. A damaged block is an error."""
    n, lanes, table, size, checksum = HEADER.unpack_from(block)
    codes, begin = unpacked(block[HEADER.size : HEADER.size + table]), HEADER.size + table
    sizes = np.frombuffer(block, "<u4", lanes, begin).astype(np.int64)
    data = np.frombuffer(block, np.uint8, size - 4 * lanes, begin + 4 * lanes).astype(np.uint32)
    if sizes.sum() != len(data) or sizes.min() < 4:
        raise ValueError("a block of token ids is damaged")
    data, at = np.append(data, np.zeros(4, np.uint32)), np.cumsum(sizes) - sizes
    value = (data[at] << 24) | (data[at + 1] << 16) | (data[at + 2] << 8) | data[at + 3]
    at += 4
    low, high = np.zeros(lanes, np.uint32), np.full(lanes, 0xFFFFFFFF, np.uint32)
    mixer, steps = Mixer(lanes, codes.longest), -(-n // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    for now in grid:
        mixer.begin_id()
        going = np.arange(lanes)
        for digits in range(1, codes.longest + 1):
            mixer.begin_digit(going)
            lows, highs, values, places = low[going], high[going], value[going], at[going]
            for _ in range(DIGIT_BITS):
                middle = lows + ((highs - lows) >> 12) * mixer.predict()
                bit = (values <= middle).astype(np.int32)
                highs = np.where(bit, middle, highs)
                lows = np.where(bit, lows, middle + 1)
                mixer.learn(bit)
                while len(full := np.flatnonzero((lows ^ highs) < 1 << 24)):
                    lows[full] <<= 8
                    highs[full] = highs[full] << 8 | 255
                    values[full] = values[full] << 8 | data[np.minimum(places[full], len(data) - 1)]
                    places[full] += 1
            low[going], high[going], value[going], at[going] = lows, highs, values, places
            mixer.end_digit(going)
            code = mixer.node[going] - (1 << digits * DIGIT_BITS)
            ended = code < codes.end[digits]
            now[going[ended]] = code[ended] - codes.first[digits] + codes.place[digits]
            going = going[~ended]
            if not len(going):
                break
        mixer.end_id(now)
    ids = codes.ids.take(grid.T.reshape(-1)[:n], mode="clip").astype(np.uint32) if n else np.zeros(0, np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
