"""Arithmetic coding of token ids with adaptive predictions of order 0 to 2.

A block of ids is coded on its own: its predictions start empty, and a checksum
of its ids comes with it, so any block can be read without the others and a
damaged one is noticed.

Each id is first guessed by its context: the id that last followed the same two
ids, then the one that last followed the same single id.  How far each guess is
trusted adapts to how often it was right in the block, and the rest goes to the
order-0 frequencies of the id's high and low byte.  These mixed predictions
divide the coder's range.

Many blocks are coded side by side, as lanes of the same arrays, so one step of
NumPy codes an id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4_096
LANES = 1_024
#: Steps after which the order-0 frequencies are taken anew.
REFRESH = 64
#: Sizes of the two tables of guesses, by hash of their context.
ONE, TWO = 1 << 11, 1 << 12
SCALE = 1 << 16
WORD = np.uint64(32)
FULL = np.uint64(0xFFFFFFFF)


class _Bytes:
    """Order-0 frequencies of a byte in each lane, as cumulated parts of ``SCALE``."""

    def __init__(self, lanes: int):
        self.counts = np.zeros((lanes, 256), np.int64)
        self.offset = np.arange(lanes, dtype=np.int64) * (SCALE + 1)
        self.refresh()

    def refresh(self) -> None:
        total = np.cumsum(self.counts, axis=1)
        share = total * (SCALE - 256) // np.maximum(total[:, -1:], 1)
        share[total[:, -1] == 0] = np.arange(1, 257) * (SCALE - 256) // 256
        self.ends = np.zeros((len(total), 257), np.int64)
        self.ends[:, 1:] = share + np.arange(1, 257)
        self.flat = (self.ends + self.offset[:, None]).ravel()

    def span(self, lane: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.ends[lane, byte]
        return start, self.ends[lane, byte + 1] - start

    def find(self, lane: np.ndarray, value: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.flat, value + self.offset[lane], side="right") - 1 - lane * 257


class _Predictions:
    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.before = np.zeros((2, lanes), np.int64)
        self.tables = np.full((lanes, ONE), -1, np.int32), np.full((lanes, TWO), -1, np.int32)
        self.trust = np.full((2, lanes), SCALE // 8, np.int64)
        self.high, self.low = _Bytes(lanes), _Bytes(lanes)
        self.steps = 0

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Guesses by two ids and by one, and where their parts of the range end."""
        last, older = self.before
        self.at = last * 40503 % ONE, (last * 40503 + older * 30011) % TWO
        one, two = (table[self.lane, at] for table, at in zip(self.tables, self.at, strict=True))
        two_end = np.where(two >= 0, self.trust[0], 0)
        one_part = np.where((one >= 0) & (one != two), self.trust[1] * (SCALE - two_end) // SCALE, 0)
        return two, one, two_end, two_end + one_part

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        for trust, guess in zip(self.trust, (two, one), strict=True):
            goal = np.where(ids == guess, SCALE - 2048, 512)
            trust += np.where(guess >= 0, (goal - trust) // 16, 0)
        for table, at in zip(self.tables, self.at, strict=True):
            table[self.lane, at] = ids
        self.high.counts[self.lane, ids >> 8] += 1
        self.low.counts[self.lane, ids & 255] += 1
        self.before[1], self.before[0] = self.before[0], ids
        self.steps += 1
        if self.steps % REFRESH == 0:
            self.high.refresh()
            self.low.refresh()


class _Range:
    """The coder's interval in each lane: 64 bits wide, moved on by 32-bit words."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, np.iinfo(np.uint64).max, np.uint64)

    def narrow(self, lane: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Narrow to a part of ``SCALE``; returns the lanes whose first word is settled by that."""
        unit = self.range[lane] >> np.uint64(16)
        low = self.low[lane] + unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        short = width <= FULL
        # An interval that straddles two words is too narrow to go on: cut it at the border.
        torn = short & ((low ^ (low + width - np.uint64(1))) > FULL)
        width[torn] = (~low[torn] + np.uint64(1)) & FULL
        self.low[lane], self.range[lane] = low, width
        return lane[short]

    def shift(self, lane: np.ndarray) -> None:
        self.low[lane] <<= WORD
        self.range[lane] <<= WORD


def encode(blocks: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code the first ``sizes`` ids of each row of ``blocks``; sizes must not rise."""
    lanes, model, coder = len(blocks), _Predictions(len(blocks)), _Range(len(blocks))
    # An id takes at most three words.
    words, filled = np.zeros((lanes, 3 * blocks.shape[1] + 2), "<u4"), np.zeros(lanes, np.int64)

    def put(lane: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        ready = coder.narrow(lane, start, size)
        words[ready, filled[ready]] = coder.low[ready] >> WORD
        filled[ready] += 1
        coder.shift(ready)

    for step in range(int(sizes[0]) if lanes else 0):
        live = np.arange(np.searchsorted(-sizes, -step, side="left"))
        ids = blocks[:, step].astype(np.int64)
        two, one, two_end, one_end = model.guess()
        by_two, by_one = (ids == two)[live], ((ids == one) & (ids != two))[live]
        start = np.where(by_two, 0, np.where(by_one, two_end[live], one_end[live]))
        end = np.where(by_two, two_end[live], np.where(by_one, one_end[live], SCALE))
        put(live, start, end - start)
        rest = live[~by_two & ~by_one]
        put(rest, *model.high.span(rest, ids[rest] >> 8))
        put(rest, *model.low.span(rest, ids[rest] & 255))
        model.learn(ids, two, one)
    for part in (coder.low >> WORD, coder.low & FULL):
        words[np.arange(lanes), filled] = part
        filled += 1
    return [row[:n].tobytes() for row, n in zip(words, filled.tolist(), strict=True)]


def decode(coded: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks coded by :func:`encode`, a row for each."""
    lanes, model, coder = len(coded), _Predictions(len(coded)), _Range(len(coded))
    blocks = np.zeros((lanes, int(sizes[0]) if lanes else 0), np.int64)
    data = np.frombuffer(b"".join(coded) + bytes(8), "<u4").astype(np.uint64)
    at = np.cumsum([0, *map(len, coded)])[:-1] // 4
    value = data[at] << WORD | data[at + 1]
    at += 2

    def spot(lane: np.ndarray) -> np.ndarray:
        unit = coder.range[lane] >> np.uint64(16)
        return np.minimum((value[lane] - coder.low[lane]) // unit, np.uint64(SCALE - 1)).astype(np.int64)

    def take(lane: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        ready = coder.narrow(lane, start, size)
        value[ready] = value[ready] << WORD | data[np.minimum(at[ready], len(data) - 1)]
        at[ready] += 1
        coder.shift(ready)

    for step in range(blocks.shape[1]):
        live = np.arange(np.searchsorted(-sizes, -step, side="left"))
        two, one, two_end, one_end = model.guess()
        found = spot(live)
        by_two, by_one = found < two_end[live], (found >= two_end[live]) & (found < one_end[live])
        start = np.where(by_two, 0, np.where(by_one, two_end[live], one_end[live]))
        end = np.where(by_two, two_end[live], np.where(by_one, one_end[live], SCALE))
        take(live, start, end - start)
        ids = np.zeros(lanes, np.int64)
        ids[live] = np.where(by_two, two[live], one[live])
        rest = live[~by_two & ~by_one]
        high = model.high.find(rest, spot(rest))
        take(rest, *model.high.span(rest, high))
        low = model.low.find(rest, spot(rest))
        take(rest, *model.low.span(rest, low))
        ids[rest] = high << 8 | low
        blocks[:, step] = ids
        model.learn(ids, two, one)
    return blocks


def pack(ids: np.ndarray) -> bytes:
    """A run of ids (0 to 65535) as coded blocks, each with its size and checksum.

    The layout is, in little-endian 32-bit integers: number of blocks; for each
    block its number of ids, of coded bytes and the CRC-32 of its ids; then the
    coded blocks.
    """
    heads, coded = [], []
    for at in range(0, len(ids), BLOCK_IDS * LANES):
        part = ids[at : at + BLOCK_IDS * LANES]
        count = -(-len(part) // BLOCK_IDS)
        sizes = np.full(count, BLOCK_IDS)
        sizes[-1] = len(part) - BLOCK_IDS * (count - 1)
        blocks = np.zeros((count, min(BLOCK_IDS, len(part))), "<u4")
        blocks.ravel()[: len(part)] = part
        own = encode(blocks, sizes)
        checks = [zlib.crc32(block[:n].tobytes()) for block, n in zip(blocks, sizes.tolist(), strict=True)]
        heads += [np.stack([sizes, [len(c) for c in own], checks], axis=1)]
        coded += own
    head = np.concatenate(heads).astype("<u4") if heads else np.empty((0, 3), "<u4")
    return b"".join([np.array([len(head)], "<u4").tobytes(), head.tobytes(), *coded])


def unpack(data: bytes) -> np.ndarray:
    """The ids that :func:`pack` coded; a damaged block raises ``ValueError``."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    head = np.frombuffer(data, "<u4", 3 * count, 4).reshape(-1, 3).astype(np.int64)
    ends = 4 + 12 * count + np.cumsum(head[:, 1])
    coded = [data[end - size : end] for end, size in zip(ends.tolist(), head[:, 1].tolist(), strict=True)]
    parts = [np.empty(0, "<u4")]
    for at in range(0, count, LANES):
        sizes = head[at : at + LANES, 0]
        blocks = decode(coded[at : at + LANES], sizes).astype("<u4")
        for number, (block, n) in enumerate(zip(blocks, sizes.tolist(), strict=True)):
            if zlib.crc32(block[:n].tobytes()) != head[at + number, 2]:
                raise ValueError(f"block {at + number} is damaged")
            parts.append(block[:n])
    return np.concatenate(parts)
