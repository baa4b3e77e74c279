"""An entropy coder for token ids that mixes predictions of three orders.

Two ids before and one id before each name the id that followed last time; the third order gives every id
of the block its share of the block. The mix adds the three up, weighted by how often each was right in the
block when the others were as sure as then, and an id takes one coding step in it. Shares and weights stand
in front of a block's ids, so blocks are decoded independently; many are coded side by side, one array
element each.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048  # ids of a block, at most
GUESSES = 1 << 11  # ids that each order remembers as followers
_SURE = 3  # times in a row that a guess was right, as far as counted
_STATES = 32  # how sure both guesses are, and whether they agree
_PARTS = 32  # of the mix: each has room for all places of a block, and together they make up 16 bits


class _Guesses:
    """The ids that followed the same two ids, and the same id, last time in each block."""

    def __init__(self, blocks: int):
        self.followers = np.zeros(2 * blocks * GUESSES, np.uint32)  # above 16 bits: how sure
        self.tables = (np.arange(2 * blocks) * GUESSES).reshape(2, blocks)
        self.at, self.before = self.tables.copy(), np.zeros(blocks, np.uint32)

    def next(self) -> tuple[np.ndarray, np.ndarray]:
        """Both guesses for the next id of each block, and the state that they are in."""
        self.held = self.followers.take(self.at)
        self.ids, sure = self.held & 0xFFFF, self.held >> 16
        return self.ids, (sure[0] << 3) + (sure[1] << 1) + (self.ids[0] == self.ids[1])

    def learn(self, new: np.ndarray) -> None:
        self.followers[self.at] = np.where(
            self.ids == new, np.minimum(self.held + (1 << 16), new + (_SURE << 16)), new + (1 << 16))
        spread = new * np.uint32(0x9E3779B1)
        np.add(self.tables[0], self.before * np.uint32(31) + spread >> 21, out=self.at[0])
        np.add(self.tables[1], spread >> 21, out=self.at[1])
        self.before = spread


def _shares(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the sorted blocks: the first place of its id, and how many places that has."""
    begins = np.ones(ordered.shape, bool)
    np.not_equal(ordered[:, 1:], ordered[:, :-1], out=begins[:, 1:])
    cuts = np.flatnonzero(begins)
    uses = np.diff(cuts, append=ordered.size)
    return (np.repeat((cuts % BLOCK_IDS).astype(np.uint16), uses),
            np.repeat(uses.astype(np.uint16), uses))


def pack(blocks: list[np.ndarray]) -> list[bytes]:
    """Coded blocks of up to ``BLOCK_IDS`` ids below 65536, each block decodable by itself."""
    count, length = len(blocks), max(map(len, blocks), default=0)
    if length > BLOCK_IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids")
    if not blocks:
        return []
    # Short blocks are repeated, which leaves the shares of their ids about the same.
    ids = np.array([np.resize(x, BLOCK_IDS) for x in blocks], np.uint16)
    keys = np.sort(ids.astype(np.uint32) << 11 | np.arange(BLOCK_IDS, dtype=np.uint32), axis=1)
    ordered = (keys >> 11).astype(np.uint16)
    keys &= BLOCK_IDS - 1
    keys += np.arange(0, ids.size, BLOCK_IDS, np.uint32)[:, None]
    first, uses = map(np.empty_like, (ids, ids))
    first.ravel()[keys.ravel()], uses.ravel()[keys.ravel()] = _shares(ordered)
    first, uses = np.ascontiguousarray(first.T), np.ascontiguousarray(uses.T)
    del keys

    ids, guesses = np.ascontiguousarray(ids.T), _Guesses(count)
    seen = np.empty((length, count), np.uint8)  # the state, and which guess was right: 1, 2 or none
    for step in range(length):
        new = ids[step].astype(np.uint32)
        guess, state = guesses.next()
        right = guess == new
        seen[step] = (state << 2) + right[0] + 2 * (right[1] > right[0])
        guesses.learn(new)
    del guesses, ids

    each = np.arange(count) * _STATES * 4
    found = np.zeros(count * _STATES * 4, np.int64)
    for some in np.array_split(seen, -(-length // 64)):
        found += np.bincount((some + each).ravel(), minlength=len(found))
    found = found.reshape(count, _STATES, 4)
    total = np.maximum(found.sum(2), 1)
    two, one = (((_PARTS - 1) * found[:, :, i] + total // 2) // total for i in (1, 2))
    one = np.minimum(one, _PARTS - 1 - two)
    rest = _PARTS - two - one
    # By state and right guess: parts taken, and parts before them. A guess without a part is no guess.
    taken = np.stack([rest, np.where(two, two, rest), np.where(one, one, rest), rest], 2)
    before = np.stack([0 * rest, np.where(two, rest, 0), np.where(one, rest + two, 0), 0 * rest], 2)
    parts = (taken + (before << 8)).astype(np.uint32).ravel()

    x, written = np.full(count, 1 << 16, np.uint32), []
    row = np.min_scalar_type(count)
    for step in range(length - 1, -1, -1):  # what is coded last is decoded first
        part = parts.take(each + seen[step])
        taken, before = part & 0xFF, part >> 8
        guessed = before > 0
        width = np.where(guessed, BLOCK_IDS, uses[step]) * taken
        start = np.where(guessed, before << 11, first[step] * taken)
        full = np.flatnonzero(x >> 16 >= width)
        high = x[full]
        written.append((full.astype(row), high.astype(np.uint16)))
        x[full] = high >> 16
        times = x // width
        x += times * (np.uint32(1 << 16) - width) + start
    every = np.arange(count, dtype=row)
    written += [(every, x.astype(np.uint16)), (every, (x >> 16).astype(np.uint16))]
    rows, words = map(np.concatenate, zip(*written[::-1]))
    words = words[np.argsort(rows, kind="stable")].astype("<u2")
    words = np.split(words, np.cumsum(np.bincount(rows))[:-1])

    gaps = np.diff(ordered, axis=1, prepend=np.uint16(0))
    heads = np.concatenate([two, one, gaps & 0xFF, gaps >> 8], 1).astype(np.uint8)
    return [_deflated(head) + x.tobytes() for head, x in zip(heads, words)]


def _deflated(head: np.ndarray) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, -12, 5, zlib.Z_RLE)
    return deflate.compress(head) + deflate.flush()


def unpack(packed: list[bytes], sizes: list[int], sums: list[int]) -> list[np.ndarray]:
    """The ids of coded blocks; raises ``ValueError`` when one does not match its checksum."""
    count, length = len(packed), max(sizes, default=0)
    heads = np.zeros((count, 2 * _STATES + 2 * BLOCK_IDS), np.uint8)
    words = np.zeros((count, length + 3), np.uint16)  # a step reads one at most
    for i, data in enumerate(packed):
        inflate = zlib.decompressobj(-12)
        try:
            heads[i] = np.frombuffer(inflate.decompress(data), np.uint8)
            stored = np.frombuffer(inflate.unused_data, "<u2")[:length + 3]
        except (zlib.error, ValueError) as error:
            raise ValueError("a block of token ids is damaged") from error
        words[i, :len(stored)] = stored
    two, one, low, high = np.split(heads, np.cumsum([_STATES, _STATES, BLOCK_IDS]), 1)
    rest = np.maximum(_PARTS - two.astype(np.int64) - one, 1)
    parts = (rest + (rest + two << 8)).astype(np.uint32).ravel()
    ordered = np.cumsum(low + (high.astype(np.uint16) << 8), axis=1, dtype=np.uint16)
    first, uses = _shares(ordered)
    places = uses.astype(np.uint64)  # with the first place of their id, and the id
    for x in (first, ordered.ravel()):
        places <<= 16
        places |= x
    del heads, low, high, ordered, first, uses

    ids, guesses = np.empty((length, count), np.uint16), _Guesses(count)
    x = words[:, 0].astype(np.uint32) << 16 | words[:, 1]
    at, words = np.arange(count) * words.shape[1] + 2, words.ravel()
    states, blocks = np.arange(count) * _STATES, np.arange(count) * BLOCK_IDS
    for step in range(length):
        guess, state = guesses.next()
        part = parts.take(states + state)
        taken, slot = part & 0xFF, x & 0xFFFF
        place = slot // taken
        held = places.take(blocks + np.minimum(place, BLOCK_IDS - 1))
        low = held.astype(np.uint32)
        new, start, width = low & 0xFFFF, (low >> 16) * taken, (held >> 32).astype(np.uint32) * taken
        rows = np.flatnonzero(place >= BLOCK_IDS)
        if len(rows):
            rest, middle = taken[rows], part[rows] >> 8
            second = slot[rows] >> 11 >= middle
            new[rows] = np.where(second, guess[1, rows], guess[0, rows])
            start[rows] = np.where(second, middle, rest) << 11
            width[rows] = np.where(second, _PARTS - middle, middle - rest) << 11
        x = (x >> 16) * width + slot - start
        short = x < 1 << 16
        x = np.where(short, x << 16 | words.take(at), x)
        at += short
        ids[step] = new
        guesses.learn(new)

    out = [column[:n].astype("<u4") for column, n in zip(np.ascontiguousarray(ids.T), sizes)]
    for x, n in zip(out, sums):
        if zlib.crc32(x.tobytes()) != n:
            raise ValueError("a block of token ids does not match its checksum")
    return out
