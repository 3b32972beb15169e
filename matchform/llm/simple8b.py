"""Simple-8b: whole numbers packed into 64-bit words, with numpy.

The top four bits of a word select a layout: how many numbers of which width
share the other 60 bits. A number that is too wide for all layouts stands alone
in an escape word. Numbers are packed in blocks, and a block's last word may be
partly filled, so every block can be decoded by itself from its word offset.
"""

from __future__ import annotations

import numpy as np

# (numbers in a word, bits of each), by selector
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20)]
ESCAPE = 15
BLOCK = 1024

_COUNTS = np.ones(16, dtype=np.int64)
_COUNTS[:len(LAYOUTS)] = [count for count, _ in LAYOUTS]


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and the offset of each block's first word. Numbers are below 2**60."""
    numbers = np.asarray(numbers, dtype=np.uint64)
    n, blocks = len(numbers), -(-len(numbers) // BLOCK)
    end = np.minimum(np.arange(BLOCK, n + BLOCK) // BLOCK * BLOCK, n)
    # Widths by block, followed by so many zeros that a layout may reach beyond the block's end.
    width = np.zeros((blocks, BLOCK + 64), dtype=np.uint8)
    flat = np.zeros(blocks * BLOCK, dtype=np.uint8)
    flat[:n] = np.frexp(numbers.astype(np.float64))[1]
    width[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    # For every position, the layout that takes the most numbers if a word began there.
    selector = np.full((blocks, BLOCK), ESCAPE, dtype=np.uint8)
    widest, span = width, 1                       # of the ``span`` numbers from each position
    for s in reversed(range(len(LAYOUTS))):
        count, bits = LAYOUTS[s]
        while 2 * span <= count:
            widest, span = np.maximum(widest[:, :-span], widest[:, span:]), 2 * span
        rest = count - span
        np.copyto(selector, s, where=np.maximum(widest[:, :BLOCK], widest[:, rest:rest + BLOCK]) <= bits)
    selector = selector.ravel()[:n]
    taken = np.minimum(_COUNTS[selector], end - np.arange(n))
    # Words begin where the one before ends; all blocks advance together.
    begin, now = [], np.arange(0, n, BLOCK)
    while len(now):
        begin.append(now)
        now = now + taken[now]
        now = now[(now < n) & (now % BLOCK != 0)]
    begin = np.sort(np.concatenate(begin)) if begin else np.zeros(0, dtype=np.int64)
    words = selector[begin].astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[begin]):
        own = np.flatnonzero(selector[begin] == s)
        count, bits = LAYOUTS[s] if s != ESCAPE else (1, 60)
        take = begin[own][:, None] + np.arange(count)
        inside = take < end[begin[own]][:, None]
        values = np.where(inside, numbers[np.minimum(take, n - 1)], np.uint64(0))
        words[own] |= np.bitwise_or.reduce(values << (np.arange(count, dtype=np.uint64) * np.uint64(bits)), axis=1)
    return words, np.searchsorted(begin, np.arange(0, n, BLOCK))


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """All ``n`` numbers of the words."""
    out = np.zeros(n, dtype=np.uint64)
    if not n:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(_COUNTS[selector]) - _COUNTS[selector]
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    begin = block * BLOCK + before - before[offsets][block]
    end = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        count, bits = LAYOUTS[s] if s != ESCAPE else (1, 60)
        values = (words[own][:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(bits))) & np.uint64((1 << bits) - 1)
        place = begin[own][:, None] + np.arange(count)
        inside = place < end[own][:, None]
        out[place[inside]] = values[inside]
    return out


def decode_block(words: np.ndarray, offsets: np.ndarray, n: int, block: int) -> np.ndarray:
    """The numbers of one block alone."""
    last = offsets[block + 1] if block + 1 < len(offsets) else len(words)
    return decode(words[offsets[block]:last], np.zeros(1, dtype=np.int64), min(BLOCK, n - block * BLOCK))
