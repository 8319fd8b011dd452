"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of bytes other than space and the control characters tab to carriage return;
A-Z count as a-z. Hashes come from sums over the bytes of a block of texts, so the cost per
byte is a few array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SEED = np.random.default_rng(20240229)
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE_CODES = _SEED.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[np.uint64, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(step: np.uint64, n: int) -> np.ndarray:
    """step ** 0 .. step ** (n - 1) modulo 2 ** 64; the longest table so far is kept."""
    table = _powers.get(step)
    if table is None or len(table) < n:
        size = max(n, BLOCK_BYTES + 1)
        table = np.full(size, step, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * BLOCK_BYTES:
            _powers[step] = table
    return table[:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of about BLOCK_BYTES: (first row, bytes, row offsets).

    Null texts count as empty. A text longer than a block is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, in order, and where each text's words begin in that list."""
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:n])
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:n]))
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_STEP, n), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * powers(_STEP_BACK, n)[starts])
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text with fewer words gives its whole word sequence as one shingle, one without words
    gives an empty array.
    """
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for place in range(width):
            joined += words[place:place + len(joined)] * _PLACE_CODES[place]
        joined = mix(joined)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= width:
                yield np.unique(joined[begin:end - width + 1])
            elif end > begin:
                part = words[begin:end] * _PLACE_CODES[:end - begin]
                yield mix(part.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin))
            else:
                yield words[:0]
