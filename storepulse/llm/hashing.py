"""Vectorised hashes of byte windows and of word shingles, over the buffers of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at once; a longer text is hashed by itself.
BLOCK_BYTES = 1 << 21

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = values + np.uint64((salt * BASE + BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (count - 1)`` modulo 2**64."""
    out = np.ones(count, np.uint64)
    done, factor = 1, base
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(factor)
        done, factor = done + more, factor * factor % (1 << 64)
    return out


class SpanHashes:
    """Hashes of any spans of one buffer, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.up = powers(BASE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(INVERSE, len(data) + 1)[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.up[starts]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into blocks: first row, the rows' offsets, and their bytes. Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of so many words.

    Words are runs of other bytes than ASCII white space, with A-Z in lower
    case.  A text with fewer words is one shingle; one without words has none.
    """
    for _, offsets, data in blocks(column):
        if not len(data):
            yield from (np.zeros(0, np.uint64) for _ in offsets[1:])
            continue
        inside = ~SPACES[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
        ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
        hashes = mixed(SpanHashes(LOWER[data])(starts, ends))
        first = np.searchsorted(starts, offsets)
        run = max(0, len(hashes) - words + 1)
        joined = np.zeros(run, np.uint64)
        for place in range(words):
            joined = joined * np.uint64(BASE) + hashes[place : place + run]
        joined = mixed(joined, words)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= words:
                yield np.unique(joined[begin : end - words + 1])
            elif end > begin:
                whole = np.zeros(1, np.uint64)
                for value in hashes[begin:end]:
                    whole = whole * np.uint64(BASE) + value
                yield mixed(whole, end - begin)
            else:
                yield np.zeros(0, np.uint64)
