"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop
over words.

A word is a run of bytes that a 256-entry table does not map to zero; the
table also folds case.  Its hash is a polynomial over its folded bytes, so the
same word has the same hash in every task, session and machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 17
# Bytes of text to take at once where the arrays of all words take many times as much.  A
# Python worker keeps the memory of its largest arrays for later tasks.
SMALL_SLICE = 1 << 19


def _byte_table(separators: Iterable[int], fold: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if fold:
        table[0x41:0x5B] += 0x20
    table[list(separators)] = 0
    return table


# Words between ASCII white space, as written.
SPACED = _byte_table([0x20, *range(0x09, 0x0E)], fold=False)
# The same with A-Z in lower case.
SPACED_LOWER = _byte_table([0x20, *range(0x09, 0x0E)], fold=True)
# Runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower case.
ALNUM_LOWER = _byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _letters() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0] = 0
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its row boundaries; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    bounds = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hashes(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of the column in order, and where each row's words
    begin and end among them."""
    data, bounds = utf8(column)
    folded = table[data]
    begins = folded != 0
    inside = begins.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        # Whole words up to a block of bytes; a longer word is a block of its own.
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + _BLOCK)) - 1)
        upto = len(starts) if len(data) - starts[done] <= _BLOCK else upto
        low, high = starts[done], starts[upto] if upto < len(starts) else len(data)
        size = _BLOCK if high - low <= _BLOCK else 1 << int(high - low - 1).bit_length()
        powers, inverses = _powers(size)
        here = starts[done:upto] - low
        values = _letters()[folded[low:high]] * powers[: high - low]
        out[done:upto] = np.add.reduceat(values, here) * inverses[here]
        done = upto
    return mix(out), np.searchsorted(starts, bounds)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text (one row at
    least), so that working arrays stay small whatever a batch holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1)
            yield batch.slice(row, upto - row)
            row = upto


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of each row, and their
    bounds.  Fewer words, if any, are one run."""
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(starts[-1]) - starts[:-1][owner] + bounds[:-1][owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out, last = np.zeros(len(first), np.uint64), bounds[1:][owner]
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + np.where(first + i < last, padded[first + i], np.uint64(0))
    return mix(out), starts
