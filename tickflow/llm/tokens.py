"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than the ASCII white-space characters (space and
0x09 to 0x0D), after lower-casing A-Z.  Equal words have equal hashes; different
words collide with a probability of about 2**-64.  Everything works on the bytes
of the column, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, which bounds the temporary arrays.
PIECE = 1 << 20
#: Bytes hashed at a time are two to this power; their running sums fit a processor's cache.
_HASHED = 15

_U64 = np.uint64
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: Separators of words made of ASCII letters, digits and all characters beyond ASCII.
SIGNS = np.ones(256, bool)
SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)  #: lower-cases A-Z
LOWER[65:91] += 32
_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_LOWER_CODES = _CODES[LOWER]
_BASE = _U64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts in order: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray  #: byte position of each word in ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def power_table(n: int, base: int = int(_BASE)) -> np.ndarray:
    table = np.full(max(n, 1), base, np.uint64)
    table[0] = 1
    return np.cumprod(table)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``2**bits`` positions."""
    return power_table(1 << bits), power_table(1 << bits, pow(int(_BASE), -1, 1 << 64))


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every byte range; the ranges are in order and do not overlap.

    A range's hash is a difference of two running sums, moved back to position 0.
    """
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << _HASHED), "right")))
        origin, length = int(starts[at]), int(ends[to - 1] - starts[at])
        powers, inverse = _powers(_HASHED) if length <= 1 << _HASHED else _powers.__wrapped__(length.bit_length())
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_LOWER_CODES.take(data[origin : origin + length], mode="clip") * powers[:length], out=sums[1:])
        heads = starts[at:to] - origin
        out[at:to] = (sums[ends[at:to] - origin] - sums[heads]) * inverse[heads]
        at = to
    return mix(out)


def words(column: pa.Array, separators: np.ndarray = _SEPARATOR) -> Words:
    """Split and hash the words of every text of a string column.

    ``separators`` marks the bytes between words, white space by default.
    """
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate((~separators).tobytes()), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # starts and ends take turns
    starts, ends = edges[::2].copy(), edges[1::2].copy()
    # A text may start inside a run when the one before it ends without white space.
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return Words(_hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def parts(batch: pa.RecordBatch, column: str, limit: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` bytes of text, one row at least.

    Memory that earlier batches took from Arrow goes back to the system at the end.
    """
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit)) - 1)
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text.

    A text with fewer words gives its whole sequence as one run; a text without
    words gives none.
    """
    n = len(word_hashes)
    if not n:
        return word_hashes
    width = min(size, n)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _BASE + word_hashes[i : n - width + 1 + i])
    return np.unique(total)
