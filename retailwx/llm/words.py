"""Vectorised splitting and hashing of the words of a whole Arrow batch.

Texts stay in the UTF-8 buffer that Arrow delivers.  Word borders come from a
table of separator bytes, and the hash of every word from two reads of one
running sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters separates; bytes of other scripts count as letters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[ord("a") : ord("z") + 1] = NOT_LETTER[ord("A") : ord("Z") + 1] = False
NOT_LETTER[128:] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Fixed random value of each byte, upper-case letters sharing that of the lower-case ones.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK_BYTES = 1 << 19


class Words(NamedTuple):
    """Words of several texts in order; those of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the column of half a MB each (a longer text comes alone): rows, bytes, offsets.

    The work on a slice takes about forty times its size.  A null counts as an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if offsets is None or not len(texts):
        return
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        part = offsets[start : stop + 1]
        yield slice(start, stop), data[part[0] : part[-1]], part - part[0]
        start = stop


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, A-Z read as a-z in the hashes."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.uint64)
        return Words(empty, np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < n)]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers, out=sums[1:])
    # Dividing by the power of the first byte makes the sum independent of the place in the buffer.
    undo = np.full(n, _INVERSE, np.uint64)
    undo[0] = 1
    np.multiply.accumulate(undo, out=undo)
    lengths = ends - starts
    hashes = mix64((sums[ends] - sums[starts]) * undo[starts] + lengths.astype(np.uint64))
    return Words(hashes, lengths, np.searchsorted(starts, offsets, "left"))
