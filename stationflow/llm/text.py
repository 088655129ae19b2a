"""Splitting text columns into hashed words, straight from Arrow's buffers.

A block is a run of whole texts as one UTF-8 byte array with the texts'
boundaries; every step works on all words of a block at once.  Blocks hold
about ``BLOCK_BYTES`` bytes, so memory follows the longest single text and not
the number of rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Everything in ASCII but letters and digits; bytes of other letters belong to words.
ASCII_NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Whole texts as bytes: text i is ``data[offsets[i]:offsets[i + 1]]``, row ``first + i`` of its batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words in order, and the text of the block that each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and boundaries; nulls count as empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type).cast(pa.large_binary())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def free_memory() -> None:
    """Give memory that is no longer used back to the system, as workers live on from task to task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in runs of whole texts of about ``limit`` bytes; a longer text comes alone."""
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    free_memory()


def words(block: Block, separators: np.ndarray = ASCII_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never across two texts."""
    inside = ~separators[block.data]
    bound = np.zeros(len(block.data) + 1, bool)
    bound[block.offsets] = True
    before = np.concatenate(([True], ~inside[:-1])) if len(inside) else inside
    after = np.concatenate((~inside[1:], [True])) if len(inside) else inside
    start = np.flatnonzero(inside & (before | bound[:-1]))
    end = np.flatnonzero(inside & (after | bound[1:])) + 1
    return Words(start, end, np.searchsorted(block.offsets, start, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(step: np.uint64, size: int) -> np.ndarray:
    have = _powers.get(int(step))
    if have is None or len(have) < size:
        have = np.full(max(size, BLOCK_BYTES // 4), step, np.uint64)
        have[0] = 1
        have = _powers[int(step)] = np.cumprod(have)
    return have[:size]


def range_hashes(data: np.ndarray, start: np.ndarray, *ends: np.ndarray, fold_case: bool = True) -> list[np.ndarray]:
    """64-bit hashes of ``data[start:end]`` for each array of ends; ``start`` ascends.

    Equal bytes hash alike wherever they stand.  ``fold_case`` takes A-Z as a-z.
    """
    codes = _FOLDED_CODES if fold_case else _CODES
    out = [np.zeros(len(start), np.uint64) for _ in ends]
    a = 0
    while a < len(start):
        base = int(start[a])
        b = max(a + 1, int(np.searchsorted(start, base + BLOCK_BYTES // 4)))
        top = int(max(end[a:b].max() for end in ends))
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(codes[data[base:top]] * _power(_STEP, top - base), out=sums[1:])
        at = start[a:b] - base
        back = _power(_STEP_BACK, int(at[-1]) + 1)[at]
        for values, end in zip(out, ends, strict=True):
            values[a:b] = mix((sums[end[a:b] - base] - sums[at]) * back)
        a = b
    return out


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the position of each one's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - size + 1
    total = np.zeros(last, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k:last + k]
    at = np.flatnonzero(text[:last] == text[size - 1:])
    return mix(total[at]), at
