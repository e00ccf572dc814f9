"""Hashes and shapes of all words of a column of texts, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text handled at a time, apart from single longer texts.
BLOCK_BYTES = 1 << 21

_fixed = np.random.Generator(np.random.PCG64(12345))
_BYTE = _fixed.integers(1 << 62, size=256, dtype=np.uint64) | 1
_PLACE = _fixed.integers(1 << 62, size=1024, dtype=np.uint64) | 1
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_BYTE[_GAP] = 0
# The same without capitals, and with marks that count for nothing.
_LETTER = _BYTE.copy()
_LETTER[65:91] = _LETTER[97:123]
_LETTER[[b for b in range(128) if not chr(b).isalnum()]] = 0
# Kinds of characters, one bit each: small letters and all beyond ASCII, capitals, digits, , and ., other marks.
_KIND = np.full(256, 16, np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_KIND[[44, 46]] = 8
_KIND[_GAP] = 0


class Words(NamedTuple):
    rows: int
    row: np.ndarray
    """The row of each word, counted from the block's first."""
    hashes: np.ndarray
    """64-bit hash of each word."""
    kinds: np.ndarray
    """The kinds of characters that each word has."""


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits given."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def blocks(texts: pa.Array, letters_only: bool = False, size: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of ``texts``, separated by ASCII white space, in blocks of whole rows of about ``size`` bytes; null has none.

    With ``letters_only``, hashes tell neither capitals from small letters nor
    words apart that differ in the marks that follow them.
    """
    texts = pa.array(texts.fill_null(""), pa.large_string()) if not len(texts) else texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield _words(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], _LETTER if letters_only else _BYTE)
        first = last


def _words(data: np.ndarray, ends: np.ndarray, table: np.ndarray) -> Words:
    begins = np.ones(len(data), bool)
    begins[1:] = _GAP[data[:-1]]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    begins &= ~_GAP[data]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(len(ends) - 1, starts, np.empty(0, np.uint64), np.empty(0, np.uint8))
    data = data[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(data) + starts[0])))
    hashes = np.add.reduceat(table[data] * _PLACE[place % len(_PLACE)], starts - starts[0])
    return Words(len(ends) - 1, np.searchsorted(ends, starts, "right") - 1, mixed(hashes),
                 np.bitwise_or.reduceat(_KIND[data], starts - starts[0]))
