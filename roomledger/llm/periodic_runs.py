"""Stretches of a text in which a few words repeat over and over.

A run is a stretch of consecutive words that repeats with some period at least
``MIN_PERIODS`` times and that no neighbouring word extends.  Every run contains its Lyndon root,
the least of its rotations in one of two opposite orders of the words.  So the
longest Lyndon word from each place is a candidate; how far its repetition
reaches in both directions is looked up in the suffix trees of the sequence
and of its reversal.

Trees are only built where there can be a run.  Inside one, every three words
come again within a period; places where they do not, or later than the
stretch around them allows, cut the text into parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.hashing import Words, blocks, mixed
from roomledger.llm.suffix_tree import SuffixTree

MIN_LENGTH = 6
MIN_PERIODS = 4
PHRASE = 3
# Parts are narrowed this often at most; wider parts cost time, not results.
NARROWINGS = 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place: up to the next lesser suffix."""
    rank, size = rank.tolist(), len(rank) - 1
    following, length = [size] * (size + 1), np.zeros(size, np.int64)
    for i in range(size - 1, -1, -1):
        j = i + 1
        while rank[j] > rank[i]:
            j = following[j]
        following[i] = j
    length[:] = following[:size]
    return length - np.arange(size)


def runs(words: list) -> list[Run]:
    """All runs of a sequence of hashable values, by start and period."""
    size = len(words)
    if size < MIN_LENGTH:
        return []
    numbers: dict = {}
    values = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    forward, backward, found = SuffixTree(values), SuffixTree(values[::-1]), []
    for rank in (forward.rank, forward.opposite_rank()):
        period = _lyndon_lengths(rank)
        start = np.flatnonzero(period * MIN_PERIODS <= size)
        period = period[start]
        right = forward.common(start, start + period)
        left = backward.common(size - start, size - start - period)
        length = left + period + right
        fits = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
        found.append(np.stack([start - left, length, period], axis=1)[fits])
    found = np.unique(np.concatenate(found), axis=0)
    return [Run(*row) for row in found[np.lexsort((found[:, 2], found[:, 0]))].tolist()]


def _parts(words: Words) -> Iterator[tuple[int, int, int]]:
    """``begin, last, end``: stretches of the block's words that hold all runs that start from ``begin`` to ``last``."""
    if len(words.row) < MIN_LENGTH:
        return
    key = mixed(words.row[:1 - PHRASE].astype(np.uint64) + np.uint64(1))
    for i in range(PHRASE):
        key = mixed(key + words.hashes[i:len(key) + i])
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), np.int64)
    same = key[order[1:]] == key[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    again[words.row[PHRASE - 1:] != words.row[:1 - PHRASE]] = 0
    for _ in range(NARROWINGS):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again > 0, [False]])))
        begins, ends = edges[::2], edges[1::2]
        # A run of period q has (MIN_PERIODS - 1) * q + 1 - PHRASE such places or more.
        longest = (ends - begins + PHRASE - 1) // (MIN_PERIODS - 1)
        inside = np.flatnonzero(again)
        late = again[inside] > np.repeat(np.where(ends - begins < MIN_LENGTH - PHRASE, 0, longest), ends - begins)
        if not late.any():
            break
        again[inside[late]] = 0
    row_ends = np.searchsorted(words.row, words.row[begins], "right")
    yield from zip(begins.tolist(), (ends - 1).tolist(), np.minimum(ends + longest + PHRASE, row_ends).tolist())


def _described(data: bytes, found: list[Run]) -> tuple:
    """The row of a text with its runs."""
    kept, best = data.split(), (None,) * 4
    if found:
        top = max(found, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period))
        best = (*top, 1000 * top.length // top.period)
        steps = np.zeros(len(kept) + 1, np.int64)
        for run in found:
            steps[run.start + run.period] += 1
            steps[run.start + run.length] -= 1
        kept = [kept[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in found)
    return len(found), *best, sha256(listed.encode()).hexdigest(), sha256(b" ".join(kept)).hexdigest(), b" ".join(kept)


def find(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """The runs of each row of ``docs``: ``doc_id``, their number, the one with most repetitions and digests.

    Words are separated by ASCII white space.  ``start``, ``length`` and
    ``period`` count words; of equally long repetitions the first counts, then
    the one of shorter period, and a text without runs has nulls.
    ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text without the repetitions: each run keeps its
    first period.  With ``with_text`` that text comes too, as ``collapsed``.
    Null texts have no words; repeated rows each give a row.
    """
    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, at = batch["text"].fill_null("").cast(pa.binary()), 0
            for words in blocks(batch["text"]):
                firsts, found = np.searchsorted(words.row, np.arange(words.rows)), {}
                for begin, last, end in _parts(words):
                    row = int(words.row[begin])
                    if row not in found:
                        found[row] = texts[at + row].as_py().split(), []
                    first = int(firsts[row])
                    found[row][1].extend(Run(r.start + begin - first, r.length, r.period)
                                         for r in runs(found[row][0][begin - first:end - first]) if r.start <= last - begin)
                table = [_described(texts[at + row].as_py(), found[row][1] if row in found else []) for row in range(words.rows)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*table), [pa.int64()] * 5 + [pa.string()] * 2 + [pa.binary()] * with_text)]
                if with_text:
                    columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, words.rows), *columns], names)
                at += words.rows

    numbers = ["n_runs", "start", "length", "period", "exponent_milli"]
    names = ["doc_id", *numbers, "runs_sha256", "collapsed_sha256"] + ["collapsed"] * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, ", ".join(f"{name} {'long' if name in ('doc_id', *numbers) else 'string'}" for name in names))
