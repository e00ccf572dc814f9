"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are packed best-fit: a sequence is filled greedily with the longest piece that
fits; when nothing fits any more, its smallest piece gives way to two waiting
pieces that fill the widened gap better, if there are such.

Only piece lengths matter for packing, so the texts are tokenised once, and
small rows of ids and lengths are dealt out in groups that are packed side by
side.  A group wastes at most the room of about one sequence in thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.word_ids import word_ids
from roomledger.session import arrow_batches, cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces packed together by one task.
GROUP_PIECES = 16_384
# Texts handed to the tokenizer's process at a time.
TEXTS_TOGETHER = 500

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, row_id long"


def cut(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
        with_ids: bool = False) -> DataFrame:
    """The pieces of each document: place in it, length and checksum of the token ids.

    A document is the tokens of its text, none for a null text, and one token
    ``END_OF_TEXT``.  Every row of ``docs`` counts as a document of its own,
    and ``row_id`` tells the pieces of repeated rows apart.
    With ``with_ids`` the ids come along as ``ids``, unsigned little-endian
    32-bit numbers.
    """
    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, row = word_ids(tokenizer_path), TaskContext.get().partitionId() << 32
        for batch in rows:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for ids, sizes in ids_of.texts(batch["text"]):
                out, ends = [], np.cumsum(sizes)
                data = memoryview(np.insert(ids, ends, END_OF_TEXT).astype("<u4").tobytes())
                for begin, end in zip((ends - sizes + np.arange(len(ends))).tolist(), (ends + np.arange(1, len(ends) + 1)).tolist()):
                    doc_id = next(doc_ids)
                    for n, at in enumerate(range(begin, end, sequence_tokens)):
                        piece = data[4 * at:4 * min(at + sequence_tokens, end)]
                        out.append((doc_id, n, at - begin, len(piece) // 4, zlib.crc32(piece), row, piece)[:len(names)])
                    row += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, PIECES + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length the number of its sequence and its place there; no length exceeds ``size``."""
    waiting = [[] for _ in range(size + 1)]
    for item in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting[lengths[item]].append(item)
    present = np.array([bool(w) for w in waiting])
    every = np.arange(size + 1)
    longest = np.maximum.accumulate(np.where(present, every, 0))  # the longest that fits each gap

    def changed(length: int) -> None:
        nonlocal longest
        if present[length] != bool(waiting[length]):
            present[length] = not present[length]
            longest = np.maximum.accumulate(np.where(present, every, 0))

    def take(length: int) -> int:
        item = waiting[length].pop()
        changed(length)
        return item

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while longest[size]:
        gap, held = size, []
        while fits := int(longest[gap]):
            held.append((fits, take(fits)))
            gap -= fits
        if gap and longest[size]:
            smallest, item = held[-1]
            room = gap + smallest
            one = np.flatnonzero(present[:room])
            other = longest[room - one]
            # A single piece of a length cannot be both.
            alone = np.array([len(waiting[a]) == 1 for a in one[other == one]], bool)
            other[np.flatnonzero(other == one)[alone]] = longest[one[other == one][alone] - 1]
            both = np.where(other > 0, one + other, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                held.pop()
                held += [(int(x), take(int(x))) for x in (one[best], other[best])]
                waiting[smallest].append(item)
                changed(smallest)
        place = 0
        for length, item in held:
            sequence[item], offset[item] = number, place
            place += length
        number += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
         with_ids: bool = False) -> DataFrame:
    """All pieces of ``docs`` with ``sequence_id`` and their ``offset`` there.

    Pieces lie in their sequence without gaps, from 0 on.  Null and empty
    texts are documents of one token; repeated rows are packed as often as they
    occur; a table without rows gives none.
    """
    with arrow_batches(docs.sparkSession, TEXTS_TOGETHER):
        pieces = cut_lineage(cut(docs, tokenizer_path, sequence_tokens, with_ids))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if sum(map(len, group)):
            sequence, offset = best_fit(np.concatenate([batch["length"].to_numpy() for batch in group]), sequence_tokens)
            sequence += TaskContext.get().partitionId() << 32
            begin, group = 0, group[::-1]
            while group:  # one by one, as the ids of all pieces take much memory
                batch = group.pop()
                own = slice(begin, begin := begin + len(batch))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence[own]), pa.array(offset[own])],
                                                 [*batch.schema.names, "sequence_id", "offset"])

    return pieces.repartition(-(-pieces.count() // GROUP_PIECES) or 1).mapInArrow(
        packed, PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long")


def default_tokenizer() -> str:
    """The tokenizer used where none is named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents of the folder packed into sequences."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path or default_tokenizer())
