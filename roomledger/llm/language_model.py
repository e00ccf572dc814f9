"""How predictable each document is, by a language model of the whole corpus.

The model is stupid backoff over pairs of words: a word that follows another
often enough scores its share of what follows there, any other word a part of
its share among all words.

Texts are read once, into blocks of word numbers.  Each block asks for its
n-grams, each different one once, in the part of the count table that their
hashes belong to.  There the counts of all blocks are added up and go back in
the order in which they were asked for, so that no row per word ever moves.
An n-gram that all documents share comes once from each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.hashing import blocks, mixed
from roomledger.session import cut_lineage

BACKOFF = 0.4
# A pair counts as seen when it occurs this often in the corpus, so that no text is explained by itself alone.
MIN_PAIRS = 2
# Words of the corpus for each part of the count table.
PART_WORDS = 1 << 20
# Text in each block, apart from single longer texts.
BLOCK_BYTES = 1 << 22

BLOCKS = "block long, doc_ids array<string>, sizes array<long>, vocabulary binary, words binary"


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, all their first bytes before all second ones, compressed."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8")[:, 0]


def numbered(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbers of words in the block's vocabulary, whose first entry stands for the start of a text."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in rows:
            at = 0
            for words in blocks(batch["text"], size=BLOCK_BYTES):
                vocabulary, number, n = np.unique(words.hashes, return_inverse=True, return_counts=True)
                # Equally frequent words stay in order of their hashes, whose differences take less room.
                order, place = np.argsort(-n, kind="stable"), np.empty_like(n)
                place[order] = np.arange(1, len(n) + 1)  # small numbers for frequent words
                yield pa.RecordBatch.from_arrays([
                    pa.array([block]), pa.array([batch["doc_id"].slice(at, words.rows).to_pylist()], pa.list_(pa.string())),
                    pa.array([np.bincount(words.row, minlength=words.rows)], pa.list_(pa.int64())),
                    pa.array([packed(np.diff(vocabulary[order], prepend=np.uint64(0)))]), pa.array([packed(place[number])])],
                    ["block", "doc_ids", "sizes", "vocabulary", "words"])
                at, block = at + words.rows, block + 1

    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInArrow(read, BLOCKS)


class Grams(NamedTuple):
    """The n-grams of a block: first its pairs, then the words of its vocabulary."""

    before: np.ndarray
    word: np.ndarray
    """Both words of each different pair, by number."""
    pair: np.ndarray
    """The pair that each word of the texts ends."""
    n: np.ndarray
    """How often each n-gram occurs in the block."""
    followed: np.ndarray
    """How often each word comes before another; 0 for pairs."""
    hashes: np.ndarray
    order: np.ndarray
    """The n-grams by hash."""


def grams(vocabulary: bytes, words: bytes, sizes: np.ndarray) -> Grams:
    vocabulary, word = np.append(np.uint64(0), np.cumsum(unpacked(vocabulary))), unpacked(words).astype(np.int64)
    before = np.append(0, word)[:-1]
    begins = np.cumsum(sizes) - sizes
    before[begins[sizes > 0]] = 0
    pairs, pair, n = np.unique(before * len(vocabulary) + word, return_inverse=True, return_counts=True)
    followed = np.append(np.zeros_like(n), np.bincount(before, minlength=len(vocabulary)))
    n = np.append(n, np.bincount(word, minlength=len(vocabulary)))
    before, word = np.divmod(pairs, len(vocabulary))
    single = mixed(vocabulary + np.uint64(1))
    hashes = np.append(mixed(single[before] * np.uint64(3) + single[word]), single)
    return Grams(before, word, pair, n, followed, hashes, np.argsort(hashes))


def asked(texts: DataFrame, parts: int) -> DataFrame:
    """``part, block, first, gaps, n, followed``: the n-grams of each block by part of the count table, in order of their hashes."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, vocabulary, words, sizes in zip(batch.block, batch.vocabulary, batch.words, batch.sizes):
                found = grams(vocabulary, words, sizes)
                hashes, n, followed = found.hashes[found.order], found.n[found.order], found.followed[found.order]
                part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                begins = np.flatnonzero(np.diff(part, prepend=-1))
                gaps = np.diff(hashes, prepend=hashes[:1])
                gaps[begins] = 0
                ends = np.append(begins[1:], len(part))
                yield pd.DataFrame({"part": part[begins], "block": block, "first": hashes[begins].view(np.int64),
                                    "gaps": [packed(gaps[i:j]) for i, j in zip(begins, ends)],
                                    "n": [packed(n[i:j]) for i, j in zip(begins, ends)],
                                    "followed": [packed(followed[i:j]) for i, j in zip(begins, ends)]})

    return texts.select("block", "vocabulary", "words", "sizes").mapInPandas(
        ask, "part long, block long, first long, gaps binary, n binary, followed binary")


def counted(asks: pd.DataFrame) -> pd.DataFrame:
    """``part, block, n, followed``: both numbers of the n-grams that each block asks for, summed over all blocks."""
    gaps = [unpacked(g) for g in asks.gaps]
    hashes = np.concatenate([np.cumsum(g) + np.uint64(first) for g, first in zip(gaps, asks["first"].to_numpy().view(np.uint64))])
    _, gram = np.unique(hashes, return_inverse=True)
    ends = np.cumsum([len(g) for g in gaps])[:-1]
    totals = {name: np.bincount(gram, np.concatenate([unpacked(part) for part in asks[name]])).astype(np.uint64)[gram]
              for name in ("n", "followed")}
    return asks[["part", "block"]].assign(**{name: [packed(part) for part in np.split(total, ends)] for name, total in totals.items()})


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, per_word`` for each row of ``docs``.

    ``log_score`` is the sum of the natural logarithms of the scores of all
    words, ``per_word`` its mean.  Texts without words, null ones too, have 0
    words, a score of 0 and a null mean.  Repeated rows are scored alike.
    """
    texts = cut_lineage(numbered(docs))
    corpus_words = texts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 1
    counts = asked(texts, corpus_words // PART_WORDS + 1).groupBy("part").applyInPandas(counted, "part long, block long, n binary, followed binary")

    def add_up(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sizes = block.sizes[0]
        found = grams(block.vocabulary[0], block.words[0], sizes)
        answers = answers.sort_values("part")
        n, followed = np.empty((2, len(found.order)))
        n[found.order] = np.concatenate([unpacked(part) for part in answers.n])
        followed[found.order] = np.concatenate([unpacked(part) for part in answers.followed])
        pairs, words, contexts = n[:len(found.word)], n[len(found.word):], followed[len(found.word):]
        share = np.where(pairs >= MIN_PAIRS, pairs / contexts[found.before], BACKOFF * words[found.word] / corpus_words)
        row = np.repeat(np.arange(len(sizes)), sizes)
        return pd.DataFrame({"doc_id": block.doc_ids[0], "n_words": sizes,
                             "log_score": np.bincount(row, np.log(share)[found.pair], len(sizes))})

    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        add_up, "doc_id string, n_words long, log_score double").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("per_word"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents of the folder under a model of all of them."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))
