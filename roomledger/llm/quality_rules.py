"""Quality rules for documents: hard limits, and boosted trees over text statistics.

Each text is read once.  Its statistics (words, marks, repeated lines and
phrases, capitals, words known from harmful texts) decide by two fixed rules
and by gradient-boosted trees, which learn from labelled documents how much of
each is too much.  More marks, more repetition or more words from harmful texts
never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import boosting
from roomledger.llm.bounded_sample import rows_of_lowest_hash
from roomledger.llm.hashing import Words, blocks, mixed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WINDOW = 3

# At most this many labelled documents train the trees.
SAMPLE = 20_000
HELD_OUT = 4
# Share of the good documents held out of training that the trees have to keep.
KEPT_GOOD = 0.995
# The trees judge nothing when they have seen fewer good or fewer bad documents than this.
MIN_EXAMPLES = 20
# A word is harmful when this many sampled harmful documents hold it, and this share of all that hold it are harmful.
MIN_HARMFUL, HARMFUL_SHARE, MAX_HARMFUL_WORDS = 8, 0.9, 10_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Features of the trees; the sign says how the verdict may change as one grows.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "marked_words": -1,
            "capital_words": -1, "number_words": 0, "doubled_words": -1, "harmful_words": -1}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_LATER_BYTE = np.arange(256) >> 6 == 2


class Model(NamedTuple):
    trees: boosting.Trees | None
    """None where there were too few labelled documents; only the fixed rules count then."""
    threshold: float
    harmful: np.ndarray
    """Sorted hashes of words."""


def _repeated(words: Words) -> np.ndarray:
    """Whether each word lies in a window of words that its text has more than once."""
    inside = np.zeros(len(words.row), bool)
    begins = np.flatnonzero(words.row[WINDOW - 1:] == words.row[:len(words.row) - WINDOW + 1]) if len(words.row) >= WINDOW else []
    if len(begins):
        key = mixed(words.row[begins].astype(np.uint64) + np.uint64(1))
        for i in range(WINDOW):
            key = mixed(key + words.hashes[begins + i])
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = begins[order[np.append(same, False) | np.append(False, same)]]
        for i in range(WINDOW):
            inside[again + i] = True
    return inside


def _harmful(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)


def _measured(texts: pa.Array, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``COUNTS`` and ``FEATURES`` of texts, a block of rows at a time."""
    texts, at = texts.fill_null("").cast(pa.large_binary()), 0
    for words in blocks(texts.cast(pa.large_string())):
        part = texts.slice(at, words.rows)
        at += words.rows
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        in_row = lambda which: np.diff(np.searchsorted(np.flatnonzero(which), ends))
        of_words = lambda which: np.bincount(words.row, which, words.rows).astype(np.int64)
        n_words = np.bincount(words.row, minlength=words.rows)
        dup_lines = np.zeros(words.rows, np.int64)
        for row in np.flatnonzero(in_row(data == 10)):
            lines = [line for line in part[int(row)].as_py().split(b"\n") if line.strip()]
            dup_lines[row] = len(lines) - len(set(lines))
        counts = np.stack([n_words, np.diff(ends) - in_row(_GAP[data] | _LATER_BYTE[data]), in_row(_SYMBOL[data]), dup_lines,
                           of_words(_repeated(words))], axis=1)
        doubled = np.zeros(len(words.row), bool)
        doubled[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
        share = lambda amount: amount / np.maximum(n_words, 1)
        yield counts, np.stack([
            np.log1p(n_words), share(counts[:, 1]), share(counts[:, 2]), share(dup_lines), share(counts[:, 4]), share(of_words(words.kinds & 16 > 0)),
            share(of_words(words.kinds & 7 == 2)), share(of_words(words.kinds & 4 > 0)), share(of_words(doubled)),
            of_words(_harmful(words.hashes, known))], axis=1)


def harmful_words(examples: DataFrame) -> np.ndarray:
    """Sorted hashes of words that hardly any harmless document of ``text, harmful`` has."""
    def different(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            harmful, at = batch["harmful"].to_numpy(zero_copy_only=False), 0
            for words in blocks(batch["text"]):
                order = np.lexsort((words.hashes, words.row))
                row, word = words.row[order], words.hashes[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), pa.array(harmful[at + row[new]].astype(np.int64))], ["word", "harmful"])
                at += words.rows

    found = examples.mapInArrow(different, "word long, harmful long").groupBy("word").agg(
        F.sum("harmful").alias("harmful"), F.count("*").alias("all")).where(
        (F.col("harmful") >= MIN_HARMFUL) & (F.col("harmful") >= HARMFUL_SHARE * F.col("all")))
    rows = found.orderBy(F.col("harmful").desc(), "word").limit(MAX_HARMFUL_WORDS).collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` labelled documents.

    ``labels`` holds ``doc_id, quality, toxic``; good are documents of quality 1
    that are not toxic.  Rows without a quality or id are no examples, and of
    several rows for a document the worst counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("fine"), (F.coalesce(F.max("toxic"), F.lit(0)) == 1).alias("harmful"))
    chosen = docs.sparkSession.createDataFrame(
        [(r.doc_id, r.fine and not r.harmful, r.harmful) for r in rows_of_lowest_hash(known, "doc_id", sample)],
        "doc_id long, good boolean, harmful boolean")
    examples = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    harmful = harmful_words(examples.select("text", "harmful"))

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = np.concatenate([np.empty((0, len(FEATURES)))] + [features for _, features in _measured(batch["text"], harmful)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], *map(pa.array, x.T.copy())], ["doc_id", "good", *FEATURES])

    table = examples.mapInArrow(measure, "doc_id long, good boolean, " + ", ".join(f"{name} double" for name in FEATURES)).dropDuplicates(
        ["doc_id"]).orderBy("doc_id").toArrow()
    good = table["good"].to_numpy().astype(bool)
    if min(good.sum(), (~good).sum()) < MIN_EXAMPLES:
        return Model(None, 0.0, harmful)
    x = np.stack([table[name].to_numpy() for name in FEATURES], axis=1)
    held_out = mixed(table["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(HELD_OUT) == 0
    trees = boosting.fit(x[~held_out], good[~held_out], list(FEATURES.values()))
    seen = trees.log_odds(x[held_out & good])
    return Model(trees, min(0.0, float(np.quantile(seen, 1 - KEPT_GOOD))) if len(seen) else 0.0, harmful)


def judge(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed`` and ``kept`` of each row of ``docs``.

    ``base_failed`` says that the text has fewer than ``MIN_WORDS`` words or that
    over ``MAX_REPEATED_PERCENT`` percent of them lie in repeated phrases; such a
    document is not kept, whatever the trees say.  A null text counts as empty.
    Repeated rows are judged alike, each giving a row.
    """
    def verdicts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts, fine = [np.empty((0, len(COUNTS)), np.int64)], [np.empty(0, bool)]
            for part, x in _measured(batch["text"], model.harmful):
                counts.append(part)
                fine.append(model.trees.log_odds(x) >= model.threshold if model.trees else np.ones(len(x), bool))
            counts, fine = np.concatenate(counts), np.concatenate(fine)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(fine & ~failed)],
                                             ["doc_id", *COUNTS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        verdicts, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdicts for all documents of the folder, by a model of its labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
