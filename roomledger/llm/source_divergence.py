"""How the sources of a language differ in their words, and which words set each apart.

Counting every word of every source would shuffle all texts.  Here words are
shuffled as digests of fixed width with their counts.  The words themselves
follow only for digests that enough documents have: the least and the
greatest word of each show whether different words share a digest, and such
words are counted again as text.  The words are joined back only to the rows
that are returned.

A source's share of a word is its count plus one out of all its counts plus
one each, in billionths; the distance between two shares is their squared
difference over the share compared with, so that rare words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.hashing import mixed
from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import cut_lineage, scratch_folder

MIN_DOCS = 3
TOP_WORDS = 200
DIGEST_BITS = 64
SHARE_UNITS = 1_000_000_000
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Text handled at a time, apart from single longer texts.
BLOCK_BYTES = 1 << 22
# Counts that a task holds at most before it sends them, and words that it remembers to have sent.
MERGED_ROWS = 2_000_000
REMEMBERED_WORDS = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_fixed = np.random.Generator(np.random.PCG64(4711))
_BYTE = _fixed.integers(1 << 62, size=256, dtype=np.uint64) | 1
_PLACE = _fixed.integers(1 << 62, size=1024, dtype=np.uint64) | 1


class Block(NamedTuple):
    rows: int
    row: np.ndarray
    """The row of each word, counted from the block's first."""
    digests: np.ndarray
    letters: np.ndarray
    """The bytes of all words in a row, in lower case."""
    starts: np.ndarray
    """Where each word starts among the letters; one more for the end."""


def _blocks(texts: pa.Array, bits: int) -> Iterator[Block]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, first = np.frombuffer(data or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        part = _LOWER[data[ends[first]:ends[last]]]
        letter = _LETTER[part]
        at = np.flatnonzero(letter)
        # A word begins after any other character and with each text.
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1] + 1
        bounds = ends[first:last] - ends[first]
        new[np.searchsorted(at, bounds[np.append(letter, False)[bounds]])] = True
        starts = np.flatnonzero(new)
        letters = part[at]
        place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        digests = mixed(np.add.reduceat(_BYTE[letters] * _PLACE[place % len(_PLACE)], starts)) if len(starts) else np.empty(0, np.uint64)
        yield Block(last - first, np.searchsorted(bounds, at[starts], "right") - 1, digests >> np.uint64(64 - bits),
                    letters, np.append(starts, len(at)))
        first = last


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Columns ``source_id, digest, n, docs`` with one entry for each pair of the first two."""
    table = np.concatenate(parts, axis=1)
    table = table[:, np.lexsort((table[0], table[1]))]
    new = np.ones(table.shape[1], bool)
    new[1:] = (table[:2, 1:] != table[:2, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return np.concatenate([table[:2, first], np.add.reduceat(table[2:], first, axis=1)]) if len(first) else table


def _counts(docs: DataFrame, bits: int) -> DataFrame:
    """``lang_id, source_id, digest, n, docs``: how often and in how many documents of each source a digest occurs."""
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, langs = [], 0, {}

        def sent() -> pa.RecordBatch:
            table = _merged(parts)
            lang = np.array(list(map(langs.__getitem__, table[0].tolist())), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(lang), *map(pa.array, table)], ["lang_id", "source_id", "digest", "n", "docs"])

        for batch in rows:
            at, source_ids = 0, batch["source_id"].to_numpy()
            langs.update(zip(source_ids.tolist(), batch["lang_id"].to_pylist()))
            for block in _blocks(batch["text"], bits):
                sources, source = np.unique(source_ids[at:at + block.rows], return_inverse=True)
                order = np.argsort(block.digests, kind="stable")
                order = order[np.argsort(source[block.row[order]].astype(np.min_scalar_type(len(sources))), kind="stable")]
                row, digest = block.row[order], block.digests[order]
                new, again = np.ones(len(row), bool), np.zeros(len(row), bool)
                new[1:] = (digest[1:] != digest[:-1]) | (source[row[1:]] != source[row[:-1]])
                again[1:] = ~new[1:] & (row[1:] == row[:-1])
                first = np.flatnonzero(new)
                parts.append(np.stack([sources[source[row[first]]], digest[first].view(np.int64), np.diff(np.append(first, len(row))),
                                       np.add.reduceat(~again, first, dtype=np.int64) if len(first) else first]))
                at, size = at + block.rows, size + len(first)
                if size > MERGED_ROWS:
                    parts = [_merged(parts)]
                    size = parts[0].shape[1]
                    if 2 * size > MERGED_ROWS:
                        yield sent()
                        parts, size = [], 0
        if parts:
            yield sent()

    found = docs.select("lang_id", "source_id", "text").mapInArrow(count, "lang_id long, source_id long, digest long, n long, docs long")
    return found.repartition("lang_id", "digest").groupBy("lang_id", "digest", "source_id").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _spelled(docs: DataFrame, bits: int) -> DataFrame:
    """``digest, word``: all words of each digest, with repetitions."""
    def spell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in rows:
            for block in _blocks(batch["text"], bits):
                if not len(block.digests):
                    continue
                _, first, same = np.unique(block.digests, return_index=True, return_inverse=True)
                starts, sizes = block.starts[:-1], np.diff(block.starts)
                like = first[same]
                # Compare each word, byte by byte, with the first of its digest.
                there = np.arange(len(block.letters)) + np.repeat(starts[like] - starts, sizes)
                differs = np.logical_or.reduceat(block.letters != block.letters[np.minimum(there, len(block.letters) - 1)], starts)
                chosen = np.append(first, np.flatnonzero(differs | (sizes != sizes[like])))
                ends = np.append(0, sizes[chosen].cumsum())
                taken = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends[:-1], sizes[chosen])
                words = pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(ends), pa.py_buffer(block.letters[taken])).to_pylist()
                if len(seen) > REMEMBERED_WORDS:
                    seen.clear()
                new = [i for i, word in enumerate(words) if word not in seen]
                seen.update(words)
                yield pa.RecordBatch.from_arrays([pa.array(block.digests[chosen[new]].view(np.int64)), pa.array([words[i] for i in new], pa.string())],
                                                 ["digest", "word"])

    return docs.select("text").mapInArrow(spell, "digest long, word string")


def _counts_of_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """As ``_counts``, for the given ``digest, word`` rows only, counted as text."""
    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    each = numbered.select("lang_id", "source_id", "row", F.explode(
        F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return each.join(broadcast_if_small(words), "word").groupBy("lang_id", "source_id", "digest", "word", "row").agg(
        F.count("*").alias("n")).groupBy("lang_id", "source_id", "digest", "word").agg(F.sum("n").alias("n"), F.count("*").alias("docs"))


def _share(n: Column | str, total: Column | str, words: Column | str) -> Column:
    """One plus the whole billionths that a count has of a total, each word counting once more."""
    n, total, words = (F.col(c) if isinstance(c, str) else c for c in (n, total, words))
    exact = (n.cast("decimal(19)") + 1) * F.lit(SHARE_UNITS).cast("decimal(10)")
    return F.lit(1).cast("long") + F.call_function("div", exact, F.greatest(total + words, F.lit(1)).cast("decimal(19)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _frequent(counts: DataFrame, min_docs: int) -> DataFrame:
    """The counts of words that enough documents of the language have, with the language's own and a mark at one row of each word."""
    term = Window.partitionBy("lang_id", "digest", "word")
    return counts.select("*", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
                         (F.row_number().over(term.orderBy("source_id")) == 1).alias("first")).where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs")


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang_id, source_id, item_id, value``: the distance of each source from each other one of its language, over all words.

    A word that a source lacks has the same share there as any other it lacks.
    So the sum is taken as if both lacked every word, corrected for the words
    of one, by how many have each share, and for the words of both.
    """
    key = ["lang_id", "source_id", "item_id"]
    other = groups.select("lang_id", F.col("source_id").alias("item_id"), F.col("none").alias("item_none"))
    both = groups.select("lang_id", "source_id", "none", "words").join(other, "lang_id").where("source_id != item_id")
    p, q, none, item_none = (F.col(c) for c in ("p", "q", "none", "item_none"))
    alone = counts.groupBy("lang_id", "source_id", "none", "p").agg(F.count("*").alias("n")).join(other, "lang_id").where("source_id != item_id")
    mine = counts.select("lang_id", "source_id", "digest", "word", "p", "none")
    theirs = counts.select("lang_id", F.col("source_id").alias("item_id"), "digest", "word", F.col("p").alias("q"), F.col("none").alias("item_none"))
    parts = [
        both.select(*key, (F.col("words") * _distance(none, item_none)).alias("value")),
        alone.select(*key, (F.col("n") * (_distance(p, item_none) - _distance(none, item_none))).alias("value")),
        alone.select("lang_id", F.col("item_id").alias("source_id"), F.col("source_id").alias("item_id"),
                     (F.col("n") * (_distance(item_none, p) - _distance(item_none, none))).alias("value")),
        mine.join(theirs, ["lang_id", "digest", "word"]).where("source_id != item_id").select(*key, (
            _distance(p, q) - _distance(p, item_none) - _distance(none, q) + _distance(none, item_none)).alias("value"))]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy(*key).agg(F.sum("value").alias("value"))


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All sources, each with a hash of its own and one of its language, and ``docs`` with these hashes."""
    seed = 0
    while True:
        ids = {"lang_id": F.xxhash64("lang", F.lit(seed)), "source_id": F.xxhash64("lang", "source", F.lit(seed))}
        sources = cut_lineage(docs.select("lang", "source").distinct().withColumns(ids))
        different = sources.agg(F.count("*"), F.count_distinct("source_id"), F.count_distinct("lang"), F.count_distinct("lang_id")).first()
        if different[0] == different[1] and different[2] == different[3]:
            return sources, docs.withColumns(ids)
        seed += 1


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_WORDS, digest_bits: int = DIGEST_BITS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language in ``docs``.

    Words are stretches of letters, with only A-Z lower-cased; those count that
    at least ``min_docs`` documents of the language have.  Part ``pair`` ranks the
    other sources by their distance, part ``term`` the ``top`` words that the
    source has more often than its language.  Null texts, languages and
    sources count as empty ones.  Repeated rows are documents of their own.  A
    source without words is compared like any other.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sources, docs = _numbered(docs)
    counts = _stored(_frequent(_counts(docs, digest_bits).withColumn("word", F.lit("")), min_docs))
    often = counts.where("first").select("digest").distinct()
    spelled = _spelled(docs, digest_bits).join(broadcast_if_small(often), "digest", "left_semi")
    words = _stored(spelled.groupBy("digest").agg(F.min("word").alias("text"), F.max("word").alias("last")))
    shared = words.where("text != last").select("digest")
    if not shared.isEmpty():
        apart = _counts_of_words(docs, spelled.join(broadcast_if_small(shared), "digest", "left_semi").distinct())
        counts = _stored(counts.join(broadcast_if_small(shared), "digest", "left_anti").unionByName(_frequent(apart, min_docs)))
    langs = counts.groupBy("lang_id").agg(F.count_if("first").alias("words"), F.sum("n").alias("lang_total"))
    groups = cut_lineage(sources.join(counts.groupBy("source_id").agg(F.sum("n").alias("total")), "source_id", "left")
                         .join(langs, "lang_id", "left").fillna(0, ["total", "words", "lang_total"])
                         .withColumn("none", _share(F.lit(0), "total", "words")))
    counts = counts.join(broadcast_if_small(groups.drop("lang_id", "lang", "source")), "source_id").withColumn("p", _share("n", "total", "words"))

    ranked = lambda *ties: Window.partitionBy("source_id").orderBy(F.col("value").desc(), *ties)
    more = counts.withColumn("q", _share("lang_n", "lang_total", "words")).where("p > q")
    # Words that tie with the last one are told apart by their text, which only these rows get.
    best = more.select("source_id", "digest", "word", _distance(F.col("p"), F.col("q")).alias("value")).withColumn(
        "place", F.rank().over(ranked())).where(F.col("place") <= top)
    named = best.join(words.select("digest", "text"), "digest").withColumn("item", F.when(F.col("word") == "", F.col("text")).otherwise(F.col("word")))
    terms = named.withColumn("rank", F.row_number().over(ranked("item"))).where(F.col("rank") <= top)
    items = sources.select(F.col("source_id").alias("item_id"), F.col("source").alias("item"))
    pairs = _pairs(counts, groups).join(broadcast_if_small(items), "item_id").withColumn("rank", F.row_number().over(ranked("item")))
    found = pairs.select("source_id", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(
        terms.select("source_id", F.lit("term").alias("part"), "item", "value", "rank"))
    return found.join(broadcast_if_small(sources), "source_id").select("lang", "source", "part", "item", "value", "rank")


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read again, which takes less room than a checkpoint."""
    path = scratch_folder(table.sparkSession, "source_divergence")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the folder's documents."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
