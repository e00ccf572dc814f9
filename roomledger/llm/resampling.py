"""Selection of documents that read like good text, by importance resampling.

Two generative models count hashed n-grams: one over the text that is wanted
(documents labelled good and harmless), one over all text.  A document's
weight is the ratio of its probabilities under the two.  Documents are drawn
without replacement in proportion to their weights: noise from a Gumbel
distribution is added to the logarithm of each weight and the largest sums
are taken, as many as there are documents that the wanted text explains about
as well as the raw text does.

N-grams are single words and pairs of word shapes (capitals, digits, marks,
whether the word before is repeated); each counts once in a document, so that
one text cannot make a word common.  N-grams have a ratio of their own only
where the labelled documents bear it out, so that long ordinary texts gather no
weight from the noise of rare words.  All others share the ratio of their
totals, which is above 1 where unwanted n-grams have one of their own: a long
good text holds some of those by chance, and its many ordinary ones make up for
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roomledger.llm.hashing import Words, blocks, mixed
from roomledger.operators.sizing import broadcast_if_small

BUCKETS = 1 << 19
# An n-gram has its own ratio where the labelled documents that hold it are wanted less or more often than
# others by this many standard deviations, and where the ratio is this far from 1.
MIN_DEVIATIONS = 3.5
MIN_FACTOR = 4.0
# A document is explained about as well by the wanted text when its log weight is at least this.
MIN_LOG_WEIGHT = -1.5
SEED = 29
# Steps per unit in which log weights are counted to find where the drawn documents end.
STEPS = 100
LIMIT = 60.0


def ngrams(words: Words, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each different n-gram of a row: the first half of the buckets holds words, the other pairs of shapes."""
    half = np.uint64(buckets // 2)
    again = np.zeros(len(words.row), np.uint64)
    follows = words.row[1:] == words.row[:-1]
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & follows
    shape = words.kinds.astype(np.uint64) | again << np.uint64(5)
    pair = shape.copy()
    pair[1:] |= np.where(follows, shape[:-1] + np.uint64(1), np.uint64(0)) << np.uint64(8)
    found = np.unique(np.concatenate([words.row, words.row]) * buckets + np.concatenate(
        [words.hashes % half, half + mixed(pair + np.uint64(1)) % half]).astype(np.int64))
    return found // buckets, found % buckets


def log_ratios(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log of wanted to raw probability for each bucket, from the n-grams of all ``docs``.

    ``labels`` holds ``doc_id, quality, toxic``; wanted are documents with
    quality 1 that are not toxic.  The table that reaches the driver has one
    row for each bucket at most.  Without labels all ratios are 1.
    """
    wanted = labels.groupBy("doc_id").agg(F.when(
        (F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0), 1).otherwise(2).alias("label"))
    marked = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id", "left").select(
        F.col("text").cast("string"), F.coalesce("label", F.lit(0)).alias("label"))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 * buckets, np.int64)
        for batch in rows:
            label, at = batch["label"].to_numpy(), 0
            for words in blocks(batch["text"], letters_only=True):
                row, bucket = ngrams(words, buckets)
                counts += np.bincount(label[at + row] * buckets + bucket, minlength=3 * buckets)
                at += words.rows
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])

    summed = marked.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(3 * buckets)
    counts[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    counts = counts.reshape(3, 2, buckets // 2)
    raw, good, labelled = counts.sum(axis=0), counts[1], counts[1:].sum(axis=0)
    total = lambda x: np.maximum(x.sum(axis=1, keepdims=True), 1)
    ratio = np.log((good + 1) / (raw * total(good) / total(raw) + 1))
    share = total(good) / total(labelled)
    deviations = np.abs(good - labelled * share) / np.sqrt(labelled * share * (1 - share) + 1)
    clear = (deviations >= MIN_DEVIATIONS) & (np.abs(ratio) >= np.log(MIN_FACTOR))
    left = lambda x: (np.where(clear, 0, x).sum(axis=1, keepdims=True) + 1) / (x.sum(axis=1, keepdims=True) + 1)
    return np.where(clear, ratio, np.log(left(good) / left(raw))).astype(np.float32).ravel()


def with_log_weight(docs: DataFrame, ratios: np.ndarray, name: str) -> DataFrame:
    """``docs`` with the log weight of ``text`` in a new column ``name``; 0 for a text without words."""
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sums = [np.empty(0)]
            for words in blocks(batch["text"], letters_only=True):
                row, bucket = ngrams(words, len(model.value))
                sums.append(np.bincount(row, model.value[bucket], minlength=words.rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(sums))], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def resample(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The documents drawn, with all columns of ``docs`` unchanged.

    Documents with empty or null texts carry no evidence against them and are
    drawn like ordinary ones.  Repeated rows are judged alike.  Rows that tie
    where the drawn documents end are all kept.
    """
    name = "log_weight"
    while name in map(str.lower, docs.columns):
        name += "_"
    weighed = with_log_weight(docs, log_ratios(docs, labels, buckets), name)
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    step = F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col(name) - F.log(-F.log(even)))) * STEPS)
    # Few steps, so the sum over the steps above each is one small task.
    above = Window.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    last = (weighed.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.count_if(F.col(name) >= MIN_LOG_WEIGHT).alias("like"))
            .select("step", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("taken"), F.sum("like").over(Window.partitionBy()).alias("wanted"))
            .where("taken < wanted").agg(F.min("step")).first()[0])
    return weighed.where(step >= F.lit(last)).drop(name)


def select_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the folder that the quality model keeps."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
