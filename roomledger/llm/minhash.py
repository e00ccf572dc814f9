"""Fingerprints that tell how much two texts share, by one-permutation MinHash.

Every shingle of a text is hashed once.  The upper bits of a hash choose one
of the fingerprint's bins, and each bin keeps its least hash.  An empty bin
takes over the value of the first filled one in an order of its own, the same
for all texts.  Only the low bits of each bin are stored; likeness is the
share of equal bins, less what equal low bits owe to chance.

Everything is an expression over the text column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.expressions import let
from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import cut_lineage

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8

WORD = r"[^\x20\x09-\x0D]+"
# Documents with ids in one range of this width are put next to each other.
NEIGHBOURS = 256


def minhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as an array of ``BINS`` small numbers; a null text counts as empty.

    A text of fewer words than a shingle is one shingle, one without words too.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    shingles = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(shingle_words)))))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    least = let(F.sort_array(shingles), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))
    stored = lambda h: F.bitwise_not(h).bitwiseAND(F.lit((1 << STORED_BITS) - 1))

    def every_bin(filled: Column) -> Column:
        taken_over = lambda b: F.array_min(F.transform(
            filled, lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("turn"), h.alias("hash"))))["hash"]
        return let(F.transform(filled, bin_of), lambda bins: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)).cast("array<bigint>"),
            lambda b: let(F.array_position(bins, b), lambda at: stored(
                F.when(at > 0, F.get(filled, at.cast("int") - 1)).otherwise(taken_over(b)))).cast("smallint")))

    return let(least, every_bin)


def packed(fingerprint: Column) -> Column:
    """The fingerprint as lowercase hex digits, two for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two texts, from 0 to 1."""
    chance = 1 / (1 << STORED_BITS)
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def _following(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` for all different ids in ascending order; the first follows the last."""
    parts = cut_lineage(ids.where("doc_id is not null").distinct().repartitionByRange("doc_id")
                        .select("doc_id", F.spark_partition_id().alias("part")))
    # One row for each partition: where the next one that has rows begins.
    firsts = parts.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    begins = firsts.select("part", F.coalesce(
        F.lead("first_id").over(Window.orderBy("part")), F.min("first_id").over(Window.partitionBy())).alias("begins"))
    within = Window.partitionBy("part").orderBy("doc_id")
    return parts.withColumn("next_id", F.lead("doc_id").over(within)).join(F.broadcast(begins), "part").select(
        "doc_id", F.coalesce("next_id", "begins").alias("next_id"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, bins`` of each document and ``next_text, next_bins`` of the one that follows by ``doc_id``.

    The first follows the last.  Repeated ids follow each other; a row without
    an id is followed by an empty text.  Texts are shuffled once: documents are
    grouped by ranges of ids, and each range also gets the document after it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    near = lambda c: F.floor(F.col(c) / F.lit(NEIGHBOURS))
    edges = _following(rows.select("doc_id")).where((near("doc_id") != near("next_id")) | (F.col("next_id") <= F.col("doc_id")))
    edges = cut_lineage(edges.select(F.col("next_id").alias("doc_id"), near("doc_id").alias("range")))
    placed = rows.where("doc_id is not null").select("*", near("doc_id").alias("range"), F.lit(0).alias("beyond")).unionByName(
        rows.join(broadcast_if_small(edges), "doc_id").select("doc_id", "text", "range", F.lit(1).alias("beyond")))
    placed = placed.withColumn("bins", minhash(F.col("text")))
    order = Window.partitionBy("range").orderBy("beyond", "doc_id")
    found = placed.select("doc_id", "text", "bins", "beyond", F.lead("text").over(order).alias("next_text"),
                          F.lead("bins").over(order).alias("next_bins")).where("beyond = 0").drop("beyond")
    return found.unionByName(rows.where("doc_id is null").select(
        "doc_id", "text", minhash(F.col("text")).alias("bins"), F.lit("").alias("next_text"),
        minhash(F.lit("")).alias("next_bins")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    In the edited copy the start of the next document's text replaces the last
    half of the text.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    compared = with_next(docs).select("doc_id", F.length("text").cast("long").alias("n_chars"), "bins", "next_bins", let(
        edited, lambda t: F.struct(F.sha2(t, 256).alias("sha256"), minhash(t).alias("bins"))).alias("edited"))
    return compared.select("doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
                           packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited.bins")).alias("edited_fingerprint"),
                           likeness(F.col("bins"), F.col("edited.bins")).alias("near_edited"),
                           likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of the folder and of their edited copies."""
    return compare_edited(spark.read.parquet(f"{tables_dir}/documents.parquet"))
