"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint: a bit is set when more than half of
the hashes of its word shingles have it set.  Fingerprints that differ in few
bits are linked, and documents that links connect form one component.

Links are found without comparing everything with everything.  A fingerprint
is cut into so few segments that two linked fingerprints must agree in one
segment up to a single bit.  Every segment is indexed once for each of its
bits with that bit left out, so such a pair shares an index entry; an
equality join brings the pair together and the full distance verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roomledger.llm.components import connected_components
from roomledger.session import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 1 << 18
# How often each of 8 bits is set in each byte value.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 when it has no words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    of fewer words than a shingle is one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(8 * 256, np.int64)
    for begin in range(0, total, CHUNK):
        size = min(CHUNK, total - begin)
        octets = np.fromiter(islice(hashes, size), "<u8", size).view(np.uint8).reshape(size, 8)
        counts += np.bincount((octets + np.arange(0, 2048, 256, dtype=np.uint16)).ravel(), minlength=2048)
    set_bits = counts.reshape(8, 256) @ BITS_OF_BYTE.astype(np.int64) * 2 > total
    return int(np.packbits(set_bits.ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a signed 64-bit column ``bits`` in place of ``text``; a null text counts as empty."""
    others = docs.drop("text").schema.fields
    names = [field.name for field in others]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), pa.array(bits.view(np.int64))], [*names, "bits"])

    return docs.select(*names, F.col("text").cast("string")).mapInArrow(
        batches, StructType([*others, StructField("bits", LongType())]))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of the fewest segments of which one differs by at most one bit.

    With two or more differing bits in every segment the distance would be at
    least twice the number of segments.
    """
    count = max_distance // 2 + 1
    starts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(starts, starts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _links(classes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a, b`` of different ``bits`` at most ``max_distance`` apart, each pair once."""
    segments = _segments(max_distance)
    entries = [F.struct(F.lit(64 * s + p).alias("slot"),
                        F.col("bits").bitwiseAND(F.lit(_signed(((1 << width) - 1 << shift) & ~(1 << shift + p)))).alias("rest"))
               for s, (shift, width) in enumerate(segments) for p in range(width)]
    index = classes.select("bits", F.explode(F.array(*entries)).alias("entry")).select("bits", "entry.*")
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # A pair can share several entries; it counts at one of them: in the first segment that differs by
    # one bit or none, at the bit that differs, or at the first bit if none does.
    first = F.lit(None)
    for s, (shift, width) in reversed(list(enumerate(segments))):
        part = differing.bitwiseAND(F.lit(_signed((1 << width) - 1 << shift)))
        low = F.shiftrightunsigned(part, shift)
        first = F.when(F.bit_count(part) <= 1,
                       64 * s + F.when(low == 0, 0).otherwise(F.bit_count(low - 1))).otherwise(first)
    # The planner takes the index to be as small as the classes it is made of; it must not broadcast it.
    return a.join(b.hint("merge"), (F.col("a.slot") == F.col("b.slot")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differing) <= max_distance)
                  & (F.col("a.slot") == first)).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def _grouped(marked: DataFrame, max_distance: int) -> DataFrame:
    """``bits, component`` for every fingerprint; ``component`` is the same for all that links connect."""
    classes = marked.select("bits").distinct()
    reached = connected_components(_links(classes, max_distance), "a", "b").withColumnRenamed("node", "bits")
    return classes.join(reached, "bits", "left").select("bits", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 lowercase hex digits.  Rows are linked when their
    fingerprints differ in at most ``max_distance`` bits; ``component_id`` is
    the smallest ``doc_id`` that links reach, the row's own included.  Equal
    fingerprints, those of texts without words too, are always linked.  Rows
    without a ``doc_id`` link others, but a component is named after one that
    has it; repeated rows are returned as often as they occur.
    """
    marked = cut_lineage(fingerprints(docs.select("doc_id", "text"), shingle_words))
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    grouped = cut_lineage(_grouped(marked, max_distance).join(first, "bits"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owners = grouped.join(named, "component").select("bits", "component_id")
    return marked.join(owners, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: one row of each component stays, with all its columns.

    It is the one with the smallest ``doc_id``, rows without one coming last;
    among rows that share the ``doc_id`` the hash of the text decides, and of
    fully repeated rows any one stays.
    """
    text_key = F.xxhash64(F.col("doc_id").isNull(), "text").alias("text_key")
    marked = cut_lineage(fingerprints(docs.select("doc_id", text_key, "text"), shingle_words))
    kept = marked.join(_grouped(marked, max_distance), "bits").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select(
        F.coalesce("first.doc_id", F.lit(0)).alias("id_key"), "first.text_key")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("id_key"), text_key)
    copies = Window.partitionBy("id_key", "text_key").orderBy("id_key")
    return rows.join(kept, ["id_key", "text_key"], "left_semi").withColumn(
        "copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents of the folder."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
