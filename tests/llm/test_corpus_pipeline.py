"""The whole pipeline over a small folder of tables."""

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_stages_hand_on_documents_and_end_in_full_sequences(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    first = corpus_pipeline.STAGES[0][1](spark, docs, sf0001)
    assert first.schema == docs.schema and 0 < first.count() <= docs.count()
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    assert len({(p.row_id, p.piece) for p in pieces}) == len(pieces)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert ends.get(p.sequence_id, 0) == p.offset
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(p.length for p in pieces) / 2048 + 3
    assert {p.doc_id for p in pieces} <= {r.doc_id for r in first.collect()}


def test_odd_rows_and_columns(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    nulls = docs.limit(2).select([F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    odd = docs.union(docs).union(nulls).withColumn("PIECE", F.lit("x")).withColumn("Log_Weight", F.lit(1)).withColumn("ids", F.lit(2))
    odd.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    docs.where("false").write.parquet(f"{scratch_dir}/empty/documents.parquet")
    for name in ("odd", "empty"):
        labels.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{scratch_dir}/odd").collect()
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} <= known | {None}
    assert max(Counter(p.doc_id for p in pieces if p.piece == 0).values()) <= 2  # the mix takes no document more than twice
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
