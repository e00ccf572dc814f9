"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and is written as Parquet before
the next one reads it, so that a lost executor costs part of one stage.

Null texts count as empty ones.  Repeated rows are near duplicates of each
other, so one of them stays.  A table without documents gives no sequences.
Columns beyond those of documents pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.llm import mixing, packing, personal_data, resampling, simhash
from roomledger.session import scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model rejects go."""
    return resampling.resample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_each(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data gives way to the name of its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their shares."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences: the token ids of each piece of each document and its place.

    Copies of a document made by the mix differ in ``row_id``.
    """
    return packing.pack(docs, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("PII", redact),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of the folder; stages are kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
