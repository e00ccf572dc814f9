"""Read the stored tables and raw logs from a folder of Parquet files.

Each table is read with its fixed schema, so a column Spark would infer
differently (for example a 32-bit id written by another tool) is cast to the
stored type instead of failing later.  Column selection and filters applied by
the jobs reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its stored schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).hotels``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
