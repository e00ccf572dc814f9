"""Load the three tables from the booking database and append them back.

Reads are split into id ranges so executors pull partitions in parallel; the
bounds come from one MIN/MAX query per table.  PostgreSQL returns column
names in lower case, so names are mapped back to the stored camel case and
values cast to the stored types.  Writes append parents first (hotels, then
visitors, then bookings) so foreign keys hold when bookings arrive; a failed
parent write stops before any booking is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.schema import TABLE_KEYS, TABLE_SCHEMAS

WRITE_ORDER = ["hotels", "visitors", "bookings"]


def restore_names(df: DataFrame, table: str) -> DataFrame:
    """Rename columns to the stored names (case-insensitively) and cast to stored types."""
    schema = TABLE_SCHEMAS[table]
    by_lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    num_partitions: int = 8) -> DataFrame:
    """Read one table in ``num_partitions`` id ranges."""
    key = TABLE_KEYS[table]
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                              numPartitions=num_partitions, properties=properties)
    return restore_names(raw, table)


def read_tables_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                     num_partitions: int = 8) -> dict[str, DataFrame]:
    return {t: read_table_jdbc(spark, url, t, properties, num_partitions) for t in TABLE_KEYS}


def write_tables_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                      batch_size: int = 10_000) -> DataFrame:
    """Append hotels, visitors and bookings in that order; one report row per table."""
    spark = next(iter(tables.values())).sparkSession
    props = {**properties, "batchsize": str(batch_size)}
    written = []
    for t in WRITE_ORDER:
        df = tables[t].select([f.name for f in TABLE_SCHEMAS[t].fields])
        df.write.jdbc(url, t, mode="append", properties=props)
        written.append((t, df.count()))
    return spark.createDataFrame(written, "tableName string, rowsWritten long")


def loaded_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(tableName, rowCount) for tables loaded by ``read_tables_jdbc``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rowCount")).select(F.lit(t).alias("tableName"),
                                                                  "rowCount")
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
