"""Create, drop and fill the three booking tables in the Spark catalog.

Setup is idempotent: it creates only missing tables and fills only empty
ones, so running it twice with the same parameters changes nothing the second
time.  It returns one report row per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.generate import generate_bookings, generate_hotels, generate_visitors
from roomledger.schema import BOOKINGS, HOTELS, VISITORS
from roomledger.sources.tables import read_table

SCHEMAS = {"hotels": HOTELS, "visitors": VISITORS, "bookings": BOOKINGS}
SEED_HOTELS = 40


def clamp_parameters(visitors: int, min_bookings: int, max_bookings: int) -> tuple[int, int, int]:
    """visitors >= 2; min in 0..10; max raised to min, then kept in 1..20."""
    visitors = max(int(visitors), 2)
    min_bookings = min(max(int(min_bookings), 0), 10)
    max_bookings = min(max(max(int(max_bookings), min_bookings), 1), 20)
    return visitors, min_bookings, max_bookings


def setup_tables(spark: SparkSession, database: str, drop_schema: bool = False,
                 create_schema: bool = True, populate_data: bool = True, visitors: int = 100,
                 min_bookings: int = 1, max_bookings: int = 5, hotels: int = SEED_HOTELS,
                 seed: int = 7, start_date=dt.date(2030, 1, 1)) -> DataFrame:
    """Drop, create and fill the tables of ``database`` as asked; report per table."""
    if drop_schema and not create_schema:
        raise ValueError("dropping the tables without creating them again is not allowed")
    visitors, min_bookings, max_bookings = clamp_parameters(visitors, min_bookings, max_bookings)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = {t: f"`{database}`.`{t}`" for t in SCHEMAS}
    report = {t: {"dropped": False, "created": False, "populated": False} for t in SCHEMAS}

    if drop_schema:
        for t in ("bookings", "visitors", "hotels"):
            if spark.catalog.tableExists(f"{database}.{t}"):
                spark.sql(f"DROP TABLE {name[t]}")
                report[t]["dropped"] = True
    if create_schema:
        for t, schema in SCHEMAS.items():
            if not spark.catalog.tableExists(f"{database}.{t}"):
                spark.createDataFrame([], schema).write.saveAsTable(name[t])
                report[t]["created"] = True
    if populate_data:
        def empty(t: str) -> bool:
            return spark.catalog.tableExists(f"{database}.{t}") and spark.table(name[t]).isEmpty()

        if empty("hotels"):
            generate_hotels(spark, spark.table(name["hotels"]), hotels, seed) \
                .write.mode("append").insertInto(name["hotels"])
            report["hotels"]["populated"] = True
        if empty("visitors"):
            generate_visitors(spark, spark.table(name["visitors"]), visitors, seed) \
                .write.mode("append").insertInto(name["visitors"])
            report["visitors"]["populated"] = True
        if empty("bookings"):
            generate_bookings(spark.table(name["visitors"]), spark.table(name["hotels"]),
                              min_bookings, max_bookings, start_date, seed) \
                .write.mode("append").insertInto(name["bookings"])
            report["bookings"]["populated"] = True

    rows = []
    for t in SCHEMAS:
        counted = spark.table(name[t]).agg(F.count(F.lit(1)).alias("rowCount")) \
            if spark.catalog.tableExists(f"{database}.{t}") else spark.range(1).select(
                F.lit(0).cast("long").alias("rowCount"))
        rows.append(counted.select(F.lit(t).alias("tableName"),
                                   F.lit(report[t]["dropped"]).alias("dropped"),
                                   F.lit(report[t]["created"]).alias("created"),
                                   F.lit(report[t]["populated"]).alias("populated"), "rowCount"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def copy_tables(spark: SparkSession, database: str, tables_dir: str) -> None:
    """Make tables of ``database`` with the rows of the Parquet tables of ``tables_dir``, which are only read."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for t in SCHEMAS:
        if not spark.catalog.tableExists(f"{database}.{t}"):
            read_table(spark, tables_dir, t).write.saveAsTable(f"`{database}`.`{t}`")
