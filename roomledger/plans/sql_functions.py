"""Room usage as a SQL table function: ``SELECT * FROM room_usage_between(d1, d2)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FUNCTION_NAME = "room_usage_between"
_SQL_FILE = os.path.join(os.path.dirname(__file__), "room_usage_function.sql")


def register_room_usage_function(spark: SparkSession, hotels_view: str, bookings_view: str,
                                 name: str = FUNCTION_NAME) -> str:
    """Create (or replace) the temporary table function over two views; safe to repeat."""
    with open(_SQL_FILE, encoding="utf-8") as fh:
        text = "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))
    spark.sql(text.format(name=name, hotels=hotels_view, bookings=bookings_view))
    return name


def function_exists(spark: SparkSession, name: str = FUNCTION_NAME) -> bool:
    return spark.catalog.functionExists(name)


def room_usage_sql(spark: SparkSession, hotels: DataFrame, bookings: DataFrame, start, end,
                   name: str = FUNCTION_NAME) -> DataFrame:
    """Register the function over ``hotels`` and ``bookings`` if missing and call it."""
    hv, bv = f"{name}_hotels", f"{name}_bookings"
    hotels.createOrReplaceTempView(hv)
    bookings.createOrReplaceTempView(bv)
    register_room_usage_function(spark, hv, bv, name)
    return spark.sql(f"SELECT * FROM {name}(DATE'{start}', DATE'{end}')")
