"""The versions that each hotel went through while the request log changed it.

A replay of the hotel log knows every accepted change and how long each hotel
existed.  Here the changes are laid over each other in order, each life of a
hotel by itself, and those that alter no value are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.replay import BEFORE_ALL, EntityReplay
from roomledger.schema import HOTEL_COLUMNS


def hotel_history(hotels: DataFrame, requests: DataFrame, replay: EntityReplay) -> DataFrame:
    """One row for each version of each hotel, with the time it was valid.

    ``requests`` are the parsed requests that ``replay`` applied to ``hotels``.
    ``version`` counts from 1 for each ``hotelId`` and goes on when the id of a
    deleted hotel is given out again.  ``validFrom`` is null for a version that
    was stored before all requests, ``validTo`` for one that is current.
    """
    values = HOTEL_COLUMNS[1:]
    received = requests.groupBy("seq").agg(F.min("received_at").alias("at"))
    stored = hotels.select(*HOTEL_COLUMNS, F.lit(BEFORE_ALL).alias("seq"))
    changes = stored.unionByName(replay.changes.select(*HOTEL_COLUMNS, "seq")).join(received, "seq", "left")
    lives = replay.lives.select("hotelId", "start", F.col("end").alias("seq")).join(received, "seq", "left").select(
        "hotelId", "start", F.col("seq").alias("end"), F.col("at").alias("ended"))
    # A life ends with its delete or goes on for ever; a request never ends one and starts the next.
    rows = changes.join(lives, "hotelId").where((F.col("seq") >= F.col("start")) & (F.col("seq") < F.col("end")))

    life = Window.partitionBy("hotelId", "start").orderBy("seq")
    held = rows.select("hotelId", "start", "seq", "at", "ended", *(
        F.last(c, ignorenulls=True).over(life.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in values))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(life)) for c in values))
    versions = held.withColumn("same", same & F.lag("seq").over(life).isNotNull()).where("not same")
    return versions.select(
        "hotelId", F.row_number().over(Window.partitionBy("hotelId").orderBy("start", "seq")).alias("version"),
        F.col("at").alias("validFrom"), F.coalesce(F.lead("at").over(life), "ended").alias("validTo"), *values)


def current_versions(history: DataFrame) -> DataFrame:
    """The hotels as the last requests left them."""
    return history.where("validTo is null").select(HOTEL_COLUMNS)
