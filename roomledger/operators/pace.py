"""How the bookings for each stay month built up, month end by month end.

A replay of the request logs knows which request made each booking and which
one removed it.  A booking is on the books at all month ends between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.rules import utc_day
from roomledger.operators.occupancy import as_date
from roomledger.operators.replay import AFTER_ALL, BEFORE_ALL
from roomledger.operators.sizing import join_left_spread


def booking_pace(history: DataFrame, received: DataFrame, start, end) -> DataFrame:
    """``hotelId, stayMonth, asOf, roomNights, revenue`` for the month ends from ``start`` to ``end``.

    ``history`` holds bookings with the ``start`` and ``end`` seq of their
    life, ``received`` the ``seq, received_at`` of all requests.  Nights run from
    check-in to the day before checkout, and each has an equal part of the
    price.  There is no row where no night was on the books.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    days = received.groupBy("seq").agg(utc_day(F.min("received_at")).alias("day"))
    # Only new and removed bookings need the time of a request.
    held = join_left_spread(history.where("checkin < checkout and rooms > 0"), days.select(
        F.col("seq").alias("start"), F.col("day").alias("made")), "start", F.col("start") == BEFORE_ALL, "bookingId")
    held = join_left_spread(held, days.select(
        F.col("seq").alias("end"), F.col("day").alias("removed")), "end", F.col("end") == AFTER_ALL, "bookingId")
    # A booking shows at the month end of the day it is made and last at the one before the day it goes.
    shown = held.select(
        "hotelId", "checkin", "checkout", "rooms", "price",
        F.last_day(F.when(F.col("start") == BEFORE_ALL, first).otherwise(F.greatest("made", first))).alias("from"),
        F.when(F.col("end") == AFTER_ALL, last).otherwise(F.least(last, F.last_day(F.add_months("removed", -1)))).alias("until"))
    shown = shown.withColumn("until", F.when(F.last_day("until") == F.col("until"), F.col("until")).otherwise(F.last_day(F.add_months("until", -1))))
    month = lambda c: F.trunc(c, "month")
    stayed = shown.where(F.col("from") <= F.col("until")).select("*", F.explode(F.sequence(
        month("checkin"), month(F.date_sub("checkout", 1)), F.expr("interval 1 month"))).alias("stayMonth"))
    nights = F.datediff(F.least("checkout", F.add_months("stayMonth", 1)), F.greatest("checkin", "stayMonth"))
    # Bookings shown over the same time are summed before they are repeated for each month end.
    summed = stayed.groupBy("hotelId", "stayMonth", "from", "until").agg(
        F.sum((F.col("rooms") * nights).cast("long")).alias("roomNights"),
        F.sum(F.col("price") * nights / F.datediff("checkout", "checkin")).alias("revenue"))
    ends = F.transform(F.sequence(month("from"), month("until"), F.expr("interval 1 month")), lambda m: F.last_day(m))
    return summed.select("hotelId", "stayMonth", F.explode(ends).alias("asOf"), "roomNights", "revenue").groupBy(
        "hotelId", "stayMonth", "asOf").agg(F.sum("roomNights").alias("roomNights"), F.sum("revenue").alias("revenue"))
