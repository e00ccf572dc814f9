"""Per-hotel, per-visitor and per-country booking summaries.

All totals are pre-aggregated on the bookings side (partial then final hash
aggregation), so a hotel or visitor holding a large share of the bookings
costs one row per task before the shuffle.  Dimension rows without bookings
are kept by joining the small aggregate back to the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.rules import nights
from roomledger.operators.sizing import broadcast_if_small

TOP_HOTELS = 10


def hotel_booking_summary(hotels: DataFrame, bookings: DataFrame) -> DataFrame:
    n = nights(F.col("checkin"), F.col("checkout")).cast("long")
    totals = bookings.groupBy("hotelId").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(n).alias("nights"),
        F.sum(n * F.col("rooms")).alias("roomNights"),
        F.sum((F.col("adults") + F.col("kids") + F.col("babies")).cast("long")).alias("guests"),
        F.sum("price").alias("revenue"))
    return (hotels.select("hotelId").join(totals, "hotelId", "left")
            .select("hotelId",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("bookings", "nights", "roomNights", "guests")],
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def visitor_booking_summary(visitors: DataFrame, bookings: DataFrame) -> DataFrame:
    totals = bookings.groupBy("visitorId").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(nights(F.col("checkin"), F.col("checkout")).cast("long")).alias("nights"),
        F.sum("price").alias("spent"),
        F.min("checkin").alias("firstCheckin"), F.max("checkout").alias("lastCheckout"))
    return (visitors.select("visitorId").join(totals, "visitorId", "left")
            .select("visitorId",
                    F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
                    F.coalesce("nights", F.lit(0)).cast("long").alias("nights"),
                    F.coalesce("spent", F.lit(0.0)).alias("spent"),
                    "firstCheckin", "lastCheckout"))


def revenue_by_checkin_month(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    month = F.trunc("checkin", "month").cast("date")
    per_hotel = bookings.groupBy("hotelId", month.alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("price").alias("revenue"))
    return (per_hotel.join(broadcast_if_small(hotels.select("hotelId", "country")), "hotelId")
            .groupBy("country", "month")
            .agg(F.sum("bookings").cast("long").alias("bookings"),
                 F.sum("revenue").alias("revenue")))


def top_hotels_by_booked_nights(bookings: DataFrame, hotels: DataFrame,
                                k: int = TOP_HOTELS) -> DataFrame:
    """The ``k`` existing hotels with the most booked room-nights (ties: lower id first)."""
    rn = (nights(F.col("checkin"), F.col("checkout")) * F.col("rooms")).cast("long")
    per_hotel = bookings.groupBy("hotelId").agg(F.sum(rn).alias("roomNights"))
    top = (per_hotel.join(broadcast_if_small(hotels.select("hotelId", "hotelname")), "hotelId")
           .orderBy(F.col("roomNights").desc(), F.col("hotelId").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("roomNights").desc(), F.col("hotelId").asc()))
    return top.select(rank.cast("int").alias("rank"), "hotelId", "hotelname", "roomNights")


def visitor_stay_gaps(bookings: DataFrame) -> DataFrame:
    """Each stay with the visitor's previous stay and the days between them.

    Stays are ordered per visitor by checkin, checkout, bookingId.  Positions
    are computed per (visitor, checkin day) and offset by running counts over
    each visitor's distinct days, so no task ever holds all stays of a busy
    visitor; the previous stay of a day's first stay is the last stay of the
    visitor's previous day.
    """
    b = bookings.select("bookingId", "visitorId", "checkin", "checkout")
    in_day = Window.partitionBy("visitorId", "checkin").orderBy("checkout", "bookingId")
    rows = b.select("bookingId", "visitorId", "checkin", "checkout",
                    F.row_number().over(in_day).alias("pos"),
                    F.lag(F.struct("bookingId", "checkout")).over(in_day).alias("prevSameDay"))
    days = b.groupBy("visitorId", "checkin").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("checkout", "bookingId")).alias("last"))
    by_day = Window.partitionBy("visitorId").orderBy("checkin")
    offsets = days.select(
        "visitorId", "checkin",
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.lag("last").over(by_day).alias("prevDayLast"))
    joined = rows.join(offsets, ["visitorId", "checkin"])
    prev_id = F.when(F.col("pos") > 1, F.col("prevSameDay.bookingId")) \
        .otherwise(F.col("prevDayLast.bookingId"))
    prev_out = F.when(F.col("pos") > 1, F.col("prevSameDay.checkout")) \
        .otherwise(F.col("prevDayLast.checkout"))
    return joined.select("bookingId", "visitorId",
                         (F.col("before") + F.col("pos")).cast("long").alias("stayIndex"),
                         prev_id.alias("previousBookingId"),
                         F.datediff("checkin", prev_out).cast("int").alias("gapDays"))


def approx_distinct_visitors_per_hotel(bookings: DataFrame, bits: int = 14) -> DataFrame:
    """Estimate of distinct visitors per hotel, from a sketch of 2 to the power ``bits`` registers.

    The sketch holds few visitors exactly, so small hotels are not off either.
    """
    return bookings.groupBy("hotelId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitorId", bits)).cast("long").alias("distinctVisitors"))


def stay_length_quantiles(bookings: DataFrame, hotels: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of nights per country, exact counts."""
    n = nights(F.col("checkin"), F.col("checkout"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (bookings.join(broadcast_if_small(hotels.select("hotelId", "country")), "hotelId")
            .groupBy("country")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("bookings"))
            .select("country", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"), "bookings"))


# Equivalent SQL (DuckDB), used by the tests.
HOTEL_BOOKING_SUMMARY_SQL = """
SELECT h.hotelId, CAST(count(b.bookingId) AS BIGINT) AS bookings,
       CAST(coalesce(sum(b.checkout - b.checkin), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum((b.checkout - b.checkin) * b.rooms), 0) AS BIGINT) AS roomNights,
       CAST(coalesce(sum(b.adults + b.kids + b.babies), 0) AS BIGINT) AS guests,
       coalesce(sum(b.price), 0.0) AS revenue
FROM hotels h LEFT JOIN bookings b ON b.hotelId = h.hotelId
GROUP BY h.hotelId
"""

VISITOR_BOOKING_SUMMARY_SQL = """
SELECT v.visitorId, CAST(count(b.bookingId) AS BIGINT) AS bookings,
       CAST(coalesce(sum(b.checkout - b.checkin), 0) AS BIGINT) AS nights,
       coalesce(sum(b.price), 0.0) AS spent, min(b.checkin) AS firstCheckin,
       max(b.checkout) AS lastCheckout
FROM visitors v LEFT JOIN bookings b ON b.visitorId = v.visitorId
GROUP BY v.visitorId
"""

REVENUE_BY_CHECKIN_MONTH_SQL = """
SELECT h.country, CAST(date_trunc('month', b.checkin) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS bookings, sum(b.price) AS revenue
FROM bookings b JOIN hotels h ON h.hotelId = b.hotelId
GROUP BY h.country, date_trunc('month', b.checkin)
"""

TOP_HOTELS_BY_BOOKED_NIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY roomNights DESC, hotelId) AS INTEGER) AS rank,
       hotelId, hotelname, roomNights
FROM (SELECT h.hotelId, h.hotelname,
             CAST(sum((b.checkout - b.checkin) * b.rooms) AS BIGINT) AS roomNights
      FROM bookings b JOIN hotels h ON h.hotelId = b.hotelId
      GROUP BY h.hotelId, h.hotelname)
ORDER BY roomNights DESC, hotelId LIMIT 10
"""

VISITOR_STAY_GAPS_SQL = """
SELECT bookingId, visitorId,
       row_number() OVER w AS stayIndex,
       lag(bookingId) OVER w AS previousBookingId,
       CAST(checkin - lag(checkout) OVER w AS INTEGER) AS gapDays
FROM bookings
WINDOW w AS (PARTITION BY visitorId ORDER BY checkin, checkout, bookingId)
"""
