"""Daily room usage per hotel and the reports built on it.

Room usage counts, for every hotel and every day of a range, the rooms of the
bookings whose stay covers that day (check-in through checkout, both
included), and the rooms left free.  It is computed as a sweep: each booking
clipped to the range contributes +rooms on its first day and -rooms on the day
after its last, the deltas are pre-aggregated on (hotelId, date) so a hot
hotel collapses to one row per day before any per-hotel step, and a running
sum over each hotel's days (at most the range length) turns them into usage.
The cost is linear in bookings plus output rows, whatever the stay lengths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none when reversed."""
    start, end = as_date(start), as_date(end)
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def date_series(bookings: DataFrame, start=None, end=None) -> DataFrame:
    """Days between two dates; an unset bound takes the bookings' earliest
    check-in or latest checkout."""
    spark = bookings.sparkSession
    if start is not None and end is not None:
        return calendar(spark, start, end)
    bounds = bookings.agg(F.min("checkin").alias("lo"), F.max("checkout").alias("hi"))
    lo = F.lit(as_date(start)) if start is not None else F.col("lo")
    hi = F.lit(as_date(end)) if end is not None else F.col("hi")
    return (bounds.select(F.explode(F.when(lo <= hi, F.sequence(lo, hi)))
                          .alias("date")))


def _grid(hotels: DataFrame, start, end) -> DataFrame:
    days = F.broadcast(calendar(hotels.sparkSession, start, end))
    return hotels.select("hotelId", "hotelname", "country", "totalRooms").crossJoin(days)


def usage_deltas(bookings: DataFrame, start, end) -> DataFrame:
    """(hotelId, date, delta): +rooms on each clipped stay's first day, -rooms the
    day after its last, summed per hotel and day (partial aggregation first)."""
    start, end = as_date(start), as_date(end)
    lo, hi = F.lit(start), F.lit(end)
    stays = (bookings
             .where((F.col("checkout") >= lo) & (F.col("checkin") <= hi))
             .select("hotelId",
                     F.greatest("checkin", lo).alias("first"),
                     F.date_add(F.least("checkout", hi), 1).alias("after"),
                     "rooms"))
    return (stays
            .select("hotelId", F.explode(F.array(
                F.struct(F.col("first").alias("date"), F.col("rooms").cast("long").alias("delta")),
                F.struct(F.col("after").alias("date"), (-F.col("rooms")).cast("long").alias("delta"))
            )).alias("e"))
            .select("hotelId", "e.date", "e.delta")
            .where(F.col("date") <= hi)
            .groupBy("hotelId", "date").agg(F.sum("delta").alias("delta")))


def usage_from_deltas(hotels: DataFrame, deltas: DataFrame, start, end) -> DataFrame:
    """Room usage for every hotel and day from pre-aggregated deltas."""
    grid = _grid(hotels, as_date(start), as_date(end))
    rows = (grid.select("hotelId", "date", "hotelname", "country", "totalRooms",
                        F.lit(0).cast("long").alias("delta"), F.lit(True).alias("isDay"))
            .unionByName(deltas.select("hotelId", "date",
                                       F.lit(None).cast("string").alias("hotelname"),
                                       F.lit(None).cast("string").alias("country"),
                                       F.lit(None).cast("int").alias("totalRooms"),
                                       F.col("delta").cast("long").alias("delta"),
                                       F.lit(False).alias("isDay"))))
    upto = (Window.partitionBy("hotelId").orderBy("date")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    used = F.sum("delta").over(upto).cast("int")
    return (rows.withColumn("usedRooms", used)
            .where("isDay")
            .select("hotelId", "hotelname", "country", "date", "usedRooms",
                    (F.col("totalRooms") - F.col("usedRooms")).cast("int").alias("freeRooms")))


def room_usage(hotels: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Rooms used and free for every hotel and day from ``start`` to ``end``.

    Columns: hotelId, hotelname, country, date, usedRooms, freeRooms.  Idle
    days count 0; freeRooms is negative when a hotel is overbooked; bookings
    of hotels missing from ``hotels`` are ignored; no rows for a reversed range.
    """
    return usage_from_deltas(hotels, usage_deltas(bookings, start, end), start, end)


def occupancy_by_month(usage: DataFrame) -> DataFrame:
    """Monthly used room-nights, capacity (totalRooms x days in the month) and their ratio."""
    month = F.trunc("date", "month").cast("date")
    per = (usage.groupBy("hotelId", month.alias("month"))
           .agg(F.sum("usedRooms").cast("long").alias("usedRoomNights"),
                F.max(F.col("usedRooms") + F.col("freeRooms")).cast("long").alias("totalRooms")))
    capacity = F.col("totalRooms") * F.dayofmonth(F.last_day("month"))
    return per.select("hotelId", "month", "usedRoomNights",
                      capacity.cast("long").alias("capacityRoomNights"),
                      (F.col("usedRoomNights") / capacity).alias("occupancy"))


def overbooked_hotel_days(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("freeRooms") < 0)


def peak_usage_per_hotel(usage: DataFrame) -> DataFrame:
    """Busiest day per hotel: the earliest day with the largest usedRooms."""
    best = F.min(F.struct((-F.col("usedRooms")).alias("negUsed"), F.col("date"),
                          F.col("freeRooms"))).alias("best")
    return (usage.groupBy("hotelId").agg(best)
            .select("hotelId", F.col("best.date").alias("peakDate"),
                    (-F.col("best.negUsed")).cast("int").alias("peakUsedRooms"),
                    F.col("best.freeRooms").alias("peakFreeRooms")))


def arrivals_departures_per_day(bookings: DataFrame, start, end) -> DataFrame:
    """Check-ins, check-outs and arriving guests per hotel and day in the range."""
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    guests = (F.col("adults") + F.col("kids") + F.col("babies")).cast("long")
    ev = (bookings
          .where(F.col("checkin").between(lo, hi) | F.col("checkout").between(lo, hi))
          .select("hotelId", F.explode(F.array(
              F.struct(F.col("checkin").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d"),
                       guests.alias("g")),
              F.struct(F.col("checkout").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d"),
                       F.lit(0).cast("long").alias("g")))).alias("e"))
          .select("hotelId", "e.*")
          .where(F.col("day").between(lo, hi)))
    return ev.groupBy("hotelId", "day").agg(
        F.sum("a").cast("long").alias("arrivals"),
        F.sum("d").cast("long").alias("departures"),
        F.sum("g").cast("long").alias("arrivingGuests"))


def daily_guests_per_hotel(bookings: DataFrame, start, end) -> DataFrame:
    """Guests sleeping in each hotel each night (check-in up to, not including, checkout)."""
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    first = F.greatest("checkin", lo)
    last = F.least(F.date_sub("checkout", 1), hi)
    nights_in = (bookings
                 .where((F.col("checkout") > lo) & (F.col("checkin") <= hi))
                 .select("hotelId",
                         (F.col("adults") + F.col("kids") + F.col("babies")).cast("long")
                         .alias("guests"),
                         F.explode(F.when(first <= last, F.sequence(first, last))).alias("night")))
    return (nights_in.groupBy("hotelId", "night")
            .agg(F.sum("guests").alias("guests"), F.count(F.lit(1)).alias("bookings"))
            .where(F.col("guests") > 0))


def hotel_availability(hotels: DataFrame, bookings: DataFrame, checkin, checkout,
                       rooms: int) -> DataFrame:
    """Hotels with ``rooms`` rooms free on every day of a stay, cheapest quote first.

    Days run from check-in through checkout, both counted as used, the same
    rule room usage applies.  quote = nightly rate x nights x rooms.
    """
    checkin, checkout = as_date(checkin), as_date(checkout)
    if checkout <= checkin:
        raise ValueError("checkout must be after check-in")
    nights_n = (checkout - checkin).days
    usage = room_usage(hotels, bookings, checkin, checkout)
    least_free = usage.groupBy("hotelId").agg(F.min("freeRooms").alias("minFreeRooms"))
    return (hotels.select("hotelId", "hotelname", "country", "pricePerNight")
            .join(least_free, "hotelId")
            .where(F.col("minFreeRooms") >= rooms)
            .select("hotelId", "hotelname", "country", "pricePerNight", "minFreeRooms",
                    (F.col("pricePerNight") * nights_n * rooms).alias("quote"))
            .orderBy(F.col("quote").asc(), F.col("hotelId").asc()))


__all__ = ["calendar", "date_series", "room_usage", "occupancy_by_month",
           "overbooked_hotel_days", "peak_usage_per_hotel", "arrivals_departures_per_day",
           "daily_guests_per_hotel"]

# Equivalent SQL (DuckDB), used by the tests, for the registered parameters, written in the naive
# form: calendar cross join, range join and GROUP BY.
ROOM_USAGE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2030-01-01', TIMESTAMP '2030-03-31', INTERVAL 1 DAY) t(d))
SELECT h.hotelId, h.hotelname, h.country, days.date,
       CAST(COALESCE(SUM(b.rooms), 0) AS INTEGER) AS usedRooms,
       CAST(h.totalRooms - COALESCE(SUM(b.rooms), 0) AS INTEGER) AS freeRooms
FROM hotels h CROSS JOIN days
LEFT JOIN bookings b ON b.hotelId = h.hotelId AND days.date BETWEEN b.checkin AND b.checkout
GROUP BY h.hotelId, h.hotelname, h.country, h.totalRooms, days.date
"""

YEAR_USAGE_CTE = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2030-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)),
usage AS (
  SELECT h.hotelId, h.hotelname, h.country, h.totalRooms, days.date,
         CAST(COALESCE(SUM(b.rooms), 0) AS INTEGER) AS usedRooms,
         CAST(h.totalRooms - COALESCE(SUM(b.rooms), 0) AS INTEGER) AS freeRooms
  FROM hotels h CROSS JOIN days
  LEFT JOIN bookings b ON b.hotelId = h.hotelId AND days.date BETWEEN b.checkin AND b.checkout
  GROUP BY h.hotelId, h.hotelname, h.country, h.totalRooms, days.date)
"""

OCCUPANCY_BY_MONTH_SQL = YEAR_USAGE_CTE + """
SELECT hotelId, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(usedRooms) AS BIGINT) AS usedRoomNights,
       CAST(MAX(totalRooms) * day(last_day(MIN(date))) AS BIGINT) AS capacityRoomNights,
       SUM(usedRooms) / (MAX(totalRooms) * day(last_day(MIN(date)))) AS occupancy
FROM usage GROUP BY hotelId, date_trunc('month', date)
"""

OVERBOOKED_HOTEL_DAYS_SQL = YEAR_USAGE_CTE + """
SELECT hotelId, hotelname, country, date, usedRooms, freeRooms FROM usage WHERE freeRooms < 0
"""

PEAK_USAGE_PER_HOTEL_SQL = YEAR_USAGE_CTE + """
SELECT hotelId, date AS peakDate, usedRooms AS peakUsedRooms, freeRooms AS peakFreeRooms
FROM (SELECT *, row_number() OVER (PARTITION BY hotelId ORDER BY usedRooms DESC, date) AS r
      FROM usage) WHERE r = 1
"""

ARRIVALS_DEPARTURES_PER_DAY_SQL = """
WITH ev AS (
  SELECT hotelId, checkin AS day, 1 AS a, 0 AS d, adults + kids + babies AS g FROM bookings
  UNION ALL
  SELECT hotelId, checkout AS day, 0, 1, 0 FROM bookings)
SELECT hotelId, day, CAST(SUM(a) AS BIGINT) AS arrivals, CAST(SUM(d) AS BIGINT) AS departures,
       CAST(SUM(g) AS BIGINT) AS arrivingGuests
FROM ev WHERE day BETWEEN DATE '2030-01-01' AND DATE '2030-12-31'
GROUP BY hotelId, day
"""

DAILY_GUESTS_PER_HOTEL_SQL = """
WITH nights AS (
  SELECT CAST(d AS DATE) AS night
  FROM generate_series(TIMESTAMP '2030-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d))
SELECT b.hotelId, n.night, CAST(SUM(b.adults + b.kids + b.babies) AS BIGINT) AS guests,
       CAST(COUNT(*) AS BIGINT) AS bookings
FROM bookings b JOIN nights n ON n.night >= b.checkin AND n.night < b.checkout
GROUP BY b.hotelId, n.night
HAVING SUM(b.adults + b.kids + b.babies) > 0
"""

HOTEL_AVAILABILITY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2030-07-01', TIMESTAMP '2030-07-05', INTERVAL 1 DAY) t(d)),
usage AS (
  SELECT h.hotelId, days.date, h.totalRooms - COALESCE(SUM(b.rooms), 0) AS freeRooms
  FROM hotels h CROSS JOIN days
  LEFT JOIN bookings b ON b.hotelId = h.hotelId AND days.date BETWEEN b.checkin AND b.checkout
  GROUP BY h.hotelId, h.totalRooms, days.date)
SELECT h.hotelId, h.hotelname, h.country, h.pricePerNight,
       CAST(min(u.freeRooms) AS INTEGER) AS minFreeRooms, h.pricePerNight * 4 * 2 AS quote
FROM hotels h JOIN usage u ON u.hotelId = h.hotelId
GROUP BY h.hotelId, h.hotelname, h.country, h.pricePerNight
HAVING min(u.freeRooms) >= 2
ORDER BY quote, h.hotelId
"""

DATE_SERIES_SQL = """
SELECT CAST(d AS DATE) AS date
FROM generate_series(TIMESTAMP '2030-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
"""
