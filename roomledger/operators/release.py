"""Stay statistics that can be published: no row tells about fewer than ten guests.

Each hotel's stays form a rectangle of check-in days and lengths of stay.  In
rounds every rectangle is divided in two where both parts still have enough
different guests, as evenly as possible, until none can be divided.  How many
guests lie on either side of a cut follows from each guest's least and greatest
value, so a round counts by day or length and never gathers a hotel's stays.
Rectangles of not too many stays are divided to the end by one task each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import store

MIN_GUESTS = 10
# A rectangle is named by its hotel and where it begins in both directions.
AREA = ["hotelId", "fromDay", "fromNights"]
# Stays of a rectangle that one task divides to the end.
STAYS_AT_ONCE = 100_000


def _cuts(stays: DataFrame, value: str, min_guests: int) -> DataFrame:
    """For each rectangle the most even cut after a ``value``, if both sides have enough guests."""
    guests = stays.groupBy(*AREA, "visitorId").agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
    ends = guests.groupBy(*AREA, F.col("least").alias("after")).agg(F.count("*").alias("begin"), F.lit(0).alias("end")).unionByName(
        guests.groupBy(*AREA, F.col("greatest").alias("after")).agg(F.lit(0).alias("begin"), F.count("*").alias("end")))
    order = Window.partitionBy(*AREA).orderBy("after")
    sides = ends.groupBy(*AREA, "after").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end")).select(
        *AREA, "after", F.least(F.sum("begin").over(order), F.sum("end").over(Window.partitionBy(*AREA)) - F.sum("end").over(order)).alias("fewer"))
    return sides.where(F.col("fewer") >= min_guests).groupBy(*AREA).agg(F.max(F.struct("fewer", "after")).alias(value))


def _most_even_cut(values: np.ndarray, guests: np.ndarray) -> tuple[int, int]:
    """How many guests the smaller side of the most even cut has, and after which value it is; rows are sorted by guest."""
    begin = np.flatnonzero(np.diff(guests, prepend=-1))
    least, greatest = np.sort(np.minimum.reduceat(values, begin)), np.sort(np.maximum.reduceat(values, begin))
    after = np.union1d(least, greatest)
    fewer = np.minimum(np.searchsorted(least, after, "right"), len(begin) - np.searchsorted(greatest, after, "right"))
    return max(zip(fewer.tolist(), after.tolist()))


def _divide(stays: pa.Table, min_guests: int) -> pa.Table:
    """The stays of one rectangle with the beginnings of the rectangles it is divided into."""
    guests = np.unique(stays["visitorId"].fill_null(-(2 ** 63)).to_numpy(), return_inverse=True)[1]
    values = [stays[name].to_numpy() for name in ("day", "nights")]
    begins = [stays[name].to_numpy().copy() for name in ("fromDay", "fromNights")]
    waiting = [np.argsort(guests, kind="stable")]
    while waiting:
        rows = waiting.pop()
        cuts = [_most_even_cut(v[rows], guests[rows]) for v in values]
        way = 0 if cuts[0][0] >= cuts[1][0] else 1
        fewer, after = cuts[way]
        if fewer >= min_guests:
            beyond = values[way][rows] > after
            begins[way][rows[beyond]] = after + 1
            waiting += [rows[beyond], rows[~beyond]]
    for name, begin in zip(("fromDay", "fromNights"), begins):
        stays = stays.set_column(stays.column_names.index(name), name, pa.array(begin, pa.int32()))
    return stays


def release_stay_statistics(bookings: DataFrame, min_guests: int = MIN_GUESTS) -> DataFrame:
    """Sums over groups of stays of each hotel that cannot be divided further.

    Every stay of a hotel with at least ``min_guests`` different guests lies in
    the ranges of exactly one of its rows, and each row has that many guests.
    Hotels with fewer guests and stays without dates are left out.
    """
    stays = bookings.where("checkin is not null and checkout is not null").select(
        "hotelId", "visitorId", F.datediff("checkin", F.lit("1970-01-01").cast("date")).alias("day"),
        F.datediff("checkout", "checkin").alias("nights"), "rooms", "price")
    enough = stays.select("hotelId", "visitorId").distinct().groupBy("hotelId").count().where(F.col("count") >= min_guests).select("hotelId")
    lowest = F.lit(-(2 ** 31))
    stays = store(stays.join(broadcast_if_small(enough), "hotelId", "left_semi").withColumns({"fromDay": lowest, "fromNights": lowest}))
    whole = stays.limit(0)
    while not stays.isEmpty():
        large = store(stays.groupBy(*AREA).count().where(F.col("count") > STAYS_AT_ONCE).select(*AREA))
        whole = whole.unionByName(stays.join(broadcast_if_small(large), AREA, "left_anti").groupBy(*AREA).applyInArrow(
            lambda rows: _divide(rows, min_guests), stays.schema))
        if large.isEmpty():
            break
        stays = store(stays.join(broadcast_if_small(large), AREA, "left_semi"))
        cuts = store(_cuts(stays, "day", min_guests).join(_cuts(stays, "nights", min_guests).withColumnRenamed("nights", "length"), AREA, "full_outer").select(
            *AREA, F.when(F.coalesce(F.col("day.fewer") >= F.col("length.fewer"), F.col("day").isNotNull()), F.col("day.after")).alias("afterDay"),
            F.col("length.after").alias("afterNights")))
        whole = whole.unionByName(stays.join(broadcast_if_small(cuts), AREA, "left_anti"))
        beyond = lambda value, after, begin: F.when(F.col(value) > F.col(after), F.col(after) + 1).otherwise(F.col(begin))
        stays = store(stays.join(broadcast_if_small(cuts), AREA).withColumns({
            "fromDay": beyond("day", "afterDay", "fromDay"),
            "fromNights": F.when(F.col("afterDay").isNull(), beyond("nights", "afterNights", "fromNights")).otherwise(F.col("fromNights"))})
            .drop("afterDay", "afterNights"))
    least_greatest = [f(c).alias(f"{name}_{c}") for c in ("day", "nights") for name, f in (("min", F.min), ("max", F.max))]
    guests = whole.groupBy(*AREA, "visitorId").agg(
        *least_greatest, F.count("*").alias("bookings"), F.sum(F.col("nights").cast("long") * F.col("rooms")).alias("roomNights"), F.sum("price").alias("revenue"))
    date = lambda c: F.date_add(F.lit("1970-01-01").cast("date"), c)
    return guests.groupBy(*AREA).agg(
        date(F.min("min_day")).alias("firstCheckin"), date(F.max("max_day")).alias("lastCheckin"), F.min("min_nights").alias("minNights"),
        F.max("max_nights").alias("maxNights"), F.sum("bookings").alias("bookings"), F.count("*").alias("visitors"),
        F.sum("roomNights").alias("roomNights"), F.sum("revenue").alias("revenue")).drop("fromDay", "fromNights")
