"""Where guests of overbooked hotels stay instead.

All stays are placed in rounds.  In a round every open stay asks for rooms of
one hotel; on each day of that hotel the requests are lined up in a random
but fixed order, and those are granted that fit behind all before them on
every day of their stay.  Granted stays together never exceed the hotel, so
all hotels, days and countries are decided at the same time, and a hotel that
holds most of the stays is still spread over its days.

First each stay asks its own hotel until it is granted or no longer fits.
The rest then asks other hotels of the country.  A hotel that can take them
is found in a table of the stretches of days on which hotels have some number
of rooms free: of the stretches that have begun by check-in, the one that
lasts longest decides.  A stay that no stretch covers stays without a room, as
free rooms only become fewer.

What the placed stays use is written once before the rounds.  A round only adds
the stays that it grants, and looks only at the hotels that it asks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.text import strip_ws
from roomledger.operators.sizing import broadcast_if_small
from roomledger.session import store

NO_COUNTRY = "unknown"
BEFORE_ALL_DAYS, AFTER_ALL_DAYS = "0001-01-01", "9999-12-31"


def _changes(stays: DataFrame) -> DataFrame:
    """``hotelId, day, rooms``: by how many rooms the use of each hotel changes on a day."""
    change = lambda day, rooms: F.struct(day.alias("day"), rooms.cast("long").alias("rooms"))
    return stays.select("hotelId", F.explode(F.array(
        change(F.col("checkin"), F.col("rooms")), change(F.date_add("checkout", 1), -F.col("rooms")))).alias("e")).select("hotelId", "e.*")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hotelId", "day").agg(F.sum("rooms").alias("rooms"))


def _of_hotels(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``changes`` of hotels that ``rows`` name."""
    return changes.join(broadcast_if_small(rows.select("hotelId").distinct()), "hotelId", "left_semi")


def _with_free(days: DataFrame, changes: DataFrame, hotels: DataFrame) -> DataFrame:
    """``hotelId, day, free`` for the asked ``hotelId, day`` rows: the rooms that no placed stay uses."""
    rows = changes.select("hotelId", "day", "rooms", F.lit(False).alias("asked")).unionByName(
        days.select("hotelId", "day").distinct().select("hotelId", "day", F.lit(0).cast("long").alias("rooms"), F.lit(True).alias("asked")))
    used = F.sum("rooms").over(Window.partitionBy("hotelId").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("used", used).where("asked").join(broadcast_if_small(hotels.select("hotelId", "totalRooms")), "hotelId").select(
        "hotelId", "day", (F.col("totalRooms") - F.col("used")).alias("free"))


def _asked(requests: DataFrame, changes: DataFrame, hotels: DataFrame, turn: int) -> DataFrame:
    """``stay, fits, granted`` for requests ``stay, hotelId, checkin, checkout, rooms``."""
    days = requests.select("stay", "hotelId", "rooms", F.explode(F.sequence("checkin", "checkout")).alias("day"))
    changes = _of_hotels(changes, requests)
    line = Window.partitionBy("hotelId", "day").orderBy(F.xxhash64("stay", F.lit(turn)), "stay").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("behind", F.sum("rooms").over(line)).join(_with_free(days, changes, hotels), ["hotelId", "day"]).groupBy("stay").agg(
        F.bool_and(F.col("rooms") <= F.col("free")).alias("fits"), F.bool_and(F.col("behind") <= F.col("free")).alias("granted"))


def _stretches(changes: DataFrame, hotels: DataFrame, most_rooms: int) -> DataFrame:
    """``country, hotelId, rooms, first, last``: the longest stretches of days with at least so many rooms free."""
    begin = hotels.select("hotelId", F.to_date(F.lit(BEFORE_ALL_DAYS)).alias("day"), F.lit(0).cast("long").alias("rooms"))
    known = hotels.select("hotelId", "country", "totalRooms")
    order = Window.partitionBy("hotelId").orderBy("day")
    free = F.greatest(F.lit(0), F.least(F.lit(most_rooms), F.col("totalRooms") - F.sum("rooms").over(order))).cast("int")
    steps = _summed(changes.unionByName(begin).repartition("hotelId")).join(broadcast_if_small(known), "hotelId").withColumn("free", free).withColumn(
        "before", F.coalesce(F.lag("free").over(order), F.lit(0)))
    crossed = steps.where("free != before").select("country", "hotelId", "day", (F.col("free") > F.col("before")).alias("opens"), F.explode(
        F.sequence(F.least("free", "before") + 1, F.greatest("free", "before"))).alias("rooms"))
    closes = F.lead("day").over(Window.partitionBy("hotelId", "rooms").orderBy("day"))
    return crossed.withColumn("last", F.coalesce(F.date_sub(closes, 1), F.to_date(F.lit(AFTER_ALL_DAYS)))).where("opens").select(
        "country", "hotelId", "rooms", F.col("day").alias("first"), "last")


def _lasting(stretches: DataFrame, stays: DataFrame, key: list[str]) -> DataFrame:
    """``stays`` with ``found``, a hotel of their ``key`` that has their rooms free from check-in to checkout, or null."""
    begun = stretches.groupBy(*key, F.col("first").alias("day")).agg(F.max(F.struct("last", "hotelId")).alias("best"))
    asked = stays.select(*key, F.col("checkin").alias("day")).distinct()
    upto = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = begun.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    best = rows.withColumn("best", F.max("best").over(upto)).where("asked").select(*key, F.col("day").alias("checkin"), "best")
    return stays.join(best, [*key, "checkin"], "left").withColumn(
        "found", F.when(F.col("best.last") >= F.col("checkout"), F.col("best.hotelId"))).drop("best")


def relocate_overbooked_stays(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """``bookingId, hotelId, newHotelId`` for every booking whose hotel exists.

    A stay uses its rooms from check-in to checkout, both included.  No hotel
    uses more than ``totalRooms`` on any day by ``newHotelId``.  A stay leaves its
    hotel only if the stays that remain there leave too few rooms, and only
    for one in the same country (spaces around the name and case do not count;
    ``Unknown`` is none); ``newHotelId`` is null when none has the rooms.
    Stays without days or rooms remain where they are.
    """
    country = F.lower(strip_ws(F.col("country")))
    hotels = store(hotels.select("hotelId", F.coalesce("totalRooms", F.lit(0)).alias("totalRooms"), F.when(country != NO_COUNTRY, country).alias("country")))
    stays = store(bookings.join(broadcast_if_small(hotels), "hotelId").select(
        "bookingId", "hotelId", "checkin", "checkout", "rooms", "country").withColumn("stay", F.monotonically_increasing_id()))
    real = stays.where((F.col("checkin") <= F.col("checkout")) & (F.col("rooms") > 0)).drop("bookingId")

    # Only stays with a day on which their hotel is overbooked are in question.
    changes = store(_summed(_changes(real)))
    used = F.sum("rooms").over(Window.partitionBy("hotelId").orderBy("day"))
    after = F.lead("day").over(Window.partitionBy("hotelId").orderBy("day"))
    full = changes.select("hotelId", F.col("day").alias("from"), after.alias("until"), used.alias("used")).join(
        broadcast_if_small(hotels.select("hotelId", "totalRooms")), "hotelId").where("used > totalRooms").select(
        "hotelId", F.explode(F.sequence("from", F.date_sub("until", 1))).alias("day"))
    touched = real.select("stay", "hotelId", F.explode(F.sequence("checkin", "checkout")).alias("day")).join(full, ["hotelId", "day"]).select("stay").distinct()
    pending = store(real.join(touched, "stay", "left_semi"))
    changes = store(_summed(changes.unionByName(_changes(pending).withColumn("rooms", -F.col("rooms")))))

    refused, turn = [], 0
    while not pending.isEmpty():
        turn += 1
        asked = store(pending.join(_asked(pending, changes, hotels, turn), "stay"))
        changes = changes.unionByName(_changes(asked.where("granted")))
        refused.append(asked.where("not fits").drop("fits", "granted"))
        pending = asked.where("fits and not granted").drop("fits", "granted")

    moved = []
    pending = _union(refused, real)
    lost = pending.where("country is null").select("stay", F.lit(None).cast("long").alias("newHotelId"))
    pending = store(pending.where("country is not null"))
    most_rooms = pending.agg(F.max("rooms")).first()[0] or 0
    wanted = broadcast_if_small(pending.select("country").distinct())
    others = store(hotels.join(wanted, "country", "left_semi"))
    changes = store(_summed(_of_hotels(changes, others)))
    sizes = broadcast_if_small(others.groupBy("country").agg(F.count("*").alias("hotels")))
    while not pending.isEmpty():
        turn += 1
        # Each stay first looks at a few hotels of its country, so that not all ask the same one.
        part = lambda of: F.pmod(F.xxhash64(of, F.lit(turn)), F.ceil(F.col("hotels") / 2))
        stretches = store(_stretches(changes, others, most_rooms).join(sizes, "country").withColumn("part", part("hotelId")))
        near = _lasting(stretches, pending.join(sizes, "country").withColumn("part", part("stay")), ["country", "rooms", "part"]).withColumnRenamed("found", "near")
        found = store(_lasting(stretches, near, ["country", "rooms"]))
        moved.append(found.where("found is null").select("stay", F.lit(None).cast("long").alias("newHotelId")))
        requests = found.where("found is not null").select(
            "stay", F.coalesce("near", "found").alias("hotelId"), "country", "checkin", "checkout", "rooms")
        asked = store(requests.join(_asked(requests, changes, hotels, turn).select("stay", "granted"), "stay"))
        granted = asked.where("granted")
        moved.append(granted.select("stay", F.col("hotelId").alias("newHotelId")))
        changes = changes.unionByName(_changes(granted))
        pending = asked.where("not granted").drop("granted")

    left = _union(moved, lost).unionByName(lost).withColumn("left", F.lit(True))
    return stays.join(left, "stay", "left").select(
        "bookingId", "hotelId", F.when(F.col("left"), F.col("newHotelId")).otherwise(F.col("hotelId")).alias("newHotelId"))


def _union(parts: list[DataFrame], like: DataFrame) -> DataFrame:
    out = like.limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out
