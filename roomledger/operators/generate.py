"""Reproducible sample hotels, visitors and bookings of any size.

Every random choice is a hash of (seed, row id, field), so the same
parameters give the same rows on any cluster layout and partitioning.  Names
are bijections from a row's candidate index to word combinations, so new rows
never share a name; a row whose name already exists in the table gets the
next candidate reserved for it (index + n, + 2n, ...), which keeps the new
names distinct from each other as well.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.ordering import number_in_order, running_sum
from roomledger.operators.requests import max_id
from roomledger.operators.sizing import broadcast_if_small
from roomledger.schema import AMENITY_FLAGS, BOOKING_COLUMNS, HOTEL_COLUMNS
from roomledger.session import cut_lineage

# Hotel name parts: a setting word, a place name built from two syllable
# lists, and a kind of house.
SETTING_WORDS = [
    "Amber", "Aspen", "Bayside", "Birch", "Bluewater", "Briar", "Canyon", "Cedar", "Clearwater",
    "Cloud", "Cobble", "Crescent", "Driftwood", "Eastgate", "Evergreen", "Fairview", "Foxglove",
    "Goldleaf", "Greystone", "Hawthorn", "Highland", "Hillcrest", "Ivy", "Juniper", "Lakeshore",
    "Lantern", "Larkspur", "Meadow", "Millbrook", "Moonstone", "Northwind", "Oakridge",
    "Pebble", "Pinecrest", "Quarry", "Redwood", "Saltmarsh", "Seabreeze", "Stonebridge", "Willow",
]
PLACE_HEADS = ["Al", "Bel", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel"]
PLACE_TAILS = ["mont", "wick", "stead", "haven", "ford"]
HOUSE_KINDS = ["Hotel", "Inn", "Lodge", "Resort", "Suites", "House", "Retreat", "Hostel"]

# Countries new hotels are placed in.
COUNTRIES = [
    "Argentina", "Australia", "Austria", "Brazil", "Canada", "Chile", "Denmark", "Egypt",
    "Finland", "France", "Germany", "Greece", "India", "Ireland", "Italy", "Japan", "Kenya",
    "Mexico", "Morocco", "Norway", "Peru", "Portugal", "Spain", "Thailand", "Vietnam",
]

# Visitor names: first and last names are each built from two syllable lists.
FIRST_HEADS = ["Ma", "Le", "Ri", "So", "Ta", "No", "Ka", "Vi"]
FIRST_TAILS = ["ra", "lo", "na", "ven", "mi", "sa", "rin", "dou"]
LAST_HEADS = ["Ash", "Bran", "Cal", "Dun", "Hart", "Kel", "Mor", "Wyn"]
LAST_TAILS = ["by", "ford", "ley", "more", "ton", "well", "wick", "worth"]

PLACES = [h + t for h in PLACE_HEADS for t in PLACE_TAILS]
FIRST_NAMES = [h + t for h in FIRST_HEADS for t in FIRST_TAILS]
LAST_NAMES = [h + t for h in LAST_HEADS for t in LAST_TAILS]

# Multipliers for the seeded permutations of each name block; each is a prime
# that shares no factor with the block size, so the map is one-to-one.
_HOTEL_BLOCK = len(SETTING_WORDS) * len(PLACES) * len(HOUSE_KINDS)
_VISITOR_BLOCK = len(FIRST_NAMES) * len(LAST_NAMES)
_STEP = 7919


def draw(seed: int, row, field: str, n: int) -> Column:
    """Uniform integer in [0, n) from a hash of (seed, row key columns, field)."""
    keys = row if isinstance(row, (list, tuple)) else [row]
    return F.pmod(F.xxhash64(F.lit(seed), *keys, F.lit(field)), F.lit(n))


def _pick(words: list[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (idx + 1).cast("int"))


def _permuted(c: Column, block: int, seed: int) -> Column:
    return F.pmod(F.pmod(c, F.lit(block)) * _STEP + F.lit(seed * 104729), F.lit(block))


def hotel_name(c: Column, seed: int) -> Column:
    """A distinct hotel name for every candidate index ``c``."""
    p = _permuted(c, _HOTEL_BLOCK, seed)
    block = F.floor(c / _HOTEL_BLOCK)
    n_set, n_place = len(SETTING_WORDS), len(PLACES)
    base = F.concat_ws(" ", _pick(SETTING_WORDS, p % n_set),
                       _pick(PLACES, F.floor(p / n_set) % n_place),
                       _pick(HOUSE_KINDS, F.floor(p / (n_set * n_place))))
    return F.when(block == 0, base).otherwise(F.concat_ws(" ", base, (block + 1).cast("string")))


def visitor_name(c: Column, seed: int) -> tuple[Column, Column]:
    """A distinct (firstname, lastname) pair for every candidate index ``c``.

    Beyond the first block of pairs the last name takes hyphenated parts
    that spell the block number in base len(LAST_NAMES).
    """
    p = _permuted(c, _VISITOR_BLOCK, seed)
    block = F.floor(c / _VISITOR_BLOCK)
    n = len(LAST_NAMES)
    first = _pick(FIRST_NAMES, p % len(FIRST_NAMES))
    last = _pick(LAST_NAMES, F.floor(p / len(FIRST_NAMES)))
    parts = [last]
    rest = block
    for level in range(5):
        parts.append(F.when(rest > 0, _pick(LAST_NAMES, (rest - 1) % n)))
        rest = F.floor((rest - 1) / n)
    return first, F.concat_ws("-", *parts)


def _unused_names(existing: DataFrame, names: dict[str, Column], n: int) -> DataFrame:
    """``j`` (0 to n - 1) and its first name among candidates j, j + n, j + 2n, ... that ``existing`` lacks.

    ``names`` are columns of the candidate ``c``.  One pass looks at as many
    candidates as there are rows in all, so that names made by earlier calls
    are passed over together; rows left over look at twice as many each time.
    """
    spark, taken = existing.sparkSession, existing.select(*names)
    rows = spark.range(n).withColumnRenamed("id", "j")
    begin, end, found = 0, n + existing.count(), []
    while True:
        tried = (spark.range(begin, end).select(F.col("id").alias("c"), (F.col("id") % max(n, 1)).alias("j"))
                 .join(rows, "j", "left_semi").withColumns(names).join(taken, list(names), "left_anti"))
        found.append(cut_lineage(tried.groupBy("j").agg(F.min_by(F.struct(*names), "c").alias("name")).select("j", "name.*")))
        rows = cut_lineage(rows.join(found[-1], "j", "left_anti"))
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found)
        begin, end = end, 3 * end - 2 * begin


def generate_hotels(spark: SparkSession, existing: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """``n`` new hotels with ids after the current maximum and names not yet used."""
    m = max_id(existing, "hotelId")
    rows = _unused_names(existing, {"hotelname": hotel_name(F.col("c"), seed)}, n)
    hid = F.col("j") + F.lit(m + 1)
    flags = [(draw(seed, hid, a, 2) == 1).alias(a) for a in AMENITY_FLAGS]
    return rows.select(
        hid.alias("hotelId"), "hotelname",
        (F.lit(150.0) + draw(seed, hid, "price", 901) * 0.5).alias("pricePerNight"),
        (F.lit(21) + draw(seed, hid, "rooms", 190)).cast("int").alias("totalRooms"),
        _pick(COUNTRIES, draw(seed, hid, "country", len(COUNTRIES))).alias("country"),
        *flags).select(HOTEL_COLUMNS)


def generate_visitors(spark: SparkSession, existing: DataFrame, n: int = 10000,
                      seed: int = 7) -> DataFrame:
    """``max(n, 2)`` new visitors with ids after the current maximum and unused name pairs."""
    n = max(int(n), 2)
    m = max_id(existing, "visitorId")
    first, last = visitor_name(F.col("c"), seed)
    rows = _unused_names(existing, {"firstname": first, "lastname": last}, n)
    return rows.select((F.col("j") + F.lit(m + 1)).alias("visitorId"), "firstname", "lastname")


def generate_bookings(visitors: DataFrame, hotels: DataFrame, min_bookings: int = 1,
                      max_bookings: int = 5, start_date=dt.date(2030, 1, 1), seed: int = 7,
                      first_id: int = 1) -> DataFrame:
    """A chain of non-overlapping stays per visitor over the existing hotels.

    Each visitor gets k stays (k uniform in min..max); stay i starts 0-14 days
    after the previous checkout (the first after ``start_date``) and lasts
    1-21 nights.  1-2 adults, 0-4 kids, no babies; rooms are the minimum the
    party needs; price is a rate of 10.00-800.00 per room-night, computed in
    whole cents.  Ids are dense from ``first_id`` in (visitorId, stay) order.
    """
    if isinstance(start_date, str):
        start_date = dt.date.fromisoformat(start_date)
    lo, hi = int(min_bookings), int(max(max_bookings, min_bookings))
    h_count = hotels.count()
    if h_count == 0:
        return visitors.sparkSession.createDataFrame([], "bookingId long, hotelId long, visitorId long, "
                                                      "checkin date, checkout date, adults int, "
                                                      "kids int, babies int, rooms int, price double")
    numbered = number_in_order(hotels.select("hotelId"), "hotelId", "_h", start=0)
    v = visitors.select("visitorId").withColumn(
        "k", (F.lit(lo) + draw(seed, F.col("visitorId"), "stays", hi - lo + 1)).cast("long"))
    v = running_sum(v, "visitorId", "k", "_upto")
    vid = F.col("visitorId")

    def per_stay(field: str, size: int) -> Column:
        return F.transform(F.col("_i"), lambda i: draw(seed, [vid, i], field, size).cast("int"))

    stays = (v.where(F.col("k") > 0)
             .withColumn("_i", F.sequence(F.lit(1).cast("long"), F.col("k")))
             .withColumn("_gap", per_stay("gap", 15))
             .withColumn("_nights", F.transform(per_stay("nights", 21), lambda x: x + 1))
             .withColumn("_offset", F.transform(
                 F.col("_i"),
                 lambda i: F.aggregate(F.slice("_gap", 1, i.cast("int")), F.lit(0), lambda a, b: a + b)
                 + F.aggregate(F.slice("_nights", 1, (i - 1).cast("int")), F.lit(0),
                               lambda a, b: a + b)))
             .select("visitorId", "k", "_upto",
                     F.explode(F.arrays_zip("_i", "_nights", "_offset")).alias("s"))
             .select("visitorId", (F.col("_upto") - F.col("k") + F.col("s._i")).alias("_n"),
                     F.col("s._i").alias("i"), F.col("s._nights").alias("nights"),
                     F.col("s._offset").alias("offset")))
    key = [vid, F.col("i")]
    adults = (F.lit(1) + draw(seed, key, "adults", 2)).cast("int")
    kids = draw(seed, key, "kids", 5).cast("int")
    b = stays.select(
        (F.col("_n") + F.lit(first_id - 1)).alias("bookingId"), "visitorId", "nights",
        draw(seed, key, "hotel", h_count).alias("_h"),
        F.date_add(F.lit(start_date), F.col("offset")).alias("checkin"),
        adults.alias("adults"), kids.alias("kids"),
        (F.lit(1000) + draw(seed, key, "rate", 79001)).alias("_rateCents"))
    rooms = F.ceil((F.col("adults") * 2 + F.col("kids")) / F.lit(4.0)).cast("int")
    return (b.join(broadcast_if_small(numbered), "_h")
            .select("bookingId", "hotelId", "visitorId", "checkin",
                    F.date_add("checkin", F.col("nights")).alias("checkout"),
                    "adults", "kids", F.lit(0).alias("babies"), rooms.alias("rooms"),
                    (F.col("_rateCents") * F.col("nights") * rooms / F.lit(100.0)).alias("price"))
            .select(BOOKING_COLUMNS))
