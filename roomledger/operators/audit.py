"""Audits of the stored tables against their integrity rules.

Each audit scans its table once and returns one row per broken rule, so a
clean table gives an empty result.  Rule checks are plain column expressions
exploded from an array of (possibly null) rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.text import folded_name
from roomledger.operators.occupancy import as_date
from roomledger.operators.sizing import broadcast_if_small
from roomledger.schema import BOOKING_COLUMNS, HOTEL_COLUMNS, MAX_NAME_LENGTH, VISITOR_COLUMNS


def _broken(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose check is true (null counts as not broken)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(check, F.lit(False)), F.lit(name))
                                     for name, check in rules]))


def _null_rules(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is true, null when none is."""
    return F.get(_broken(rules), F.lit(0))


def _too_long(c: str) -> Column:
    return F.length(c) > MAX_NAME_LENGTH


def hotel_rules() -> list[tuple[str, Column]]:
    return _null_rules(HOTEL_COLUMNS) + [
        ("name_too_long", _too_long("hotelname")),
        ("country_too_long", _too_long("country")),
        ("price_not_positive", F.col("pricePerNight") <= 0),
        ("rooms_not_positive", F.col("totalRooms") <= 0)]


def visitor_rules() -> list[tuple[str, Column]]:
    return _null_rules(VISITOR_COLUMNS) + [("name_too_long", _too_long("firstname") | _too_long("lastname"))]


def check_dimension_rules(hotels: DataFrame, visitors: DataFrame) -> DataFrame:
    """(tableName, id, rule) for every broken not-null, length or positivity rule."""
    h = hotels.select(F.lit("hotels").alias("tableName"), F.col("hotelId").alias("id"),
                      F.explode(_broken(hotel_rules())).alias("rule"))
    v = visitors.select(F.lit("visitors").alias("tableName"), F.col("visitorId").alias("id"),
                        F.explode(_broken(visitor_rules())).alias("rule"))
    return h.unionByName(v)


def booking_rules(as_of=None) -> list[tuple[str, Column]]:
    """The stored booking rules; the past-date rule applies only with ``as_of``."""
    a, k, b, r = (F.col(c) for c in ("adults", "kids", "babies", "rooms"))
    rules = _null_rules(BOOKING_COLUMNS) + [
        ("adults_range", ~a.between(1, 10)),
        ("kids_range", ~k.between(0, 10)),
        ("babies_range", ~b.between(0, 10)),
        ("rooms_range", ~r.between(1, 10)),
        ("date_order", ~(F.col("checkin") < F.col("checkout"))),
        ("not_enough_rooms", a.cast("long") * 4 + k.cast("long") * 2 + b.cast("long")
         > r.cast("long") * 8)]
    if as_of is not None:
        day = F.lit(as_date(as_of))
        rules.append(("in_the_past", (F.least("checkin", "checkout") < day)
                      & F.col("checkin").isNotNull() & F.col("checkout").isNotNull()))
    return rules


def check_booking_rules(bookings: DataFrame, as_of=None) -> DataFrame:
    """(bookingId, rule) for every broken booking rule as of ``as_of``."""
    return bookings.select("bookingId", F.explode(_broken(booking_rules(as_of))).alias("rule"))


def _dupes(df: DataFrame, table: str, key: str, cols: list[str]) -> DataFrame:
    text = [F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string")
            for c in cols]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rowCount"))
            .where(F.col("rowCount") > 1)
            .select(F.lit(table).alias("tableName"), F.lit(key).alias("keyName"),
                    F.concat_ws("|", *text).alias("keyValue"), "rowCount"))


def check_unique_keys(hotels: DataFrame, visitors: DataFrame, bookings: DataFrame) -> DataFrame:
    """Primary, unique and natural key values held by more than one row."""
    parts = [
        _dupes(hotels, "hotels", "hotelId", ["hotelId"]),
        _dupes(hotels, "hotels", "hotelname", ["hotelname"]),
        _dupes(visitors, "visitors", "visitorId", ["visitorId"]),
        _dupes(visitors, "visitors", "visitorName", ["firstname", "lastname"]),
        _dupes(bookings, "bookings", "bookingId", ["bookingId"]),
        _dupes(bookings, "bookings", "stay", ["hotelId", "visitorId", "checkin", "checkout"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(bookings: DataFrame, hotels: DataFrame, visitors: DataFrame) -> DataFrame:
    """(bookingId, missing) for bookings whose hotel or visitor does not exist."""
    no_hotel = (bookings.join(broadcast_if_small(hotels.select("hotelId")), "hotelId", "left_anti")
                .select("bookingId", F.lit("hotel").alias("missing")))
    no_visitor = (bookings.join(visitors.select("visitorId"), "visitorId", "left_anti")
                  .select("bookingId", F.lit("visitor").alias("missing")))
    return no_hotel.unionByName(no_visitor)


def case_insensitive_name_clashes(hotels: DataFrame, visitors: DataFrame) -> DataFrame:
    """Rows whose names collide once lower-cased and stripped of trailing spaces."""
    keyed = (hotels.select(F.lit("hotel").alias("entity"), F.col("hotelId").alias("id"),
                           folded_name("hotelname").alias("clashKey"))
             .unionByName(visitors.select(
                 F.lit("visitor").alias("entity"), F.col("visitorId").alias("id"),
                 F.concat_ws("|", folded_name("firstname"), folded_name("lastname")).alias("clashKey"))))
    sizes = (keyed.groupBy("entity", "clashKey").agg(F.count(F.lit(1)).alias("groupSize"))
             .where(F.col("groupSize") > 1))
    return keyed.join(sizes, ["entity", "clashKey"]).select("entity", "id", "clashKey", "groupSize")


def booking_price_drift(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings whose price differs by more than 0.01 from nightly rate x nights x rooms."""
    rates = broadcast_if_small(hotels.select("hotelId", "pricePerNight"))
    listed = (F.col("pricePerNight") * F.datediff("checkout", "checkin") * F.col("rooms"))
    return (bookings.join(rates, "hotelId")
            .select("bookingId", "hotelId", "price", listed.alias("listPrice"))
            .withColumn("difference", F.col("price") - F.col("listPrice"))
            .where(F.abs("difference") > 0.01))


def overlapping_visitor_stays(bookings: DataFrame) -> DataFrame:
    """Bookings overlapping another stay of the same visitor, with the overlap count.

    a and b overlap when a.checkin < b.checkout and b.checkin < a.checkout.
    For well-formed stays (checkin < checkout) the count is
    #{b: b.checkin < a.checkout} - #{b: b.checkout <= a.checkin} - 1, computed
    from per-(visitor, day) counts so that a visitor with very many bookings
    is never gathered into one task: each visitor's running counts run over
    its distinct days only.  The rare malformed stays are paired directly.
    """
    b = bookings.select("bookingId", "visitorId", "checkin", "checkout")
    ok = F.col("checkin") < F.col("checkout")
    good, bad = b.where(ok), b.where(~ok | F.col("checkin").isNull() | F.col("checkout").isNull())
    days = (good.select("visitorId", F.explode(F.array(
                F.struct(F.col("checkin").alias("day"), F.lit(1).alias("nIn"), F.lit(0).alias("nOut")),
                F.struct(F.col("checkout").alias("day"), F.lit(0).alias("nIn"), F.lit(1).alias("nOut"))
            )).alias("e"))
            .select("visitorId", "e.*")
            .groupBy("visitorId", "day").agg(F.sum("nIn").alias("nIn"), F.sum("nOut").alias("nOut")))
    w = Window.partitionBy("visitorId").orderBy("day")
    cum = days.select(
        "visitorId", "day",
        F.coalesce(F.sum("nIn").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("inBefore"),
        F.sum("nOut").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("outUpTo"))
    starts_before_end = cum.select("visitorId", F.col("day").alias("checkout"), "inBefore")
    ended_by_start = cum.select("visitorId", F.col("day").alias("checkin"), "outUpTo")
    counted = (good.join(starts_before_end, ["visitorId", "checkout"])
               .join(ended_by_start, ["visitorId", "checkin"])
               .select("bookingId", "visitorId",
                       (F.col("inBefore") - F.col("outUpTo") - 1).alias("overlaps")))
    # Pairs involving a malformed stay (checkin >= checkout or null dates).
    x, y = b.alias("x"), bad.alias("y")
    cond = ((F.col("x.visitorId") == F.col("y.visitorId"))
            & (F.col("x.bookingId") != F.col("y.bookingId"))
            & (F.col("x.checkin") < F.col("y.checkout")) & (F.col("y.checkin") < F.col("x.checkout")))
    pairs = x.join(y, cond)
    side = pairs.select(F.col("x.bookingId").alias("bookingId"), F.col("x.visitorId").alias("visitorId"),
                        F.col("y.bookingId").alias("other"))
    other_side = pairs.select(F.col("y.bookingId").alias("bookingId"),
                              F.col("y.visitorId").alias("visitorId"),
                              F.col("x.bookingId").alias("other"))
    # A malformed stay seen from a good one is already absent from the day
    # counts; from a bad one, all its partners come from the pair list.
    extra_good = side.join(good.select("bookingId"), "bookingId").groupBy("bookingId", "visitorId") \
        .agg(F.countDistinct("other").alias("overlaps"))
    extra_bad = other_side.unionByName(side).join(bad.select("bookingId"), "bookingId") \
        .groupBy("bookingId", "visitorId").agg(F.countDistinct("other").alias("overlaps"))
    total = (counted.unionByName(extra_good).unionByName(extra_bad)
             .groupBy("bookingId", "visitorId").agg(F.sum("overlaps").cast("long").alias("overlaps")))
    return total.where(F.col("overlaps") > 0)


# Equivalent SQL (DuckDB), used by the tests, for the registered parameters.
CHECK_FOREIGN_KEYS_SQL = """
SELECT bookingId, 'hotel' AS missing FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotelId = b.hotelId)
UNION ALL
SELECT bookingId, 'visitor' FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM visitors v WHERE v.visitorId = b.visitorId)
"""

CHECK_BOOKING_RULES_SQL = """
SELECT bookingId, rule FROM (
  SELECT bookingId, unnest([
    CASE WHEN bookingId IS NULL THEN 'null_bookingId' END,
    CASE WHEN hotelId IS NULL THEN 'null_hotelId' END,
    CASE WHEN visitorId IS NULL THEN 'null_visitorId' END,
    CASE WHEN checkin IS NULL THEN 'null_checkin' END,
    CASE WHEN checkout IS NULL THEN 'null_checkout' END,
    CASE WHEN adults IS NULL THEN 'null_adults' END,
    CASE WHEN kids IS NULL THEN 'null_kids' END,
    CASE WHEN babies IS NULL THEN 'null_babies' END,
    CASE WHEN rooms IS NULL THEN 'null_rooms' END,
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN NOT (adults BETWEEN 1 AND 10) THEN 'adults_range' END,
    CASE WHEN NOT (kids BETWEEN 0 AND 10) THEN 'kids_range' END,
    CASE WHEN NOT (babies BETWEEN 0 AND 10) THEN 'babies_range' END,
    CASE WHEN NOT (rooms BETWEEN 1 AND 10) THEN 'rooms_range' END,
    CASE WHEN NOT (checkin < checkout) THEN 'date_order' END,
    CASE WHEN rooms < ceil(adults / 2 + kids / 4 + babies / 8) THEN 'not_enough_rooms' END,
    CASE WHEN checkin IS NOT NULL AND checkout IS NOT NULL
      AND least(checkin, checkout) < DATE '2030-01-01' THEN 'in_the_past' END
  ]) AS rule FROM bookings)
WHERE rule IS NOT NULL
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'hotels' AS tableName, 'hotelId' AS keyName, CAST(hotelId AS VARCHAR) AS keyValue,
       count(*) AS rowCount FROM hotels GROUP BY hotelId HAVING count(*) > 1
UNION ALL
SELECT 'hotels', 'hotelname', hotelname, count(*) FROM hotels GROUP BY hotelname HAVING count(*) > 1
UNION ALL
SELECT 'visitors', 'visitorId', CAST(visitorId AS VARCHAR), count(*) FROM visitors
GROUP BY visitorId HAVING count(*) > 1
UNION ALL
SELECT 'visitors', 'visitorName', firstname || '|' || lastname, count(*) FROM visitors
GROUP BY firstname, lastname HAVING count(*) > 1
UNION ALL
SELECT 'bookings', 'bookingId', CAST(bookingId AS VARCHAR), count(*) FROM bookings
GROUP BY bookingId HAVING count(*) > 1
UNION ALL
SELECT 'bookings', 'stay', CAST(hotelId AS VARCHAR) || '|' || CAST(visitorId AS VARCHAR) || '|' ||
       strftime(checkin, '%Y-%m-%d') || '|' || strftime(checkout, '%Y-%m-%d'), count(*)
FROM bookings GROUP BY hotelId, visitorId, checkin, checkout HAVING count(*) > 1
"""

CHECK_DIMENSION_RULES_SQL = """
SELECT tableName, id, rule FROM (
  SELECT 'hotels' AS tableName, hotelId AS id, unnest([
    CASE WHEN hotelId IS NULL THEN 'null_hotelId' END,
    CASE WHEN hotelname IS NULL THEN 'null_hotelname' END,
    CASE WHEN pricePerNight IS NULL THEN 'null_pricePerNight' END,
    CASE WHEN totalRooms IS NULL THEN 'null_totalRooms' END,
    CASE WHEN country IS NULL THEN 'null_country' END,
    CASE WHEN length(hotelname) > 200 THEN 'name_too_long' END,
    CASE WHEN length(country) > 200 THEN 'country_too_long' END,
    CASE WHEN pricePerNight <= 0 THEN 'price_not_positive' END,
    CASE WHEN totalRooms <= 0 THEN 'rooms_not_positive' END]) AS rule FROM hotels
  UNION ALL
  SELECT 'visitors', visitorId, unnest([
    CASE WHEN visitorId IS NULL THEN 'null_visitorId' END,
    CASE WHEN firstname IS NULL THEN 'null_firstname' END,
    CASE WHEN lastname IS NULL THEN 'null_lastname' END,
    CASE WHEN length(firstname) > 200 OR length(lastname) > 200 THEN 'name_too_long' END])
  FROM visitors)
WHERE rule IS NOT NULL
"""

CASE_INSENSITIVE_NAME_CLASHES_SQL = """
WITH k AS (
  SELECT 'hotel' AS entity, hotelId AS id, rtrim(lower(hotelname), ' ') AS clashKey FROM hotels
  UNION ALL
  SELECT 'visitor', visitorId, rtrim(lower(firstname), ' ') || '|' || rtrim(lower(lastname), ' ')
  FROM visitors)
SELECT entity, id, clashKey, groupSize FROM (
  SELECT *, count(*) OVER (PARTITION BY entity, clashKey) AS groupSize FROM k)
WHERE groupSize > 1
"""

BOOKING_PRICE_DRIFT_SQL = """
SELECT b.bookingId, b.hotelId, b.price,
       h.pricePerNight * (b.checkout - b.checkin) * b.rooms AS listPrice,
       b.price - h.pricePerNight * (b.checkout - b.checkin) * b.rooms AS difference
FROM bookings b JOIN hotels h ON h.hotelId = b.hotelId
WHERE abs(b.price - h.pricePerNight * (b.checkout - b.checkin) * b.rooms) > 0.01
"""

OVERLAPPING_VISITOR_STAYS_SQL = """
SELECT a.bookingId, a.visitorId, CAST(count(*) AS BIGINT) AS overlaps
FROM bookings a JOIN bookings b
  ON a.visitorId = b.visitorId AND a.bookingId <> b.bookingId
 AND a.checkin < b.checkout AND b.checkin < a.checkout
GROUP BY a.bookingId, a.visitorId
"""
