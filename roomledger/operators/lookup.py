"""Lookups, lists and name searches over hotels and visitors, and amenity views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.text import contains_pattern, strip_ws
from roomledger.operators.matching import like_any, matching
from roomledger.operators.sizing import broadcast_if_small
from roomledger.schema import AMENITY_FLAGS, HOTEL_MAIN_COLUMNS, VISITOR_COLUMNS


def get_by_id(table: DataFrame, key: str, value) -> DataFrame:
    """The row whose ``key`` equals ``value``; no row when absent."""
    return table.where(F.col(key) == F.lit(value).cast("long"))


def list_hotels(hotels: DataFrame) -> DataFrame:
    return hotels.select(HOTEL_MAIN_COLUMNS).orderBy(F.col("hotelId").desc())


def list_visitors(visitors: DataFrame) -> DataFrame:
    return visitors.select(VISITOR_COLUMNS).orderBy(F.col("visitorId").desc())


def name_searches(search_log: DataFrame, kind: str, exact: bool) -> DataFrame:
    """Logged name searches of ``kind`` whose exact flag equals ``exact``.

    The flag is true only when the sent text, lower-cased, is 'true'.  Terms
    are stripped of white space at both ends.
    """
    is_exact = F.coalesce(F.lower(F.col("exact_match")) == "true", F.lit(False))
    return (search_log.where((F.col("kind") == kind) & (is_exact == F.lit(exact)))
            .select("seq", strip_ws(F.coalesce("term", F.lit(""))).alias("term")))


def _answered(found: DataFrame, searches: DataFrame, columns: list[str]) -> DataFrame:
    """Each match of a term for every search that sent it, largest id first."""
    return found.join(broadcast_if_small(searches), "term").select("seq", *columns).orderBy("seq", F.col(columns[0]).desc())


def _names_containing(rows: DataFrame, names: list[str], terms: DataFrame) -> DataFrame:
    literal = F.split("term", "[%_]")
    return matching(rows, names, terms, literal, like_any(names, contains_pattern(F.col("term"))))


def search_hotels(hotels: DataFrame, searches: DataFrame, exact: bool) -> DataFrame:
    """One row per (seq, hotel) matching the term; a blank term matches every hotel.

    Exact search compares the stored name with the term (case-sensitive);
    substring search matches '%term%' with % and _ as wildcards.
    """
    h = hotels.select(HOTEL_MAIN_COLUMNS)
    terms = searches.select("term").distinct()
    if exact:
        named = h.join(broadcast_if_small(terms.where(F.col("term") != "")),
                       F.col("hotelname") == F.col("term"))
        found = named.unionByName(h.crossJoin(broadcast_if_small(terms.where(F.col("term") == ""))))
    else:
        found = _names_containing(h, ["hotelname"], terms)
    return _answered(found, searches, HOTEL_MAIN_COLUMNS)


def search_visitors(visitors: DataFrame, searches: DataFrame, exact: bool) -> DataFrame:
    """One row per (seq, visitor) whose first or last name matches the term.

    A term never spans both names, so 'first last' matches neither.
    """
    v = visitors.select(VISITOR_COLUMNS)
    terms = searches.select("term").distinct()
    if exact:
        named = broadcast_if_small(terms.where(F.col("term") != ""))
        first = v.join(named, F.col("firstname") == F.col("term"))
        last = v.where(~F.col("lastname").eqNullSafe(F.col("firstname"))).join(named, F.col("lastname") == F.col("term"))
        found = first.unionByName(last).unionByName(v.crossJoin(broadcast_if_small(terms.where(F.col("term") == ""))))
    else:
        found = _names_containing(v, ["firstname", "lastname"], terms)
    return _answered(found, searches, VISITOR_COLUMNS)


def amenity_long_form(hotels: DataFrame) -> DataFrame:
    """(hotelId, country, amenity, offered): one row per hotel and flag column."""
    return hotels.unpivot(["hotelId", "country"], AMENITY_FLAGS, "amenity", "offered")


def hotel_amenities(hotels: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per hotel and amenity with the stored flag and the catalog description."""
    return (amenity_long_form(hotels)
            .join(F.broadcast(catalog.select("amenity", "description")), "amenity", "left")
            .select("hotelId", "amenity", "offered", "description"))


def amenity_counts_by_country(hotels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hotels per country offering each catalog amenity, and the share offering it."""
    counts = (amenity_long_form(hotels).groupBy("country", "amenity")
              .agg(F.count(F.lit(1)).alias("hotels"),
                   F.count(F.when(F.col("offered"), True)).alias("offering")))
    return (counts.join(F.broadcast(catalog.select("amenity")), "amenity")
            .select("country", "amenity", "hotels", "offering",
                    (F.col("offering") / F.col("hotels")).alias("share")))


def hotels_with_amenities(hotels: DataFrame, amenities: list[str]) -> DataFrame:
    """Hotels offering every requested amenity, cheapest first."""
    unknown = sorted(set(amenities) - set(AMENITY_FLAGS))
    if unknown:
        raise ValueError(f"unknown amenities: {unknown}")
    cond = F.lit(True)
    for a in amenities:
        cond = cond & F.coalesce(F.col(a), F.lit(False))
    return (hotels.where(cond).select(HOTEL_MAIN_COLUMNS)
            .orderBy(F.col("pricePerNight").asc(), F.col("hotelId").asc()))


# Equivalent SQL (DuckDB), used by the tests, for the registered parameters.
GET_HOTEL_SQL = "SELECT * FROM hotels WHERE hotelId = 1"
GET_VISITOR_SQL = "SELECT * FROM visitors WHERE visitorId = 1"
GET_BOOKING_SQL = "SELECT * FROM bookings WHERE bookingId = 10"
LIST_HOTELS_SQL = ("SELECT hotelId, hotelname, pricePerNight, totalRooms, country FROM hotels "
                   "ORDER BY hotelId DESC")
LIST_VISITORS_SQL = "SELECT visitorId, firstname, lastname FROM visitors ORDER BY visitorId DESC"

_TERMS = """
WITH t AS (
  SELECT seq, regexp_replace(coalesce(term, ''), '^\\s+|\\s+$', '', 'g') AS term
  FROM search_log
  WHERE kind = '{kind}' AND coalesce(lower(exact_match) = 'true', false) = {exact})
"""

SEARCH_HOTELS_EXACT_SQL = _TERMS.format(kind="hotels", exact="true") + """
SELECT t.seq, h.hotelId, h.hotelname, h.pricePerNight, h.totalRooms, h.country
FROM t JOIN hotels h ON h.hotelname = t.term OR t.term = ''
ORDER BY t.seq, h.hotelId DESC
"""

SEARCH_HOTELS_LIKE_SQL = _TERMS.format(kind="hotels", exact="false") + """
SELECT t.seq, h.hotelId, h.hotelname, h.pricePerNight, h.totalRooms, h.country
FROM t JOIN hotels h ON h.hotelname LIKE '%' || t.term || '%'
ORDER BY t.seq, h.hotelId DESC
"""

SEARCH_VISITORS_EXACT_SQL = _TERMS.format(kind="visitors", exact="true") + """
SELECT t.seq, v.visitorId, v.firstname, v.lastname
FROM t JOIN visitors v ON v.firstname = t.term OR v.lastname = t.term OR t.term = ''
ORDER BY t.seq, v.visitorId DESC
"""

SEARCH_VISITORS_LIKE_SQL = _TERMS.format(kind="visitors", exact="false") + """
SELECT t.seq, v.visitorId, v.firstname, v.lastname
FROM t JOIN visitors v
  ON v.firstname LIKE '%' || t.term || '%' OR v.lastname LIKE '%' || t.term || '%'
ORDER BY t.seq, v.visitorId DESC
"""

_AMENITY_UNPIVOT = "UNPIVOT hotels ON " + ", ".join(AMENITY_FLAGS) + " INTO NAME amenity VALUE offered"

HOTEL_AMENITIES_SQL = f"""
SELECT u.hotelId, u.amenity, u.offered, c.description
FROM ({_AMENITY_UNPIVOT}) u LEFT JOIN amenity_catalog c ON c.amenity = u.amenity
"""

AMENITY_COUNTS_BY_COUNTRY_SQL = f"""
SELECT u.country, u.amenity, CAST(count(*) AS BIGINT) AS hotels,
       CAST(count(*) FILTER (WHERE u.offered) AS BIGINT) AS offering,
       count(*) FILTER (WHERE u.offered) / count(*) AS share
FROM ({_AMENITY_UNPIVOT}) u JOIN amenity_catalog c ON c.amenity = u.amenity
GROUP BY u.country, u.amenity
"""

HOTELS_WITH_AMENITIES_SQL = """
SELECT hotelId, hotelname, pricePerNight, totalRooms, country FROM hotels
WHERE indoorPool AND fitnessCenter AND freeGuestParking
ORDER BY pricePerNight, hotelId
"""
