"""The enriched booking listing, its filters and keyword search.

The listing is every booking with its hotel name and visitor names, newest
stays first.  Hotels are a small dimension and are broadcast after a size
check; visitors may be large and are joined by the planner (sort-merge, with
adaptive skew splitting for the hot visitor).  Filters are applied to the
bookings before the joins so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.text import number_text
from roomledger.operators.occupancy import as_date
from roomledger.operators.search_counts import count_matches
from roomledger.operators.sizing import broadcast_if_small
from roomledger.schema import LISTING_COLUMNS

def newest_first():
    """Listing order: checkin, checkout, bookingId, all descending."""
    return [F.col("checkin").desc(), F.col("checkout").desc(), F.col("bookingId").desc()]


def enrich(bookings: DataFrame, hotels: DataFrame, visitors: DataFrame) -> DataFrame:
    """Bookings with hotelname, firstname and lastname; names null when missing."""
    names = broadcast_if_small(hotels.select("hotelId", "hotelname"))
    return (bookings
            .join(names, "hotelId", "left")
            .join(visitors.select("visitorId", "firstname", "lastname"), "visitorId", "left")
            .select(LISTING_COLUMNS))


def booking_listing(bookings: DataFrame, hotels: DataFrame, visitors: DataFrame,
                    visitor_id=None, hotel_id=None, from_date=None, until_date=None) -> DataFrame:
    """The listing, optionally filtered; every supplied filter must hold.

    Date bounds select stays that overlap [from_date, until_date], touching
    ends included.  A reversed pair of bounds is an error.
    """
    b = bookings
    if from_date is not None and until_date is not None and as_date(until_date) < as_date(from_date):
        raise ValueError("untildate is before fromdate")
    if visitor_id is not None:
        b = b.where(F.col("visitorId") == F.lit(visitor_id).cast("long"))
    if hotel_id is not None:
        b = b.where(F.col("hotelId") == F.lit(hotel_id).cast("long"))
    if from_date is not None:
        b = b.where(F.col("checkout") >= F.lit(as_date(from_date)))
    if until_date is not None:
        b = b.where(F.col("checkin") <= F.lit(as_date(until_date)))
    return enrich(b, hotels, visitors).orderBy(*newest_first())


# The searched columns; those looked up together to count searches, with the most different values first.
SEARCHED_TOGETHER = [["visitorId", "firstname", "lastname"], ["price"], ["hotelname"], ["checkin"], ["checkout"],
                     ["adults", "kids", "babies", "rooms"]]


def searched_texts() -> dict[str, Column]:
    """The searched listing columns as displayed, in lower case."""
    return {c: F.lower(number_text(F.col(c)) if c == "price" else F.col(c).cast("string"))
            for columns in SEARCHED_TOGETHER for c in columns}


def searchable_text() -> Column:
    """The searched texts of a listing row joined by spaces.

    Tokens are split on spaces, so a token is a substring of one column
    exactly when it is a substring of this text: a match cannot cross the
    separator.  Null names are skipped.
    """
    return F.concat_ws(" ", *searched_texts().values())


def split_tokens(search: Column) -> Column:
    """Space-separated, lower-cased tokens of a search string."""
    return F.split(F.lower(search), " ")


def keyword_search(listing: DataFrame, search: str) -> DataFrame:
    """Rows of the listing in which every typed word appears in some displayed column."""
    if search is None or search.strip() == "":
        return listing
    text = searchable_text()
    cond = F.lit(True)
    for token in search.lower().split(" "):
        cond = cond & (F.instr(text, F.lit(token)) > 0)
    return listing.where(cond)


def keyword_search_counts(listing: DataFrame, searches: DataFrame) -> DataFrame:
    """For each (seq, term) search, how many listing rows it keeps; zeros included.

    Searches for the same words are counted once.  An empty word, as between
    two spaces, is part of every text.
    """
    words = F.filter(split_tokens(F.coalesce(F.col("term"), F.lit(""))), lambda t: t != "")
    terms = searches.select("seq", F.array_sort(F.array_distinct(words)).alias("tokens"))
    matches = count_matches(listing, searched_texts(), SEARCHED_TOGETHER, terms)
    return (terms.join(matches, "tokens", "left")
            .select("seq", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


_LISTING_SELECT = """
SELECT b.bookingId, b.checkin, b.checkout, b.adults, b.kids, b.babies, b.rooms, b.price,
       b.hotelId, (SELECT h.hotelname FROM hotels h WHERE h.hotelId = b.hotelId) AS hotelname,
       b.visitorId, v.firstname, v.lastname
FROM bookings b LEFT JOIN visitors v ON v.visitorId = b.visitorId
"""

# Equivalent SQL (DuckDB), used by the tests, for the registered parameters.
BOOKING_LISTING_SQL = _LISTING_SELECT + "ORDER BY b.checkin DESC, b.checkout DESC, b.bookingId DESC"
BOOKINGS_BY_VISITOR_SQL = (_LISTING_SELECT + "WHERE b.visitorId = 1 "
                           "ORDER BY b.checkin DESC, b.checkout DESC, b.bookingId DESC")
BOOKINGS_BY_HOTEL_SQL = (_LISTING_SELECT + "WHERE b.hotelId = 1 "
                         "ORDER BY b.checkin DESC, b.checkout DESC, b.bookingId DESC")
BOOKINGS_IN_RANGE_SQL = (_LISTING_SELECT +
                         "WHERE b.checkout >= DATE '2030-06-01' AND b.checkin <= DATE '2030-06-30' "
                         "ORDER BY b.checkin DESC, b.checkout DESC, b.bookingId DESC")

_TEXTS = """
  [strftime(checkin, '%Y-%m-%d'), strftime(checkout, '%Y-%m-%d'), CAST(adults AS VARCHAR),
   CAST(kids AS VARCHAR), CAST(babies AS VARCHAR), CAST(rooms AS VARCHAR),
   CASE WHEN price = floor(price) THEN CAST(CAST(price AS BIGINT) AS VARCHAR)
        ELSE CAST(price AS VARCHAR) END,
   hotelname, CAST(visitorId AS VARCHAR), firstname, lastname]
"""

KEYWORD_SEARCH_SQL = f"""
WITH listing AS ({_LISTING_SELECT}),
tokens AS (SELECT unnest(string_split(lower('Meridian 2030-02 2'), ' ')) AS tok)
SELECT * FROM listing l
WHERE NOT EXISTS (
  SELECT 1 FROM tokens t
  WHERE NOT list_bool_or(list_transform({_TEXTS},
                                        lambda x: coalesce(contains(lower(x), t.tok), false))))
ORDER BY checkin DESC, checkout DESC, bookingId DESC
"""

KEYWORD_SEARCH_COUNTS_SQL = f"""
WITH listing AS ({_LISTING_SELECT}),
texts AS (SELECT bookingId, list_transform({_TEXTS}, lambda x: lower(x)) AS tx FROM listing),
s AS (SELECT seq, string_split(lower(coalesce(term, '')), ' ') AS toks
      FROM search_log WHERE kind = 'booking_search')
SELECT s.seq, CAST((SELECT count(*) FROM texts
                    WHERE list_bool_and(list_transform(s.toks, lambda t:
                          list_bool_or(list_transform(tx, lambda x: coalesce(contains(x, t), false))))))
                   AS BIGINT) AS matches
FROM s
"""
