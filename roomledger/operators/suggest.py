"""Autocomplete suggestions for hotels and visitors, per logged term.

Each term keeps at most ``limit`` suggestions, largest id first.  The terms
are matched by an index of three-character pieces; the per-term top-k
is a ranked window that Spark limits per partition before the shuffle.  A term
typed several times is matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.text import contains_pattern, number_text, strip_ws
from roomledger.operators.matching import like_any, matching
from roomledger.operators.sizing import broadcast_if_small

SUGGESTION_LIMIT = 100


def _top(matches: DataFrame, searches: DataFrame, key: str, limit: int) -> DataFrame:
    """The first ``limit`` matches (term, key, label) of each term, for each search that sent it.

    Two are looked at even for a smaller limit, to tell a single match.
    """
    order = Window.partitionBy("term").orderBy(F.col(key).desc())
    ranked = (matches.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= max(limit, 2))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("term"))))
    return (ranked.where(F.col("rank") <= limit).join(broadcast_if_small(searches), "term")
            .select("seq", key, "label", F.col("rank").cast("int"), (F.col("n") == 1).alias("autoSelected")))


def hotel_label():
    return F.concat(F.col("hotelname"), F.lit(" (Per night: "),
                    number_text(F.col("pricePerNight")), F.lit(")"))


def suggest_hotels(hotels: DataFrame, search_log: DataFrame,
                   limit: int = SUGGESTION_LIMIT) -> DataFrame:
    """Hotels whose label 'name (Per night: price)' contains the term, ignoring case.

    The term is stripped and matched literally; a blank term matches all.
    autoSelected is true when exactly one hotel matched the term.
    """
    searches = (search_log.where(F.col("kind") == "hotel_autocomplete")
                .select("seq", F.lower(strip_ws(F.coalesce("term", F.lit("")))).alias("term")))
    labels = hotels.select("hotelId", hotel_label().alias("label")).withColumn("text", F.lower("label"))
    matches = matching(labels, ["text"], searches.select("term").distinct(), F.array("term"),
                       F.instr(F.col("text"), F.col("term")) > 0)
    return _top(matches, searches, "hotelId", limit)


def suggest_visitors(visitors: DataFrame, search_log: DataFrame,
                     limit: int = SUGGESTION_LIMIT) -> DataFrame:
    """Visitors whose first or last name matches '%term%' ignoring case.

    The term is stripped; a blank term suggests nothing.  % and _ in the term
    are wildcards.
    """
    searches = (search_log.where(F.col("kind") == "visitor_autocomplete")
                .select("seq", F.lower(strip_ws(F.coalesce("term", F.lit("")))).alias("term"))
                .where(F.col("term") != ""))
    people = visitors.select("visitorId", F.lower("firstname").alias("f"),
                             F.lower("lastname").alias("l"),
                             F.concat_ws(" ", "firstname", "lastname").alias("label"))
    matches = matching(people, ["f", "l"], searches.select("term").distinct(), F.split("term", "[%_]"),
                       like_any(["f", "l"], contains_pattern(F.col("term"))))
    return _top(matches, searches, "visitorId", limit)


# Equivalent SQL (DuckDB), used by the tests.
SUGGEST_HOTELS_SQL = """
WITH t AS (SELECT seq, lower(regexp_replace(coalesce(term, ''), '^\\s+|\\s+$', '', 'g')) AS t
           FROM search_log WHERE kind = 'hotel_autocomplete'),
l AS (SELECT hotelId, hotelname || ' (Per night: ' ||
             CASE WHEN pricePerNight = floor(pricePerNight)
                  THEN CAST(CAST(pricePerNight AS BIGINT) AS VARCHAR)
                  ELSE CAST(pricePerNight AS VARCHAR) END || ')' AS label FROM hotels),
m AS (SELECT t.seq, l.hotelId, l.label,
             row_number() OVER (PARTITION BY t.seq ORDER BY l.hotelId DESC) AS rank,
             count(*) OVER (PARTITION BY t.seq) AS n
      FROM t JOIN l ON contains(lower(l.label), t.t))
SELECT seq, hotelId, label, CAST(rank AS INTEGER) AS rank, n = 1 AS autoSelected
FROM m WHERE rank <= 100
"""

SUGGEST_VISITORS_SQL = """
WITH t AS (SELECT seq, regexp_replace(coalesce(term, ''), '^\\s+|\\s+$', '', 'g') AS t
           FROM search_log WHERE kind = 'visitor_autocomplete'),
m AS (SELECT t.seq, v.visitorId, v.firstname || ' ' || v.lastname AS label,
             row_number() OVER (PARTITION BY t.seq ORDER BY v.visitorId DESC) AS rank,
             count(*) OVER (PARTITION BY t.seq) AS n
      FROM t JOIN visitors v
        ON t.t <> '' AND (lower(v.firstname) LIKE lower('%' || t.t || '%')
                          OR lower(v.lastname) LIKE lower('%' || t.t || '%')))
SELECT seq, visitorId, label, CAST(rank AS INTEGER) AS rank, n = 1 AS autoSelected
FROM m WHERE rank <= 100
"""
