"""Request-level checks against the stored tables, before any replay.

These jobs read parsed requests (see ``ingest``) and the stored tables as
they are: pricing, reference and duplicate checks, id assignment and the
rows a delete would cascade to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.rules import rooms_needed
from roomledger.operators.ordering import number_in_order
from roomledger.operators.sizing import broadcast_if_small, join_left_spread
from roomledger.schema import STAY_KEY


def valid_creates(requests: DataFrame) -> DataFrame:
    """Booking create requests that parsed cleanly."""
    return requests.where((F.col("method") == "PUT") & F.col("reason").isNull())


def valid_deletes(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("method") == "DELETE") & F.col("reason").isNull())


def quote_bookings(creates: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rooms and price for each create: sent values when usable, else derived.

    price is the sent price when positive, else nightly rate x nights x rooms
    (unrounded); null when the hotel is unknown and no positive price was sent.
    """
    rates = broadcast_if_small(hotels.select("hotelId", "pricePerNight"))
    n = F.datediff("checkout", "checkin")
    rooms = F.coalesce(F.col("rooms"), rooms_needed(F.col("adults"), F.col("kids"), F.col("babies")))
    q = (creates.join(rates, "hotelId", "left")
         .select("seq", "hotelId", n.cast("int").alias("nights"), rooms.cast("int").alias("rooms"),
                 "price", "pricePerNight"))
    price = F.when(F.col("price") > 0, F.col("price")).otherwise(
        F.col("pricePerNight") * F.col("nights") * F.col("rooms"))
    return q.select("seq", "hotelId", "nights", "rooms", price.alias("price"),
                    F.col("pricePerNight").isNotNull().alias("knownHotel"))


def missing_references(creates: DataFrame, hotels: DataFrame, visitors: DataFrame) -> DataFrame:
    """Creates naming a hotel or visitor that does not exist (the hotel is reported first)."""
    h = broadcast_if_small(hotels.select("hotelId", F.lit(True).alias("_h")))
    v = visitors.select("visitorId", F.lit(True).alias("_v"))
    j = creates.select("seq", "hotelId", "visitorId").join(h, "hotelId", "left") \
        .join(v, "visitorId", "left")
    reason = F.when(F.col("_h").isNull(), "unknown_hotel").when(F.col("_v").isNull(),
                                                                 "unknown_visitor")
    return (j.select("seq", "hotelId", "visitorId", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_requests(creates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Creates repeating a stored id, a stored stay, or the stay of an earlier request."""
    stored_ids = bookings.select(F.col("bookingId"), F.lit(True).alias("_id"))
    stored_stays = bookings.select(*STAY_KEY).distinct().withColumn("_stay", F.lit(True))
    first = creates.groupBy(*STAY_KEY).agg(F.min("seq").alias("firstSeq"))
    j = (join_left_spread(creates.select("seq", "bookingId", *STAY_KEY), stored_ids, "bookingId",
                          F.col("bookingId").isNull(), "seq")
         .join(stored_stays, STAY_KEY, "left")
         .join(first, STAY_KEY, "left"))
    match = (F.when(F.col("_id"), "stored_id").when(F.col("_stay"), "stored_stay")
             .when(F.col("seq") > F.col("firstSeq"), "earlier_request"))
    return (j.select("seq", match.alias("match"),
                     F.when(match == "earlier_request", F.col("firstSeq")).alias("firstSeq"))
            .where(F.col("match").isNotNull()))


def max_id(table: DataFrame, key: str) -> int:
    """Largest id in ``table`` (0 when empty): one scalar aggregate."""
    got = table.agg(F.max(key)).first()[0]
    return int(got) if got is not None else 0


def assign_ids(creates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Dense new ids after the stored maximum, in seq order; sent ids are ignored."""
    m = max_id(bookings, "bookingId")
    return number_in_order(creates.select("seq"), "seq", "newBookingId", start=m + 1)


def keys_exist(deletes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For each delete (seq, entity, id): whether the stored table of the entity holds the id.

    ``tables`` maps entity ('booking', 'hotel', 'visitor') to (stored table, key column).
    """
    parts = []
    for entity, (table, key) in tables.items():
        ids = table.select(F.col(key).alias("id"), F.lit(True).alias("_present"))
        req = deletes.where(F.col("entity") == entity)
        parts.append(req.join(ids, "id", "left")
                     .select("seq", "entity", "id",
                             F.coalesce("_present", F.lit(False)).alias("present")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_cascade_preview(hotel_deletes: DataFrame, visitor_deletes: DataFrame,
                           bookings: DataFrame) -> DataFrame:
    """(seq, entity, bookingId) for each stored booking a hotel or visitor delete would remove."""
    by_hotel = (hotel_deletes.select("seq", F.col("hotelId"))
                .join(bookings.select("bookingId", "hotelId"), "hotelId")
                .select("seq", F.lit("hotel").alias("entity"), "bookingId"))
    by_visitor = (visitor_deletes.select("seq", F.col("visitorId"))
                  .join(bookings.select("bookingId", "visitorId"), "visitorId")
                  .select("seq", F.lit("visitor").alias("entity"), "bookingId"))
    return by_hotel.unionByName(by_visitor)
