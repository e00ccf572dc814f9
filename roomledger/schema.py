"""Stored table schemas and the column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 amenity flag columns of the hotels table, in stored column order.
# The spelling "complimentaryCoffeaAndTea" is the stored column name.
AMENITY_FLAGS = [
    "skiing", "suites", "inRoomEntertainment", "conciergeServices", "housekeeping",
    "petFriendlyOptions", "laundryServices", "roomService", "indoorPool", "outdoorPool",
    "fitnessCenter", "complimentaryBreakfast", "businessCenter", "freeGuestParking",
    "complimentaryCoffeaAndTea", "climateControl", "bathroomEssentials",
]

HOTEL_MAIN_COLUMNS = ["hotelId", "hotelname", "pricePerNight", "totalRooms", "country"]
HOTEL_COLUMNS = HOTEL_MAIN_COLUMNS + AMENITY_FLAGS
VISITOR_COLUMNS = ["visitorId", "firstname", "lastname"]
BOOKING_COLUMNS = ["bookingId", "hotelId", "visitorId", "checkin", "checkout",
                   "adults", "kids", "babies", "rooms", "price"]
LISTING_COLUMNS = ["bookingId", "checkin", "checkout", "adults", "kids", "babies", "rooms",
                   "price", "hotelId", "hotelname", "visitorId", "firstname", "lastname"]
STAY_KEY = ["hotelId", "visitorId", "checkin", "checkout"]

# Stored names are limited to this many characters.
MAX_NAME_LENGTH = 200

HOTELS = T.StructType(
    [T.StructField("hotelId", T.LongType()),
     T.StructField("hotelname", T.StringType()),
     T.StructField("pricePerNight", T.DoubleType()),
     T.StructField("totalRooms", T.IntegerType()),
     T.StructField("country", T.StringType())]
    + [T.StructField(f, T.BooleanType()) for f in AMENITY_FLAGS])

VISITORS = T.StructType([
    T.StructField("visitorId", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType())])

BOOKINGS = T.StructType([
    T.StructField("bookingId", T.LongType()),
    T.StructField("hotelId", T.LongType()),
    T.StructField("visitorId", T.LongType()),
    T.StructField("checkin", T.DateType()),
    T.StructField("checkout", T.DateType()),
    T.StructField("adults", T.IntegerType()),
    T.StructField("kids", T.IntegerType()),
    T.StructField("babies", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("price", T.DoubleType())])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType())])

SEARCH_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("exact_match", T.StringType())])

AMENITY_CATALOG = T.StructType([
    T.StructField("amenity", T.StringType()),
    T.StructField("description", T.StringType())])

ROOM_USAGE = T.StructType([
    T.StructField("hotelId", T.LongType()),
    T.StructField("hotelname", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("usedRooms", T.IntegerType()),
    T.StructField("freeRooms", T.IntegerType())])

TABLE_SCHEMAS = {
    "hotels": HOTELS,
    "visitors": VISITORS,
    "bookings": BOOKINGS,
    "booking_requests": REQUEST_LOG,
    "hotel_requests": REQUEST_LOG,
    "visitor_requests": REQUEST_LOG,
    "search_log": SEARCH_LOG,
    "amenity_catalog": AMENITY_CATALOG,
}

# Key column of each stored table.
TABLE_KEYS = {"hotels": "hotelId", "visitors": "visitorId", "bookings": "bookingId"}
