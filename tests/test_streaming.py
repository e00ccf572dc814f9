"""Streaming jobs on small made-up arrivals, against their batch equivalents."""

import datetime as dt
import json
import os

from roomledger.operators import listing, occupancy
from roomledger.streaming import listing as listing_stream
from roomledger.streaming import usage as usage_stream
from tests import small_tables as st


def _put(hotel, visitor, checkin, checkout, **extra):
    return json.dumps({"hotelId": hotel, "visitorId": visitor, "adults": 1,
                       "checkin": checkin, "checkout": checkout, **extra})


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listing_and_usage_streams_match_batch(spark, scratch_dir):
    h, v = st.hotels(spark), st.visitors(spark)
    all_rows = st.bookings(spark).collect()
    incoming = os.path.join(scratch_dir, "bookings")
    lout, lck = os.path.join(scratch_dir, "lout"), os.path.join(scratch_dir, "lck")
    uout, uck = os.path.join(scratch_dir, "uout"), os.path.join(scratch_dir, "uck")
    start, end = "2030-01-01", "2030-01-10"
    for row in all_rows:
        st.bookings(spark, [tuple(row)]).write.mode("append").parquet(incoming)
        for q in (listing_stream.start_listing_stream(spark, incoming, h, v, lout, lck),
                  usage_stream.start_room_usage_stream(spark, incoming, start, end, uout, uck)):
            q.awaitTermination()
            q.stop()
    b = st.bookings(spark)
    assert _same(listing_stream.listing_result(spark, lout), listing.enrich(b, h, v))
    assert _same(usage_stream.room_usage_result(spark, h, uout, start, end),
                 occupancy.room_usage(h, b, start, end))
