"""Boundary cases on small hand-made tables."""

import datetime as dt
import json

import pytest

from roomledger.operators import ingest, listing, occupancy
from tests import small_tables as st

D = dt.date


def test_room_usage_counts_checkout_day_and_overbooking(spark):
    rows = occupancy.room_usage(st.hotels(spark), st.bookings(spark), D(2030, 1, 2), D(2030, 1, 6))
    got = {(r.hotelId, r.date.day): (r.usedRooms, r.freeRooms) for r in rows.collect()}
    assert len(got) == 15
    assert [got[(1, d)] for d in range(2, 7)] == [(1, 2), (4, -1), (3, 0), (3, 0), (0, 3)]
    assert [got[(2, d)][0] for d in range(2, 7)] == [0, 0, 1, 1, 0]
    assert all(got[(3, d)] == (0, 5) for d in range(2, 7))


def test_room_usage_reversed_range_is_empty(spark):
    assert occupancy.room_usage(st.hotels(spark), st.bookings(spark),
                                D(2030, 1, 6), D(2030, 1, 2)).count() == 0


def test_room_usage_ignores_unknown_hotels_and_counts_repeats(spark):
    b = st.bookings(spark, [(1, 1, 1, D(2030, 1, 1), D(2030, 1, 2), 1, 0, 0, 1, 1.0),
                            (2, 1, 2, D(2030, 1, 1), D(2030, 1, 2), 1, 0, 0, 1, 1.0),
                            (3, 9, 1, D(2030, 1, 1), D(2030, 1, 2), 1, 0, 0, 1, 1.0),
                            (5, 3, 3, D(2029, 1, 1), D(2031, 1, 1), 1, 0, 0, 2, 1.0)])
    rows = occupancy.room_usage(st.hotels(spark), b, D(2030, 1, 1), D(2030, 1, 2)).collect()
    used = {(r.hotelId, r.date.day): r.usedRooms for r in rows}
    assert used[(1, 1)] == 2 and used[(1, 2)] == 2
    assert used[(3, 1)] == 2 and used[(3, 2)] == 2
    assert 9 not in {r.hotelId for r in rows}


def test_listing_order_and_ranges(spark):
    h, v, b = st.hotels(spark), st.visitors(spark), st.bookings(spark)
    assert [r.bookingId for r in listing.booking_listing(b, h, v).collect()] == [4, 2, 1]
    touching = listing.booking_listing(b, h, v, from_date=D(2030, 1, 3), until_date=D(2030, 1, 3))
    assert [r.bookingId for r in touching.collect()] == [2, 1]
    assert listing.booking_listing(b, h, v, from_date=D(2030, 1, 6)).count() == 0
    with pytest.raises(ValueError):
        listing.booking_listing(b, h, v, from_date=D(2030, 1, 6), until_date=D(2030, 1, 2))


def test_listing_keeps_bookings_with_missing_names(spark):
    b = st.bookings(spark, [(7, 9, 9, D(2030, 1, 1), D(2030, 1, 2), 1, 0, 0, 1, 5.0)])
    (row,) = listing.booking_listing(b, st.hotels(spark), st.visitors(spark)).collect()
    assert row.hotelname is None and row.firstname is None and row.lastname is None


@pytest.mark.parametrize("search,expected", [("harbor ADA", [2, 1]), ("80.5", [4]),
                                             ("200.0", []), ("", [4, 2, 1]), ("prada", [])])
def test_keyword_search_renders_numbers_like_the_page(spark, search, expected):
    rows = listing.booking_listing(st.bookings(spark), st.hotels(spark), st.visitors(spark))
    assert [r.bookingId for r in listing.keyword_search(rows, search).collect()] == expected


def _booking_batch(spark):
    # Made-up booking requests covering each rule once, in arrival order.
    base = {"hotelId": 3, "visitorId": 3, "checkin": "2030-02-01", "checkout": "2030-02-02",
            "adults": 1}

    def body(**kw):
        out = {**base, **kw}
        return json.dumps({k: v for k, v in out.items() if v is not None})

    rows = [
        (1, body(hotelId=2, checkin="1/10/2030", checkout="2030-01-12", adults=3)),
        (2, body(hotelId=2, checkin="2030-01-10", checkout="2030-01-12", adults=3)),
        (3, body(adults=0, hotelId=9)),
        (4, body(checkout="2030-02-01")),
        (5, body(adults=3, rooms=1)),
        (6, body(hotelId=9, visitorId=9)),
        (7, body(visitorId=9)),
        (8, body(hotelId=1, visitorId=1, checkin="2030-01-01", checkout="2030-01-03")),
        (9, body(bookingId=2)),
        (10, body(adults=11)),
        (11, body(bookingId=77, price=-5)),
        (12, body(checkin="2029-12-31")),
        (13, body(adults=None)),
        (14, body(checkin="soon")),
        (15, body(hotelId=1, checkin="2030-03-01T15:00", checkout="2030-03-03T11:00")),
    ]
    return st.request_log(spark, [(s, "2030-01-01", "PUT", "", b) for s, b in rows])


def test_draft_defaults_repair_party_and_dates(spark):
    # Made-up draft: no adults, five kids, checkout before check-in.
    log = st.request_log(spark, [(1, "2030-01-01", "PUT", "", json.dumps(
        {"adults": 0, "kids": 5, "checkin": "2030-02-10", "checkout": "2030-02-01"}))])
    (row,) = ingest.draft_booking_defaults(log).collect()
    assert (row.adults, row.kids, row.babies, row.rooms) == (1, 5, 0, 2)
    assert row.checkout == D(2030, 2, 11)
