"""Generated data is reproducible, well formed and passes the table audits."""

import datetime as dt

from roomledger.operators import audit, generate
from tests import small_tables as st


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_hotels_reproducible_and_unique(spark):
    existing = st.hotels(spark)
    a = generate.generate_hotels(spark, existing, 300, seed=3)
    b = generate.generate_hotels(spark, existing.repartition(5), 300, seed=3)
    assert _rows(a, "hotelId") == _rows(b, "hotelId")
    rows = a.collect()
    assert [r.hotelId for r in sorted(rows)] == list(range(4, 304))
    names = [r.hotelname for r in rows]
    assert len(set(names)) == 300 and all(len(n) <= 200 for n in names)
    assert all(150 <= r.pricePerNight <= 600 and 21 <= r.totalRooms <= 210 for r in rows)
    assert len({r.country for r in rows}) <= 25
    assert audit.check_dimension_rules(a, st.visitors(spark)).count() == 0


def test_hotel_names_avoid_existing_names(spark):
    first = generate.generate_hotels(spark, st.hotels(spark), 50, seed=1)
    # The same names already in the table force every row to its next candidate.
    again = generate.generate_hotels(spark, first, 50, seed=1)
    assert not ({r.hotelname for r in first.collect()} & {r.hotelname for r in again.collect()})


def test_names_of_many_earlier_calls_are_passed_over(spark):
    table = st.hotels(spark)
    for _ in range(6):
        table = table.unionByName(generate.generate_hotels(spark, table, 20, seed=4))
    names = [r.hotelname for r in table.collect()]
    assert len(names) == len(set(names)) == 3 + 6 * 20
    assert generate.generate_hotels(spark, table, 0).count() == 0


def test_visitors_unique_pairs_beyond_one_block(spark):
    v = generate.generate_visitors(spark, st.visitors(spark), 9000, seed=5)
    rows = v.collect()
    assert len(rows) == 9000 and len({(r.firstname, r.lastname) for r in rows}) == 9000
    assert min(r.visitorId for r in rows) == 4
    assert generate.generate_visitors(spark, st.visitors(spark), 0).count() == 2


def test_bookings_follow_the_rules(spark):
    h = generate.generate_hotels(spark, st.hotels(spark).limit(0), 20, seed=2)
    v = generate.generate_visitors(spark, st.visitors(spark).limit(0), 400, seed=2)
    b = generate.generate_bookings(v, h, 2, 5, dt.date(2030, 1, 1), seed=2)
    again = generate.generate_bookings(v.repartition(3), h, 2, 5, dt.date(2030, 1, 1), seed=2)
    assert _rows(b, "bookingId") == _rows(again, "bookingId")
    rows = b.collect()
    assert sorted(r.bookingId for r in rows) == list(range(1, len(rows) + 1))
    per = {}
    for r in rows:
        per.setdefault(r.visitorId, []).append(r)
    assert all(2 <= len(x) <= 5 for x in per.values()) and len(per) == 400
    for stays in per.values():
        stays.sort(key=lambda r: r.checkin)
        for a, c in zip(stays, stays[1:]):
            assert 0 <= (c.checkin - a.checkout).days <= 14
    for r in rows:
        assert 1 <= (r.checkout - r.checkin).days <= 21
        cents = round(r.price * 100)
        per_night = cents / ((r.checkout - r.checkin).days * r.rooms)
        assert per_night == int(per_night) and 1000 <= per_night <= 80000
    assert audit.check_booking_rules(b, dt.date(2030, 1, 1)).count() == 0
    assert audit.check_foreign_keys(b, h, v).count() == 0
    assert audit.check_unique_keys(h, v, b).count() == 0
    assert audit.overlapping_visitor_stays(b).count() == 0
