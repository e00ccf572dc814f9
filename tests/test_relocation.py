"""Relocated stays against the three laws they must keep, on stays made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from roomledger.operators import relocation
from roomledger.operators.relocation import relocate_overbooked_stays
from roomledger.session import store
from tests import small_tables as small

DAY = dt.date(2030, 1, 1)


def check_laws(rows, hotels, bookings):
    """``hotels``: id to (rooms, country); ``bookings``: id to (hotel, first day, last day, rooms)."""
    used = {h: defaultdict(int) for h in hotels}
    own = {h: defaultdict(int) for h in hotels}
    for r in rows:
        hotel, first, last, rooms = bookings[r.bookingId]
        assert r.hotelId == hotel
        if r.newHotelId is not None:
            assert r.newHotelId == hotel or hotels[hotel][1] == hotels[r.newHotelId][1] is not None
            for day in range(first, last + 1):
                used[r.newHotelId][day] += rooms
                own[hotel][day] += rooms * (r.newHotelId == hotel)
    assert all(n <= hotels[h][0] for h in hotels for n in used[h].values())
    for r in rows:
        hotel, first, last, rooms = bookings[r.bookingId]
        too_many = lambda use, h: any(use[h][day] + rooms > hotels[h][0] for day in range(first, last + 1))
        if r.newHotelId != hotel:
            assert too_many(own, hotel)
        if r.newHotelId is None:
            country = hotels[hotel][1]
            assert all(too_many(used, h) for h in hotels if h == hotel or hotels[h][1] == country is not None)


def placed(spark, hotels, bookings):
    table = small.hotels(spark, [(h, f"Hotel {h}", 50.0, rooms, country) for h, (rooms, country) in hotels.items()])
    stays = small.bookings(spark, [(b, hotel, b, DAY + dt.timedelta(first), DAY + dt.timedelta(last), 1, 0, 0, rooms, 1.0)
                                   for b, (hotel, first, last, rooms) in bookings.items()])
    return relocate_overbooked_stays(stays, table).collect()


def test_one_country_holds_most_stays(spark):
    chance = random.Random(11)
    hotels = {h: (chance.choice([2, 5, 20, 60]), chance.choice(["Norway"] * 6 + ["Chile", None])) for h in range(1, 26)}
    hotels[1] = (40, "Norway")
    bookings = {}
    for b in range(1, 1201):
        first = chance.randrange(60)
        bookings[b] = (1 if b % 3 == 0 else chance.randrange(1, 26), first, first + chance.choice([1, 2, 5, 14, 60]), chance.choice([1, 1, 1, 2, 4]))
    spelled = {h: (rooms, country and chance.choice([country, f"\t{country.upper()} "]) or "Unknown") for h, (rooms, country) in hotels.items()}
    rows = placed(spark, spelled, bookings)
    assert len(rows) == len(bookings)
    check_laws(rows, hotels, bookings)
    kinds = [None if r.newHotelId is None else r.newHotelId == r.hotelId for r in rows]
    assert min(kinds.count(True), kinds.count(False), kinds.count(None)) > 50


def test_small_cases(spark):
    hotels = {1: (1, "Norway"), 2: (2, "Norway"), 3: (9, "Unknown")}
    rows = placed(spark, hotels, {1: (1, 0, 2, 1), 2: (1, 2, 4, 1), 3: (2, 0, 9, 1), 4: (3, 0, 1, 10), 5: (7, 0, 1, 1), 6: (2, 0, 9, 1)})
    new = {r.bookingId: r.newHotelId for r in rows}
    assert sorted([new[1] or 0, new[2] or 0]) == [0, 1] and new[3] == new[6] == 2 and new[4] is None and 5 not in new
    assert relocate_overbooked_stays(small.bookings(spark).where("false"), small.hotels(spark)).count() == 0


def test_rounds_leave_quiet_hotels_alone(spark, monkeypatch):
    written = []

    def counted(df):
        table = store(df)
        written.append(table.count())
        return table

    monkeypatch.setattr(relocation, "store", counted)
    hotels = {1: (2, "Norway"), 2: (1, "Norway")} | {h: (9, "Chile") for h in range(3, 43)}
    bookings = {b: (1, 0, 3, 1) for b in range(1, 9)} | {b: (3 + b % 40, b // 40 * 3, b // 40 * 3 + 1, 1) for b in range(40, 440)}
    rows = placed(spark, hotels, bookings)
    check_laws(rows, hotels, bookings)
    assert sum(r.newHotelId is None for r in rows) == 5
    # Only the stays and the use of all hotels before the rounds.
    assert len(written) > 8 and sum(n > 100 for n in written) <= 3
