"""Results of small reports, against plain counting."""

import os
from collections import defaultdict

import pytest

from roomledger.operators import ingest
from roomledger.plans import jobs
from roomledger.sources.tables import read_table
from tests.conftest import data_root

KEYS = {"booking": ("bookings", "bookingId"), "hotel": ("hotels", "hotelId"), "visitor": ("visitors", "visitorId")}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def deletes(spark, folder):
    """(entity, seq, id) of every delete request that names an id."""
    for entity, parse in (("booking", ingest.ingest_booking_requests), ("hotel", ingest.ingest_hotel_requests), ("visitor", ingest.ingest_visitor_requests)):
        for r in parse(read_table(spark, folder, f"{entity}_requests")).collect():
            if r.method == "DELETE" and r.reason is None:
                yield entity, r.seq, r[KEYS[entity][1]]


def test_keys_exist(spark, folder):
    ids = {entity: {r[0] for r in read_table(spark, folder, table).select(key).collect()} for entity, (table, key) in KEYS.items()}
    expected = sorted((seq, entity, i, i in ids[entity]) for entity, seq, i in deletes(spark, folder))
    assert sorted(map(tuple, jobs.keys_exist(spark, folder).collect())) == expected
    assert {present for *_, present in expected} == {True, False}


def test_delete_cascade_preview(spark, folder):
    held = defaultdict(list)
    for b in read_table(spark, folder, "bookings").collect():
        held["hotel", b.hotelId].append(b.bookingId)
        held["visitor", b.visitorId].append(b.bookingId)
    expected = sorted((seq, entity, b) for entity, seq, i in deletes(spark, folder) for b in held.get((entity, i), []))
    assert sorted(map(tuple, jobs.delete_cascade_preview(spark, folder).collect())) == expected != []


def test_table_status(spark, folder):
    expected = {(table, df.count(), max(r[0] for r in df.select(key).collect()), True, True)
                for table, key in KEYS.values() for df in [read_table(spark, folder, table)]}
    assert set(map(tuple, jobs.table_status(spark, folder).collect())) == expected


def test_stay_length_quantiles(spark, folder):
    country = {h.hotelId: h.country for h in read_table(spark, folder, "hotels").collect()}
    nights = defaultdict(list)
    for b in read_table(spark, folder, "bookings").collect():
        if b.hotelId in country:
            nights[country[b.hotelId]].append((b.checkout - b.checkin).days)
    rows = {r.country: r for r in jobs.stay_length_quantiles(spark, folder).collect()}
    assert rows.keys() == nights.keys()
    for name, found in nights.items():
        found.sort()
        assert rows[name].bookings == len(found)
        for share, value in ((0.5, rows[name].p50), (0.9, rows[name].p90), (0.99, rows[name].p99)):
            places = [i for i, n in enumerate(found, 1) if n == value]
            assert places and min(abs(i - share * len(found)) for i in places) <= max(1, 0.01 * len(found))
