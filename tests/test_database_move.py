"""Tables for a database that ignores case and trailing spaces, against plain Python."""

import datetime as dt
import os

import pytest

from roomledger.operators import audit
from roomledger.plans.database_move import UNCHECKED, prepare_database_move
from roomledger.schema import BOOKING_COLUMNS
from roomledger.sources.tables import read_table
from tests import small_tables as st
from tests.conftest import data_root


def merged(rows, key, names, refused):
    """{id: id it becomes} for rows (dicts) that break no rule."""
    first, became = {}, {}
    for row in sorted(rows, key=lambda r: (r[key] is None, r[key])):
        if row[key] not in refused and row[key] is not None:
            became[row[key]] = first.setdefault(tuple(row[n].lower().rstrip(" ") for n in names), row[key])
    return became


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables(spark, folder, scratch_dir):
    d = os.path.join(data_root(), folder)
    tables = hotels, visitors, bookings = [read_table(spark, d, n) for n in ("hotels", "visitors", "bookings")]
    moved = prepare_database_move(*tables, f"{scratch_dir}/move")
    refused = {name: set() for name in ("hotels", "visitors")}
    for r in audit.check_dimension_rules(hotels, visitors).collect():
        refused[r.tableName].add(r.id)
    bad = {r.bookingId for r in audit.check_booking_rules(bookings).collect() if r.rule not in UNCHECKED}
    h, v, b = ([r.asDict() for r in t.collect()] for t in tables)
    hotel, visitor = merged(h, "hotelId", ["hotelname"], refused["hotels"]), merged(v, "visitorId", ["firstname", "lastname"], refused["visitors"])
    expected = [r | {"hotelId": hotel[r["hotelId"]], "visitorId": visitor[r["visitorId"]]} for r in b
                if r["bookingId"] not in bad and r["hotelId"] in hotel and r["visitorId"] in visitor]
    key = lambda r: repr(sorted(r.items()))
    assert moved.columns == BOOKING_COLUMNS
    assert sorted(map(key, (r.asDict() for r in moved.collect()))) == sorted(map(key, expected))
    read = lambda name: spark.read.parquet(f"{scratch_dir}/move/{name}.parquet")
    assert {r.hotelId for r in read("hotels").collect()} == set(hotel.values())
    assert {r.visitorId: r.keptId for r in read("merged_visitors").collect()} == {i: k for i, k in visitor.items() if i != k}
    assert read("refused_bookings").count() + len(expected) == len(b)


def test_names_and_reasons(spark, scratch_dir):
    names = [(5, "Straße ", 9.0, 1, "x"), (3, "STRAßE", 9.0, 1, "x"), (4, "Strasse", 9.0, 1, "x"), (2, "straße", -1.0, 1, "x"), (6, " straße", 9.0, 1, "x"),
             (7, "straße\n", 9.0, 1, "x"), (8, "straße \n", 9.0, 1, "x")]
    day = dt.date(2020, 1, 1)
    stay = lambda i, hotel, visitor=1, adults=1, nights=1: (i, hotel, visitor, day, day + dt.timedelta(nights), adults, 0, 0, 1, 5.0)
    moved = prepare_database_move(
        st.hotels(spark, names), st.visitors(spark), st.bookings(spark, [
            stay(1, 5), stay(2, 3), stay(3, 2), stay(4, 4, visitor=99), stay(5, 4, adults=11), stay(6, 4, nights=0), stay(7, 4, adults=9)]), f"{scratch_dir}/move")
    assert sorted((r.bookingId, r.hotelId) for r in moved.collect()) == [(1, 3), (2, 3), (7, 4)]
    read = lambda name: spark.read.parquet(f"{scratch_dir}/move/{name}.parquet")
    assert {r.bookingId: r.reason for r in read("refused_bookings").collect()} == {
        3: "unknown_hotel", 4: "unknown_visitor", 5: "adults_range", 6: "date_order"}
    assert [tuple(r) for r in read("merged_hotels").collect()] == [(5, 3)]
    assert [(r.hotelId, r.reason) for r in read("refused_hotels").collect()] == [(2, "price_not_positive")]
    assert sorted(r.hotelId for r in read("hotels").collect()) == [3, 4, 6, 7, 8]
