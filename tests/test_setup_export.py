"""Catalog setup, table status, JSON export and the SQL table function."""

import datetime as dt
import json
import os
import uuid

import pytest

from roomledger.operators import listing, occupancy
from roomledger.plans import setup, sql_functions
from roomledger.sources import export
from tests import small_tables as st


def test_setup_creates_fills_and_is_idempotent(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = {r.tableName: r for r in setup.setup_tables(spark, db, visitors=30).collect()}
    assert all(first[t].created and first[t].populated for t in ("hotels", "visitors", "bookings"))
    assert first["visitors"].rowCount == 30 and first["hotels"].rowCount == setup.SEED_HOTELS
    second = {r.tableName: r for r in setup.setup_tables(spark, db, visitors=30).collect()}
    assert not any(second[t].created or second[t].populated for t in second)
    assert {t: r.rowCount for t, r in second.items()} == {t: r.rowCount for t, r in first.items()}
    third = {r.tableName: r for r in setup.setup_tables(spark, db, drop_schema=True,
                                                        visitors=30).collect()}
    assert all(third[t].dropped and third[t].created for t in third)
    with pytest.raises(ValueError):
        setup.setup_tables(spark, db, drop_schema=True, create_schema=False)


def test_setup_clamps_parameters():
    assert setup.clamp_parameters(1, -3, 0) == (2, 0, 1)
    assert setup.clamp_parameters(50, 12, 3) == (50, 10, 10)
    assert setup.clamp_parameters(50, 2, 99) == (50, 2, 20)


def test_export_round_trip(spark, scratch_dir):
    rows = listing.booking_listing(
        st.bookings(spark, [(1, 1, 1, dt.date(2030, 1, 1), dt.date(2030, 1, 3), 2, 0, 0, 1, 200.0),
                            (2, 9, 9, dt.date(2030, 1, 2), dt.date(2030, 1, 3), 1, 0, 0, 1, 80.5)]),
        st.hotels(spark), st.visitors(spark))
    folder = os.path.join(scratch_dir, "json")
    texts = [r.json for r in export.export_json(rows, folder).collect()]
    written = [r.value for r in spark.read.text(folder).collect()]
    assert sorted(texts) == sorted(written)
    objs = [json.loads(t) for t in texts]
    assert list(objs[0]) == ["bookingId", "checkin", "checkout", "adults", "kids", "babies",
                             "rooms", "price", "hotelId", "hotelname", "visitorId", "firstname",
                             "lastname"]
    by_id = {o["bookingId"]: o for o in objs}
    assert by_id[1]["checkin"] == "2030-01-01" and by_id[1]["hotelname"] == "Harbor Hotel"
    assert by_id[2]["hotelname"] is None and by_id[2]["price"] == 80.5


def test_sql_function_matches_dataframe_job(spark):
    h, b = st.hotels(spark), st.bookings(spark)
    got = sql_functions.room_usage_sql(spark, h, b, "2030-01-02", "2030-01-06")
    want = occupancy.room_usage(h, b, dt.date(2030, 1, 2), dt.date(2030, 1, 6))
    assert sorted(got.collect()) == sorted(want.collect())
    again = sql_functions.room_usage_sql(spark, h, b, "2030-01-06", "2030-01-02")
    assert again.count() == 0 and sql_functions.function_exists(spark)
