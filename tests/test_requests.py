"""Request checks against plain-Python statements over the parsed requests."""

import math
import os

import pytest

from roomledger.operators import ingest, requests
from roomledger.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def parsed(spark):
    d = os.path.join(data_root(), "sf0.01")
    reqs = ingest.ingest_booking_requests(read_table(spark, d, "booking_requests"))
    tables = {n: read_table(spark, d, n) for n in ("hotels", "visitors", "bookings")}
    creates = requests.valid_creates(reqs)
    return d, reqs, creates, tables, [r.asDict() for r in creates.collect()]


def test_quote_bookings(spark, parsed):
    _, _, creates, t, rows = parsed
    rate = {r.hotelId: r.pricePerNight for r in t["hotels"].collect()}
    got = {r.seq: r for r in requests.quote_bookings(creates, t["hotels"]).collect()}
    assert set(got) == {r["seq"] for r in rows}
    for r in rows:
        nights = (r["checkout"] - r["checkin"]).days
        rooms = r["rooms"] if r["rooms"] is not None else \
            math.ceil((4 * r["adults"] + 2 * r["kids"] + r["babies"]) / 8)
        if r["price"] is not None and r["price"] > 0:
            price = r["price"]
        elif r["hotelId"] in rate:
            price = rate[r["hotelId"]] * nights * rooms
        else:
            price = None
        g = got[r["seq"]]
        assert (g.nights, g.rooms, g.knownHotel) == (nights, rooms, r["hotelId"] in rate)
        assert (g.price is None and price is None) or math.isclose(g.price, price)


def test_missing_references(spark, parsed):
    _, _, creates, t, rows = parsed
    hotels = {r.hotelId for r in t["hotels"].collect()}
    visitors = {r.visitorId for r in t["visitors"].collect()}
    want = {}
    for r in rows:
        if r["hotelId"] not in hotels:
            want[r["seq"]] = "unknown_hotel"
        elif r["visitorId"] not in visitors:
            want[r["seq"]] = "unknown_visitor"
    got = {r.seq: r.reason for r in
           requests.missing_references(creates, t["hotels"], t["visitors"]).collect()}
    assert got == want


def test_duplicate_requests(spark, parsed):
    _, _, creates, t, rows = parsed
    stored = t["bookings"].collect()
    ids = {b.bookingId for b in stored}
    stays = {(b.hotelId, b.visitorId, b.checkin, b.checkout) for b in stored}
    first = {}
    for r in sorted(rows, key=lambda x: x["seq"]):
        first.setdefault((r["hotelId"], r["visitorId"], r["checkin"], r["checkout"]), r["seq"])
    want = {}
    for r in rows:
        key = (r["hotelId"], r["visitorId"], r["checkin"], r["checkout"])
        if r["bookingId"] is not None and r["bookingId"] in ids:
            want[r["seq"]] = ("stored_id", None)
        elif key in stays:
            want[r["seq"]] = ("stored_stay", None)
        elif first[key] < r["seq"]:
            want[r["seq"]] = ("earlier_request", first[key])
    got = {r.seq: (r.match, r.firstSeq) for r in
           requests.duplicate_requests(creates, t["bookings"]).collect()}
    assert got == want


def test_rows_without_a_match_are_spread(spark):
    from pyspark.sql import functions as F
    from roomledger.operators.sizing import join_left_spread
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") < 3, F.col("id")).alias("key"))
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "key long, name string").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_left_spread(rows, table, "key", F.col("key").isNull(), "seq").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((r.seq, r.name) for r in joined if r.name) == [(1, "a"), (2, "b"), (2, "c")] and len(joined) == 1001
    assert max(sum(r.task == task for r in joined) for task in {r.task for r in joined}) < 300


def test_assign_ids_dense_in_arrival_order(spark, parsed):
    _, _, creates, t, rows = parsed
    m = max(b.bookingId for b in t["bookings"].collect())
    got = {r.seq: r.newBookingId for r in requests.assign_ids(creates, t["bookings"]).collect()}
    want = {s: m + k for k, s in enumerate(sorted(r["seq"] for r in rows), start=1)}
    assert got == want
