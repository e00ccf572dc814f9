"""Bookings on the books at each month end, against a replay of the logs up to that day."""

import datetime as dt
import math
import os
from collections import defaultdict

from roomledger.operators import ingest
from roomledger.operators.pace import booking_pace
from roomledger.plans import jobs
from roomledger.sources.tables import read_table
from tests import plain_replay
from tests.conftest import data_root


def on_the_books(bookings):
    found = defaultdict(lambda: [0, 0.0])
    for b in bookings:
        nights = (b["checkout"] - b["checkin"]).days
        for i in range(nights):
            sums = found[b["hotelId"], (b["checkin"] + dt.timedelta(i)).replace(day=1)]
            sums[0] += b["rooms"]
            sums[1] += b["price"] / nights
    return found


def test_month_ends_of_the_logs(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = lambda df: [r.asDict() for r in df.collect()]
    logs = [rows(parse(read_table(spark, d, f"{what}_requests"))) for what, parse in (
        ("booking", ingest.ingest_booking_requests), ("hotel", ingest.ingest_hotel_requests), ("visitor", ingest.ingest_visitor_requests))]
    for r in logs[0]:
        r["received_day"] = r["received_at"].date()
    tables = [{r[key]: r for r in rows(read_table(spark, d, name))}
              for name, key in (("hotels", "hotelId"), ("visitors", "visitorId"), ("bookings", "bookingId"))]
    got = defaultdict(dict)
    for r in jobs.booking_pace(spark, d).collect():
        assert (r.hotelId, r.stayMonth) not in got[r.asOf]
        got[r.asOf][r.hotelId, r.stayMonth] = r.roomNights, r.revenue
    assert len(got) == 24
    for day in (dt.date(2029, 1, 31), dt.date(2029, 11, 30), dt.date(2030, 12, 31)):
        upto = [[r for r in log if r["received_at"].date() <= day] for log in logs]
        expected = on_the_books(plain_replay.replay_all(*upto, *tables)[3].values())
        assert got[day].keys() == expected.keys()
        assert all(got[day][k][0] == n and math.isclose(got[day][k][1], money, rel_tol=1e-9, abs_tol=1e-6) for k, (n, money) in expected.items())
