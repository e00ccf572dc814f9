"""Ingestion jobs against a one-request-at-a-time statement of the rules."""

import math
import os

import pytest

from roomledger.operators import ingest
from roomledger.sources.tables import read_table
from tests import plain_parse as ref
from tests.conftest import data_root

CASES = [
    ("booking_requests", ingest.ingest_booking_requests, ref.parse_booking),
    ("hotel_requests", ingest.ingest_hotel_requests, ref.parse_hotel),
    ("visitor_requests", ingest.ingest_visitor_requests, ref.parse_visitor),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,job,parse", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_rules(spark, folder, table, job, parse):
    tables_dir = os.path.join(data_root(), folder)
    log = read_table(spark, tables_dir, table)
    got = {r["seq"]: r.asDict() for r in job(log).collect()}
    raw = {r["seq"]: r for r in log.collect()}
    assert set(got) == set(raw)
    mismatches = []
    for seq, r in raw.items():
        values, reason = parse(r["method"], r["query"], r["body"])
        row = got[seq]
        if row["reason"] != reason:
            mismatches.append((seq, r["body"], r["query"], row["reason"], reason))
            continue
        for k, v in values.items():
            if not _same(row[k], v):
                mismatches.append((seq, r["body"], k, row[k], v))
    assert not mismatches, mismatches[:10]


def test_repeated_deliveries_count_once(spark, sf001):
    log = read_table(spark, sf001, "booking_requests")
    out = ingest.ingest_booking_requests(log)
    assert out.count() == log.select("seq").distinct().count()
