"""How single values are read and judged: numbers, texts, days, missing dates, small hotels."""

import datetime as dt
import json
import os

import pytest

from roomledger.functions.parse import Field, stage_fields
from roomledger.operators.audit import booking_rules, check_booking_rules
from roomledger.operators.summary import approx_distinct_visitors_per_hotel
from roomledger.plans.jobs import setup_tables
from roomledger.schema import BOOKINGS, HOTELS, VISITORS


@pytest.mark.parametrize("sent, number", [
    ('"80"', 80.0), ('" 8.5 "', 8.5), ('".5e1"', 5.0), ("7", 7.0), ("1e2", 100.0),
    ('"80d"', None), ('"0x1p3"', None), ('"NaN"', None), ('"Infinity"', None), ('""', None), ("null", None)])
def test_prices_are_decimal_numbers(spark, sent, number):
    body = spark.createDataFrame([(f'{{"price": {sent}}}',)], "body string")
    assert stage_fields(body, "body", ["price"]).select(Field("price").as_double()).first()[0] == number


def test_numbers_keep_their_text_and_the_last_of_repeated_keys_counts(spark):
    body = spark.createDataFrame([('{"firstname": 42.0, "adults": 1, "adults": 2}',)], "body string")
    read = stage_fields(body, "body", ["firstname", "adults"]).select(Field("firstname").as_text(), Field("adults").as_int()).first()
    assert tuple(read) == ("42.0", 2)


def test_a_missing_date_is_not_in_the_past(spark):
    row = {f.name: 1 for f in BOOKINGS.fields} | {"price": 1.0, "checkin": None, "checkout": dt.date(2020, 1, 1)}
    found = check_booking_rules(spark.createDataFrame([tuple(row[f.name] for f in BOOKINGS.fields)], BOOKINGS), "2030-01-01")
    assert booking_rules() and [r.rule for r in found.collect() if r.rule == "in_the_past"] == []


def test_visitor_estimates_of_small_hotels(spark):
    stays = spark.range(30_000).selectExpr("id % 3000 AS hotelId", "id AS visitorId")
    found = approx_distinct_visitors_per_hotel(stays.unionByName(stays)).collect()
    assert len(found) == 3000 and all(abs(r.distinctVisitors - 10) <= 0.5 for r in found)


def test_setup_only_reads_the_given_folder(spark, scratch_dir, sf0001):
    for name, schema in (("hotels", HOTELS), ("visitors", VISITORS)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.createDataFrame([], BOOKINGS).write.parquet(f"{scratch_dir}/bookings.parquet")
    files = lambda: sorted((d, tuple(sorted(names))) for d, _, names in os.walk(scratch_dir))
    before = json.dumps(files())
    report = {r.tableName: r for r in setup_tables(spark, scratch_dir).collect()}
    assert json.dumps(files()) == before
    assert report["bookings"].populated and report["bookings"].rowCount > 0 and not report["hotels"].populated
