"""Physical plans: no Python evaluation, filters and projections reach the scan."""

import contextlib
import io

import pytest

from roomledger.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [jobs.room_usage, jobs.booking_listing, jobs.bookings_in_range, jobs.keyword_search,
        jobs.keyword_search_counts, jobs.suggest_hotels, jobs.overlapping_visitor_stays,
        jobs.visitor_stay_gaps, jobs.ingest_booking_requests, jobs.quote_bookings,
        jobs.occupancy_by_month, jobs.hotel_booking_summary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_range_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.bookings_in_range(spark, sf001))
    assert "GreaterThanOrEqual(checkout,2030-06-01)" in plan
    assert "LessThanOrEqual(checkin,2030-06-30)" in plan
    usage = _plan(jobs.room_usage(spark, sf001))
    assert "LessThanOrEqual(checkin,2030-03-31)" in usage


def test_usage_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.room_usage(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    booking_scans = [s for s in schemas if "checkin" in s]
    assert booking_scans and all("price" not in s and "visitorId" not in s for s in booking_scans)


def test_usage_has_no_unpartitioned_window(spark, sf001):
    plan = _plan(jobs.room_usage(spark, sf001))
    assert "SinglePartition" not in plan
