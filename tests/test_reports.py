"""Read-side jobs against equivalent SQL run by DuckDB over the same tables."""

import pytest

from roomledger.operators import audit, listing, lookup, occupancy, suggest, summary
from roomledger.plans import jobs
from tests.compare import assert_same

CASES = [
    (jobs.room_usage, occupancy.ROOM_USAGE_SQL, False),
    (jobs.occupancy_by_month, occupancy.OCCUPANCY_BY_MONTH_SQL, False),
    (jobs.overbooked_hotel_days, occupancy.OVERBOOKED_HOTEL_DAYS_SQL, False),
    (jobs.peak_usage_per_hotel, occupancy.PEAK_USAGE_PER_HOTEL_SQL, False),
    (jobs.arrivals_departures_per_day, occupancy.ARRIVALS_DEPARTURES_PER_DAY_SQL, False),
    (jobs.daily_guests_per_hotel, occupancy.DAILY_GUESTS_PER_HOTEL_SQL, False),
    (jobs.date_series, occupancy.DATE_SERIES_SQL, False),
    (jobs.hotel_availability, occupancy.HOTEL_AVAILABILITY_SQL, True),
    (jobs.booking_listing, listing.BOOKING_LISTING_SQL, True),
    (jobs.bookings_by_visitor, listing.BOOKINGS_BY_VISITOR_SQL, True),
    (jobs.bookings_by_hotel, listing.BOOKINGS_BY_HOTEL_SQL, True),
    (jobs.bookings_in_range, listing.BOOKINGS_IN_RANGE_SQL, True),
    (jobs.keyword_search, listing.KEYWORD_SEARCH_SQL, True),
    (jobs.keyword_search_counts, listing.KEYWORD_SEARCH_COUNTS_SQL, False),
    (jobs.get_hotel, lookup.GET_HOTEL_SQL, False),
    (jobs.get_visitor, lookup.GET_VISITOR_SQL, False),
    (jobs.get_booking, lookup.GET_BOOKING_SQL, False),
    (jobs.list_hotels, lookup.LIST_HOTELS_SQL, True),
    (jobs.list_visitors, lookup.LIST_VISITORS_SQL, True),
    (jobs.search_hotels_exact, lookup.SEARCH_HOTELS_EXACT_SQL, True),
    (jobs.search_hotels_like, lookup.SEARCH_HOTELS_LIKE_SQL, True),
    (jobs.search_visitors_exact, lookup.SEARCH_VISITORS_EXACT_SQL, True),
    (jobs.search_visitors_like, lookup.SEARCH_VISITORS_LIKE_SQL, True),
    (jobs.suggest_hotels, suggest.SUGGEST_HOTELS_SQL, False),
    (jobs.suggest_visitors, suggest.SUGGEST_VISITORS_SQL, False),
    (jobs.hotel_amenities, lookup.HOTEL_AMENITIES_SQL, False),
    (jobs.amenity_counts_by_country, lookup.AMENITY_COUNTS_BY_COUNTRY_SQL, False),
    (jobs.hotels_with_amenities, lookup.HOTELS_WITH_AMENITIES_SQL, True),
    (jobs.check_dimension_rules, audit.CHECK_DIMENSION_RULES_SQL, False),
    (jobs.check_booking_rules, audit.CHECK_BOOKING_RULES_SQL, False),
    (jobs.check_unique_keys, audit.CHECK_UNIQUE_KEYS_SQL, False),
    (jobs.check_foreign_keys, audit.CHECK_FOREIGN_KEYS_SQL, False),
    (jobs.case_insensitive_name_clashes, audit.CASE_INSENSITIVE_NAME_CLASHES_SQL, False),
    (jobs.booking_price_drift, audit.BOOKING_PRICE_DRIFT_SQL, False),
    (jobs.overlapping_visitor_stays, audit.OVERLAPPING_VISITOR_STAYS_SQL, False),
    (jobs.hotel_booking_summary, summary.HOTEL_BOOKING_SUMMARY_SQL, False),
    (jobs.visitor_booking_summary, summary.VISITOR_BOOKING_SUMMARY_SQL, False),
    (jobs.revenue_by_checkin_month, summary.REVENUE_BY_CHECKIN_MONTH_SQL, False),
    (jobs.top_hotels_by_booked_nights, summary.TOP_HOTELS_BY_BOOKED_NIGHTS_SQL, True),
    (jobs.visitor_stay_gaps, summary.VISITOR_STAY_GAPS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, folder, job, sql, ordered, request):
    from tests.conftest import data_root
    import os
    tables_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered)
