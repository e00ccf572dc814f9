"""One job per query, taking (spark, tables_dir) and returning a DataFrame.

The jobs fix the standard parameters of each report (date ranges, ids, the
amenity set) and read the tables of ``tables_dir`` with their stored schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import (audit, forecast, generate, history, ingest, listing, lookup,
                                  occupancy, pace, release, relocation, replay, requests,
                                  status, suggest, summary)
from roomledger.plans import database_move, refresh, setup, sql_functions
from roomledger.operators.sizing import spread
from roomledger.session import cut_lineage, scratch_folder
from roomledger.sources import export
from roomledger.sources.tables import Tables, read_table

USAGE_START, USAGE_END = dt.date(2030, 1, 1), dt.date(2030, 3, 31)
YEAR_START, YEAR_END = dt.date(2030, 1, 1), dt.date(2030, 12, 31)
RANGE_FROM, RANGE_UNTIL = dt.date(2030, 6, 1), dt.date(2030, 6, 30)
AUDIT_AS_OF = dt.date(2030, 1, 1)
SAMPLE_SEARCH = "Meridian 2030-02 2"
SAMPLE_AMENITIES = ["indoorPool", "fitnessCenter", "freeGuestParking"]


def room_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occupancy.room_usage(t.hotels, t.bookings, USAGE_START, USAGE_END)


def _year_usage(t: Tables) -> DataFrame:
    return occupancy.room_usage(t.hotels, t.bookings, YEAR_START, YEAR_END)


STAY_CHECKIN, STAY_CHECKOUT, STAY_ROOMS = dt.date(2030, 7, 1), dt.date(2030, 7, 5), 2


def hotel_availability(spark, tables_dir):
    """Hotels able to take a two-room party from 2030-07-01 to 2030-07-05."""
    t = Tables(spark, tables_dir)
    return occupancy.hotel_availability(t.hotels, t.bookings, STAY_CHECKIN, STAY_CHECKOUT,
                                        STAY_ROOMS)


def occupancy_by_month(spark, tables_dir):
    return occupancy.occupancy_by_month(_year_usage(Tables(spark, tables_dir)))


def overbooked_hotel_days(spark, tables_dir):
    return occupancy.overbooked_hotel_days(_year_usage(Tables(spark, tables_dir)))


def peak_usage_per_hotel(spark, tables_dir):
    return occupancy.peak_usage_per_hotel(_year_usage(Tables(spark, tables_dir)))


def arrivals_departures_per_day(spark, tables_dir):
    return occupancy.arrivals_departures_per_day(Tables(spark, tables_dir).bookings,
                                                 YEAR_START, YEAR_END)


def daily_guests_per_hotel(spark, tables_dir):
    return occupancy.daily_guests_per_hotel(Tables(spark, tables_dir).bookings,
                                            YEAR_START, YEAR_END)


def date_series(spark, tables_dir):
    return occupancy.date_series(Tables(spark, tables_dir).bookings, YEAR_START, YEAR_END)


def booking_listing(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return listing.booking_listing(t.bookings, t.hotels, t.visitors)


def bookings_by_visitor(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return listing.booking_listing(t.bookings, t.hotels, t.visitors, visitor_id=1)


def bookings_by_hotel(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return listing.booking_listing(t.bookings, t.hotels, t.visitors, hotel_id=1)


def bookings_in_range(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return listing.booking_listing(t.bookings, t.hotels, t.visitors,
                                   from_date=RANGE_FROM, until_date=RANGE_UNTIL)


def keyword_search(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = listing.booking_listing(spread(t.bookings), t.hotels, t.visitors)
    return listing.keyword_search(rows, SAMPLE_SEARCH)


def keyword_search_counts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = listing.enrich(spread(t.bookings), t.hotels, t.visitors)
    searches = t.search_log.where("kind = 'booking_search'")
    return listing.keyword_search_counts(rows, searches)


def get_hotel(spark, tables_dir):
    return lookup.get_by_id(Tables(spark, tables_dir).hotels, "hotelId", 1)


def get_visitor(spark, tables_dir):
    return lookup.get_by_id(Tables(spark, tables_dir).visitors, "visitorId", 1)


def get_booking(spark, tables_dir):
    return lookup.get_by_id(Tables(spark, tables_dir).bookings, "bookingId", 10)


def list_hotels(spark, tables_dir):
    return lookup.list_hotels(Tables(spark, tables_dir).hotels)


def list_visitors(spark, tables_dir):
    return lookup.list_visitors(Tables(spark, tables_dir).visitors)


def search_hotels_exact(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.search_hotels(t.hotels, lookup.name_searches(t.search_log, "hotels", True), True)


def search_hotels_like(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.search_hotels(t.hotels, lookup.name_searches(t.search_log, "hotels", False), False)


def search_visitors_exact(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.search_visitors(t.visitors, lookup.name_searches(t.search_log, "visitors", True),
                                  True)


def search_visitors_like(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.search_visitors(t.visitors, lookup.name_searches(t.search_log, "visitors", False),
                                  False)


def suggest_hotels(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return suggest.suggest_hotels(t.hotels, t.search_log)


def suggest_visitors(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return suggest.suggest_visitors(t.visitors, t.search_log)


def hotel_amenities(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.hotel_amenities(t.hotels, t.amenity_catalog)


def amenity_counts_by_country(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lookup.amenity_counts_by_country(t.hotels, t.amenity_catalog)


def hotels_with_amenities(spark, tables_dir):
    return lookup.hotels_with_amenities(Tables(spark, tables_dir).hotels, SAMPLE_AMENITIES)


def check_dimension_rules(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return audit.check_dimension_rules(t.hotels, t.visitors)


def check_booking_rules(spark, tables_dir):
    return audit.check_booking_rules(Tables(spark, tables_dir).bookings, AUDIT_AS_OF)


def check_unique_keys(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return audit.check_unique_keys(t.hotels, t.visitors, t.bookings)


def check_foreign_keys(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return audit.check_foreign_keys(t.bookings, t.hotels, t.visitors)


def case_insensitive_name_clashes(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return audit.case_insensitive_name_clashes(t.hotels, t.visitors)


def booking_price_drift(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return audit.booking_price_drift(t.bookings, t.hotels)


def overlapping_visitor_stays(spark, tables_dir):
    return audit.overlapping_visitor_stays(Tables(spark, tables_dir).bookings)


def hotel_booking_summary(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return summary.hotel_booking_summary(t.hotels, t.bookings)


def visitor_booking_summary(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return summary.visitor_booking_summary(t.visitors, t.bookings)


def revenue_by_checkin_month(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return summary.revenue_by_checkin_month(t.bookings, t.hotels)


def top_hotels_by_booked_nights(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return summary.top_hotels_by_booked_nights(t.bookings, t.hotels)


def visitor_stay_gaps(spark, tables_dir):
    return summary.visitor_stay_gaps(Tables(spark, tables_dir).bookings)


def approx_distinct_visitors_per_hotel(spark, tables_dir):
    return summary.approx_distinct_visitors_per_hotel(Tables(spark, tables_dir).bookings)


def stay_length_quantiles(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return summary.stay_length_quantiles(t.bookings, t.hotels)


# --------------------------------------------------------------------------- requests

def ingest_booking_requests(spark, tables_dir):
    return ingest.ingest_booking_requests(Tables(spark, tables_dir).booking_requests)


def ingest_hotel_requests(spark, tables_dir):
    return ingest.ingest_hotel_requests(Tables(spark, tables_dir).hotel_requests)


def ingest_visitor_requests(spark, tables_dir):
    return ingest.ingest_visitor_requests(Tables(spark, tables_dir).visitor_requests)


def draft_booking_defaults(spark, tables_dir):
    return ingest.draft_booking_defaults(Tables(spark, tables_dir).booking_requests)


def _booking_creates(t: Tables) -> DataFrame:
    return requests.valid_creates(ingest.ingest_booking_requests(t.booking_requests))


def quote_bookings(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return requests.quote_bookings(_booking_creates(t), t.hotels)


def missing_references(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return requests.missing_references(_booking_creates(t), t.hotels, t.visitors)


def duplicate_requests(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return requests.duplicate_requests(_booking_creates(t), t.bookings)


def assign_ids(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return requests.assign_ids(_booking_creates(t), t.bookings)


def _deletes(t: Tables) -> dict[str, DataFrame]:
    return {
        "booking": requests.valid_deletes(ingest.ingest_booking_requests(t.booking_requests))
        .select("seq", F.lit("booking").alias("entity"), F.col("bookingId").alias("id")),
        "hotel": requests.valid_deletes(ingest.ingest_hotel_requests(t.hotel_requests))
        .select("seq", F.lit("hotel").alias("entity"), F.col("hotelId").alias("id")),
        "visitor": requests.valid_deletes(ingest.ingest_visitor_requests(t.visitor_requests))
        .select("seq", F.lit("visitor").alias("entity"), F.col("visitorId").alias("id")),
    }


def keys_exist(spark, tables_dir):
    t = Tables(spark, tables_dir)
    d = _deletes(t)
    all_deletes = d["booking"].unionByName(d["hotel"]).unionByName(d["visitor"])
    return requests.keys_exist(all_deletes, {"booking": (t.bookings, "bookingId"),
                                             "hotel": (t.hotels, "hotelId"),
                                             "visitor": (t.visitors, "visitorId")})


def delete_cascade_preview(spark, tables_dir):
    t = Tables(spark, tables_dir)
    d = _deletes(t)
    return requests.delete_cascade_preview(d["hotel"].withColumnRenamed("id", "hotelId"),
                                           d["visitor"].withColumnRenamed("id", "visitorId"),
                                           t.bookings)


# --------------------------------------------------------------------------- replays

def _write(df: DataFrame, folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return path


def apply_booking_requests(spark, tables_dir, output_dir: str | None = None):
    """Replay the booking log; writes the new bookings table and returns the outcomes."""
    t = Tables(spark, tables_dir)
    r = replay.replay_bookings(ingest.ingest_booking_requests(t.booking_requests),
                               t.hotels, t.visitors, t.bookings)
    folder = output_dir or scratch_folder(spark, "apply_booking_requests")
    _write(r.bookings, folder, "bookings")
    return r.outcomes


def apply_hotel_requests(spark, tables_dir, output_dir: str | None = None):
    """Replay the hotel log; writes new hotels and bookings tables, returns the outcomes."""
    t = Tables(spark, tables_dir)
    r = replay.replay_entities(replay.HOTEL_SPEC, ingest.ingest_hotel_requests(t.hotel_requests),
                               t.hotels)
    folder = output_dir or scratch_folder(spark, "apply_hotel_requests")
    _write(r.table, folder, "hotels")
    _write(replay.cascade(t.bookings, r.deaths, "hotelId"), folder, "bookings")
    return r.outcomes


def apply_visitor_requests(spark, tables_dir, output_dir: str | None = None):
    """Replay the visitor log; writes new visitors and bookings tables, returns the outcomes."""
    t = Tables(spark, tables_dir)
    r = replay.replay_entities(replay.VISITOR_SPEC,
                               ingest.ingest_visitor_requests(t.visitor_requests), t.visitors)
    folder = output_dir or scratch_folder(spark, "apply_visitor_requests")
    _write(r.table, folder, "visitors")
    _write(replay.cascade(t.bookings, r.deaths, "visitorId"), folder, "bookings")
    return r.outcomes


def request_outcome_summary(spark, tables_dir):
    t = Tables(spark, tables_dir)
    reqs = ingest.ingest_booking_requests(t.booking_requests)
    r = replay.replay_bookings(reqs, t.hotels, t.visitors, t.bookings)
    return replay.outcome_summary(reqs, r.outcomes)


def _replay_all(t: Tables) -> tuple[replay.EntityReplay, replay.EntityReplay, replay.BookingReplay]:
    """The hotel, visitor and booking logs applied together, in one seq order."""
    hr = replay.replay_entities(replay.HOTEL_SPEC, ingest.ingest_hotel_requests(t.hotel_requests),
                                t.hotels)
    vr = replay.replay_entities(replay.VISITOR_SPEC,
                                ingest.ingest_visitor_requests(t.visitor_requests), t.visitors)
    br = replay.replay_bookings(ingest.ingest_booking_requests(t.booking_requests),
                                t.hotels, t.visitors, t.bookings,
                                hotel_lives=hr.lives, hotel_rates=replay.hotel_rate_intervals(t.hotels, hr),
                                visitor_lives=vr.lives, hotel_deaths=hr.deaths,
                                visitor_deaths=vr.deaths)
    return hr, vr, br


def replay_request_log(spark, tables_dir, output_dir: str | None = None):
    """Replay all four logs in one seq order; writes the three final tables.

    Hotel and visitor changes take effect for later booking requests: a
    booking needs its hotel and visitor to exist at that moment, is priced at
    the hotel's nightly rate of that moment, and is removed when its hotel or
    visitor is deleted later.  Returns one outcome per request of any log.
    """
    hr, vr, br = _replay_all(Tables(spark, tables_dir))
    folder = output_dir or scratch_folder(spark, "replay_request_log")
    _write(hr.table, folder, "hotels")
    _write(vr.table, folder, "visitors")
    _write(br.bookings, folder, "bookings")
    cols = ["seq", "log", "method", "id", "reason", "deleted"]
    return (br.outcomes.select("seq", F.lit("booking").alias("log"), "method",
                               F.col("bookingId").alias("id"), "reason", "deleted")
            .unionByName(hr.outcomes.select("seq", F.lit("hotel").alias("log"), "method",
                                            F.col("hotelId").alias("id"), "reason", "deleted"))
            .unionByName(vr.outcomes.select("seq", F.lit("visitor").alias("log"), "method",
                                            F.col("visitorId").alias("id"), "reason", "deleted"))
            .select(cols))


# --------------------------------------------------------------------------- tables, setup, export

def table_status(spark, tables_dir):
    return status.table_status(spark, lambda name: read_table(spark, tables_dir, name))


def room_usage_sql(spark, tables_dir):
    """Room usage through the SQL table function over the folder's tables."""
    t = Tables(spark, tables_dir)
    return sql_functions.room_usage_sql(spark, t.hotels, t.bookings, USAGE_START, USAGE_END)


def export_json(spark, tables_dir, output_dir: str | None = None):
    t = Tables(spark, tables_dir)
    rows = listing.booking_listing(t.bookings, t.hotels, t.visitors)
    folder = output_dir or scratch_folder(spark, "export_json")
    return export.export_json(rows, folder)


def generate_hotels(spark, tables_dir):
    return generate.generate_hotels(spark, Tables(spark, tables_dir).hotels, n=1000, seed=7)


def generate_visitors(spark, tables_dir):
    return generate.generate_visitors(spark, Tables(spark, tables_dir).visitors, n=10000, seed=7)


def generate_bookings(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return generate.generate_bookings(t.visitors, t.hotels, 1, 5, YEAR_START, seed=7)


def setup_tables(spark, tables_dir, database: str | None = None):
    """Setup over copies of the folder's tables in a catalog database.

    The copies already exist and hold rows, so setup creates and
    fills nothing and reports their row counts; run against an empty
    database it creates and fills all three.
    """
    import uuid
    database = database or f"roomledger_{uuid.uuid4().hex[:12]}"
    setup.copy_tables(spark, database, tables_dir)
    return setup.setup_tables(spark, database)


def refresh_room_usage_table(spark, tables_dir, output_dir: str | None = None):
    """Store usage for the stored bookings, replay the booking log, then refresh
    the stored usage table for the bookings the replay produced."""
    t = Tables(spark, tables_dir)
    folder = output_dir or scratch_folder(spark, "refresh_room_usage_table")
    path = f"{folder}/room_usage"
    refresh.write_usage_table(occupancy.room_usage(t.hotels, t.bookings, YEAR_START, YEAR_END), path)
    current = replay.replay_bookings(ingest.ingest_booking_requests(t.booking_requests),
                                     t.hotels, t.visitors, t.bookings).bookings
    current = _write_and_read(spark, current, folder, "bookings")
    return refresh.refresh_room_usage(spark, path, t.bookings, current, t.hotels,
                                      YEAR_START, YEAR_END)


def _write_and_read(spark, df: DataFrame, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(_write(df, folder, name))


# --------------------------------------------------------------------------- planning

FORECAST_CUTOFF, FORECAST_DAYS = dt.date(2030, 6, 30), 92
PACE_FROM, PACE_UNTIL = dt.date(2029, 1, 1), dt.date(2030, 12, 31)


def hotel_history(spark, tables_dir):
    """Every version of every hotel, from the stored rows through the hotel log."""
    t = Tables(spark, tables_dir)
    log = cut_lineage(ingest.ingest_hotel_requests(t.hotel_requests))
    return history.hotel_history(t.hotels, log, replay.replay_entities(replay.HOTEL_SPEC, log, t.hotels))


def prepare_database_move(spark, tables_dir, output_dir: str | None = None):
    """Write the tables for a database that ignores case in names; returns the bookings to load."""
    t = Tables(spark, tables_dir)
    folder = output_dir or scratch_folder(spark, "prepare_database_move")
    return database_move.prepare_database_move(t.hotels, t.visitors, t.bookings, folder)


def relocate_overbooked_stays(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return relocation.relocate_overbooked_stays(t.bookings, t.hotels)


def forecast_room_demand(spark, tables_dir):
    """Rooms needed from July to September 2030, as seen at the end of June."""
    t = Tables(spark, tables_dir)
    return forecast.forecast_room_demand(t.hotels, t.bookings, FORECAST_CUTOFF, FORECAST_DAYS)


def booking_pace(spark, tables_dir):
    """What was on the books at each month end of 2029 and 2030, for every hotel and stay month."""
    t = Tables(spark, tables_dir)
    logs = [log.select("seq", "received_at") for log in (t.booking_requests, t.hotel_requests, t.visitor_requests)]
    received = logs[0].unionByName(logs[1]).unionByName(logs[2])
    return pace.booking_pace(_replay_all(t)[2].history, received, PACE_FROM, PACE_UNTIL)


def release_stay_statistics(spark, tables_dir):
    return release.release_stay_statistics(Tables(spark, tables_dir).bookings)
