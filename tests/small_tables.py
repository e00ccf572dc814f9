"""Small hand-made tables for edge-case tests (all rows are made up for the tests)."""

import datetime as dt

from roomledger.schema import AMENITY_FLAGS, BOOKINGS, HOTELS, REQUEST_LOG, VISITORS

D = dt.date


def hotels(spark, rows=None):
    rows = rows or [(1, "Harbor Hotel", 100.0, 3, "Norway"),
                    (2, "Garden Suites", 80.5, 10, "Unknown"),
                    (3, "Summit Lodge", 200.0, 5, "Chile")]
    return spark.createDataFrame([r + (False,) * len(AMENITY_FLAGS) for r in rows], HOTELS)


def visitors(spark, rows=None):
    rows = rows or [(1, "Ada", "Okafor"), (2, "Noor", "Adams"), (3, "Ravi", "Prada")]
    return spark.createDataFrame(rows, VISITORS)


def bookings(spark, rows=None):
    rows = rows or [(1, 1, 1, D(2030, 1, 1), D(2030, 1, 3), 2, 0, 0, 1, 200.0),
                    (2, 1, 2, D(2030, 1, 3), D(2030, 1, 5), 3, 2, 1, 3, 600.0),
                    (4, 2, 1, D(2030, 1, 4), D(2030, 1, 5), 1, 0, 0, 1, 80.5)]
    return spark.createDataFrame(rows, BOOKINGS)


def request_log(spark, rows):
    """rows: (seq, received 'YYYY-MM-DD', method, query, body)."""
    return spark.createDataFrame(
        [(s, dt.datetime.fromisoformat(r + "T12:00:00"), m, q, b) for s, r, m, q, b in rows],
        REQUEST_LOG)
