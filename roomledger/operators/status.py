"""Row counts, highest ids and readiness of the three stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomledger.schema import TABLE_KEYS


def table_status(spark: SparkSession, load) -> DataFrame:
    """One row per stored table: rowCount, maxId, hasRows and ready.

    ``load(name)`` returns the table as a DataFrame or raises when it is
    missing; ready is true on every row only when all three tables load.
    """
    parts, ready = [], True
    for name, key in TABLE_KEYS.items():
        try:
            df = load(name)
            parts.append(df.agg(F.count(F.lit(1)).alias("rowCount"),
                                F.max(key).cast("long").alias("maxId"))
                         .select(F.lit(name).alias("tableName"), "rowCount", "maxId"))
        except AnalysisException:
            ready = False
            parts.append(spark.createDataFrame([(name, 0, None)],
                                               "tableName string, rowCount long, maxId long"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tableName", "rowCount", "maxId", (F.col("rowCount") > 0).alias("hasRows"),
                      F.lit(ready).alias("ready"))


TABLE_STATUS_SQL = """
SELECT 'hotels' AS tableName, count(*) AS rowCount, max(hotelId) AS maxId, count(*) > 0 AS hasRows,
       true AS ready FROM hotels
UNION ALL
SELECT 'visitors', count(*), max(visitorId), count(*) > 0, true FROM visitors
UNION ALL
SELECT 'bookings', count(*), max(bookingId), count(*) > 0, true FROM bookings
"""
