"""Keep the enriched booking listing current as bookings arrive.

New bookings are read as a stream and joined to the static hotels and
visitors (stream-static left joins), then appended to a file sink whose
commit log makes each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomledger.operators.listing import enrich
from roomledger.schema import BOOKINGS


def start_listing_stream(spark: SparkSession, bookings_dir: str, hotels: DataFrame,
                         visitors: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(BOOKINGS).parquet(bookings_dir)
    writer = (enrich(stream, hotels, visitors).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def listing_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The listing rows committed so far (the sink's log skips unfinished files)."""
    return spark.read.parquet(out_dir)
