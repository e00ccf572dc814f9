"""Keep daily room usage current as bookings arrive.

Each micro-batch writes only the sweep deltas of its own bookings, summed per
(hotelId, date), under its batch id; a batch that runs again after a restart
overwrites what it wrote before, so no booking is lost or counted twice.
Usage is the running sum of all deltas over each hotel's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.operators.occupancy import usage_deltas, usage_from_deltas
from roomledger.schema import BOOKINGS


def start_room_usage_stream(spark: SparkSession, bookings_dir: str, start, end, out_dir: str,
                            checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(BOOKINGS).parquet(bookings_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usage_deltas(batch, start, end).write.mode("overwrite").parquet(f"{out_dir}/deltas/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def room_usage_result(spark: SparkSession, hotels: DataFrame, out_dir: str, start, end) -> DataFrame:
    """Usage over the range from the deltas of all micro-batches so far."""
    deltas = (spark.read.parquet(f"{out_dir}/deltas").groupBy("hotelId", "date")
              .agg(F.sum("delta").alias("delta")))
    return usage_from_deltas(hotels, deltas, start, end)
