"""JSON lines export of the booking listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.schema import LISTING_COLUMNS


def listing_json(listing: DataFrame) -> DataFrame:
    """One JSON object per listing row: its 13 keys in listing order, dates as
    YYYY-MM-DD, numbers as JSON numbers and missing names as null."""
    return listing.select(F.to_json(F.struct(*LISTING_COLUMNS),
                                    {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
                          .alias("json"))


def export_json(listing: DataFrame, folder: str) -> DataFrame:
    """Write the listing as JSON lines to ``folder``; return the JSON texts."""
    out = listing_json(listing)
    out.write.mode("errorifexists").text(folder)
    return out
