"""Tables ready to load into a database whose names ignore case and trailing spaces.

There, names that differ only so are the same, and the stored rules refuse
whole loads for one bad row.  Rows that break a rule are set aside with the
rule, hotels and visitors of equal names become one, and their bookings follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.text import folded_name
from roomledger.operators.audit import booking_rules, first_broken, hotel_rules, visitor_rules
from roomledger.schema import BOOKING_COLUMNS, HOTEL_COLUMNS, VISITOR_COLUMNS
from roomledger.session import cut_lineage

# Rules of stored bookings that the database does not check on loading.
UNCHECKED = ("not_enough_rooms", "in_the_past")


def _merged(table: DataFrame, key: str, names: list[str], reason: Column) -> DataFrame:
    """``key, keptId, reason``: the row that each row becomes, or the rule for which it is left out."""
    folded = [f"folded_{name}" for name in names]
    judged = table.select(key, reason.alias("reason"), *(folded_name(n).alias(f) for n, f in zip(names, folded)))
    kept = judged.where("reason is null").groupBy(*folded).agg(F.min(key).alias("keptId"))
    return cut_lineage(judged.join(kept, folded, "left").select(key, F.when(F.col("reason").isNull(), F.col("keptId")).alias("keptId"), "reason"))


def prepare_database_move(hotels: DataFrame, visitors: DataFrame, bookings: DataFrame, folder: str) -> DataFrame:
    """Write all tables of the move below ``folder`` and return the bookings to load.

    ``hotels``, ``visitors`` and ``bookings`` are to be loaded;
    ``refused_hotels``, ``refused_visitors`` and ``refused_bookings`` hold the rows
    left out as stored, with the first rule that each breaks;
    ``merged_hotels`` and ``merged_visitors`` say which id each merged row became.
    Of equal names the smallest id stays, with its values.
    """
    spark = bookings.sparkSession
    write = lambda df, name: df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    moved = {}
    for name, table, key, names, columns, rules in (
            ("hotels", hotels, "hotelId", ["hotelname"], HOTEL_COLUMNS, hotel_rules()),
            ("visitors", visitors, "visitorId", ["firstname", "lastname"], VISITOR_COLUMNS, visitor_rules())):
        ids = moved[key] = _merged(table, key, names, first_broken(rules))
        write(table.join(ids.where(F.col(key) == F.col("keptId")).select(key), key, "left_semi").select(columns), name)
        write(table.withColumn("reason", first_broken(rules)).where("reason is not null").select(*columns, "reason"), f"refused_{name}")
        write(ids.where(F.col(key) != F.col("keptId")).select(key, "keptId"), f"merged_{name}")

    rows = bookings.select(*BOOKING_COLUMNS, first_broken([r for r in booking_rules() if r[0] not in UNCHECKED]).alias("reason"))
    for key, ids in moved.items():
        rows = rows.join(ids.where("keptId is not null").select(key, F.col("keptId").alias(f"new_{key}")), key, "left")
    reason = F.coalesce("reason", F.when(F.col("new_hotelId").isNull(), "unknown_hotel").when(F.col("new_visitorId").isNull(), "unknown_visitor"))
    write(rows.withColumn("reason", reason), "checked_bookings")
    checked = spark.read.parquet(f"{folder}/checked_bookings.parquet")
    write(checked.where("reason is not null").select(*BOOKING_COLUMNS, "reason"), "refused_bookings")
    write(checked.where("reason is null").withColumns({key: F.col(f"new_{key}") for key in moved}).select(BOOKING_COLUMNS), "bookings")
    return spark.read.parquet(f"{folder}/bookings.parquet")
