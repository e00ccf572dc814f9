"""Raw request logs to typed requests, naming the first rule each one breaks.

Logs are delivered at least once, so repeated deliveries of a ``seq`` are
dropped first (they are identical copies).  Every check is a column
expression; the reason is the first failing check in a fixed order, and rows
with a reason carry nulls in all parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.parse import Field, query_param, stage_fields, whole_number
from roomledger.functions.rules import rooms_needed, utc_day
from roomledger.operators.sizing import spread
from roomledger.schema import AMENITY_FLAGS


def distinct_arrivals(log: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries are identical, so any copy will do."""
    return log.dropDuplicates(["seq"])


def _once_per_seq(parsed: DataFrame) -> DataFrame:
    """Drop repeated deliveries after parsing.

    Parsing first keeps the shuffle small (typed columns instead of raw
    bodies) and keeps later filters on the reason above the de-duplication,
    so the optimizer does not inline the parse rules into them.
    """
    return parsed.dropDuplicates(["seq"])


def _first_reason(checks: list[tuple[Column, Column | str]]) -> Column:
    """The reason of the first check that fails; checks are (failed, reason)."""
    out = None
    for failed, reason in checks:
        r = reason if isinstance(reason, Column) else F.lit(reason)
        out = F.when(failed, r) if out is None else out.when(failed, r)
    return out.otherwise(F.lit(None).cast("string"))


def _required(f: Field, parsed: Column) -> list[tuple[Column, str]]:
    return [(~f.sent, f"missing_{f.name}"), (parsed.isNull(), f"invalid_{f.name}")]


def _optional(f: Field, parsed: Column) -> list[tuple[Column, str]]:
    return [(f.sent & parsed.isNull(), f"invalid_{f.name}")]


def _delete_id(query: Column, name: str) -> tuple[Column, list[tuple[Column, str]]]:
    raw = query_param(query, name)
    value = whole_number(raw)
    return value, [(raw.isNull(), f"missing_{name}"), (value.isNull(), f"invalid_{name}")]


def _materialize(df: DataFrame, values: dict[str, Column]) -> tuple[DataFrame, dict[str, Column]]:
    """Compute parsed values once as columns; return the frame and references to them."""
    df = df.select("*", *[c.alias(f"_p_{n}") for n, c in values.items()])
    return df, {n: F.col(f"_p_{n}") for n in values}


def _assemble(df: DataFrame, method: Column, branches: dict[str, list], parsed: dict[str, Column],
              keep: list[str]) -> DataFrame:
    """Select the parsed columns, nulled when the row has a reason."""
    reason = None
    for m, checks in branches.items():
        r = _first_reason(checks) if checks else F.lit(None).cast("string")
        reason = F.when(method == m, r) if reason is None else reason.when(method == m, r)
    reason = reason.otherwise(F.lit("method_not_allowed"))
    staged = df.select(*keep, *[c.alias(n) for n, c in parsed.items()], reason.alias("reason"))
    return _once_per_seq(staged.select(
        *keep, *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in parsed], "reason"))


def ingest_booking_requests(log: DataFrame) -> DataFrame:
    """Typed booking creates (PUT) and deletes (DELETE); POST is not allowed."""
    names = ["bookingId", "visitorId", "hotelId", "adults", "checkin", "checkout", "kids",
             "babies", "rooms", "price"]
    df = stage_fields(spread(log), "body", names)
    method, is_obj = F.col("method"), F.col("_is_object")
    fields = {n: Field(n) for n in names}
    vals = {
        "bookingId": fields["bookingId"].as_long(),
        "visitorId": fields["visitorId"].as_long(),
        "hotelId": fields["hotelId"].as_long(),
        "adults": fields["adults"].as_int(),
        "checkin": fields["checkin"].as_date(),
        "checkout": fields["checkout"].as_date(),
        "kids": fields["kids"].as_int(),
        "babies": fields["babies"].as_int(),
        "rooms": fields["rooms"].as_int(),
        "price": fields["price"].as_double(),
    }
    df, vals = _materialize(df, vals)
    put_checks = [(~is_obj, "malformed_json")]
    for n in ["bookingId", "visitorId", "hotelId", "adults", "checkin", "checkout", "kids",
              "babies", "rooms", "price"]:
        required = n in ("visitorId", "hotelId", "adults", "checkin", "checkout")
        put_checks += (_required if required else _optional)(fields[n], vals[n])
    del_id, del_checks = _delete_id(F.col("query"), "bookingId")
    parsed = {
        "bookingId": F.when(method == "DELETE", del_id).otherwise(vals["bookingId"]),
        "visitorId": vals["visitorId"], "hotelId": vals["hotelId"], "adults": vals["adults"],
        "checkin": vals["checkin"], "checkout": vals["checkout"],
        "kids": F.coalesce(vals["kids"], F.lit(0)), "babies": F.coalesce(vals["babies"], F.lit(0)),
        "rooms": vals["rooms"], "price": vals["price"],
    }
    # A delete carries only its id.
    parsed = {n: (c if n == "bookingId" else F.when(method == "PUT", c)) for n, c in parsed.items()}
    return _assemble(df, method, {"PUT": put_checks, "DELETE": del_checks}, parsed,
                     ["seq", "received_at", "method"])


def _text_field(f: Field) -> Column:
    return f.as_text()


def ingest_hotel_requests(log: DataFrame) -> DataFrame:
    """Typed hotel creates (PUT), updates (POST) and deletes (DELETE)."""
    names = ["hotelId", "pricePerNight", "totalRooms", "hotelname", "country"] + AMENITY_FLAGS
    df = stage_fields(spread(log), "body", names)
    method, is_obj = F.col("method"), F.col("_is_object")
    f = {n: Field(n) for n in names}
    df, p = _materialize(df, {"hotelId": f["hotelId"].as_long(),
                              "price": f["pricePerNight"].as_double(),
                              "rooms": f["totalRooms"].as_int(),
                              "name": _text_field(f["hotelname"]),
                              "country": _text_field(f["country"])})
    hotel_id, price, rooms, name, country = (p["hotelId"], p["price"], p["rooms"], p["name"],
                                             p["country"])

    def body_checks(update: bool):
        checks = [(~is_obj, "malformed_json")]
        checks += _optional(f["hotelId"], hotel_id)
        if update:
            checks += [(~f["hotelId"].sent, "missing_hotelId")]
        checks += _required(f["pricePerNight"], price)
        checks += _required(f["totalRooms"], rooms)
        checks += _required(f["hotelname"], name)
        checks += _optional(f["country"], country)
        return checks

    del_id, del_checks = _delete_id(F.col("query"), "hotelId")
    body_method = method.isin("PUT", "POST")
    parsed = {"hotelId": F.when(method == "DELETE", del_id).otherwise(hotel_id),
              "hotelname": F.when(body_method, name),
              "pricePerNight": F.when(body_method, price),
              "totalRooms": F.when(body_method, rooms),
              "country": F.when(body_method, country)}
    parsed.update({a: F.when(body_method, f[a].as_flag()) for a in AMENITY_FLAGS})
    return _assemble(df, method, {"PUT": body_checks(False), "POST": body_checks(True),
                                  "DELETE": del_checks}, parsed, ["seq", "received_at", "method"])


def ingest_visitor_requests(log: DataFrame) -> DataFrame:
    """Typed visitor creates (PUT), renames (POST) and deletes (DELETE)."""
    names = ["visitorId", "firstname", "lastname"]
    df = stage_fields(spread(log), "body", names)
    method, is_obj = F.col("method"), F.col("_is_object")
    f = {n: Field(n) for n in names}
    df, p = _materialize(df, {"visitorId": f["visitorId"].as_long(),
                              "first": _text_field(f["firstname"]),
                              "last": _text_field(f["lastname"])})
    visitor_id, first, last = p["visitorId"], p["first"], p["last"]

    def body_checks(update: bool):
        checks = [(~is_obj, "malformed_json")]
        checks += _optional(f["visitorId"], visitor_id)
        if update:
            checks += [(~f["visitorId"].sent, "missing_visitorId")]
        checks += _required(f["firstname"], first)
        checks += _required(f["lastname"], last)
        return checks

    del_id, del_checks = _delete_id(F.col("query"), "visitorId")
    body_method = method.isin("PUT", "POST")
    parsed = {"visitorId": F.when(method == "DELETE", del_id).otherwise(visitor_id),
              "firstname": F.when(body_method, first), "lastname": F.when(body_method, last)}
    return _assemble(df, method, {"PUT": body_checks(False), "POST": body_checks(True),
                                  "DELETE": del_checks}, parsed, ["seq", "received_at", "method"])


def draft_booking_defaults(log: DataFrame) -> DataFrame:
    """Repair booking drafts as the booking form does before sending them.

    Party sizes are floored (adults at 1, kids and babies at 0), rooms are
    derived and capped at 10, a missing check-in becomes the received day and
    checkout is pushed to at least one day after check-in.
    """
    names = ["adults", "kids", "babies", "checkin", "checkout"]
    df = (stage_fields(spread(distinct_arrivals(log)).where(F.col("method") == "PUT"), "body",
                       names)
          .where(F.col("_is_object")))
    adults = F.greatest(F.lit(1), F.coalesce(Field("adults").as_int(), F.lit(1)))
    kids = F.greatest(F.lit(0), F.coalesce(Field("kids").as_int(), F.lit(0)))
    babies = F.greatest(F.lit(0), F.coalesce(Field("babies").as_int(), F.lit(0)))
    checkin = F.coalesce(Field("checkin").as_date(), utc_day(F.col("received_at")))
    out = df.select("seq", adults.alias("adults"), kids.alias("kids"), babies.alias("babies"),
                    checkin.alias("checkin"), Field("checkout").as_date().alias("sentOut"))
    return out.select(
        "seq", "adults", "kids", "babies",
        F.least(F.lit(10), rooms_needed(F.col("adults"), F.col("kids"), F.col("babies")))
        .cast("int").alias("rooms"),
        "checkin",
        F.greatest(F.coalesce("sentOut", F.date_add("checkin", 1)), F.date_add("checkin", 1))
        .alias("checkout"))
