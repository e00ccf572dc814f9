"""Typed reading of request fields from JSON bodies and URL query strings.

Bodies are parsed once into Spark's VARIANT type; each field is then read by
JSON type, so the rules below run JVM-side in whole-stage code generation:

* integers: a JSON number, truncated toward zero, or a string holding a
  signed whole number (white space around it allowed);
* numbers: a JSON number or a numeric string;
* dates: a string holding an ISO date (YYYY-MM-DD or YYYYMMDD, optionally
  followed by 'T' or a space and a time, which is dropped), or else, after
  trimming, a leading M/D/YYYY;
* text: a JSON string as sent, or the text of a JSON number;
* flags: true when the value's text, trimmed and lower-cased, is one of
  true, 1, yes, y, t.

JSON null counts as absent.  A field is represented by two columns: whether
it was sent, and its value (null when sent but unreadable).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.functions.text import strip_ws

# Texts that make an amenity flag true (after trimming and lower-casing).
TRUE_TEXTS = ["true", "1", "yes", "y", "t"]

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_TIME = r"(\d{2}(:?\d{2}(:?\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?)"
_ISO_DASHED = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})([T ]{_TIME})?\z"
_ISO_BASIC = rf"^(\d{{4}})(\d{{2}})(\d{{2}})([T ]{_TIME})?\z"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})"
_WHOLE = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_body(body: Column) -> Column:
    """The body as VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


class Field:
    """One JSON field of a parsed body, read from columns added by ``stage_fields``."""

    def __init__(self, name: str):
        self.name = name
        self.value = F.col(f"_f_{name}")
        self.type = F.col(f"_t_{name}")
        self._string = F.col(f"_s_{name}")

    @property
    def sent(self) -> Column:
        return self.value.isNotNull() & (self.type != "VOID")

    @property
    def is_number(self) -> Column:
        return self.type.rlike(_NUMERIC_TYPES)

    @property
    def is_string(self) -> Column:
        return self.type == "STRING"

    @property
    def string(self) -> Column:
        return self._string

    def as_long(self) -> Column:
        text = strip_ws(self.string)
        return (F.when(self.is_number, F.try_variant_get(self.value, "$", "bigint"))
                .when(self.is_string & text.rlike(_WHOLE), text.try_cast("long")))

    def as_int(self) -> Column:
        v = self.as_long()
        return F.when(v.between(INT_MIN, INT_MAX), v.cast("int"))

    def as_double(self) -> Column:
        text = strip_ws(self.string)
        return (F.when(self.is_number, F.try_variant_get(self.value, "$", "double"))
                .when(self.is_string & text.rlike(_DECIMAL), text.try_cast("double")))

    def as_date(self) -> Column:
        return F.when(self.is_string, date_text(self.string))

    def as_text(self) -> Column:
        """A string as sent; a number as text, with the decimal point it was sent with: 42.0 gives "42.0"."""
        return F.when(self.is_string, self.string).when(
            self.is_number, F.from_json("body", f"{self.name} string")[self.name])

    def as_flag(self) -> Column:
        return F.when(self.sent, F.lower(strip_ws(self.string)).isin(TRUE_TEXTS))


def stage_fields(df, body: str, names: list[str]):
    """Add, per field, its sub-value, JSON type and text, extracted once.

    Later expressions refer to these columns instead of repeating the
    extraction, which keeps the generated code small.  Of a key that an object
    repeats, the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("_body", parse_body(F.col(body)))
    subs = [F.try_variant_get(F.col("_body"), f"$.{n}", "variant").alias(f"_f_{n}") for n in names]
    parsed = parsed.select("*", *subs)
    extra = []
    for n in names:
        extra.append(F.schema_of_variant(F.col(f"_f_{n}")).alias(f"_t_{n}"))
        extra.append(F.try_variant_get(F.col(f"_f_{n}"), "$", "string").alias(f"_s_{n}"))
    return parsed.select("*", is_object(F.col("_body")).alias("_is_object"), *extra)


def date_text(s: Column) -> Column:
    """Date from text: ISO date (time dropped), else a leading M/D/YYYY after trimming."""
    def ymd(y, m, d):
        return F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")),
                             "yyyy-MM-dd")
    dashed = F.when(s.rlike(_ISO_DASHED), ymd(F.regexp_extract(s, _ISO_DASHED, 1),
                                             F.regexp_extract(s, _ISO_DASHED, 2),
                                             F.regexp_extract(s, _ISO_DASHED, 3)))
    basic = F.when(s.rlike(_ISO_BASIC), ymd(F.regexp_extract(s, _ISO_BASIC, 1),
                                           F.regexp_extract(s, _ISO_BASIC, 2),
                                           F.regexp_extract(s, _ISO_BASIC, 3)))
    t = strip_ws(s)
    us = F.when(t.rlike(_US_DATE), ymd(F.regexp_extract(t, _US_DATE, 3),
                                      F.regexp_extract(t, _US_DATE, 1),
                                      F.regexp_extract(t, _US_DATE, 2)))
    return F.coalesce(dashed, basic, us)


def query_param(query: Column, name: str) -> Column:
    """Decoded value of URL query parameter ``name``; null when the parameter is absent."""
    pattern = rf"(^|&){name}=([^&]*)"
    raw = F.regexp_extract(query, pattern, 2)
    return F.when(F.coalesce(query, F.lit("")).rlike(pattern),
                  F.coalesce(F.try_url_decode(raw), raw))


def whole_number(text: Column) -> Column:
    """A signed whole number from text with white space around it; null otherwise."""
    t = strip_ws(text)
    return F.when(t.rlike(_WHOLE), t.try_cast("long"))
