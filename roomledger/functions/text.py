"""Text helpers: number rendering, white-space trimming and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it, written in Java regex escapes:
# ASCII controls \t \n \v \f \r, the separators \x1c-\x1f, the space, NEL,
# no-break space and the Unicode space characters.  Spark's trim() only
# removes the plain space.
_WS = (r"[\t\n\x0B\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a"
       r"\u2028\u2029\u202f\u205f\u3000]")

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends, tabs, newlines and Unicode spaces included."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def rstrip_spaces(c: Column) -> Column:
    """Remove trailing space characters only."""
    return F.rtrim(c)


def number_text(c: Column) -> Column:
    """Render a double the way a browser prints a number.

    Whole values print without a decimal part (200.0 -> "200"), others in
    shortest decimal form (80.5 -> "80.5").  Spark prints values of 1e7 and
    above, and below 1e-3, in scientific notation; those are written back as
    plain digits.
    """
    java = c.cast("string")
    sign = F.regexp_extract(java, _SCI, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(java, _SCI, 2), F.regexp_extract(java, _SCI, 3)), "0+$", "")
    exp = F.regexp_extract(java, _SCI, 4)
    e = F.when(exp == "", F.lit(0)).otherwise(exp.cast("int"))
    big = F.concat(sign, F.substring(digits, 1, e + 1), F.lit("."),
                   F.substring(digits, e + 2, 1000))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    plain = F.when(exp == "", java).when(e > 0, big).otherwise(small)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(whole, c.cast("decimal(20,0)").cast("string"))
            .otherwise(plain))


def like_literal_backslash(term: Column) -> Column:
    """Make backslashes in a LIKE term literal while keeping % and _ as wildcards."""
    return F.regexp_replace(term, r"\\", r"\\\\")


def contains_pattern(term: Column) -> Column:
    """The pattern '%term%' with % and _ in the term kept as wildcards."""
    return F.concat(F.lit("%"), like_literal_backslash(term), F.lit("%"))


def folded_name(c) -> Column:
    """A name as compared where case and trailing spaces do not count."""
    return rstrip_spaces(F.lower(c))
