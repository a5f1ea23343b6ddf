"""String cleaning helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def strip_upper(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to uppercase. Empty strings are preserved."""
    return F.upper(strip(text))


def digits_or_null(text: Column | str) -> Column:
    """Return the stripped value if it is all ASCII digits, otherwise null. It stays a string to preserve leading zeros."""
    return F.regexp_substr(strip(text), F.lit(r"^[0-9]+\z"))
