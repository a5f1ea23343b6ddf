"""Date parsing and UTC conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day, hour and minute may be single digits. Ambiguous values are parsed with a two-digit month.
COMPACT_DATE_PATTERN = r"(\d{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12]\d|0[1-9]|[1-9])"
CLOCK_TIME_PATTERN = r"\p{IsWhite_Space}+(2[0-3]|[01]?\d):([0-5]?\d)"

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(text: str) -> Column:
    """Create a timestamp_ntz literal from an ISO string."""
    return F.lit(text).cast("timestamp_ntz")


def _parse_timestamp(
    text: Column, padded_pattern: str, fallback_pattern: str, iso_template: str
) -> Column:
    """Parse a timestamp_ntz. Nearly all values are zero-padded and take a fast path that inserts two hyphens."""
    hyphenated = F.overlay(F.overlay(text, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    padded_re = rf"^{padded_pattern}\z"
    fallback_re = rf"^{fallback_pattern}\z"
    iso_text = F.when(text.rlike(padded_re), hyphenated).when(
        text.rlike(fallback_re), F.regexp_replace(text, fallback_re, iso_template)
    )
    return iso_text.try_cast("timestamp_ntz")


def compact_date(text: Column) -> Column:
    """Parse yyyyMMdd as a timestamp_ntz at midnight. Return null for other formats and invalid dates."""
    return _parse_timestamp(text, r"\d{8}", COMPACT_DATE_PATTERN, "$1-$2-$3")


def compact_datetime(text: Column) -> Column:
    """Parse yyyyMMdd HH:mm as a timestamp_ntz. Return null for other formats and invalid timestamps."""
    return _parse_timestamp(
        text,
        r"\d{8} \d\d:\d\d",
        COMPACT_DATE_PATTERN + CLOCK_TIME_PATTERN,
        "$1-$2-$3 $4:$5:00",
    )


def null_outside_range(time: Column, earliest: str, latest: str) -> Column:
    """Return the timestamp if it is within the inclusive bounds, otherwise null."""
    return F.when(
        time.between(timestamp_ntz_literal(earliest), timestamp_ntz_literal(latest)),
        time,
    )


def epoch_seconds(time: Column) -> Column:
    """Return exact decimal seconds since the Unix epoch for a timestamp_ntz interpreted as UTC."""
    return (time - timestamp_ntz_literal("1970-01-01")).cast("decimal(18,6)")


def unix_time(time: Column) -> Column:
    """Return whole seconds since the Unix epoch for a timestamp_ntz interpreted as UTC."""
    return F.floor(epoch_seconds(time)).cast("long")


def utc_instant(time: Column) -> Column:
    """Convert a timestamp_ntz to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(epoch_seconds(time))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
