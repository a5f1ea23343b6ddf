"""Record layout of a sale line, with its ledger and lenient parsers.

Fields are delimited by ';' and are not quoted. All functions operate on a column named
`line`. The predicates avoid splitting it because predicate pushdown duplicates a filter's
expressions, and Spark would repeat the split for each copy.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import real_number, whole_number
from lotledger.functions.text import digits_or_null, strip, strip_to_null, strip_upper
from lotledger.functions.times import compact_date, compact_datetime, null_outside_range

# The record type of sale lines, the descriptions to load, and each column's zero-based field position.
SALE_RECORD_TYPE = "B"
ALLOWED_DESCRIPTIONS = ("RESIDENCE", "VACANT LAND")
FIELD_POSITIONS = {
    "lga_code": 1,
    "property_id": 2,
    "processed_datetime": 4,
    "building_name": 5,
    "section_no": 6,
    "street_no": 7,
    "street_name": 8,
    "locality": 9,
    "postcode": 10,
    "land_area_sqm": 11,
    "area_type": 12,
    "contract_date": 13,
    "settlement_date": 14,
    "sale_price": 15,
    "zoning": 16,
    "property_category": 17,
    "property_description": 18,
}

# Fields that can fail type conversion.
CONVERTED_FIELDS = (
    "processed_datetime",
    "postcode",
    "land_area_sqm",
    "contract_date",
    "settlement_date",
    "sale_price",
)

# The valid timestamp range for the ledger, and the wider range for lenient parsing.
LEDGER_TIMESTAMP_RANGE = ("1989-12-31 00:00:00", "2262-04-11 00:00:00")
LENIENT_TIMESTAMP_RANGE = ("1677-09-22 00:00:00", "2262-04-11 23:59:00")

Conversion = Callable[[Column], Column]
TIMESTAMP_PARSERS = {
    "processed_datetime": compact_datetime,
    "contract_date": compact_date,
    "settlement_date": compact_date,
}


def is_sale() -> Column:
    """Return whether `line` is a sale record. Whitespace is stripped only if the prefix check fails."""
    has_sale_prefix = F.col("line").startswith(f"{SALE_RECORD_TYPE};")
    return has_sale_prefix | (
        F.substring_index(strip("line"), ";", 1) == SALE_RECORD_TYPE
    )


def is_truncated() -> Column:
    """Return whether `line` ends before the last sale field."""
    return F.substring_index("line", ";", max(FIELD_POSITIONS.values())) == F.col(
        "line"
    )


def extract_field(name: str) -> Column:
    """Extract a field's raw value from a complete sale line."""
    return F.substring_index(
        F.substring_index("line", ";", FIELD_POSITIONS[name] + 1), ";", -1
    )


def description() -> Column:
    """Return the trimmed, uppercased property description of a complete sale line."""
    return strip_upper(extract_field("property_description"))


def is_kept() -> Column:
    """Return whether `line` is a residence or vacant land sale. Assumes the line is not truncated."""
    return is_sale() & description().isin(*ALLOWED_DESCRIPTIONS)


def read_for_ledger(lines: DataFrame) -> DataFrame:
    """Add the sale columns in ledger format: trimmed strings, integers and range-checked timestamps.

    Values that fail conversion become null. A blank property ID stays '', meaning unknown.
    """
    conversions = {
        **dict.fromkeys(FIELD_POSITIONS, strip_to_null),
        **dict.fromkeys(("land_area_sqm", "sale_price"), whole_number),
        "property_id": strip,
        "postcode": digits_or_null,
    }
    return _parse_fields(lines, conversions, LEDGER_TIMESTAMP_RANGE)


def failed_fields() -> Column:
    """Return a bitmask of the non-blank `CONVERTED_FIELDS` that parsed to null. Use after `read_for_ledger`."""
    failure_flags = [F.isnull(name) & _is_populated(name) for name in CONVERTED_FIELDS]
    bits = [
        F.shiftleft(flag.cast("int"), position)
        for position, flag in enumerate(failure_flags)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def read_leniently(lines: DataFrame) -> DataFrame:
    """Add the sale columns for inspection, preserving raw text and fractional values."""
    conversions = {
        **dict.fromkeys(FIELD_POSITIONS, lambda text: text),
        **dict.fromkeys(("property_id", "land_area_sqm", "sale_price"), real_number),
        "building_name": lambda text: F.nullif(text, F.lit("")),
    }
    return _parse_fields(lines, conversions, LENIENT_TIMESTAMP_RANGE)


def _is_populated(name: str) -> Column:
    """Return whether a field is non-blank.

    A single regex generates less code than extracting the field, which keeps the parser's
    generated method small enough to compile.
    """
    return F.col("line").rlike(
        rf"^(?:[^;]*+;){{{FIELD_POSITIONS[name]}}}\p{{IsWhite_Space}}*+[^;]"
    )


def _parse_fields(
    lines: DataFrame,
    conversions: Mapping[str, Conversion],
    timestamp_range: tuple[str, str],
) -> DataFrame:
    """Split, convert and range-check the fields in three projections, so no value is computed twice."""
    conversions = {
        **conversions,
        **TIMESTAMP_PARSERS,
        "property_description": strip_upper,
    }
    return (
        lines.withColumn("_fields", F.split("line", ";"))
        .withColumns(
            {
                name: convert(F.get("_fields", FIELD_POSITIONS[name]))
                for name, convert in conversions.items()
            }
        )
        .withColumns(
            {
                name: null_outside_range(F.col(name), *timestamp_range)
                for name in TIMESTAMP_PARSERS
            }
        )
        .drop("_fields")
    )
