"""Hash keys. These are persisted in existing tables, so the hashing logic must not change."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered input columns for each key, and the null placeholder used in surrogate keys.
ROW_KEY_INPUTS = (
    "property_id",
    "contract_date",
    "settlement_date",
    "sale_price",
    "postcode",
)
LOCATION_KEY_INPUTS = ("postcode", "suburb", "lga_code")
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def row_key() -> Column:
    """Return the key that the ledger uses to detect previously loaded sales.

    The key excludes the address and concatenates its inputs without separators, so distinct sales can
    collide. Nulls are treated as empty strings, and dates are formatted as yyyy-MM-dd HH:mm:ss.
    """

    def to_string(col_name: str) -> Column:
        text = F.col(col_name).cast("string")
        # Avoid date_format, which would convert a timestamp_ntz through the session time zone.
        return F.substring_index(text, ".", 1) if col_name.endswith("_date") else text

    return F.md5(F.concat_ws("", *map(to_string, ROW_KEY_INPUTS)))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the columns joined by '-'. Nulls and empty strings hash differently."""
    parts = [
        F.coalesce(F.col(col_name).cast("string"), F.lit(SURROGATE_NULL))
        for col_name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def location_key() -> Column:
    """Return the surrogate key of the location dimension."""
    return surrogate_key(*LOCATION_KEY_INPUTS)
