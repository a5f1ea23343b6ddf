"""Property type classification based on a sale's category and address."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import strip_upper

# Property types and conflict flags. Consumers of the staged sales depend on these exact values.
HOUSE = "HOUSE"
UNIT = "UNIT/APARTMENT"
TOWNHOUSE = "Townhouse"
VACANT_LAND = "Vacant Land"
PROPERTY_TYPES = (HOUSE, UNIT, TOWNHOUSE, VACANT_LAND)
VACANT_UNIT_FLAG = "UNIT_WITH_VACANTLAND_FLAG"
VACANT_TOWNHOUSE_FLAG = "TOWNHOUSE_WITH_VACANTLAND_FLAG"
TOWNHOUSE_UNIT_FLAG = "TOWNHOUSE_WITH_UNIT_FLAG"

# Source category codes, and the pattern for street numbers with a letter suffix (e.g. 14A or 14 B).
VACANT_CATEGORY = "V"
RESIDENCE_CATEGORY = "R"
LETTERED_NUMBER_PATTERN = r"[0-9]+\s?[A-Z]"


def _property_type_indicators(
    unit_number: Column, street_number: Column, category: Column
) -> tuple[Column, Column, Column]:
    return (
        strip_upper(category) == VACANT_CATEGORY,
        unit_number.isNotNull(),
        strip_upper(street_number).rlike("^" + LETTERED_NUMBER_PATTERN),
    )


def property_type(
    unit_number: Column, street_number: Column, category: Column
) -> Column:
    """Classify a property as vacant land, unit or townhouse, in that order of precedence, defaulting to house."""
    is_vacant, has_unit, has_letter_suffix = _property_type_indicators(
        unit_number, street_number, category
    )
    return (
        F.when(is_vacant, VACANT_LAND)
        .when(has_unit, UNIT)
        .when(has_letter_suffix, TOWNHOUSE)
        .otherwise(HOUSE)
    )


def property_type_flag(
    unit_number: Column, street_number: Column, category: Column
) -> Column:
    """Return a flag for the first pair of conflicting type indicators, or null if none conflict."""
    is_vacant, has_unit, has_letter_suffix = _property_type_indicators(
        unit_number, street_number, category
    )
    return (
        F.when(is_vacant & has_unit, VACANT_UNIT_FLAG)
        .when(is_vacant & has_letter_suffix, VACANT_TOWNHOUSE_FLAG)
        .when(has_unit & has_letter_suffix, TOWNHOUSE_UNIT_FLAG)
    )
