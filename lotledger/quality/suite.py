"""Data quality check suite for the model layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lotledger.models.geography import REGION_CODES, REGION_NAMES
from lotledger.models.publish import DIM_DATES, DIM_LOCATION, REGION_LOOKUP, STAGE_SALES
from lotledger.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    Check,
    find_failing_values,
    outcomes,
)
from lotledger.sources.warehouse import Warehouse

CHECK_FAILURES = "check_failures"
CHECK_OUTCOMES = "check_outcomes"

# The property types as documented for consumers. Staging spells two of them differently and has
# a fourth, so the accepted-values check fails until they are aligned. Pass `classify.PROPERTY_TYPES`
# to accept the staged values instead.
DOCUMENTED_TYPES = ("Unit/Apartment", "Townhouse", "House")


def model_checks(property_types: Sequence[str] = DOCUMENTED_TYPES) -> list[Check]:
    """Return the 18 checks for the staged sales, the date and location dimensions, and the region lookup."""
    return [
        Check(STAGE_SALES, UNIQUE, "unique_row_id", WARN),
        *[
            Check(STAGE_SALES, NOT_NULL, name, WARN)
            for name in ("unique_row_id", "property_id", "sale_price")
        ],
        Check(STAGE_SALES, NOT_NULL, "property_type"),
        Check(
            STAGE_SALES,
            ACCEPTED_VALUES,
            "property_type",
            accepted=tuple(property_types),
        ),
        Check(DIM_DATES, UNIQUE, "date_id"),
        *[Check(DIM_DATES, NOT_NULL, name) for name in ("date_id", "full_date")],
        Check(DIM_LOCATION, UNIQUE, "location_id"),
        *[
            Check(DIM_LOCATION, NOT_NULL, name)
            for name in ("location_id", "postcode", "suburb", "lga_code")
        ],
        Check(
            DIM_LOCATION, RELATIONSHIPS, "postcode", parent=(STAGE_SALES, "postcode")
        ),
        Check(DIM_LOCATION, ACCEPTED_VALUES, "gccsa_code", accepted=REGION_CODES),
        Check(DIM_LOCATION, ACCEPTED_VALUES, "gccsa_name", accepted=REGION_NAMES),
        Check(REGION_LOOKUP, NOT_NULL, "postcode"),
    ]


def store_failures(
    warehouse: Warehouse, models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks and write the failing values to the warehouse."""
    return warehouse.replace(CHECK_FAILURES, find_failing_values(models, checks))


def run_checks(
    warehouse: Warehouse, models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks, write the failing values and outcomes to the warehouse, and return the outcomes."""
    return warehouse.replace(
        CHECK_OUTCOMES, outcomes(store_failures(warehouse, models, checks), checks)
    )
