"""Descriptions of the published tables and columns, which the warehouse stores in the catalog."""

from collections.abc import Mapping
from typing import NamedTuple


class Description(NamedTuple):
    """A table description and its column descriptions, keyed by column name."""

    table: str
    columns: Mapping[str, str]


_RECORD_DESCRIPTIONS = {
    "unique_row_id": "MD5 of property, dates, price and postcode, given at load time; units of one contract share it.",
    "lga_code": "Code of the council (local government area), with its leading zeros.",
    "property_id": "Id of the lot or building, shared by its units; empty where unknown.",
    "processed_datetime": "When the record was published, to the minute.",
    "building_name": "Name of the building or estate, where it has one.",
    "section_no": "Number of the unit within its building, as published.",
    "street_no": "House number in the street, as published, such as 14A.",
    "street_name": "Name and kind of the street, as published.",
    "locality": "Name of the suburb, as published.",
    "postcode": "Postcode, as text of digits.",
    "land_area_sqm": "Area of the land in the unit of area_type, which is not always square metres.",
    "area_type": "Unit of the land area: M for square metres, H for hectares.",
    "contract_date": "Day on which the contract was signed; reports date a sale by it.",
    "settlement_date": "Day on which the sale was completed.",
    "sale_price": "Price of the whole contract in dollars; may be nominal.",
    "zoning": "Planning code of the land at the time of the sale.",
    "property_category": "Class given by the publisher: R for a residence, V for vacant land, 3 for others.",
    "property_description": "Use given by the publisher: RESIDENCE or VACANT LAND.",
}
_STORAGE_DESCRIPTIONS = {
    "archive_year": "Year of the delivery that brought the row; null for rows taken over from another ledger.",
    "file_id": "Record file that brought the row, as the run log names it.",
    "load_id": "Number of the load that inserted the row.",
    "contract_year": "Calendar year of contract_date, by which the rows are partitioned.",
    "tier": "Whether the row lies in a file that compaction may still rewrite (open) or in a large one (sealed).",
}
_SALE_DESCRIPTIONS = _RECORD_DESCRIPTIONS | {
    "processed_datetime": "When the current version of the sale was last published, read as UTC.",
    "unit_number": "Number of the unit within its building, stripped; null for none.",
    "street_number": "House number in the street, stripped; null for none.",
    "street_name": "Name and kind of the street, in upper case.",
    "suburb": "Name of the suburb, in upper case.",
    "property_type": "HOUSE, UNIT/APARTMENT, Townhouse or Vacant Land, judged by category and address.",
    "property_type_flag": "Which two signs of the property type contradict each other; null if none do.",
}
_KEY_DESCRIPTIONS = {
    "date_id": "The day as the number yyyyMMdd; key of the calendar.",
    "location_id": "MD5 of postcode, suburb and council; key of the locations.",
}

DESCRIPTIONS = {
    "yearly_sales": Description(
        "The parsed sales of each delivery, before they are merged.",
        _RECORD_DESCRIPTIONS | _STORAGE_DESCRIPTIONS,
    ),
    "sale_ledger": Description(
        "Every sale record loaded so far, repeats and corrections included. Rows are only ever inserted.",
        _RECORD_DESCRIPTIONS | _STORAGE_DESCRIPTIONS,
    ),
    "stage_sales": Description(
        "One clean, classified row per sale, as of the last build.", _SALE_DESCRIPTIONS
    ),
    "current_stage_sales": Description(
        "One clean, classified row per sale of the ledger as it stands now.",
        _SALE_DESCRIPTIONS,
    ),
    "postcode_regions": Description(
        "Lookup of the capital-city regions that each postcode overlaps.",
        {
            "postcode": _RECORD_DESCRIPTIONS["postcode"],
            "gccsa_code_2021": "Code of a region that the postcode overlaps, in the 2021 edition of the areas.",
            "gccsa_name_2021": "Name of that region, such as Greater Sydney.",
            "ratio_from_to": "Share of the postcode that lies in the region, from 0 to 1.",
            "indiv_to_region_qlty_indicator": "The publisher's mark for the quality of this one overlap.",
            "overall_quality_indicator": "The publisher's mark for the quality of the whole lookup.",
            "bmos_null_flag": "The publisher's flag for overlaps that are very small or could not be placed.",
        },
    ),
    "dim_location": Description(
        "Each combination of postcode, suburb and council that has sales, with its region.",
        _SALE_DESCRIPTIONS
        | _KEY_DESCRIPTIONS
        | {
            "gccsa_code": "Code of the region that holds most of the postcode; null if the lookup has none.",
            "gccsa_name": "Name of that region: Greater Sydney or Rest of NSW.",
        },
    ),
    "dim_dates": Description(
        "The calendar: one row per day, with its parts and its weeks.",
        _KEY_DESCRIPTIONS
        | {
            "full_date": "The day itself.",
            "year": "Calendar year of the day.",
            "quarter": "Quarter of the year, 1 to 4.",
            "month": "Month of the year, 1 to 12.",
            "month_name": "English name of the month.",
            "day": "Day of the month, 1 to 31.",
            "day_of_week_num": "Day of the week, from 1 for Sunday to 7 for Saturday.",
            "day_of_week_name": "English name of the weekday.",
            "iso_week": "ISO 8601 week, such as 2025-W01; near New Year its year differs from the day's.",
            "year_week_id": "Calendar year and week as yyyyWW; weeks start on Sunday, and week 0 precedes the first.",
        },
    ),
    "dim_lga": Description(
        "Each council that has sales.",
        _SALE_DESCRIPTIONS | {"lga_name": "Name of the council, where known."},
    ),
    "dim_property": Description(
        "Each property, as its most recent sale describes it.", _SALE_DESCRIPTIONS
    ),
    "dim_property_history": Description(
        "The periods in which a property kept its zoning, category and council.",
        _SALE_DESCRIPTIONS
        | {
            "version": "Number of the period within its property, from 1.",
            "valid_from": "First day of the period.",
            "valid_to": "Day after the period; null while it lasts.",
            "is_current": "Whether this is the property's latest period.",
        },
    ),
    "fact_sales": Description(
        "Each staged sale with its keys into the dimensions.",
        _SALE_DESCRIPTIONS | _KEY_DESCRIPTIONS,
    ),
}
