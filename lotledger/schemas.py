"""Explicit schemas for the inputs and stored layers. Reads never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
LONG = LongType()
STRING = StringType()


def schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SALE_TYPES = {
    "lga_code": STRING,
    "property_id": STRING,
    "processed_datetime": TIMESTAMP_NTZ,
    "building_name": STRING,
    "section_no": STRING,
    "street_no": STRING,
    "street_name": STRING,
    "locality": STRING,
    "postcode": STRING,
    "land_area_sqm": LONG,
    "area_type": STRING,
    "contract_date": TIMESTAMP_NTZ,
    "settlement_date": TIMESTAMP_NTZ,
    "sale_price": LONG,
    "zoning": STRING,
    "property_category": STRING,
    "property_description": STRING,
}
SALE_COLUMNS = tuple(SALE_TYPES)
TIME_COLUMNS = tuple(
    name for name, data_type in SALE_TYPES.items() if data_type == TIMESTAMP_NTZ
)

SALE_LEDGER = schema(unique_row_id=STRING, **SALE_TYPES)
YEARLY_SALES = schema(archive_year=INT, **SALE_TYPES)
KEYED_SALES = schema(archive_year=INT, unique_row_id=STRING, **SALE_TYPES)

STAGED_TYPES = {
    "unique_row_id": STRING,
    "lga_code": STRING,
    "property_id": STRING,
    "processed_datetime": TIMESTAMP,
    "contract_date": DATE,
    "settlement_date": DATE,
    "building_name": STRING,
    "unit_number": STRING,
    "street_number": STRING,
    "street_name": STRING,
    "suburb": STRING,
    "postcode": STRING,
    "land_area_sqm": LONG,
    "area_type": STRING,
    "zoning": STRING,
    "sale_price": LONG,
    "property_category": STRING,
    "property_description": STRING,
    "property_type": STRING,
    "property_type_flag": STRING,
}
STAGED_COLUMNS = tuple(STAGED_TYPES)

RECORD_FILES = schema(file_id=LONG, archive_year=INT, path=STRING, content=BINARY)
SALE_ARCHIVES = schema(
    archive_id=LONG, archive_year=INT, archive_name=STRING, content=BINARY
)

POSTCODE_REGIONS = schema(
    postcode=STRING,
    gccsa_code_2021=STRING,
    gccsa_name_2021=STRING,
    ratio_from_to=DOUBLE,
    indiv_to_region_qlty_indicator=STRING,
    overall_quality_indicator=STRING,
    bmos_null_flag=STRING,
)
POSTCODE_AREAS = schema(
    postcode=STRING,
    sa2_code=STRING,
    sa2_name=STRING,
    sa3_code=STRING,
    sa3_name=STRING,
    sa4_code=STRING,
    sa4_name=STRING,
    ratio_from_to=DOUBLE,
)
LGA_NAMES = schema(lga_code=STRING, lga_name=STRING)

INPUT_TABLES = {
    "sale_ledger": SALE_LEDGER,
    "yearly_sales": YEARLY_SALES,
    "record_files": RECORD_FILES,
    "sale_archives": SALE_ARCHIVES,
    "postcode_regions": POSTCODE_REGIONS,
    "postcode_areas": POSTCODE_AREAS,
    "lga_names": LGA_NAMES,
}
