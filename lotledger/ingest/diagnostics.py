"""Report on data the load silently drops: values that fail conversion and excluded property types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.text import strip
from lotledger.ingest import layout
from lotledger.ingest.audit import audit_delivery, validate_lines
from lotledger.ingest.layout import CONVERTED_FIELDS
from lotledger.ingest.parse import filter_accepted_lines
from lotledger.operators.joins import join_null_safe
from lotledger.sources.record_files import get_canonical_file_ids
from lotledger.sources.storage import materialize


def summarise_conversion_errors(files_df: DataFrame) -> DataFrame:
    """Count the loaded values that were `blank`, `failed` or `converted`, per year and typed field.

    `example` is the lexicographically smallest raw value that failed conversion.
    """
    parsed_df = layout.read_for_ledger(
        filter_accepted_lines(files_df, materialize(audit_delivery(files_df)))
    )
    unconverted_cols = [
        F.when(F.isnull(name), layout.extract_field(name)).alias(name)
        for name in CONVERTED_FIELDS
    ]
    unconverted_text = strip("lost_text")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Most lines convert fully, so pre-aggregating leaves few rows to unpivot.
    return (
        parsed_df.groupBy("archive_year", *unconverted_cols)
        .count()
        .unpivot(
            ["archive_year", "count"], list(CONVERTED_FIELDS), "field_name", "lost_text"
        )
        .groupBy("archive_year", "field_name")
        .agg(
            count_lines_where(unconverted_text == "").alias("blank"),
            count_lines_where(unconverted_text != "").alias("failed"),
            count_lines_where(unconverted_text.isNull()).alias("converted"),
            F.min(F.when(unconverted_text != "", F.col("lost_text"))).alias("example"),
        )
    )


def summarise_description_filter(files_df: DataFrame) -> DataFrame:
    """Report whether each description is loaded, with its line count, file count and share of lines per year.

    Lines are validated and counted in the same pass, so the files are read only once.
    """
    valid_description = F.when(
        F.col("is_sale") & F.col("fault").isNull(), layout.description()
    ).alias("description")
    counts_df = materialize(
        validate_lines(files_df)
        .groupBy("file_id", "archive_year", "fault", valid_description)
        .count()
        .withColumn("faults", F.count("fault").over(Window.partitionBy("file_id")))
        .filter("faults = 0 AND description IS NOT NULL")
        .join(get_canonical_file_ids(files_df), "file_id", "left_semi")
        .groupBy("archive_year", "description")
        .agg(F.sum("count").alias("sale_lines"), F.count("*").alias("files"))
    )
    year_totals_df = counts_df.groupBy("archive_year").agg(
        F.sum("sale_lines").alias("year_lines")
    )
    return join_null_safe(counts_df, year_totals_df, ["archive_year"]).select(
        "archive_year",
        "description",
        F.col("description").isin(*layout.ALLOWED_DESCRIPTIONS).alias("kept"),
        "sale_lines",
        "files",
        (F.col("sale_lines") / F.col("year_lines")).alias("share"),
    )
