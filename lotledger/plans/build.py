"""Jobs that build the model layer and run the end-to-end pipeline from archives to the price report."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.prices import market_overview
from lotledger.models import geography, properties, publish
from lotledger.models.calendar import dim_dates
from lotledger.plans.ingest import ingest_archives
from lotledger.quality.checks import Check
from lotledger.quality.suite import model_checks, run_checks
from lotledger.sources.warehouse import Warehouse

PRICE_REPORT = "price_report"


class BuildResult(NamedTuple):
    """The models read back from the warehouse, keyed by name, and their check results."""

    models: Mapping[str, DataFrame]
    outcomes: DataFrame

    def summary(self) -> DataFrame:
        """Return the number of rows, checks, warnings and failed checks for each model."""
        row_counts = [
            df.agg(F.lit(name).alias("model"), F.count("*").alias("row_count"))
            for name, df in self.models.items()
        ]
        check_counts = self.outcomes.groupBy("model").agg(
            F.count("*").alias("tests"),
            F.count_if(F.col("status") == "warn").alias("tests_warned"),
            F.count_if(F.col("status") == "fail").alias("tests_failed"),
        )
        return (
            reduce(DataFrame.unionByName, row_counts)
            .join(check_counts, "model", "left")
            .fillna(0)
        )


def publish_models(
    warehouse: Warehouse, ledger: DataFrame, regions: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the region lookup, staged sales, and location and date dimensions; return them by name."""
    regions = warehouse.replace(publish.REGION_LOOKUP, regions)
    sales = publish.publish_staging(warehouse, ledger)
    return {
        publish.REGION_LOOKUP: regions,
        publish.STAGE_SALES: sales,
        publish.DIM_LOCATION: warehouse.replace(
            publish.DIM_LOCATION, geography.dim_location(sales, regions)
        ),
        publish.DIM_DATES: warehouse.replace(
            publish.DIM_DATES, dim_dates(warehouse.spark)
        ),
    }


def build_models(
    warehouse: Warehouse,
    ledger: DataFrame,
    regions: DataFrame,
    checks: Sequence[Check] | None = None,
) -> BuildResult:
    """Publish the models, then run data quality checks on them.

    Failed checks do not abort or roll back the build; use `checks.raise_on_error` to enforce them.
    """
    models = publish_models(warehouse, ledger, regions)
    return BuildResult(models, run_checks(warehouse, models, checks or model_checks()))


def build_star(
    warehouse: Warehouse, sales: DataFrame, council_names: DataFrame
) -> None:
    """Rebuild the star schema's facts and its council and property dimensions from persisted staged sales."""
    publish.publish_facts(warehouse, sales)
    warehouse.replace(publish.DIM_LGA, geography.dim_lga(sales, council_names))
    warehouse.replace(publish.DIM_PROPERTY, properties.dim_property(sales))
    warehouse.replace(
        publish.DIM_PROPERTY_HISTORY, properties.dim_property_history(sales)
    )


def run_price_report_pipeline(
    warehouse: Warehouse, archives: DataFrame, regions: DataFrame
) -> DataFrame:
    """Ingest archives, stage the ledger, and write sale counts and median prices by year, region and type."""
    sales = publish.publish_staging(
        warehouse, ingest_archives(warehouse, archives).rows()
    )
    warehouse.replace(publish.DIM_LOCATION, geography.dim_location(sales, regions))
    return warehouse.replace(PRICE_REPORT, market_overview(sales, regions))
