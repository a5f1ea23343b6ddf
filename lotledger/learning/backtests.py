"""Backtests that train each model on earlier years and evaluate it on later ones.

Every job writes its model, its predictions and a one-row metrics table to the warehouse.
The valuation model and the vacant-land scorer scan their input several times, so pass them a materialized table.
`years` is the inclusive range of contract years to use; by default all dated sales are used.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.ledger import YearRange
from lotledger.learning import forecast, vacant_land, valuation
from lotledger.models.calendar import FIRST_YEAR
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VALUATIONS_TABLE = "sale_valuations"
VACANT_SCORES_TABLE = "vacant_land_scores"
VOLUME_FORECAST_TABLE = "volume_forecast"

SALE_ID_COLUMNS = ("unique_row_id", "property_id")


def model_folder(warehouse: Warehouse, table: str) -> str:
    """Return the path of the saved model for a predictions table."""
    return warehouse.path(f"{table}_model")


def metrics_table_name(table: str) -> str:
    """Return the name of the metrics table for a predictions table."""
    return f"{table}_quality"


def value_recent_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    first_held_out: int = 2023,
    years: YearRange = None,
) -> DataFrame:
    """Train on the years before `first_held_out` and predict prices for all holdout sales, including unpriced ones."""
    train_df, test_df = _train_test_split(sales, first_held_out, years)
    model = valuation.ValuationModel.fit(
        train_df, model_folder(warehouse, VALUATIONS_TABLE)
    )
    columns = (
        *SALE_ID_COLUMNS,
        "contract_date",
        "property_type",
        "sale_price",
        "predicted_price",
    )
    predictions = warehouse.replace(
        VALUATIONS_TABLE, model.value(test_df).select(*columns)
    )
    last_year_sales = train_df.filter(F.year("contract_date") == first_held_out - 1)
    _record_metrics(
        warehouse,
        VALUATIONS_TABLE,
        valuation.held_out_errors(predictions, last_year_sales),
    )
    return predictions


def score_recent_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    first_held_out: int = 2020,
    years: YearRange = None,
) -> DataFrame:
    """Train the vacant-land classifier on the years before `first_held_out` and score the holdout sales."""
    train_df, test_df = _train_test_split(sales, first_held_out, years)
    model = vacant_land.VacantLandScorer.fit(
        train_df, model_folder(warehouse, VACANT_SCORES_TABLE)
    )
    columns = (
        *SALE_ID_COLUMNS,
        "contract_date",
        "property_category",
        "property_type_flag",
        "vacant_score",
    )
    scored = warehouse.replace(
        VACANT_SCORES_TABLE, model.score(test_df).select(*columns)
    )
    _record_metrics(
        warehouse, VACANT_SCORES_TABLE, vacant_land.compute_holdout_metrics(scored)
    )
    return scored


def forecast_past_year(
    warehouse: Warehouse,
    sales: DataFrame,
    held_out: int = 2023,
    years: YearRange = None,
) -> DataFrame:
    """Forecast monthly sales per council for a holdout year with known actuals.

    The training history starts at the first of `years`, defaulting to the first fully published year.
    """
    first_year = years[0] if years else FIRST_YEAR
    forecast_df = warehouse.replace(
        VOLUME_FORECAST_TABLE, forecast.forecast_volume(sales, held_out, first_year)
    )
    _record_metrics(
        warehouse, VOLUME_FORECAST_TABLE, forecast.compute_holdout_errors(forecast_df)
    )
    return forecast_df


def _train_test_split(
    sales: DataFrame, first_held_out: int, years: YearRange
) -> tuple[DataFrame, DataFrame]:
    year = F.year("contract_date")
    sales_in_range = sales.filter(year.between(*years)) if years else sales
    return sales_in_range.filter(year < first_held_out), sales_in_range.filter(
        year >= first_held_out
    )


def _record_metrics(warehouse: Warehouse, table: str, metrics_df: DataFrame) -> None:
    metrics = warehouse.replace(metrics_table_name(table), metrics_df).first()
    log.info("%s on held-out years: %s", table, metrics.asDict())
