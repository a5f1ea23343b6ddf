"""Tests for the ML models: holdout accuracy, data leakage and edge-case rows."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.data_folder import read_staged_sales
from lotledger.functions.classify import UNIT, VACANT_LAND
from lotledger.learning import backtests, forecast, queries, segments, vacant_land
from lotledger.learning.vacant_land import VacantLandScorer
from lotledger.learning.valuation import ValuationModel
from lotledger.models.calendar import PUBLISHED_YEARS
from lotledger.sources.storage import materialize
from tests import samples
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_records


@pytest.fixture(scope="module")
def sales(spark, given_dir) -> DataFrame:
    return materialize(read_staged_sales(spark, given_dir))


def perturb_sales(sales: DataFrame, start_year: int, **overrides: object) -> DataFrame:
    """Override the given columns from `start_year` onward and repartition to change the row order."""
    is_holdout = F.year("contract_date") >= start_year
    replacements = {
        name: F.when(is_holdout, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return materialize(sales.withColumns(replacements).repartition(3))


def test_valuation_beats_median_baseline_without_price_leakage(spark, warehouse, sales):
    valuations_df = backtests.value_recent_sales(
        warehouse, sales, years=PUBLISHED_YEARS
    )
    priced_pdf = valuations_df.where("sale_price > 0").toPandas()
    prior_year_pdf = sales.where(
        "year(contract_date) = 2022 AND sale_price > 0"
    ).toPandas()
    baseline = priced_pdf.property_type.map(
        prior_year_pdf.groupby("property_type").sale_price.median()
    )
    errors = [
        (estimate / priced_pdf.sale_price - 1).abs().median()
        for estimate in (priced_pdf.predicted_price, baseline)
    ]
    assert len(priced_pdf) > 500 and errors[0] <= 0.5 * errors[1]
    metrics = warehouse.read(
        backtests.metrics_table_name(backtests.VALUATIONS_TABLE)
    ).first()
    assert [metrics.model, metrics.baseline] == pytest.approx(errors, rel=0.03)

    columns = ["property_id", "contract_date", "predicted_price"]
    predictions = collect_rows(valuations_df.select(*columns))
    loaded_model = ValuationModel.load(
        spark, backtests.model_folder(warehouse, backtests.VALUATIONS_TABLE)
    )
    assert_rows_equal(
        loaded_model.value(sales.where("year(contract_date) IN (2023, 2024)")).select(
            *columns
        ),
        predictions,
    )
    masked_df = perturb_sales(sales, 2023, sale_price=1, unique_row_id="")
    assert_rows_equal(
        backtests.value_recent_sales(
            warehouse, masked_df, years=PUBLISHED_YEARS
        ).select(*columns),
        predictions,
    )


def test_vacant_land_classifier_has_high_auc_without_label_leakage(
    spark, warehouse, sales
):
    scored_df = backtests.score_recent_sales(warehouse, sales, years=PUBLISHED_YEARS)
    scores_by_category = scored_df.toPandas().groupby("property_category").vacant_score
    vacant_scores, residence_scores = (
        scores_by_category.get_group(category).to_numpy() for category in "VR"
    )
    auc = np.mean((np.sign(vacant_scores[:, None] - residence_scores) + 1) / 2)
    assert len(vacant_scores) > 50 and auc >= 0.9
    metrics_df = warehouse.read(
        backtests.metrics_table_name(backtests.VACANT_SCORES_TABLE)
    )
    assert_rows_equal(metrics_df, [(len(vacant_scores), len(residence_scores), auc)])

    columns = ["unique_row_id", "vacant_score"]
    predictions = collect_rows(scored_df.select(*columns))
    loaded_model = VacantLandScorer.load(
        spark, backtests.model_folder(warehouse, backtests.VACANT_SCORES_TABLE)
    )
    assert_rows_equal(
        loaded_model.score(
            sales.where("year(contract_date) BETWEEN 2020 AND 2024")
        ).select(*columns),
        predictions,
    )
    masked_df = perturb_sales(
        sales,
        2020,
        property_category="V",
        property_type="Vacant Land",
        property_description="",
    )
    assert_rows_equal(
        backtests.score_recent_sales(
            warehouse, masked_df, years=PUBLISHED_YEARS
        ).select(*columns),
        predictions,
    )


def test_classifier_fit_raises_when_not_converged(sales, tmp_path, monkeypatch):
    monkeypatch.setattr(vacant_land, "MOST_STEPS", 3)
    with pytest.raises(ArithmeticError, match="not converged"):
        VacantLandScorer.fit(sales, str(tmp_path))


def test_classifier_uses_exact_solver_when_most_zoning_features_are_empty(
    spark, tmp_path
):
    rows = [
        samples.sale(
            property_id=str(i),
            contract_date=datetime(2010 + i % 7, 6, 1),
            property_category="R" if i % 4 else "V",
            sale_price=(400_000 if i % 4 else 150_000) + 1_000 * i,
            zoning="ABC"[i % 3],
        )
        for i in range(300)
    ]
    model = VacantLandScorer.fit(
        materialize(samples.make_staged_sales(spark, rows)), str(tmp_path)
    )
    # Spark only reports standard errors if it solved the final iteration's equations exactly.
    assert all(
        0 < error < math.inf
        for error in model.classifier.summary.coefficientStandardErrors
    )
    assert (
        VacantLandScorer.load(spark, str(tmp_path)).slots.getIndices()
        == model.slots.getIndices()
    )


def test_holdout_year_is_configurable(warehouse, sales):
    shifted_df = sales.withColumn("contract_date", F.add_months("contract_date", 12))
    valuations_df = backtests.value_recent_sales(warehouse, shifted_df, 2025)
    assert (
        valuations_df.count()
        == shifted_df.where("year(contract_date) >= 2025").count()
        > 100
    )


def test_forecast_beats_prior_year_baseline_without_leakage(warehouse, sales):
    forecasts = backtests.forecast_past_year(warehouse, sales).collect()
    counts = Counter(
        map(
            tuple,
            sales.select("lga_code", F.trunc("contract_date", "month"))
            .dropna()
            .collect(),
        )
    )
    councils = {council for council, month in counts if month.year == 2022}
    assert sorted(tuple(row[:4]) for row in forecasts) == [
        (
            council,
            date(2023, month, 1),
            *[counts[council, date(year, month, 1)] for year in (2023, 2022)],
        )
        for council in sorted(councils)
        for month in range(1, 13)
    ]
    prediction_columns = "forecast_sales", "year_ago_sales"
    errors = [
        sum(abs(row[column] - row.actual_sales) for row in forecasts)
        for column in prediction_columns
    ]
    assert errors[0] < errors[1]
    history_only_forecast_df = forecast.forecast_volume(
        sales.where("year(contract_date) < 2023"), 2023
    )
    assert_rows_equal(
        history_only_forecast_df,
        [
            (row.lga_code, row.month, 0, row.year_ago_sales, row.forecast_sales)
            for row in forecasts
        ],
    )


def test_suburb_profiles_match_plain_python(spark, data_dir):
    sales_by_suburb = defaultdict(list)
    for row in fetch_sql_records("stage_sales", data_dir):
        if (
            None not in (row["suburb"], row["postcode"])
            and (row["sale_price"] or 0) > 0
        ):
            sales_by_suburb[row["suburb"], row["postcode"]].append(row)
    expected = [
        (
            *suburb,
            len(rows),
            float(statistics.median(row["sale_price"] for row in rows)),
        )
        + tuple(
            statistics.fmean(row["property_type"] == property_type for row in rows)
            for property_type in (UNIT, VACANT_LAND)
        )
        for suburb, rows in sales_by_suburb.items()
        if len(rows) >= 5
    ]
    assert_rows_equal(
        queries.suburb_segments(spark, data_dir).drop("segment"), expected
    )


def test_segments_are_deterministic_with_lower_inertia_than_price_quartiles(sales):
    profiles_df = materialize(segments.build_suburb_profiles(sales))
    segments_df = segments.segment(profiles_df)
    suburbs = segments_df.toPandas()
    features = np.c_[
        np.log(suburbs.median_price), suburbs.unit_share, suburbs.vacant_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels: pd.Series) -> np.ndarray:
        return np.array(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(4)
            ]
        )

    quartiles = pd.qcut(suburbs.median_price.rank(method="first"), 4, labels=False)
    assert (
        np.mean(squared_distances(suburbs.segment).argmin(axis=0) == suburbs.segment)
        >= 0.99
    )
    assert (
        np.choose(suburbs.segment, squared_distances(suburbs.segment)).sum()
        < np.choose(quartiles, squared_distances(quartiles)).sum()
    )
    assert (
        np.log(suburbs.median_price)
        .groupby(suburbs.segment)
        .mean()
        .is_monotonic_increasing
    )
    assert_rows_equal(
        segments.segment(profiles_df.repartition(5)), collect_rows(segments_df)
    )


@pytest.mark.parametrize(
    ("query", "least", "greatest"),
    [
        (queries.sale_price_model, 1, math.inf),
        (queries.vacant_land_classifier, 0, 1),
        (queries.sales_volume_forecast, 0, math.inf),
        (queries.suburb_segments, 0, 3),
    ],
)
def test_edge_case_rows_get_finite_predictions(
    spark, awkward_dir, query, least, greatest
):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert predictions and all(
        math.isfinite(value) and least <= value <= greatest for value in predictions
    )
