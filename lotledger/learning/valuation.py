"""Predict sale prices from location, property type, size, zoning and date.

A linear regression models the log price on every feature except location. Its residuals are
averaged over progressively finer groups, from the council down to the dwelling's own earlier sales.
These premiums are stored in tables and joined, so the number of groups is unlimited. Fitting takes
two passes over the sales.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Self

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.classify import PROPERTY_TYPES
from lotledger.learning.features import has_market_price, size_features, with_features
from lotledger.models.geography import SUBURB
from lotledger.models.properties import has_property_id
from lotledger.operators.joins import join_lookup
from lotledger.sources.storage import exists

SALE_COLUMNS = (
    "lga_code",
    *SUBURB,
    "property_id",
    "unit_number",
    "property_type",
    "land_area_sqm",
    "area_type",
    "zoning",
    "contract_date",
    "sale_price",
)

# Prior weight per level, coarsest to finest, as an equivalent number of sales. It controls how
# strongly a group's premium is shrunk towards that of the previous level.
PRIOR_SALES = {"council": 1.0, "suburb": 1.0, "suburb_and_type": 3.0, "dwelling": 0.3}
LEVELS = tuple(PRIOR_SALES)
NEIGHBOURHOOD_LEVELS = LEVELS[:-1]

# Down-weight older sales so that the regression follows the recent trend.
YEARLY_DECAY = 0.85
NEGLIGIBLE_WEIGHT = 1e-9
TIME_ORIGIN = date(2020, 1, 1)
MAX_LOG_PRICE = math.log(2**63)


@dataclass(frozen=True)
class ValuationModel:
    """A fitted regression and, per level, each group's weighted residual sum (`excess`) and total `weight`."""

    regression: GeneralizedLinearRegressionModel
    premiums: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, sales: DataFrame, folder: str, levels: Sequence[str] = LEVELS) -> Self:
        """Train on sales with a contract date and a positive price, and save the model to `folder`."""
        spark = sales.sparkSession
        reliability = F.when(has_market_price(), 1.0).otherwise(NEGLIGIBLE_WEIGHT)
        labelled = sales.filter("contract_date IS NOT NULL AND sale_price > 0").select(
            *SALE_COLUMNS,
            F.log("sale_price").alias("label"),
            reliability.alias("reliability"),
        )
        # A placeholder row with negligible weight keeps the regression well-defined when there are no sales.
        placeholder = spark.sql(
            f"SELECT 0D AS label, {NEGLIGIBLE_WEIGHT**2}D AS reliability"
        )
        recency = F.pow(YEARLY_DECAY, -F.coalesce(_years_since_origin(), F.lit(0.0)))
        examples = _with_features(
            labelled.unionByName(placeholder, allowMissingColumns=True)
        )
        estimator = GeneralizedLinearRegression(
            family="gaussian", regParam=1e-4, weightCol="weight"
        )
        regression = estimator.fit(
            examples.withColumn("weight", F.col("reliability") * recency)
        )
        regression.write().overwrite().save(f"{folder}/regression")

        group_keys = _group_keys_by_level()
        (
            regression.transform(examples)
            .select(
                "reliability",
                F.expr("label - prediction AS residual"),
                *[group_keys[level] for level in levels],
            )
            .unpivot(["reliability", "residual"], list(levels), "level", "group")
            .dropna(subset="group")
            .groupBy("level", "group")
            .agg(
                F.expr("sum(reliability * residual) AS excess"),
                F.sum("reliability").alias("weight"),
            )
            .write.parquet(f"{folder}/premiums", mode="overwrite", partitionBy="level")
        )
        return cls(regression, _read_premiums(spark, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `fit`."""
        return cls(
            GeneralizedLinearRegressionModel.load(f"{folder}/regression"),
            _read_premiums(spark, folder),
        )

    def value(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price`, in whole dollars with a minimum of 1. The input sale prices are not used."""
        df = sales
        group_keys = _group_keys_by_level()
        premium = F.lit(0.0)
        for level, group_stats in self.premiums.items():
            lookup_df = group_stats.select(
                "group", F.struct("excess", "weight").alias(f"_{level}")
            )
            # Null group keys never match; salt them to avoid skewing the join onto a single task.
            salt = F.when(
                group_keys[level].isNull(),
                F.xxhash64(*SUBURB, "unit_number", "contract_date"),
            )
            salted_df = df.withColumns({"group": group_keys[level], "scatter": salt})
            df = join_lookup(
                salted_df,
                lookup_df.withColumn("scatter", F.lit(None).cast("long")),
                ["group", "scatter"],
            )
            residual_sum, weight = (
                F.coalesce(f"_{level}.{name}", F.lit(0.0))
                for name in ("excess", "weight")
            )
            premium = (residual_sum + PRIOR_SALES[level] * premium) / (
                weight + PRIOR_SALES[level]
            )
        log_price = F.least(
            F.greatest(F.col("prediction") + premium, F.lit(0.0)), F.lit(MAX_LOG_PRICE)
        )
        scored = self.regression.transform(_with_features(df))
        return scored.select(
            *sales.columns, F.rint(F.exp(log_price)).alias("predicted_price")
        )


def held_out_errors(predictions: DataFrame, recent_sales: DataFrame) -> DataFrame:
    """Return one row with the `sales` count and the median relative errors of `model` and `baseline` on those sales.

    The baseline is the median price per property type in `recent_sales`, the latest training data.
    Medians are approximate, with a rank error of at most 0.01%.
    """
    baselines = recent_sales.filter("sale_price > 0").groupBy("property_type")
    baselines = baselines.agg(
        F.percentile_approx("sale_price", 0.5).alias("baseline_price")
    )
    errors = [
        F.percentile_approx(
            F.abs(F.col(prediction_col) / F.col("sale_price") - 1), 0.5
        ).alias(name)
        for name, prediction_col in (
            ("model", "predicted_price"),
            ("baseline", "baseline_price"),
        )
    ]
    # Safe to broadcast: staging produces only four property types.
    eval_df = predictions.filter("sale_price > 0").join(
        F.broadcast(baselines), "property_type"
    )
    return eval_df.agg(F.count("*").alias("sales"), *errors)


def _group_keys_by_level() -> dict[str, Column]:
    """Return the group key expression for each level. A key is null if any of its parts is null."""
    parts = {
        "council": [F.col("lga_code")],
        "suburb": SUBURB,
        "suburb_and_type": [*SUBURB, "property_type"],
        "dwelling": [
            F.when(has_property_id(), F.col("property_id")),
            F.nvl("unit_number", F.lit("")),
            "property_type",
        ],
    }
    return {
        level: reduce(lambda a, b: F.concat(a, F.lit("|"), b), parts[level]).alias(
            level
        )
        for level in LEVELS
    }


def _read_premiums(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each saved level as a separate DataFrame, so that the small ones can be broadcast."""
    paths = {level: f"{folder}/premiums/level={level}" for level in LEVELS}
    reader = spark.read.schema("group string, excess double, weight double")
    return {
        level: reader.parquet(path)
        for level, path in paths.items()
        if exists(spark, path)
    }


def _years_since_origin() -> Column:
    return F.datediff("contract_date", F.lit(TIME_ORIGIN)) / 365.25


def _with_features(sales: DataFrame) -> DataFrame:
    type_flags = {
        f"type_{i}": F.col("property_type") == type_name
        for i, type_name in enumerate(PROPERTY_TYPES)
    }
    return with_features(
        sales,
        {"years": _years_since_origin(), **type_flags, **size_features()},
        ["zoning"],
    )
