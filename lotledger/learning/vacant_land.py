"""Score the likelihood that a sale is vacant land, without using its category as a feature.

The strongest signal is a price far below the predicted price of a dwelling at that location and date.
A logistic regression combines it with address, area and zoning features.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.classify import (
    RESIDENCE_CATEGORY,
    TOWNHOUSE,
    VACANT_CATEGORY,
    property_type,
)
from lotledger.learning import valuation
from lotledger.learning.features import has_market_price, size_features, with_features
from lotledger.learning.valuation import ValuationModel
from lotledger.sources.storage import exists, materialize, scratch_folder

SALE_COLUMNS = (*valuation.SALE_COLUMNS, "street_number", "property_category")

# Clip the log ratio of actual to predicted price: larger values indicate data errors, not stronger evidence.
MAX_ABS_LOG_RATIO = 2.0
SCORE_DECIMALS = 5
# The fit converges when no coefficient changes by more than TOLERANCE. Reaching MOST_STEPS iterations is a failure.
TOLERANCE = 1e-6
MOST_STEPS = 200


@dataclass(frozen=True)
class VacantLandScorer:
    """A fitted dwelling valuation model and a classifier over the features selected by `slots`."""

    dwellings: ValuationModel
    slots: VectorSlicer
    classifier: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, sales: DataFrame, folder: str) -> Self:
        """Train on sales in categories V and R, and save the model to `folder`."""
        labelled = sales.withColumn("label", label()).filter("label IS NOT NULL")
        # Dwelling-level premiums would leak the training labels, since only residences have one.
        dwelling_model = ValuationModel.fit(
            labelled.filter("label = 0"),
            f"{folder}/dwellings",
            valuation.NEIGHBOURHOOD_LEVELS,
        )
        # One placeholder row per class keeps the fit well-defined when a class has no sales.
        placeholders = sales.sparkSession.sql("VALUES (0D), (1D) AS blanks(label)")
        examples = _with_features(
            labelled.unionByName(placeholders, allowMissingColumns=True), dwelling_model
        )
        # Newton's method reaches the same optimum on every run, in far fewer passes than L-BFGS.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=TOLERANCE, maxIter=MOST_STEPS
        )
        with scratch_folder(sales.sparkSession) as scratch:
            train_df = materialize(examples.select("label", "features"), scratch)
            slicer = _build_slicer(_find_active_feature_indices(train_df))
            classifier = estimator.fit(_slice_features(train_df, slicer))
        if classifier.summary.numIterations >= MOST_STEPS:
            raise ArithmeticError(
                f"The vacant-land classifier has not converged after {MOST_STEPS} steps."
            )
        classifier.write().overwrite().save(f"{folder}/classifier")
        slicer.write().overwrite().save(f"{folder}/slots")
        return cls(dwelling_model, slicer, classifier)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `fit`. If it was saved without a slicer, all features are used."""
        classifier = GeneralizedLinearRegressionModel.load(f"{folder}/classifier")
        path = f"{folder}/slots"
        slicer = (
            VectorSlicer.load(path)
            if exists(spark, path)
            else _build_slicer(list(range(classifier.numFeatures)))
        )
        return cls(
            ValuationModel.load(spark, f"{folder}/dwellings"), slicer, classifier
        )

    def score(self, sales: DataFrame) -> DataFrame:
        """Add a `vacant_score` column ranging from 0 to 1."""
        input_df = sales.withColumn("_own_type", F.col("property_type"))
        scored = self.classifier.transform(
            _slice_features(_with_features(input_df, self.dwellings), self.slots)
        )
        return scored.withColumn("property_type", F.col("_own_type")).select(
            *sales.columns, F.round("prediction", SCORE_DECIMALS).alias("vacant_score")
        )


def label() -> Column:
    """Return 1 for vacant land, 0 for a residence, and null for any other category."""
    category = F.col("property_category")
    return F.when(category == VACANT_CATEGORY, 1.0).when(
        category == RESIDENCE_CATEGORY, 0.0
    )


def compute_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the number of labelled sales per class and the exact area under the ROC curve.

    Scores are rounded, so the unpartitioned window covers at most 100,001 rows.
    """
    counts_by_score = scored.groupBy("vacant_score").agg(
        F.count_if(label() == 1).alias("vacant"),
        F.count_if(label() == 0).alias("residences"),
    )
    negatives_below = (
        F.sum("residences").over(Window.orderBy("vacant_score"))
        - F.col("residences") / 2
    )
    return counts_by_score.withColumn("beaten", negatives_below).agg(
        F.sum("vacant").alias("vacant"),
        F.sum("residences").alias("residences"),
        F.expr(
            "try_divide(sum(vacant * beaten), double(sum(vacant)) * sum(residences)) AS area_under_roc"
        ),
    )


def _find_active_feature_indices(examples: DataFrame) -> list[int]:
    """Return the indices of `features` that are non-zero in any row, or `[0]` if there are none.

    Spark does not regularise constant features, so an all-zero feature makes the linear system of every
    Newton step singular. It is then solved only approximately, and convergence becomes unreliable.
    """
    (nonzero_counts,) = examples.agg(Summarizer.numNonZeros(F.col("features"))).first()
    return nonzero_counts.toArray().nonzero()[0].tolist() or [0]


def _build_slicer(indices: list[int]) -> VectorSlicer:
    return VectorSlicer(inputCol="_all_features", outputCol="features", indices=indices)


def _slice_features(examples: DataFrame, slicer: VectorSlicer) -> DataFrame:
    return slicer.transform(
        examples.withColumnRenamed("features", slicer.getInputCol())
    )


def _with_features(sales: DataFrame, dwelling_model: ValuationModel) -> DataFrame:
    """Derive each sale's property type and predicted price as if it were a residence, then add `features`."""
    dwelling_type = property_type(
        F.col("unit_number"), F.col("street_number"), F.lit(RESIDENCE_CATEGORY)
    )
    predictions = dwelling_model.value(sales.withColumn("property_type", dwelling_type))
    log_ratio = F.log(F.col("sale_price") / F.col("predicted_price"))
    clipped_log_ratio = F.least(
        F.greatest(log_ratio, F.lit(-MAX_ABS_LOG_RATIO)), F.lit(MAX_ABS_LOG_RATIO)
    )
    numeric_cols = {
        "log_price_ratio": F.when(has_market_price(), clipped_log_ratio),
        "has_market_price": has_market_price(),
        "has_unit_number": F.isnotnull("unit_number"),
        "has_street_number": F.isnotnull("street_number"),
        "lettered": F.col("property_type") == TOWNHOUSE,
        **size_features(),
    }
    return with_features(predictions, numeric_cols, ["zoning"])
