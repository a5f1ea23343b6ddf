"""Cluster suburbs into market segments by price level and by their shares of units and vacant land."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.classify import UNIT, VACANT_LAND
from lotledger.models.geography import SUBURB
from lotledger.operators.medians import median, summarize, total
from lotledger.sources.storage import materialize

SEED = 7
SUBURBS_PER_TASK = 200_000
# Differences beyond this precision are noise from floating-point summation order.
ROUNDING_DECIMALS = 9


def build_suburb_profiles(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Compute the median price, unit share and vacant-land share of each suburb with enough positively priced sales."""
    property_type = F.col("property_type")
    suburb_stats = summarize(
        sales.dropna(subset=SUBURB).filter("sale_price > 0"),
        SUBURB,
        count="sales",
        median_price=median("sale_price"),
        units=total(property_type == UNIT),
        vacant=total(property_type == VACANT_LAND),
    )
    return suburb_stats.filter(F.col("sales") >= min_sales).selectExpr(
        *SUBURB,
        "sales",
        "median_price",
        "units / sales AS unit_share",
        "vacant / sales AS vacant_share",
    )


def segment(profiles: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a `segment` column from k-means on the standardised profiles, numbered by ascending price."""
    profiles = materialize(profiles)
    features = [F.log("median_price"), F.col("unit_share"), F.col("vacant_share")]
    mean_and_stddev = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features
    ]
    n_suburbs, *feature_stats = profiles.agg(F.count("*"), *mean_and_stddev).first()
    if not n_suburbs:
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (
            F.round((feature - mean) / stddev, ROUNDING_DECIMALS)
            if stddev > 10**-ROUNDING_DECIMALS
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Seeded initialisation depends on partitioning and row order, so both must be determined by the data alone.
    partitioned_df = features_df.repartition(
        1 + n_suburbs // SUBURBS_PER_TASK, *SUBURB
    ).sortWithinPartitions(*SUBURB)
    model = KMeans(k=n_segments, seed=SEED, maxIter=200, tol=1e-4).fit(partitioned_df)
    clusters_by_price = sorted(
        enumerate(map(tuple, model.clusterCenters())), key=lambda cluster: cluster[1]
    )
    price_rank = (
        F.array_position(
            F.lit([cluster for cluster, _ in clusters_by_price]), F.col("prediction")
        )
        - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, price_rank.cast("int").alias("segment")
    )
