"""Features shared by the models. All transforms are stateless, so unseen and null values are safe."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASH_FEATURES = 128
SQUARE_METRES_PER_HECTARE = 10_000

# Sales below this price are transfers between relatives or companies and do not reflect market value.
MIN_MARKET_PRICE = 5_000


def has_market_price() -> Column:
    """Return whether the sale price is non-null and at least `MIN_MARKET_PRICE`."""
    return F.coalesce(F.col("sale_price") >= MIN_MARKET_PRICE, F.lit(False))


def size_features() -> dict[str, Column]:
    """Return the log of the area in square metres, plus flags for a known area and an area given in hectares."""
    area = F.col("land_area_sqm").cast("double")
    in_hectares = F.col("area_type") == "H"
    square_metres = F.when(in_hectares, area * SQUARE_METRES_PER_HECTARE).otherwise(
        area
    )
    return {
        "log_area": F.log(square_metres),
        "has_area": area > 0,
        "in_hectares": in_hectares,
    }


def with_features(
    df: DataFrame, numeric_cols: Mapping[str, Column], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add a `features` vector of the numeric columns (nulls filled with 0) and the hashed categorical columns."""
    imputed = {
        f"_{name}": F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in numeric_cols.items()
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_hashed",
        numFeatures=NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(inputCols=[*imputed, "_hashed"], outputCol="features")
    return assembler.transform(hasher.transform(df.withColumns(imputed))).drop(
        *imputed, "_hashed"
    )
