"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first `count` rows of each group, ranked by `order_by`. Null keys are grouped together.

    Spark plans the rank filter as a window group limit before the shuffle, so each task emits at
    most `count` rows per group regardless of group size. Unlike `min` over a struct, this also
    allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )
