"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.words import text_chunks


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to the output of `sanitise_text`, in small batches of whole texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunks(texts)] or [func(texts)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(sanitise_text(text))


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID, choosing the minimum `content_column` value.

    Only the IDs are shuffled unless there are duplicates.
    """
    rows_with_id = df.filter(F.col(id_column).isNotNull())
    if (
        not rows_with_id.groupBy(id_column)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .count()
    ):
        return rows_with_id
    sort_key = F.struct(content_column, F.struct("*").cast("string"))
    wrapped = rows_with_id.select(
        F.col(id_column).alias("id"),
        F.struct("*").alias("row"),
        sort_key.alias("order"),
    )
    return (
        wrapped.groupBy("id").agg(F.min_by("row", "order").alias("row")).select("row.*")
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column is present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definition, since executors cannot import this package."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


@dataclass
class _PickledWithCode:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
