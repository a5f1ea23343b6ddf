"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains
the `labels` and `benchmark` tables. Extra document columns pass through regardless of name. Texts are
not truncated, null text is treated as empty but stays null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.decontamination import drop_contaminated
from lotledger.llm.jaccard_join import drop_near_duplicates
from lotledger.llm.mixing import plan_mix
from lotledger.llm.personal_data import mask_personal_data
from lotledger.llm.queries import (
    cycling_weights,
    fit_corpus_severity_model,
    read_corpus_table,
)
from lotledger.llm.toxicity import drop_toxic
from lotledger.sources.storage import materialize, successive_results


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the `labels` table.

    Rows are scored on text alone, so duplicate rows get the same result. Texts with no words are kept.
    """
    return drop_toxic(docs, fit_corpus_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and empty texts are duplicates of each other. Rows with a null id are kept. When rows share
    an id, the text that sorts first is used for comparison.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, regardless of passage order.

    Rows are checked on text alone, so duplicate rows get the same result. Texts with no words are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders such as `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a mix with the same word count as `docs`, using source weights 1, 2, 3, 1... and at most three epochs.

    Returns one row per document segment in a block, with `shard`, `block`, `epoch`, `first_token` and
    `tokens`, overwriting any existing columns with those names. A null source is treated as its own source.
    Texts with no words and rows with a null id are excluded, and rows sharing an id count once.
    """
    return plan_mix(docs, cycling_weights).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor does not
    recompute earlier stages. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    with successive_results(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
