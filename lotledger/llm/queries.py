"""Queries that apply the corpus operators to the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.backoff import compute_backoff_scores
from lotledger.llm.decontamination import find_leaks
from lotledger.llm.embedding_dedup import cluster_by_cosine_similarity
from lotledger.llm.jaccard_join import cluster_by_jaccard_similarity
from lotledger.llm.licenses import scan_licenses, sorted_labels
from lotledger.llm.main_text import extract_main_text
from lotledger.llm.mixing import plan_mix
from lotledger.llm.personal_data import find_personal_data
from lotledger.llm.pii_patterns import PATTERN_KINDS
from lotledger.llm.repeats import remove_duplicate_substrings
from lotledger.llm.toxicity import SeverityModel, fit_severity, score_toxicity


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, 3... to the sources in order."""
    return [1 + i % 3 for i in range(len(sources))]


def fit_corpus_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a three-level severity model (clean, mild, severe) on the documents and their `toxic` labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_severity(docs, labels, "toxic", split_flagged=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized mix weighted by `cycling_weights`."""
    return plan_mix(read_corpus_table(spark, data_dir), cycling_weights).usage()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard_similarity(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the kept bytes."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and edge count, using a cosine similarity threshold of 0.9."""
    return cluster_by_cosine_similarity(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name and by notice text."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(sorted_labels(F.col("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and toxicity flag."""
    return score_toxicity(
        read_corpus_table(spark, data_dir), fit_corpus_severity_model(spark, data_dir)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum item coverage."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.select("doc_id", "contaminated", "n_items", "coverage")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using n-gram counts from all other documents."""
    scores = compute_backoff_scores(read_corpus_table(spark, data_dir))
    count_names = ("n_unseen", "n_unigram", "n_bigram", "n_trigram")
    count_cols = [
        F.col("matched")[order].alias(name) for order, name in enumerate(count_names)
    ]
    return scores.select("doc_id", "n_words", "log_score", "perplexity", *count_cols)
