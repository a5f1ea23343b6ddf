"""Toxicity as expected severity, by cumulative-link ordinal regression on sparse word features.

The cluster counts the words of a bounded sample of graded documents and selects those that tell
toxic from clean ones. The regression (see `ordinal`) is fitted on the sample's counts of these
words, and then scores any number of documents where they are read, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import HashIndex, list_array, struct_array
from lotledger.llm.frames import map_texts, deduplicate_by_id
from lotledger.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from lotledger.llm.words import split_words
from lotledger.sources.storage import materialize, scratch_folder

# The likelihood-ratio statistic that a word of no bearing exceeds once in ten thousand.
G_TEST_THRESHOLD = 15.14


@dataclass(frozen=True)
class SeverityModel:
    """Word hashes, their weights, and the thresholds between consecutive grades. Grade 0 is clean."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """A struct of the expected `severity`, the median `grade`, and `p_toxic`, the chance of a grade above 0."""
        assess = partial(self._assess, HashIndex(self.words))
        return map_texts(text, assess, "severity double, grade int, p_toxic double")

    def _assess(self, index: HashIndex, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        found, column = index.find(words.hashes)
        cells, counts = np.unique(
            words.text_numbers()[found] * len(self.words) + column, return_counts=True
        )
        features = SparseRows(
            *np.divmod(cells, len(self.words)),
            np.log1p(counts),
            (len(texts), len(self.words)),
        )
        above = (
            exceedance_probabilities(features.times(self.weights), self.thresholds)
            * (words.counts() > 0)[:, None]
        )
        grade = (above >= 0.5).sum(axis=1, dtype=np.int32)
        return struct_array(
            severity=above.sum(axis=1),
            grade=grade,
            p_toxic=above.max(axis=1, initial=0),
        )


class _TrainingSample(NamedTuple):
    words: np.ndarray
    counts: SparseRows
    grades: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    *,
    split_flagged: int = 1,
    max_rows: int = 30_000,
    max_words: int = 4096,
    penalty: float = 0.1,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model on documents (`doc_id`, `text`) and their labels (`doc_id`, and `grade`: 0 for clean, 1, 2...).

    At most `max_rows` labelled documents, drawn by a seeded hash, and `max_words` words are used.
    Where labels only flag documents, `split_flagged` grades the flagged ones from 1 to that number,
    in equal parts, by how many abusive words they hold: words far commoner in them than elsewhere.

    Labels without an id or a grade, or with a negative one, are ignored, and the highest of several
    grades of a document holds. Without a toxic example, the model calls everything clean.
    """
    graded = labels.select("doc_id", F.col(grade).cast("int").alias("grade")).filter(
        "doc_id IS NOT NULL AND grade >= 0"
    )
    highest = graded.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    drawn = highest.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows)
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text").join(
        F.broadcast(drawn), "doc_id"
    )
    sample = _collect_training_sample(texts, max_words)
    grades = (
        sample.grades if split_flagged == 1 else _grade_flagged(sample, split_flagged)
    )
    features = sample.counts._replace(value=np.log1p(sample.counts.value))
    return SeverityModel(sample.words, *fit_ordinal(features, grades, penalty))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """For each row of `docs`: `doc_id`, the fields of `SeverityModel.assess`, and `toxic` (`p_toxic` >= `cutoff`).

    Whole texts are read. A text that is null or has no words has severity 0. Ids are only carried
    along, so they may be null or repeat. Other columns are ignored; no rows give no rows.
    """
    assessed = docs.select("doc_id", model.assess("text").alias("assessment")).select(
        "doc_id", "assessment.*"
    )
    return assessed.withColumn("toxic", F.col("p_toxic") >= cutoff)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """The rows that `score_toxicity` does not call toxic, with all their columns."""
    return docs.filter(model.assess("text").p_toxic < cutoff)


def _collect_training_sample(texts: DataFrame, max_words: int) -> _TrainingSample:
    counts = map_texts("text", _word_counts, "array<struct<word: long, count: long>>")
    with scratch_folder(texts.sparkSession) as scratch:
        counted = materialize(
            texts.select("doc_id", "grade", counts.alias("counts")), scratch
        )
        rows = counted.select("doc_id", "grade").toArrow().sort_by("doc_id")
        grades = rows["grade"].to_numpy().astype(np.int64)
        entries = counted.select("doc_id", "grade", F.inline("counts"))
        telling = _select_significant_words(
            entries, int((grades > 0).sum()), len(grades), max_words
        )
        chosen = entries.join(F.broadcast(telling), "word").drop("grade").toArrow()
    chosen = chosen.sort_by([("doc_id", "ascending"), ("word", "ascending")])
    words, column = np.unique(
        chosen["word"].to_numpy().view(np.uint64), return_inverse=True
    )
    row = pc.index_in(chosen["doc_id"], rows["doc_id"].combine_chunks()).to_numpy()
    return _TrainingSample(
        words,
        SparseRows(row, column, chosen["count"].to_numpy(), (len(grades), len(words))),
        grades,
    )


def _word_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    cells, counts = np.unique(
        words.text_numbers() * len(vocabulary) + number, return_counts=True
    )
    text, number = np.divmod(cells, len(vocabulary))
    return list_array(
        text,
        len(texts),
        struct_array(word=vocabulary[number].view(np.int64), count=counts),
    )


def _select_significant_words(
    entries: DataFrame, toxic_docs: int, docs: int, max_words: int
) -> DataFrame:
    """The words whose presence depends most significantly on toxicity, by a G-test of the 2 x 2 table."""

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(part > 0, part * F.log(part / total)).otherwise(0.0)
            for part in (toxic, total - toxic)
        )

    held = entries.groupBy("word").agg(
        F.count_if(F.col("grade") > 0).alias("toxic"), F.count("*").alias("docs")
    )
    with_word = log_likelihood(F.col("toxic"), F.col("docs"))
    without_word = log_likelihood(toxic_docs - F.col("toxic"), docs - F.col("docs"))
    statistic = 2 * (
        with_word + without_word - log_likelihood(F.lit(toxic_docs), F.lit(docs))
    )
    return (
        held.filter(statistic > G_TEST_THRESHOLD)
        .orderBy(statistic.desc(), "word")
        .limit(max_words)
        .select("word")
    )


def _grade_flagged(sample: _TrainingSample, parts: int) -> np.ndarray:
    flagged = sample.grades > 0
    if flagged.all() or not flagged.any():
        return flagged.astype(np.int64)
    presence = sample.counts._replace(value=np.ones(len(sample.counts.value)))
    in_flagged, in_others = (
        presence.transposed_times(rows / rows.sum()) for rows in (flagged, ~flagged)
    )
    abuse = sample.counts.times(in_flagged > 10 * in_others)
    cuts = np.unique(np.quantile(abuse[flagged], np.arange(1, parts) / parts))
    return flagged * (1 + np.searchsorted(cuts, abuse))
