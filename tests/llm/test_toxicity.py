"""The toxic words in this file are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm.optimise import minimise
from lotledger.llm.ordinal import SparseRows, fit_ordinal
from lotledger.llm.queries import read_corpus_table, toxicity_severity
from lotledger.llm.toxicity import drop_toxic, fit_severity, score_toxicity
from tests.llm.corpus import documents, generate_text, has_shuffle

TOXIC_WORDS_BY_GRADE = ([], ["blort", "snib"], ["grumpf", "zonk"], ["skrax", "vurg"])


def generate_graded_text(rng, grade):
    return " ".join(
        [
            generate_text(rng, rng.randint(10, 200)),
            *rng.choices(TOXIC_WORDS_BY_GRADE[grade], k=3 * bool(grade)),
        ]
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    grades = [(doc_id, rng.choice([0, 0, 0, 1, 2, 3])) for doc_id in range(600)]
    docs_df = documents(
        spark,
        [(doc_id, generate_graded_text(rng, grade)) for doc_id, grade in grades]
        + [(None, "x"), (700, None)],
    )
    return fit_severity(
        docs_df,
        labels(spark, [*grades, (0, 0), (1, None), (None, 3), (700, 0), (701, 2)]),
        max_rows=500,
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 0.7, 2.0])
    features = rng.random((40_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseRows(*np.nonzero(features), np.ones(features.sum()), features.shape),
        grades,
        0.1,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_minimise_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        minimise(lambda x: (x.sum(), np.ones(2)), np.zeros(2), max_steps=20)


def test_predicts_grades_of_held_out_documents(spark, model):
    rng = random.Random(12)
    scored_df = score_toxicity(
        documents(
            spark,
            [(doc_id, generate_graded_text(rng, doc_id % 4)) for doc_id in range(200)],
        ),
        model,
    )
    rows = scored_df.collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in rows]) > 0.97
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in rows]) < 0.1
    assert not has_shuffle(scored_df)


def test_predicts_toxic_labels_on_held_out_fold_of_sample_documents(spark, given_dir):
    data_dir = given_dir.replace("sf0.01", "sf0.1")
    docs_df = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 5 == 0
    fitted_model = fit_severity(
        docs_df, labels_df.filter(~is_held_out), "toxic", split_flagged=2
    )
    ground_truth_df = labels_df.filter(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("flagged")
    )
    rows = (
        score_toxicity(docs_df, fitted_model).join(ground_truth_df, "doc_id").collect()
    )
    assert (
        len(fitted_model.thresholds) == 2
        and fitted_model.thresholds[0] < fitted_model.thresholds[1]
    )
    assert np.mean([row.toxic for row in rows if row.flagged]) > 0.9
    assert np.mean([row.toxic for row in rows if not row.flagged]) < 0.01


def test_scores_severity_for_every_sample_document(spark, given_dir):
    rows = toxicity_severity(spark, given_dir).collect()
    assert len(rows) == read_corpus_table(spark, given_dir).count()
    assert all(
        0 <= row.p_toxic <= row.severity <= 2 and row.toxic == (row.grade > 0)
        for row in rows
    )
    assert {row.grade for row in rows} == {0, 1, 2}


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = generate_text(random.Random(13), 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "..."),
        (3, long_text),
        (4, "fine"),
        (4, "fine"),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, (5, f"{long_text} Skrax, VURG skrax!"), (None, "vurg vurg")],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.collect()] == clean_rows
    assert [row.severity for row in score_toxicity(docs_df, model).take(3)] == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, rows):
    docs_df = documents(spark, [(1, "vurg"), (2, None)])
    fitted_model = fit_severity(docs_df, labels(spark, rows), split_flagged=2)
    assert list(map(tuple, score_toxicity(docs_df, fitted_model).collect())) == [
        (1, 0, 0, 0, False),
        (2, 0, 0, 0, False),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
