"""The toxic words, addresses and benchmark items in this file are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotledger.sources.storage import materialize
from tests.llm.corpus import (
    make_document_table,
    documents,
    replace_random_words,
    generate_text,
)

CLEAN_DOC_IDS = range(100)
TOXIC_DOC_IDS = range(100, 130)
COPY, NEAR_COPY, LEAK, PRIVATE, NULL_TEXT, EMPTY_TEXT, LONG = range(200, 207)


def write_data_dir(folder, rows, benchmark_text):
    label_rows = [
        (doc_id, int(doc_id in TOXIC_DOC_IDS))
        for doc_id, *_ in rows
        if doc_id is not None and doc_id % 5
    ]
    labels = pa.Table.from_pylist(
        [{"doc_id": doc_id, "toxic": is_toxic} for doc_id, is_toxic in label_rows],
        pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    )
    benchmark = pa.table({"item_id": [1], "text": [benchmark_text]})[: len(rows)]
    for name, table in {
        "documents": make_document_table(rows),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(16)
    texts, benchmark_text = {
        doc_id: generate_text(rng, 120) for doc_id in CLEAN_DOC_IDS
    }, generate_text(rng, 30)
    texts |= {
        doc_id: f"{generate_text(rng, 100)} skrax vurg" for doc_id in TOXIC_DOC_IDS
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: replace_random_words(rng, texts[2], 1),
        LEAK: f"{generate_text(rng, 300)} {benchmark_text}",
    }
    texts |= {
        PRIVATE: "write to jo@example.org",
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        LONG: generate_text(rng, 20_000),
    }
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text(rng, 50), "a")]
    return rows, write_data_dir(tmp_path_factory.mktemp("corpus"), rows, benchmark_text)


def test_each_stage_affects_only_its_target_rows(spark, planted):
    rows, data_dir = planted
    docs_df, affected_ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids_by_stage[name] = Counter(
            row.doc_id
            for row in (
                Counter(docs_df.collect()) - Counter(output_df.collect())
            ).elements()
        )
        docs_df = output_df
    assert affected_ids_by_stage == {
        "toxicity": Counter(TOXIC_DOC_IDS),
        "near_duplicates": Counter([COPY, NEAR_COPY, EMPTY_TEXT, 3]),
        "decontamination": Counter([LEAK]),
        "personal_data": Counter([PRIVATE]),
    }
    assert docs_df.filter(docs_df.doc_id == PRIVATE).first().text == "write to [EMAIL]"
    assert {
        row["a.b"]
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    } == {"a.b"}


def test_pipeline_mixes_only_documents_that_pass_all_stages(spark, planted):
    chunks = corpus_pipeline.run(spark, planted[1]).collect()
    word_counts = Counter()
    assert {chunk.doc_id for chunk in chunks} <= {*CLEAN_DOC_IDS, PRIVATE, LONG}
    assert not any("@" in chunk.text for chunk in chunks)
    for chunk in chunks:
        word_counts[chunk.source] += len(chunk.text.split())
    assert word_counts.total() == pytest.approx(100 * 120 + 3 + 20_000, rel=0.01)
    source_fractions = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert source_fractions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], "")).collect() == []
