"""Stupid Backoff language-model scores (Brants et al., 2007), computed as a partitioned join.

There is no model object. For each order, every corpus block extracts and counts its n-grams. These
partial counts are hash-partitioned, summed into a count table and joined back to the requested
n-grams. Each block then has all the counts it needs to score its words and sum the scores by document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_weighted_slices,
    find_run_offsets,
    sort_hashes,
    sum_by_hash,
)
from lotledger.llm.frames import sanitise_text
from lotledger.llm.packets import (
    REQUEST_SCHEMA,
    Exchange,
    RequestRecords,
    Route,
    apply_per_block_with_responses,
)
from lotledger.llm.words import ngram_hashes, word_positions, split_words, text_chunks
from lotledger.session import configured
from lotledger.sources.storage import materialize, scratch_folder

# Bound per-task memory: bytes of text per block, and n-grams per count table partition.
BLOCK_BYTES = 2**22
SHARD_NGRAMS = 2**20
WORDS_PER_BATCH = 2**15
# Word IDs and counts are mostly small, which only a codec with entropy coding can exploit.
# A task reads a whole row group of blocks at once, so row groups are kept small.
COMPACT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(2**24),
}

BLOCK_SCHEMA = (
    "n_words long, doc_ids array<long>, bounds binary, vocabulary binary, words binary"
)
SCORE_SUMS_SCHEMA = "doc_id long, n_words long, log_score double, matched array<long>"


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    discount: float = 0.4
) -> DataFrame:
    """Score documents (`doc_id`, `text`) using n-gram counts from the texts in `corpus`.

    Without a corpus, each document is scored against all other rows of `docs` (leave-one-out). A word
    scores count(n-gram) / count(its first n - 1 words) for the longest observed n-gram up to `order`
    that ends with it, multiplied by `discount` for each backoff step. An out-of-vocabulary word backs
    off once more, to 1 / (corpus word count + 1). N-grams do not cross document boundaries and are
    identified by 64-bit hashes.

    Returns one row per input row with `doc_id`, `n_words`, `log_score` (the sum of natural logarithms),
    `perplexity`, and `matched`: the number of words scored by an n-gram of length 0 (unseen), 1, 2...

    Null text is treated as empty; a document without words has score 0 and null perplexity. IDs are
    passed through, so they may be null or duplicated, and a duplicate row counts as a separate document.
    Other columns are ignored. Empty input produces empty output.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "The order must be at least 1, and the discount must lie in (0, 1]."
        )
    spark = docs.sparkSession
    encoded = _encode_documents(
        docs.select(F.col("doc_id").cast("long"), sanitise_text("text")),
        scored=True,
        counted=corpus is None,
    )
    if corpus is not None:
        corpus_docs = corpus.select(F.lit(None).cast("long"), sanitise_text("text"))
        encoded = encoded.unionByName(
            _encode_documents(corpus_docs, scored=False, counted=True)
        )
    with scratch_folder(spark) as scratch, configured(spark, COMPACT_PARQUET_CONF):
        # Blocks that only contribute counts get negative IDs and receive no responses.
        block_id = F.monotonically_increasing_id() - F.when(
            F.col("scored"), 0
        ).otherwise(2**62)
        blocks = materialize(encoded.withColumn("block", block_id), scratch)
        corpus_words_expr = F.sum(F.when(F.col("counted"), F.col("n_words")))
        n_blocks, n_words, n_corpus_words = (
            blocks.agg(F.count("*"), F.sum("n_words"), corpus_words_expr)
            .fillna(0)
            .first()
        )
        route = Route.plan(
            n_blocks,
            max(
                spark.sparkContext.defaultParallelism, math.ceil(n_words / SHARD_NGRAMS)
            ),
        )
        count_type = np.min_scalar_type(n_corpus_words)
        table = _NgramCountTable(
            route, key_type=np.uint64, value_type=count_type, answer_type=count_type
        )
        # Materialize each order separately so that only one count table is shuffled at a time.
        counts = [
            materialize(_join_corpus_counts(blocks, n, table), scratch)
            for n in range(1, order + 1)
        ]
        responses = reduce(DataFrame.unionByName, counts)
        scorer = _BackoffScorer(table, order, discount, n_corpus_words)
        scores = materialize(
            apply_per_block_with_responses(
                blocks.filter("scored"),
                responses,
                scorer.sum_by_document,
                SCORE_SUMS_SCHEMA,
            )
        )
    perplexity = F.exp(-F.try_divide("log_score", "n_words"))
    return scores.select(
        "doc_id", "n_words", "log_score", perplexity.alias("perplexity"), "matched"
    )


def _encode_documents(docs: DataFrame, scored: bool, counted: bool) -> DataFrame:
    blocks = docs.toDF("doc_id", "text").mapInArrow(_encode_blocks, BLOCK_SCHEMA)
    return blocks.withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents, with words dictionary-encoded against a per-block vocabulary."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], BLOCK_BYTES):
            encoded = _dictionary_encode_words(batch["text"][chunk])
            doc_ids = pa.ListArray.from_arrays(
                [0, chunk.stop - chunk.start], batch["doc_id"][chunk]
            )
            packed = {
                name: binary_array(values, [0, len(values)])
                for name, values in encoded.items()
            }
            yield pa.record_batch(
                {"n_words": [len(encoded["words"])], "doc_ids": doc_ids} | packed
            )


def _dictionary_encode_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Tokenise texts in chunks that fit in CPU cache, and assign word IDs from 0 by descending frequency."""
    parts = [
        (words.hashes, words.counts())
        for words in (split_words(texts[chunk]) for chunk in text_chunks(texts))
    ]
    hashes, lengths = map(np.concatenate, zip(*parts))
    sorted_hashes, indices = sort_hashes(hashes)
    offsets = find_run_offsets(sorted_hashes)
    word_ids = np.empty(len(hashes), np.uint32)
    freq_order = np.argsort(-np.diff(offsets))
    word_ids[indices] = np.repeat(
        np.argsort(freq_order).astype(np.uint32), np.diff(offsets)
    )
    return {
        "bounds": lengths_to_offsets(lengths),
        "vocabulary": sorted_hashes[offsets[freq_order]],
        "words": word_ids,
    }


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and document offsets."""
    vocabulary = unpack_binary_array(block["vocabulary"], np.uint64)[0]
    word_ids = unpack_binary_array(block["words"], np.uint32)[0]
    return vocabulary[word_ids], unpack_binary_array(block["bounds"], np.int64)[0]


class _NgramCountTable(Exchange):
    """Corpus counts for the n-grams of one order, partitioned by hash."""

    def resolve(self, requests: RequestRecords) -> np.ndarray:
        """Sum the partial counts in one partition and return the total for each requested n-gram."""
        return sum_by_hash(requests.keys, requests.values)


def _join_corpus_counts(
    blocks: DataFrame, n: int, table: _NgramCountTable
) -> DataFrame:
    """Return the corpus counts of the distinct n-grams in each block to be scored."""
    partial_counts = blocks.mapInArrow(partial(_count_ngrams, n, table), REQUEST_SCHEMA)
    return table.answers(partial_counts).filter("block >= 0").withColumn("n", F.lit(n))


def _count_ngrams(
    n: int, table: _NgramCountTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, metadata in enumerate(batch.select(["block", "counted"]).to_pylist()):
            hashes, bounds = _decode_block(batch[row : row + 1])
            positions = word_positions(bounds)
            ngrams, counts = np.unique(
                ngram_hashes(hashes, positions, n)[positions >= n - 1],
                return_counts=True,
            )
            requests = table.ask(
                metadata["block"],
                table.route.shard_of(ngrams),
                ngrams,
                counts * metadata["counted"],
            )
            yield from requests.to_batches()


@dataclass(frozen=True)
class _BackoffScorer:
    table: _NgramCountTable
    order: int
    discount: float
    counted_words: int

    def sum_by_document(self, block: pa.Table, counts: pa.Table) -> pa.Table:
        """Join the counts to the whole block, then sum scores by document in batches that fit in CPU cache."""
        hashes, bounds = _decode_block(block)
        in_corpus, sums = block["counted"][0].as_py(), []
        ngram_counts = self._counts_by_word(hashes, bounds, counts, in_corpus)
        for doc_slice in iter_weighted_slices(np.diff(bounds), WORDS_PER_BATCH):
            offsets = bounds[doc_slice.start : doc_slice.stop + 1]
            sums.append(
                self._sums(
                    ngram_counts[:, offsets[0] : offsets[-1]],
                    offsets - offsets[0],
                    in_corpus,
                )
            )
        return (
            pa.concat_tables(sums)
            .combine_chunks()
            .add_column(0, "doc_id", pc.list_flatten(block["doc_ids"]))
        )

    def _counts_by_word(
        self, hashes: np.ndarray, bounds: np.ndarray, counts: pa.Table, in_corpus: bool
    ) -> np.ndarray:
        """For each order, return the corpus count of the n-gram ending at each word, excluding its own document."""
        doc_idx = offsets_to_segment_ids(bounds).astype(np.int32)
        positions = word_positions(bounds).astype(np.int32)
        ngram_counts = np.zeros((self.order, len(hashes)), self.table.answer_type)
        for n, count in enumerate(ngram_counts, 1):
            ngram_ends = np.flatnonzero(positions >= n - 1)
            ngrams, indices = sort_hashes(
                ngram_hashes(hashes, positions, n)[ngram_ends]
            )
            word_idx = ngram_ends[indices]
            responses = self.table.answers_in_order(
                counts.filter(pc.equal(counts["n"], n))
            )
            totals = np.repeat(responses, np.diff(find_run_offsets(ngrams)))
            if in_corpus:
                in_doc_counts = np.diff(find_run_offsets(ngrams, doc_idx[word_idx]))
                totals -= np.repeat(in_doc_counts.astype(totals.dtype), in_doc_counts)
            count[word_idx] = totals
        return ngram_counts

    def _sums(
        self, counts: np.ndarray, bounds: np.ndarray, in_corpus: bool
    ) -> pa.Table:
        doc_idx = offsets_to_segment_ids(bounds)
        lengths = np.diff(bounds)
        n_bins = self.order + 1
        context_count = (self.counted_words - lengths * in_corpus)[doc_idx]
        score = 1 / (context_count + 1)
        matched_order = np.zeros(len(doc_idx), np.int64)
        for n, count in enumerate(counts, 1):
            seen = np.flatnonzero((count > 0) & (context_count > 0))
            score[seen], matched_order[seen] = count[seen] / context_count[seen], n
            context_count = np.roll(count, 1)
        log_scores = np.log(score) + (
            np.minimum(word_positions(bounds) + 1, self.order) - matched_order
        ) * math.log(self.discount)
        match_counts = np.bincount(
            doc_idx * n_bins + matched_order, minlength=len(lengths) * n_bins
        )
        return pa.table(
            {
                "n_words": lengths,
                "log_score": np.bincount(doc_idx, log_scores, len(lengths)).astype(
                    float
                ),
                "matched": pa.ListArray.from_arrays(
                    np.arange(len(lengths) + 1, dtype=np.int32) * n_bins, match_counts
                ),
            }
        )
