"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

Identical substrings contain the same trigger at the same offset, so triggers partition the suffix array:

1. Parse each block of documents and count trigger hashes by shard. A suffix whose trigger occurs
   only once in the corpus cannot be a duplicate and does not need sorting.
2. Deduplicate the remaining parse entries within each block and shuffle them to their trigger's
   shard. To avoid skew, each suffix of a hot trigger is partitioned by its own bytes instead.
3. Sort each shard's suffixes (see `prefix_free`) and mark all but the first document in each run.
4. Remove the bytes covered by marked suffixes from each block.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    offsets_to_segment_ids,
    iter_weighted_slices,
    expand_ranges,
    find_run_offsets,
    splitmix64,
    sort_hashes,
    struct_array,
    sum_by_hash,
)
from lotledger.llm.packets import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    Exchange,
    RequestRecords,
    Route,
    apply_per_block_with_responses,
    apply_per_group,
)
from lotledger.llm.prefix_free import ParseParams, distinct_rows, sliding_reduce
from lotledger.llm.words import concat_text_bytes
from lotledger.sources.storage import materialize

# Per-task size targets: text bytes per block, triggers counted per shard and suffixes sorted per shard.
BLOCK_BYTES = 2**22
TRIGGERS_PER_SHARD = 2**20
SHARD_SUFFIXES = 2**19
CONTEXT_BATCH_SIZE = 2**17
# Triggers that occur more often than this have their suffixes spread across all shards to avoid skew.
HOT_TRIGGER = 2**13

UNIQUE, REPEATED, HOT = range(3)
RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(docs: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Remove from each document (`doc_id`, `text`) the substrings that also occur in a document with a lower ID.

    A byte of UTF-8 text is removed if it is part of a `min_bytes`-byte substring found in such a
    document. Substrings are compared byte for byte on the original input and never span documents.
    Returns each row's `doc_id`, `n_bytes`, the `kept` bytes and the maximal `removed` byte ranges
    (`start`, exclusive `end`). A removed range may split a multi-byte character.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other.
    Rows with a null ID are kept intact and excluded from matching. Other columns are ignored.
    Empty input produces an empty result.
    """
    params = ParseParams(min_bytes)
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(total_bytes / BLOCK_BYTES))
    mean_gap = (params.gap + 1) / 2
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )

    route = Route.plan(
        n_blocks,
        max(parallelism, math.ceil(total_bytes / mean_gap / TRIGGERS_PER_SHARD)),
    )
    counter = _TriggerCount(
        route, np.uint32, np.min_scalar_type(total_bytes), np.uint8, params, HOT_TRIGGER
    )
    trigger_kinds = materialize(
        counter.answers(
            apply_per_group(
                blocks.groupBy("block"), counter.send_triggers, REQUEST_SCHEMA
            )
        )
    )
    n_repeated = trigger_kinds.agg(F.sum("repeated")).first()[0] or 0

    route = Route.plan(
        n_blocks,
        max(
            parallelism,
            math.ceil(min(total_bytes, n_repeated * mean_gap) / SHARD_SUFFIXES),
        ),
    )
    sorter = _SuffixSort(
        route, np.dtype(f"S{params.width}"), np.int64, np.uint32, params, counter
    )
    duplicate_masks = sorter.answers(
        apply_per_block_with_responses(
            blocks, trigger_kinds, sorter.send_contexts, REQUEST_SCHEMA
        )
    )
    return apply_per_block_with_responses(
        blocks,
        trigger_kinds.unionByName(duplicate_masks, allowMissingColumns=True),
        sorter.cut,
        RESULT_SCHEMA,
    )


class _ParsedBlock(NamedTuple):
    """A block's concatenated document bytes and their parse entries."""

    data: np.ndarray
    bounds: np.ndarray
    triggers: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray
    least_lead: np.ndarray
    greatest_lead: np.ndarray


class _ContextRequests(NamedTuple):
    """A block's distinct contexts sorted by shard, with each occurrence's trigger offset, document ID and lead mask."""

    shards: np.ndarray
    contexts: np.ndarray
    first_ids: np.ndarray
    used: np.ndarray
    triggers: np.ndarray
    doc_ids: np.ndarray
    leads: np.ndarray


def _parse_block(params: ParseParams, docs: pa.Table) -> _ParsedBlock:
    """Assign each suffix with at least `depth` bytes left in its document to the first trigger at or after its start."""
    data, offsets = concat_text_bytes(docs["text"])
    triggers = params.triggers(data)
    doc_idx = offsets_to_segment_ids(np.searchsorted(triggers, offsets))
    max_lead = np.minimum(
        np.diff(triggers, prepend=-1) - 1, triggers - offsets[doc_idx]
    )
    min_lead = np.maximum(triggers + params.depth - (offsets[doc_idx + 1] - 1), 0)
    valid_idx = np.flatnonzero(
        (min_lead <= max_lead) & docs["doc_id"].is_valid().to_numpy()[doc_idx]
    )
    triggers = triggers[valid_idx]
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()[doc_idx[valid_idx]]
    leads = min_lead[valid_idx].astype(np.int8), max_lead[valid_idx].astype(np.int8)
    return _ParsedBlock(
        data, offsets, triggers, params.trigger_hashes(data, triggers), doc_ids, *leads
    )


@dataclass(frozen=True)
class _TriggerCount(Exchange):
    """Exchange that sums per-block trigger counts and classifies each trigger as `UNIQUE`, `REPEATED` or `HOT`."""

    parsing: ParseParams
    hot_trigger: int

    reply_schema = f"{RESPONSE_SCHEMA}, repeated long"

    def send_triggers(self, docs: pa.Table) -> pa.Table:
        """Emit a block's trigger counts, keyed by the lower 32 bits of each hash.

        The upper bits select the shard. A hash collision only causes a suffix to be sorted unnecessarily.
        """
        hashes, counts = np.unique(
            _parse_block(self.parsing, docs).hashes, return_counts=True
        )
        return self.ask(
            docs["block"][0].as_py(),
            self.route.shard_of(hashes),
            hashes.astype(np.uint32),
            counts,
        )

    def resolve(self, requests: RequestRecords) -> np.ndarray:
        totals = sum_by_hash(requests.keys, requests.values)
        return np.select(
            [totals > self.hot_trigger, totals > 1], [HOT, REPEATED], UNIQUE
        )

    def reply(
        self, rows: pa.Table, requests: RequestRecords, responses: np.ndarray
    ) -> pa.Table:
        """Append the `repeated` trigger occurrence count, which determines the number of shards for sorting."""
        n_repeated = np.add.reduceat(
            requests.values * (responses != UNIQUE),
            requests.bounds[:-1],
            dtype=np.int64,
        )
        return (
            super()
            .reply(rows, requests, responses)
            .append_column("repeated", pa.array(n_repeated))
        )


@dataclass(frozen=True)
class _SuffixSort(Exchange):
    """Exchange that takes each context with its lowest document ID and returns the leads seen in an earlier document."""

    parsing: ParseParams
    counting: _TriggerCount

    combine = np.minimum

    def send_contexts(self, docs: pa.Table, trigger_kinds: pa.Table) -> pa.Table:
        requests = self._questions(_parse_block(self.parsing, docs), trigger_kinds)
        return self.ask(
            docs["block"][0].as_py(),
            requests.shards,
            requests.contexts,
            requests.first_ids,
        )

    def resolve(self, requests: RequestRecords) -> np.ndarray:
        return self.parsing.repeated_leads(self._contexts(requests), requests.values)

    def hand_down(
        self, requests: RequestRecords, min_doc_ids: np.ndarray, responses: np.ndarray
    ) -> np.ndarray:
        """Mark all of a context's leads as duplicates if an earlier document in the band contains that context."""
        min_lead, max_lead = self._contexts(requests)[:, -2:].astype(np.int64).T
        return np.where(
            requests.values > min_doc_ids, _lead_masks(min_lead, max_lead), responses
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove a block's duplicate substrings. Recomputing its requests is cheaper than shuffling their positions."""
        parsed = _parse_block(self.parsing, docs)
        is_sort_response = responses["repeated"].is_null().to_numpy()
        requests = self._questions(parsed, responses.filter(~is_sort_response))
        duplicate_masks = self.answers_in_order(responses.filter(is_sort_response))[
            requests.used
        ]
        duplicate_masks = np.where(
            requests.doc_ids > requests.first_ids[requests.used],
            requests.leads,
            duplicate_masks,
        )
        depth = self.parsing.depth
        is_duplicate_start = np.zeros(depth - 1 + len(parsed.data), bool)
        for lead in range(self.parsing.gap):
            is_duplicate_start[
                depth - 1 + requests.triggers[(duplicate_masks >> lead) & 1 == 1] - lead
            ] = True
        return _remove_covered_bytes(
            docs["doc_id"],
            parsed,
            sliding_reduce(np.maximum, is_duplicate_start, depth),
        )

    def _contexts(self, requests: RequestRecords) -> np.ndarray:
        return requests.keys.view(np.uint8).reshape(-1, self.parsing.width)

    def _questions(
        self, parsed: _ParsedBlock, trigger_kinds: pa.Table
    ) -> _ContextRequests:
        """Build a block's context requests. Their order depends only on the contexts, not on document order."""
        (sorted_hashes, order), entry_kinds = sort_hashes(parsed.hashes), np.empty(
            len(parsed.hashes), np.uint8
        )
        entry_kinds[order] = np.repeat(
            self.counting.answers_in_order(trigger_kinds),
            np.diff(find_run_offsets(sorted_hashes)),
        )
        context_counts = np.choose(
            entry_kinds, [0, 1, parsed.greatest_lead - parsed.least_lead + 1]
        )
        entry_idx, min_lead = expand_ranges(parsed.least_lead, context_counts)
        is_hot = entry_kinds[entry_idx] == HOT
        triggers = parsed.triggers[entry_idx]
        max_lead = np.where(is_hot, min_lead, parsed.greatest_lead[entry_idx])

        batches = [np.zeros((0, 8 + self.parsing.width), np.uint8)]
        context_idx = np.zeros(len(entry_idx), np.int64)
        for batch_slice in iter_weighted_slices(
            np.ones(len(entry_idx), np.int8), CONTEXT_BATCH_SIZE
        ):
            contexts = self.parsing.contexts(
                parsed.data,
                triggers[batch_slice],
                min_lead[batch_slice],
                max_lead[batch_slice],
            )
            hashes = parsed.hashes[entry_idx[batch_slice]]
            hashes[is_hot[batch_slice]] = _row_hashes(contexts[is_hot[batch_slice]])
            shard_bytes = (
                self.route.shard_of(hashes).astype(">i8").view(np.uint8).reshape(-1, 8)
            )
            unique_rows, inverse = distinct_rows(np.hstack([shard_bytes, contexts]))
            context_idx[batch_slice] = inverse + sum(map(len, batches))
            batches.append(unique_rows)
        unique_rows, inverse = distinct_rows(np.vstack(batches))
        context_idx = inverse[context_idx]
        doc_ids = parsed.doc_ids[entry_idx]
        min_doc_ids = np.full(len(unique_rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, context_idx, doc_ids)
        shards = unique_rows[:, :8].copy().view(">i8")[:, 0].astype(np.int64)
        return _ContextRequests(
            shards,
            unique_rows[:, 8:],
            min_doc_ids,
            context_idx,
            triggers,
            doc_ids,
            _lead_masks(min_lead, max_lead),
        )


def _lead_masks(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    return (2 << greatest) - (1 << least)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.view(np.uint64).T:
        hashes = splitmix64(hashes + column)
    return hashes


def _remove_covered_bytes(
    doc_ids: pa.ChunkedArray, parsed: _ParsedBlock, is_covered: np.ndarray
) -> pa.Table:
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    doc_idx = np.searchsorted(parsed.bounds, starts, "right") - 1
    sizes = np.diff(parsed.bounds) - 1
    keep_mask = ~is_covered
    keep_mask[parsed.bounds[1:] - 1] = False
    kept_sizes = sizes - np.bincount(doc_idx, ends - starts, len(sizes)).astype(
        np.int64
    )
    removed_ranges = list_array(
        doc_idx,
        len(sizes),
        struct_array(
            start=starts - parsed.bounds[doc_idx], end=ends - parsed.bounds[doc_idx]
        ),
    )
    kept_bytes = binary_array(parsed.data[keep_mask], lengths_to_offsets(kept_sizes))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": sizes,
            "kept": kept_bytes,
            "removed": removed_ranges,
        }
    )
