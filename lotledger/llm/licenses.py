"""License detection by phrase matching and an exact set-similarity join of text blocks with license templates.

The first pass counts the corpus frequency of each template word, which sets the token order for the
join (see `containment`). The second pass joins each document's blocks with the templates map-side,
so no text is shuffled.

Each template is compared with sliding blocks of `2 * stride` words that start every `stride` words,
where the stride is the template length rounded up to a power of two. A notice is therefore always
fully contained in some block, regardless of its position or line wrapping.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import HashIndex, list_array, struct_array
from lotledger.llm.containment import TemplateIndex
from lotledger.llm.frames import map_texts, sanitise_text
from lotledger.llm.license_notices import PHRASES, TEMPLATES
from lotledger.llm.words import Words, split_ascii_words, text_chunks

FINDINGS_SCHEMA = (
    "n_words long, places array<struct<label: string, word: long>>, matches array<struct<"
    "label: string, template: long, first_word: long, end_word: long, containment: double, best: boolean>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan documents (`doc_id`, `text`) for license phrases and for blocks that match a license template.

    A block matches if it contains at least a `threshold` fraction of the template's distinct words.
    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lower-cased.
    Returns for each input row:

    - `doc_id` and `n_words`;
    - `places`: the `label` and zero-based starting `word` of each phrase occurrence;
    - `matches`: each matching block and template, with its `containment`. A match is not `best` if a
      higher-scoring overlapping match covers all its words, as the GPL's notice does for the LGPL's;
    - `labels`: the distinct, sorted labels of the phrase occurrences and best matches;
    - `score`: the maximum containment, or 0 if there are no matches.

    Null text is treated as empty and has no findings. Tied matches are all marked best. Ids are passed
    through, so they may be null or duplicated. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    template_words = _hash_words_per_text([text for _, text in templates])
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *template_words]))
    rarest_first = vocabulary[
        np.argsort(_count_corpus_frequencies(docs, vocabulary), kind="stable")
    ]
    scanner = _LicenseScanner(
        [label for label, _ in templates],
        template_words,
        rarest_first,
        threshold,
        phrases,
    )
    findings_df = docs.select(
        "doc_id", map_texts("text", scanner.scan, FINDINGS_SCHEMA).alias("found")
    ).select("doc_id", "found.*")
    best_matches = F.filter("matches", lambda match: match.best)
    return findings_df.withColumns(
        {
            "labels": sorted_labels(F.concat("places.label", best_matches.label)),
            "score": F.coalesce(F.array_max("matches.containment"), F.lit(0.0)),
        }
    )


def sorted_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.array_sort(F.array_distinct(labels))


def _hash_words_per_text(texts: Sequence[str]) -> list[np.ndarray]:
    words = split_ascii_words(pa.array(texts, pa.string()))
    if not words.counts().all():
        raise ValueError("Every template and phrase must hold a word.")
    return [
        words.hashes[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


def _count_corpus_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Count each vocabulary word across all documents. Each task pre-aggregates to one count per word."""
    partial_counts_df = docs.select(sanitise_text("text").alias("text")).mapInArrow(
        partial(_count, vocabulary), "token long, n long"
    )
    totals = partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["token"].to_numpy(), totals["n"].to_numpy(), len(vocabulary)
    )


def _count(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = HashIndex(vocabulary)
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            counts += np.bincount(
                index.find(split_ascii_words(batch["text"][chunk]).hashes)[1],
                minlength=len(counts),
            )
    yield pa.record_batch({"token": np.flatnonzero(counts), "n": counts[counts > 0]})


class _TemplateMatch(NamedTuple):
    """A block that matches a template. `first` and `end` are word offsets within the whole batch of texts."""

    first: int
    end: int
    template: int
    overlap: int
    containment: float


class _LicenseScanner:
    """Indexes license templates and phrases for matching on the executors."""

    def __init__(
        self,
        labels: list[str],
        template_words: list[np.ndarray],
        vocabulary: np.ndarray,
        threshold: float,
        phrases: Mapping[str, str],
    ):
        self.labels = labels
        self.tokens = HashIndex(vocabulary)
        self.phrase_labels = list(phrases.values())
        self.phrase_words = _hash_words_per_text(list(phrases))
        token_sets = [np.unique(self.tokens.find(words)[1]) for words in template_words]
        self.sets = [frozenset(token_ids.tolist()) for token_ids in token_sets]
        strides = np.array(
            [1 << (len(words) - 1).bit_length() for words in template_words], np.int64
        )
        self.by_stride = {}
        for stride in np.unique(strides).tolist():
            template_ids = np.flatnonzero(strides == stride)
            self.by_stride[stride] = template_ids, TemplateIndex(
                [token_sets[i] for i in template_ids], len(vocabulary), threshold
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_ascii_words(texts)
        return struct_array(
            n_words=words.counts(),
            places=self._places(words),
            matches=self._matches(words),
        )

    def _places(self, words: Words) -> pa.Array:
        text_ids = words.text_numbers()
        hits = [np.zeros((2, 0), np.int64)]
        for phrase_id, phrase in enumerate(self.phrase_words):
            starts = np.flatnonzero(words.hashes == phrase[0])
            starts = starts[starts + len(phrase) <= words.bounds[text_ids[starts] + 1]]
            starts = starts[
                (words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            hits.append([starts, np.full(len(starts), phrase_id)])
        starts, phrase = np.unique(np.hstack(hits), axis=1)
        labels = pa.array(self.phrase_labels, pa.string()).take(phrase)
        occurrences = struct_array(
            label=labels, word=starts - words.bounds[text_ids[starts]]
        )
        return list_array(text_ids[starts], len(words.bounds) - 1, occurrences)

    def _matches(self, words: Words) -> pa.Array:
        positions, token_ids = self.tokens.find(words.hashes)
        matches = sorted(
            match
            for stride in self.by_stride
            for match in self._join(words, positions, token_ids, stride)
        )
        starts, ends, template_ids = (
            np.array([match[:3] for match in matches], np.int64).reshape(-1, 3).T
        )
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        match_structs = struct_array(
            label=pa.array(self.labels, pa.string()).take(template_ids),
            template=template_ids,
            first_word=starts - words.bounds[text_ids],
            end_word=ends - words.bounds[text_ids],
            containment=np.array([match.containment for match in matches], float),
            best=np.array(
                [
                    self._is_best(match, matches, positions, token_ids)
                    for match in matches
                ],
                bool,
            ),
        )
        return list_array(text_ids, len(words.bounds) - 1, match_structs)

    def _join(
        self, words: Words, positions: np.ndarray, token_ids: np.ndarray, stride: int
    ) -> Iterator[_TemplateMatch]:
        """Join blocks with the templates of one stride.

        Blocks are keyed by start offset. Each word belongs to the last two blocks that start at or before it.
        """
        template_ids, index = self.by_stride[stride]
        positions_in_text = positions - np.repeat(
            words.bounds[:-1], np.diff(np.searchsorted(positions, words.bounds))
        )
        latest_starts = positions - positions_in_text % stride
        has_previous_block = positions_in_text >= stride
        block_ids = np.concatenate(
            [latest_starts, latest_starts[has_previous_block] - stride]
        )
        token_ids = np.concatenate([token_ids, token_ids[has_previous_block]])
        is_candidate = np.zeros(len(words.hashes), bool)
        is_candidate[block_ids[index.in_prefix[token_ids]]] = True
        starts, template_indices, overlaps = index.join(
            block_ids[is_candidate[block_ids]], token_ids[is_candidate[block_ids]]
        )
        ends = np.minimum(
            starts + 2 * stride,
            words.bounds[np.searchsorted(words.bounds, starts, "right")],
        )
        columns = (
            starts,
            ends,
            template_ids[template_indices],
            overlaps,
            overlaps / index.sizes[template_indices],
        )
        return map(_TemplateMatch, *(column.tolist() for column in columns))

    def _is_best(
        self,
        match: _TemplateMatch,
        matches: list[_TemplateMatch],
        positions: np.ndarray,
        token_ids: np.ndarray,
    ) -> bool:
        matched_tokens = self.sets[match.template].intersection(
            token_ids[slice(*np.searchsorted(positions, match[:2]))].tolist()
        )
        max_block_length = 2 * max(self.by_stride)
        nearby_matches = matches[
            bisect_left(matches, (match.first - max_block_length,)) : bisect_left(
                matches, (match.end,)
            )
        ]
        return not any(
            other.end > match.first
            and (other.overlap, other.containment) > (match.overlap, match.containment)
            and matched_tokens <= self.sets[other.template]
            for other in nearby_matches
        )
