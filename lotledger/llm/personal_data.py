"""PII detection and masking using regex patterns and a skip-chain conditional random field (CRF).

The CRF (see `skip_chain`) labels free-form PII: names, account numbers and credentials. Its skip
edges propagate evidence from an unambiguous mention, such as "Dr. Okafor", to mentions without
context elsewhere in the document. Each document is tagged whole within its partition, with no shuffle.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import HashIndex, unpack_binary_array, find_run_offsets
from lotledger.llm.frames import map_texts, with_text
from lotledger.llm.pii_examples import Example, generate_training_examples
from lotledger.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from lotledger.llm.pii_tokens import build_token_graph, select_features
from lotledger.llm.skip_chain import SkipChain, fit_skip_chain

LABELS = ("ordinary", "person", "account", "secret")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
# Minimum PII probability for tagging a token. PII is much rarer in a real corpus than in the training examples.
MIN_CONFIDENCE = 0.8

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def fit_tagger(examples: Sequence[Example], *, penalty: float = 0.1) -> SkipChain:
    """Train a tagger on annotated texts. A span is one of `LABELS`, a start and an exclusive end in code points."""
    tokens = build_token_graph(pa.array([text for text, _ in examples], pa.string()))
    labels = np.zeros(len(tokens.text), np.int64)
    offsets = np.searchsorted(tokens.text, np.arange(len(examples) + 1))
    for (_, spans), doc_slice in zip(examples, map(slice, offsets, offsets[1:])):
        for kind, start, end in spans:
            labels[doc_slice][
                (tokens.start[doc_slice] < end) & (tokens.end[doc_slice] > start)
            ] = LABELS.index(kind)
    return fit_skip_chain(
        tokens.graph, labels, len(LABELS), select_features(tokens, labels > 0), penalty
    )


@cache
def starter_tagger() -> SkipChain:
    """Return the default tagger, trained on synthetic data from `generate_training_examples`."""
    return fit_tagger(generate_training_examples())


def find_personal_data(docs: DataFrame, tagger: SkipChain | None = None) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` (`kind`, `start`, `end`) detected in its `text`.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in `KINDS`
    order. All regex matches are included, even if they overlap. The tagger, which defaults to
    `starter_tagger`, only adds spans outside those matches.

    Null text is treated as empty and has no spans. IDs are passed through, so they may be null or
    duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    detector = _PiiDetector(tagger or starter_tagger())
    return docs.select(
        "doc_id", map_texts("text", detector.span_lists, SPANS_TYPE).alias("spans")
    )


def mask_personal_data(docs: DataFrame, tagger: SkipChain | None = None) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder that uses
    the first span's kind. Texts without spans, including nulls, are unchanged.
    """
    detector = _PiiDetector(tagger or starter_tagger())
    return with_text(
        docs, F.coalesce(map_texts("text", detector.masked_texts, "string"), "text")
    )


class _PiiDetector:
    def __init__(self, tagger: SkipChain):
        self.marginals = partial(tagger.marginals, index=HashIndex(tagger.features))

    def span_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._spans(texts), _SPANS_ARROW_TYPE)

    def masked_texts(self, texts: pa.Array) -> pa.Array:
        """Return the masked texts, using null for unchanged ones to avoid serializing them back to the JVM."""
        masked = [
            _mask(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, self._spans(texts))
        ]
        return pa.array(masked, pa.string())

    def _spans(self, texts: pa.Array) -> list[list[Span]]:
        spans = _find_pattern_spans(texts)
        tokens = build_token_graph(texts)
        marginals = self.marginals(tokens.graph)
        labels = np.where(
            marginals[0] <= 1 - MIN_CONFIDENCE, marginals.argmax(axis=0), 0
        )
        offsets = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
        for doc_spans, doc_slice in zip(spans, map(slice, offsets, offsets[1:])):
            for _, start, end in doc_spans:
                first = np.searchsorted(tokens.end[doc_slice], start, "right")
                stop = np.searchsorted(tokens.start[doc_slice], end)
                labels[doc_slice][first:stop] = 0
        run_offsets = find_run_offsets(labels, np.cumsum(~tokens.adjoins))
        is_tagged = labels[run_offsets[:-1]] > 0
        for first, last in zip(
            run_offsets[:-1][is_tagged], run_offsets[1:][is_tagged] - 1
        ):
            spans[tokens.text[first]].append(
                (LABELS[labels[first]], int(tokens.start[first]), int(tokens.end[last]))
            )
        return [
            sorted(doc_spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for doc_spans in spans
        ]


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Find regex matches in each text. Every pattern needs a digit or "@", so texts with neither are not decoded."""
    data, offsets = unpack_binary_array(texts, np.uint8)
    marker_positions = np.flatnonzero(
        ((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@"))
    )
    has_marker = np.diff(np.searchsorted(marker_positions, offsets)) > 0
    return [
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, has_marker)
    ]


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
