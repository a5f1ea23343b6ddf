"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013 and 2016).

Article paragraphs tend to share a tag path and to be long and well punctuated. For each page:

1. Sum text length and punctuation count for each root-to-leaf path, and divide by its block count.
2. Combine the two sums and the two ratios into one score, penalised by link density.
3. Smooth the scores over the path tree, so that headings, lists and quotations next to the
   paragraphs inherit their score.
4. Keep the blocks whose path scores at least a given fraction of the page's maximum score.

Paths through navigation, footers, comments and other boilerplate (see `page_roles`) are excluded.
"""

import re
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import map_texts
from lotledger.llm.html_blocks import (
    HEADING_TAGS,
    INLINE_TAGS,
    Element,
    TextRun,
    parse_page,
)
from lotledger.llm.page_roles import Role, get_path_segment, classify_element

# Per-level decay of the score that a path inherits from an ancestor.
DECAY = 0.8
# Weight of paths outside the article, on pages that explicitly mark one.
OUTSIDE_ARTICLE_WEIGHT = 0.02
# Paths with a higher fraction of link text are treated as menus.
MAX_LINK_DENSITY = 0.6

# Sentence and clause punctuation in Latin, Arabic, Devanagari and CJK scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…،؟।、。，；：！？]")


def extract_main_text(pages: DataFrame, *, threshold: float = 0.3) -> DataFrame:
    """Extract the main text of each page (`page_id`, `url`, `html`), removing boilerplate and markup.

    Returns `page_id`, `url`, the content `blocks` in page order (character references decoded and
    whitespace collapsed), their space-joined `text`, and its length `n_chars`. A path is content if its
    smoothed score is at least `threshold` times the page's maximum; tied paths are kept or dropped together.

    Pages are parsed with no size or depth limit, and missing end tags are inferred. Null, empty and
    boilerplate-only pages produce empty text. Ids and URLs are passed through, so they may be null
    or duplicated. Other columns are ignored; empty input gives empty output.
    """
    blocks = map_texts(
        "html", partial(_extract_batch_content, threshold), "array<string>"
    )
    extracted_df = pages.select("page_id", "url", blocks.alias("blocks")).withColumn(
        "text", F.array_join("blocks", " ")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


@dataclass
class _TagPathTree:
    """A tree of a page's tag paths. Path 0 is the root, and every other path has a higher id than its parent."""

    numbers: dict[tuple[int, str], int] = field(default_factory=dict)
    parent: list[int] = field(default_factory=lambda: [0])
    article: list[int] = field(default_factory=lambda: [0])

    def extend(self, parent: int, segment: str, is_content: bool) -> int:
        """Get or create a child path and return its id.

        Its `article` is the nearest ancestor marked as content, including the path itself.
        """
        path_id = self.numbers.setdefault((parent, segment), len(self.parent))
        if path_id == len(self.parent):
            self.parent.append(parent)
            self.article.append(path_id if is_content else self.article[parent])
        return path_id


class _ElementContext(NamedTuple):
    path: int
    in_link: bool
    in_heading: bool


class _Block(NamedTuple):
    text: str
    path: int
    linked: float
    is_heading: bool


def _extract_batch_content(threshold: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_content_blocks(html, threshold) for html in pages.to_pylist()],
        pa.list_(pa.string()),
    )


def extract_content_blocks(html: str, threshold: float) -> list[str]:
    """Return the content blocks of one page, including headings that directly precede a retained block."""
    paths, blocks = _build_blocks(*parse_page(html))
    if not blocks:
        return []
    scores = _smooth_scores(paths, _score_paths(paths, blocks))
    is_content_path = ((scores >= threshold * scores.max()) & (scores > 0)).tolist()
    content, keep_block = [], False
    for block in reversed(blocks):
        keep_block = is_content_path[block.path] or (
            keep_block and block.is_heading and block.linked <= MAX_LINK_DENSITY
        )
        if keep_block:
            content.append(block.text)
    return content[::-1]


def _build_blocks(
    elements: list[Element], runs: list[TextRun]
) -> tuple[_TagPathTree, list[_Block]]:
    """Build the tag path tree and the text blocks of a page, skipping boilerplate."""
    roles = _resolve_roles(elements, runs)
    paths = _TagPathTree()
    contexts = {elements[0]: _ElementContext(0, False, False)}
    for element in elements[1:]:
        parent_context = contexts.get(element.parent)
        if parent_context is None or roles[element] in (Role.FURNITURE, Role.SUSPECT):
            continue
        is_inline = element.tag in INLINE_TAGS
        path = (
            parent_context.path
            if is_inline
            else paths.extend(
                parent_context.path,
                get_path_segment(element),
                roles[element] is Role.CONTENT,
            )
        )
        in_link = parent_context.in_link or (
            element.tag == "a" and "href" in element.attributes
        )
        contexts[element] = _ElementContext(
            path, in_link, parent_context.in_heading or element.tag in HEADING_TAGS
        )

    blocks = []
    for _, group in groupby(
        (run for run in runs if run.element in contexts), attrgetter("block")
    ):
        block_runs = list(group)
        raw_text = "".join(run.text for run in block_runs)
        if text := " ".join(raw_text.split()):
            context = contexts[block_runs[0].element]
            link_density = sum(
                len(run.text.strip())
                for run in block_runs
                if contexts[run.element].in_link
            ) / len(text)
            blocks.append(
                _Block(text, context.path, min(link_density, 1), context.in_heading)
            )
    return paths, blocks


def _resolve_roles(elements: list[Element], runs: list[TextRun]) -> dict[Element, Role]:
    """Classify elements. `SUSPECT` becomes `PLAIN` if it wraps `<main>`, or an `<h1>` and most of the text."""
    roles = {element: classify_element(element) for element in elements}
    char_counts = dict.fromkeys(elements, 0)
    main_containers = set()
    title_containers = set()
    for run in runs:
        char_counts[run.element] += len(run.text.strip())
    for element in reversed(elements[1:]):
        if roles[element] is Role.FURNITURE:
            continue
        char_counts[element.parent] += char_counts[element]
        if element.tag == "main" or element in main_containers:
            main_containers.update((element, element.parent))
        if element.tag == "h1" or element in title_containers:
            title_containers.add(element.parent)
    for element in main_containers | title_containers:
        if roles[element] is Role.SUSPECT and (
            element in main_containers
            or 2 * char_counts[element] > char_counts[elements[0]]
        ):
            roles[element] = Role.PLAIN
    return roles


def _score_paths(paths: _TagPathTree, blocks: list[_Block]) -> np.ndarray:
    """Score each path from its own blocks. Paths above `MAX_LINK_DENSITY` score NaN."""

    def sum_by_path(values: list[float]) -> np.ndarray:
        return np.bincount([block.path for block in blocks], values, len(paths.parent))

    block_counts = np.maximum(sum_by_path([1] * len(blocks)), 1)
    lengths = sum_by_path([len(block.text) for block in blocks])
    link_density = sum_by_path(
        [len(block.text) * block.linked for block in blocks]
    ) / np.maximum(lengths, 1)
    punct_counts = sum_by_path(
        [len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks]
    )
    scores = np.sqrt(
        lengths
        * (lengths / block_counts)
        * np.sqrt((1 + punct_counts) * (1 + punct_counts / block_counts))
    ) * (1 - link_density)
    scores[link_density > MAX_LINK_DENSITY] = np.nan
    in_article = np.array(paths.article) > 0
    return (
        np.where(in_article, scores, scores * OUTSIDE_ARTICLE_WEIGHT)
        if (scores[in_article] > 0).any()
        else scores
    )


def _smooth_scores(paths: _TagPathTree, scores: np.ndarray) -> np.ndarray:
    """Propagate each path's score up to its parent and article, then down to their descendants with decay."""
    base_scores = np.nan_to_num(scores)
    upward_scores = np.zeros(len(scores))
    np.maximum.at(upward_scores, paths.article, base_scores)
    upward_scores[0] = 0
    np.maximum.at(upward_scores, paths.parent, base_scores)
    inherited_scores = np.zeros(len(base_scores))
    downward_scores = np.maximum(upward_scores, base_scores)
    for path, parent in enumerate(paths.parent):
        inherited_scores[path] = downward_scores[parent]
        downward_scores[path] = max(
            downward_scores[path], DECAY * inherited_scores[path]
        )
    return np.where(
        np.isnan(scores),
        0,
        np.maximum(np.maximum(base_scores, upward_scores), inherited_scores),
    )
