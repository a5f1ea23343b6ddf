"""Exact set containment join between text blocks and templates, based on PPJoin (Xiao et al., 2008).

Blocks and templates are sets of token IDs, assigned in ascending order of corpus frequency.
A block matches a template if it contains the required number of the template's tokens.
"""

from collections.abc import Sequence

import numpy as np

from lotledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    find_run_offsets,
)


class TemplateIndex:
    """Templates stored as sorted token IDs, with an inverted index over their prefixes."""

    def __init__(
        self, token_sets: Sequence[np.ndarray], vocab_size: int, threshold: float
    ):
        self.tokens = vocab_size
        self.sizes = np.array([len(token_set) for token_set in token_sets])
        self.required = np.array(
            [np.argmax(np.arange(size + 1) / size >= threshold) for size in self.sizes]
        )
        self._bounds = lengths_to_offsets(self.sizes)
        self._members = np.concatenate(token_sets)
        # Prefix filter: a match must contain at least one of the template's first `size - required + 1` tokens.
        template_ids, positions = expand_ranges(0, self.sizes - self.required + 1)
        token_ids = self._members[self._bounds[template_ids] + positions]
        order = np.argsort(token_ids, kind="stable")
        self._posting_template = template_ids[order]
        self._posting_place = positions[order]
        self._posting_bounds = np.searchsorted(
            token_ids[order], np.arange(vocab_size + 1)
        )
        self.in_prefix = np.diff(self._posting_bounds) > 0

    def join(
        self, block_ids: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block ID, template ID and overlap of every match, given (block, token) pairs."""
        entries = np.unique(block_ids * self.tokens + token_ids)
        block_ids, template_ids = self._candidates(*np.divmod(entries, self.tokens))
        pair_idx, member_idx = expand_ranges(
            self._bounds[template_ids], self.sizes[template_ids]
        )
        in_block = np.isin(
            block_ids[pair_idx] * self.tokens + self._members[member_idx], entries
        )
        overlap = np.bincount(pair_idx[in_block], minlength=len(template_ids))
        is_match = overlap >= self.required[template_ids]
        return block_ids[is_match], template_ids[is_match], overlap[is_match]

    def _candidates(
        self, block_ids: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block, template) pairs that pass the prefix, length and positional filters."""
        offsets = find_run_offsets(block_ids)
        block_sizes = np.diff(offsets)[offsets_to_segment_ids(offsets)]
        remaining = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(
            len(block_ids)
        )

        probes = np.flatnonzero(
            self.in_prefix[token_ids] & (remaining >= self.required.min())
        )
        probe_idx, posting_idx = expand_ranges(
            self._posting_bounds[token_ids[probes]],
            np.diff(self._posting_bounds)[token_ids[probes]],
        )
        entry_idx = probes[probe_idx]
        template_ids = self._posting_template[posting_idx]

        passes_length = block_sizes[entry_idx] >= self.required[template_ids]
        entry_idx = entry_idx[passes_length]
        template_ids = template_ids[passes_length]
        posting_idx = posting_idx[passes_length]

        # Positional filter: both sets need enough tokens remaining, counting from their rarest shared token.
        first_idx = np.unique(
            block_ids[entry_idx] * len(self.sizes) + template_ids, return_index=True
        )[1]
        entry_idx = entry_idx[first_idx]
        template_ids = template_ids[first_idx]
        positions = self._posting_place[posting_idx[first_idx]]
        passes_position = (
            np.minimum(remaining[entry_idx], self.sizes[template_ids] - positions)
            >= self.required[template_ids]
        )
        return block_ids[entry_idx[passes_position]], template_ids[passes_position]
