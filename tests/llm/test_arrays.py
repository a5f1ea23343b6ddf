from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.arrays import sort_hashes, sum_by_hash

# Small values produce duplicates and differ only in the low bits, where indices are packed.
HASH_LISTS = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
@given(HASH_LISTS)
@settings(deadline=None, database=None)
def test_hash_sort_is_stable_and_sums_are_exact(dtype, values):
    hashes = np.array(values, np.uint64).astype(dtype)
    totals = Counter()
    sorted_hashes, indices = sort_hashes(hashes)
    assert indices.tolist() == np.argsort(
        hashes, kind="stable"
    ).tolist() and sorted_hashes.tolist() == sorted(hashes)
    for amount, hash_value in enumerate(hashes):
        totals[hash_value] += amount
    assert sum_by_hash(hashes, np.arange(len(hashes))).tolist() == [
        totals[hash_value] for hash_value in hashes
    ]
