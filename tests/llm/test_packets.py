"""Test that relay stages bound task size, even for a hot key sent by every block."""

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from lotledger.llm import packets
from lotledger.llm.packets import FAN_IN, Exchange, Route

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS, SHARDS = 500, 40


class SumByKeyHandler(Exchange):
    """Sum values by key, failing if a single task has to answer 100 or more requests for the same key."""

    def resolve(self, requests):
        key_indices = np.unique(requests.keys, return_inverse=True)[1]
        return np.bincount(key_indices, requests.values)[key_indices]

    def reply(self, rows, requests, responses):
        if np.unique(requests.keys, return_counts=True)[1].max() >= 100:
            raise MemoryError("One task holds too much of a key.")
        return super().reply(rows, requests, responses)


@pytest.mark.parametrize(
    ("blocks", "relays"),
    [(0, 0), (FAN_IN, 0), (FAN_IN + 1, 1), (25 * 10**6, 1), (2**40, 2)],
)
def test_route_uses_fewest_relays_needed_to_bound_fan_in(blocks, relays):
    route = Route.plan(blocks, shards=7)
    assert (
        route.relays == relays
        and route.fan_in <= FAN_IN
        and route.fan_in * route.spread >= blocks
    )


@pytest.mark.parametrize(("fan_in", "relays"), [(25, 1), (8, 2)])
def test_relays_distribute_hot_key_and_preserve_totals(
    spark, monkeypatch, fan_in, relays
):
    monkeypatch.setattr(packets, "FAN_IN", fan_in)
    exchange = SumByKeyHandler(Route.plan(BLOCKS, SHARDS), np.int64, np.int64, np.int64)
    rng = np.random.default_rng(3)
    assert exchange.route.relays == relays
    keys_by_block = [np.union1d([17], rng.integers(0, 1000, 20)) for _ in range(BLOCKS)]
    expected_totals = sum(
        (
            Counter(dict.fromkeys(keys, block))
            for block, keys in enumerate(keys_by_block)
        ),
        Counter(),
    )
    requests = [
        exchange.ask(block, keys * SHARDS // 1000, keys, np.full(len(keys), block))
        for block, keys in enumerate(keys_by_block)
    ]
    responses = exchange.answers(
        spark.createDataFrame(pa.concat_tables(requests).combine_chunks())
    ).toArrow()
    for block, keys in enumerate(keys_by_block):
        actual_totals = exchange.answers_in_order(
            responses.filter(responses["block"].to_numpy() == block)
        )
        assert actual_totals.tolist() == [expected_totals[key] for key in keys]
