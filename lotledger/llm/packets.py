"""Request/response shuffle that packs small records into few rows and bounds task size under key skew.

A *block* is a bounded partition of the documents, and a *shard* is a bounded partition of the hashed keys.
Each block sends one request row, whose cells are packed arrays, to each shard it has keys for.
The shard returns a response row with one value per key, in the same order.

Blocks send each key once, so a hot key costs its shard at most one record per sender. With more
than `FAN_IN` blocks, intermediate *relays* perform a tree aggregation. A relay collects the requests
from a band of blocks to a range of shards, combines duplicate keys, forwards them as a single block,
and fans the responses back out. This limits each task to roughly `FAN_IN` senders and keeps rows
densely packed at any scale.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    binary_array,
    unpack_binary_array,
    offsets_to_segment_ids,
    find_run_offsets,
)

# With 4 MB blocks, 64 GB of text needs no relays and a petabyte needs one relay level.
FAN_IN = 2**14

REQUEST_SCHEMA = "shard long, block long, keys binary, values binary, targets binary"
RESPONSE_SCHEMA = "shard long, block long, answers binary"


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each group."""
    # Wrap in a lambda: Spark counts the function's parameters and would mistake a method's `self` for the grouping key.
    return groups.applyInArrow(lambda group: func(group), schema)


def apply_per_block_with_responses(
    blocks: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block's rows with its responses and apply `func` to them."""
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, response_rows: func(block, response_rows), schema
    )


class Route(NamedTuple):
    """The shuffle topology: number of shards, number of relay levels, and senders per task."""

    shards: int
    relays: int
    fan_in: int

    @classmethod
    def plan(cls, blocks: int, shards: int) -> "Route":
        """Plan the route with the fewest relay levels, balancing the fan-in across hops."""
        hops = 1
        while FAN_IN**hops < blocks:
            hops += 1
        return cls(shards, hops - 1, math.ceil(blocks ** (1 / hops)))

    @property
    def spread(self) -> int:
        """The number of sender bands at the next hop and of shards per range, so a relay's load matches a shard's."""
        return self.fan_in**self.relays

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map well-mixed hashes to shards. Uses the upper 32 bits, so sorted hashes are grouped by shard."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).view(np.int64)


class RequestRecords(NamedTuple):
    """Keys and values unpacked from `REQUEST_SCHEMA` rows, with their per-row offsets."""

    keys: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Exchange(ABC):
    """Base class for key-value requests from blocks to shards. Relays `combine` the values of duplicate keys."""

    route: Route
    key_type: np.dtype | type
    value_type: np.dtype | type
    answer_type: np.dtype | type

    combine: ClassVar[np.ufunc] = np.add
    reply_schema: ClassVar[str] = RESPONSE_SCHEMA

    @abstractmethod
    def resolve(self, requests: RequestRecords) -> np.ndarray:
        """Compute one response per record, given all the request records of a shard."""

    def hand_down(
        self,
        requests: RequestRecords,
        combined_values: np.ndarray,
        responses: np.ndarray,
    ) -> np.ndarray:
        """Derive each relay record's response from the combined value forwarded for its key and the response received."""
        return responses

    def reply(
        self, rows: pa.Table, requests: RequestRecords, responses: np.ndarray
    ) -> pa.Table:
        """Pack the per-record responses into `reply_schema` rows."""
        return rows.select(["shard", "block"]).append_column(
            "answers", binary_array(responses, requests.bounds)
        )

    def ask(
        self, block: int, shards: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack a block's records into `REQUEST_SCHEMA` rows. The records must be in ascending shard order."""
        destinations = shards // self.route.spread
        offsets = find_run_offsets(destinations)
        targets = (
            binary_array(shards.astype(np.uint32), offsets)
            if self.route.relays
            else None
        )
        return pa.table(
            {
                "shard": destinations[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block, np.int64),
                "keys": binary_array(keys, offsets),
                "values": binary_array(values.astype(self.value_type), offsets),
                "targets": (
                    pa.nulls(len(offsets) - 1, pa.binary())
                    if targets is None
                    else targets
                ),
            }
        )

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Run the exchange and return one `reply_schema` row per request row."""
        if not self.route.relays:
            return apply_per_group(
                requests_df.groupBy("shard"), self._answer_shard, self.reply_schema
            )
        banded_df = requests_df.withColumn(
            "band", F.pmod(F.xxhash64("block"), F.lit(self.route.spread))
        )
        relay_groups = banded_df.groupBy("shard", "band")
        responses_df = self._onward.answers(
            apply_per_group(relay_groups, self._ask_on, REQUEST_SCHEMA)
        )
        response_groups = responses_df.withColumn(
            "range", F.expr(f"shard div {self.route.fan_in}")
        ).groupBy("range", "block")
        return relay_groups.cogroup(response_groups).applyInArrow(
            lambda rows, response_rows: self._answer_band(rows, response_rows),
            self.reply_schema,
        )

    def answers_in_order(self, response_rows: pa.Table) -> np.ndarray:
        """Unpack all responses for one block, in request order."""
        return unpack_binary_array(
            response_rows.sort_by("shard")["answers"], self.answer_type
        )[0]

    @property
    def _onward(self) -> Self:
        return replace(self, route=self.route._replace(relays=self.route.relays - 1))

    def _records(self, rows: pa.Table) -> RequestRecords:
        return RequestRecords(
            unpack_binary_array(rows["keys"], self.key_type)[0],
            *unpack_binary_array(rows["values"], self.value_type),
        )

    def _answer_shard(self, rows: pa.Table) -> pa.Table:
        requests = self._records(rows)
        return self.reply(
            rows, requests, self.resolve(requests).astype(self.answer_type)
        )

    def _ask_on(self, rows: pa.Table) -> pa.Table:
        shards, keys, values, _ = self._merged(rows)
        return self._onward.ask(rows["band"][0].as_py(), shards, keys, values)

    def _answer_band(self, rows: pa.Table, response_rows: pa.Table) -> pa.Table:
        requests, (*_, combined_values, inverse_indices) = self._records(
            rows
        ), self._merged(rows)
        responses = self.hand_down(
            requests,
            combined_values[inverse_indices],
            self.answers_in_order(response_rows)[inverse_indices],
        )
        return self.reply(rows, requests, responses.astype(self.answer_type))

    def _merged(
        self, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate by (shard, key), returning the sorted shards and keys, combined values and inverse indices."""
        requests = self._records(rows)
        shards = unpack_binary_array(rows["targets"], np.uint32)[0].astype(np.int64)
        order = np.lexsort((requests.keys, shards))
        run_offsets = find_run_offsets(shards[order], requests.keys[order])
        first_indices = order[run_offsets[:-1]]
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = offsets_to_segment_ids(run_offsets)
        return (
            shards[first_indices],
            requests.keys[first_indices],
            self.combine.reduceat(requests.values[order], run_offsets[:-1]),
            inverse_indices,
        )
