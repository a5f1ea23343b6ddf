"""Test that operators return the same rows after losing shuffle outputs, as happens when an executor fails."""

from threading import Event, Thread

import pytest

from lotledger.llm import queries
from tests.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.language_model_scores]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, given_dir, query):
    expected = collect_rows(query(spark, given_dir))
    tracker = spark._jsc.sc().env().mapOutputTracker()
    done = Event()
    dropped_shuffle_ids = set()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1

    def drop_each_completed_shuffle_once() -> None:
        while not done.wait(0.02):
            for shuffle_id in (
                set(range(first_shuffle_id, first_shuffle_id + 15))
                - dropped_shuffle_ids
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
                    dropped_shuffle_ids.add(shuffle_id)

    fault_injector = Thread(target=drop_each_completed_shuffle_once)
    fault_injector.start()
    try:
        assert_rows_equal(query(spark, given_dir), expected)
    finally:
        done.set()
        fault_injector.join()
    assert len(dropped_shuffle_ids) >= 3
