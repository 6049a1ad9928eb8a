"""Results are unchanged when all data held by executors is lost mid-job."""

from concurrent.futures import wait

import pytest

from tallyweir import catalog
from tallyweir.session import ActionPool
from tests.support.compare import assert_matches_reference
from tests.support.failures import simulate_executor_loss


def test_outputs_and_state_stay_consistent_when_batch_is_recomputed(
    spark, data_dir, duck, monkeypatch
):
    original_start = ActionPool.start

    def start_after_executor_loss(pool, write):
        simulate_executor_loss(spark)
        future = original_start(pool, write)
        wait([future])
        return future

    monkeypatch.setattr(ActionPool, "start", start_after_executor_loss)
    query_name = "resumable_count_batch"
    assert_matches_reference(
        catalog.discover_queries()[query_name](spark, data_dir), duck, query_name
    )
