"""Time windows produce the same results in batch and streaming mode."""

import pytest

from tallyweir.functions.clock import SECOND
from tallyweir.operators.windows import (
    aggregate_session_windows,
    aggregate_time_windows,
)
from tallyweir.plans.purchases.running_totals import (
    AMOUNT_AGGS,
    MONTH_KEY,
    average_amount,
)
from tallyweir.sources.layouts import read_records
from tests.support.compare import assert_matches_reference


@pytest.fixture
def purchases(spark, data_dir):
    return read_records(spark, data_dir, "purchase_lines")


@pytest.mark.parametrize("kind, slide", [("tumbling", None), ("sliding", SECOND)])
def test_batch_time_windows_match_reference(purchases, duck, kind, slide):
    windows = aggregate_time_windows(
        purchases, MONTH_KEY, "arrived_at", AMOUNT_AGGS, 2 * SECOND, slide
    )
    assert_matches_reference(
        windows.select("*", average_amount()), duck, f"purchase_{kind}_windows"
    )


def test_batch_session_windows_match_reference(purchases, duck):
    sessions = aggregate_session_windows(
        purchases, MONTH_KEY, "arrived_at", AMOUNT_AGGS, SECOND
    )
    renamed_df = sessions.toDF(*MONTH_KEY, "session_start", "session_end", *AMOUNT_AGGS)
    assert_matches_reference(
        renamed_df.select("*", average_amount()), duck, "purchase_session_windows"
    )
