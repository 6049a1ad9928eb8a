"""The monitoring reports cover every feed. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyweir.plans.ingestion.quality import rejection_summary
from tallyweir.plans.ingestion.skew import hot_key_report
from tallyweir.sources.layouts import LAYOUTS, read_records
from tallyweir.sources.tables import table_path

LINES = [
    None,
    "7",
    "7,8",
    "7,x",
    "02/01/2024,08:00:05,1.5,2",
    "01-06-2024,June,Category1,Pen,3",
]


@pytest.fixture
def feeds(tmp_path):
    """Write the same sample lines to every feed; each accepts some and rejects the rest."""
    channels = ["quiet"] + ["busy"] * (len(LINES) - 1)
    for name in LAYOUTS:
        table = pa.table({"seq": range(len(LINES)), "line": LINES, "channel": channels})
        pq.write_table(table, table_path(str(tmp_path), name))
    return str(tmp_path)


def test_accepted_and_rejected_counts_reconcile_for_all_parsed_feeds(spark, feeds):
    rejected_counts = dict(
        rejection_summary(spark, feeds).groupBy("feed").sum("n_lines").collect()
    )
    assert len(rejected_counts) == 9
    for name, n_rejected in rejected_counts.items():
        assert (
            0
            < n_rejected
            == len(LINES) - read_records(spark, feeds, name).count()
            < len(LINES)
        )


def test_hot_keys_include_channels_and_resignations(spark, feeds):
    top_key_by_feed = {
        row.feed: (row.key, row.share)
        for row in hot_key_report(spark, feeds).filter("pos = 1").collect()
    }
    assert top_key_by_feed["text_lines"] == ("busy", 5 / 6)
    assert top_key_by_feed["resignation_lines"] == ("01-06-2024", 1.0)
