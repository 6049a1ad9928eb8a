"""Tests for physical plan properties that determine scalability."""

import re

import pytest

from tallyweir import catalog


@pytest.fixture
def plan_of(spark, sample_root, capsys):
    def explain_query(name):
        catalog.discover_queries()[name](spark, f"{sample_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "running_word_count",
        "trade_tick_bars",
        "trade_record_prices",
        "location_names_as_of",
    ],
)
def test_windows_over_raw_rows_are_sliced_without_joins(plan_of, name):
    plan = plan_of(name)
    window_nodes = [line for line in plan.splitlines() if "Window [" in line]
    assert window_nodes and all("_slice" in line for line in window_nodes)
    assert not any(
        keyword in plan for keyword in ("Join", "Python", "Arrow", "SinglePartition")
    )
    assert "from_json" not in plan


def test_trade_report_pushes_down_filters_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("trade_report")
    assert "PushedFilters: [IsNotNull" in plan
    assert plan.rindex("Exchange") < plan.index("partial_max") < plan.index("FileScan")
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["top_movers", "top_products_per_month"])
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_filter_on_parsed_fields_does_not_reparse(plan_of):
    assert plan_of("purchase_month_audit").count("split(") == 1
