"""Tests for layout-based parsing of delimited lines. The malformed lines are synthetic."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tallyweir.functions import fields
from tallyweir.functions.text import words
from tallyweir.sinks.loads import load, read_load_results
from tallyweir.sources.delimited import Field, Layout, parse
from tallyweir.sources.layouts import PURCHASE_LAYOUT, TRADE_LAYOUT
from tests.support.compare import collect_rows


def _lines(spark, lines, first_seq=0):
    return spark.createDataFrame(
        list(enumerate(lines, first_seq)), "seq BIGINT, line STRING"
    )


@pytest.mark.parametrize(
    "parser, cases",
    [
        (
            fields.int32,
            {"+07": 7, "-2147483648": -(2**31), "2147483648": None, "٣": None},
        ),
        (fields.int32, {" 1": None, "1\n": None, "1 ": None, "1.0": None, "": None}),
        (fields.int64, {"9223372036854775807": 2**63 - 1, "9223372036854775808": None}),
        (
            fields.plain_decimal,
            {"-1.50": -1.5, "1.": None, ".5": None, "1e2": None, "NaN": None},
        ),
        (
            fields.dashed_date,
            {"29-02-2024": date(2024, 2, 29), "01-01-0001": date(1, 1, 1)},
        ),
        (
            fields.dashed_date,
            {"31-06-2024": None, "01-01-0000": None, "1-1-2024": None},
        ),
        (fields.non_empty, {"": None, " ": " "}),
        (words, {"Grüße, it's a_b 42": ["gr", "e", "it", "s", "a_b", "42"], "…": []}),
    ],
)
def test_field_parsers(spark, parser, cases):
    assert (
        dict(_lines(spark, cases).select("line", parser(col("line"))).collect())
        == cases
    )


def test_status_reports_first_validation_error(spark):
    cases = {
        "01-06-2024,June,C,P,5,ignored": "ok",
        "01-06-2024,,,,5": "ok",
        "01-06-2024,June,C,P": "short",
        None: "short",
        "someday,June,C,P,five": "bad_amount",
        "someday,June,C,P,5": "bad_date",
    }
    parsed = parse(_lines(spark, cases), PURCHASE_LAYOUT).orderBy("seq").collect()
    assert [row.status for row in parsed] == list(cases.values())
    assert [row.amount for row in parsed] == [5, 5, None, None, None, None]
    assert [row.line for row in parsed[2:]] == list(cases)[2:]


def test_trade_times_are_utc_and_null_stock_gets_default_symbol(spark):
    lines = _lines(spark, ["09/03/2025,02:30:00,1.5,2"]).selectExpr(
        "*", "string(NULL) AS stock"
    )
    [trade] = collect_rows(parse(lines, TRADE_LAYOUT))
    assert trade["stock"] == "DEFAULT"
    assert trade["ts"] == datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)


def test_layout_can_use_custom_parser_and_reject_extra_fields(spark):
    layout = Layout(
        [Field("flag", lambda text: text.try_cast("boolean"))], allow_extra=False
    )
    parsed = parse(_lines(spark, ["true", "perhaps", "true,"]), layout).orderBy("seq")
    assert [row.status for row in parsed.collect()] == ["ok", "bad_flag", "long"]


def test_reload_adds_only_new_lines(spark, tmp_path):
    valid_line = "01-06-2024,June,C,P,5"
    for lines, first_seq in (
        ([valid_line, "bad"], 1),
        ([valid_line, "bad"], 1),
        (["bad", valid_line], 2),
        ([], 9),
    ):
        load(_lines(spark, lines, first_seq), PURCHASE_LAYOUT, str(tmp_path))
    result_df = read_load_results(spark, str(tmp_path)).select("seq", "status")
    assert sorted(result_df.collect()) == [(1, "ok"), (2, "short"), (3, "ok")]
