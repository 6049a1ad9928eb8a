"""Tests for upserting into the report table without redundant work. All data is synthetic."""

from tallyweir.plans.trades.stored_report import start_report_upserts, get_report_table
from tallyweir.sinks.versions import DailyTable
from tallyweir.sources.tables import SCHEMAS
from tests.support.compare import collect_rows
from tests.support.feeds import Job, at

SECONDS_PER_DAY = 86_400


def _make_job(spark, folder, history):
    history_df = spark.createDataFrame(history, SCHEMAS["trades"])
    return Job(spark, folder, start_report_upserts, history=history_df)


def _merge_one_trade(spark, folder):
    job = _make_job(
        spark,
        folder,
        [(day, "A", at(day * SECONDS_PER_DAY), 100.0, 1) for day in (-1, 0, 1)],
    )
    job.feed.send((0, "02/01/2024,08:00:00,200,1", "A"))
    job.run()


def test_finds_affected_partitions_without_join(spark, tmp_path, monkeypatch, capsys):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", explain_and_collect)
    _merge_one_trade(spark, tmp_path)
    plans = capsys.readouterr().out
    assert "next_day" in plans and "Join" not in plans


def test_merges_and_compares_minute_windows_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_replace_days = DailyTable.replace_days

    def explain_and_replace_days(table, df, version):
        if version == 1:
            df.explain()
        original_replace_days(table, df, version)

    monkeypatch.setattr(DailyTable, "replace_days", explain_and_replace_days)
    _merge_one_trade(spark, tmp_path)
    plan = capsys.readouterr().out
    assert (
        plan.index("Window")
        < plan.index("partial_sum(n_trades")
        < plan.index("Exchange")
    )


def test_handles_null_duplicate_and_empty_input_across_restarts(spark, tmp_path):
    duplicate_rows = [(1, "DEFAULT", at(0), 50.0, 1)] * 2
    later_rows = [
        (2, "DEFAULT", at(SECONDS_PER_DAY), 0.0, 1),
        (3, "DEFAULT", at(2 * SECONDS_PER_DAY), 10.0, 1),
    ]
    invalid_rows = [
        (4, None, at(0), 1.0, 1),
        (5, "B", None, 1.0, 1),
        (6, "B", at(0), float("nan"), 1),
    ]
    job = _make_job(spark, tmp_path, [*duplicate_rows, *later_rows, *invalid_rows])
    deliveries = [
        [{"seq": 1, "line": "02/01/2024,08:00:30,100,1"}] * 2 + [{"seq": 2}],
        [],
        [{"seq": 3, "line": "05/01/2024,08:00:00,15,1"}],
    ]
    for delivery in deliveries:
        job.feed.resend(delivery)
        job.run()

    report_df = get_report_table(spark, str(job.output)).read().orderBy("window_start")
    actual = collect_rows(
        report_df.select("window_start", "n_trades", "price_change_pct", "origin")
    )
    assert [tuple(row.values()) for row in actual] == [
        (at(0), 4, 0.0, "both"),
        (at(SECONDS_PER_DAY), 1, -100.0, "history"),
        (at(2 * SECONDS_PER_DAY), 1, None, "history"),
        (at(3 * SECONDS_PER_DAY), 1, 50.0, "feed"),
    ]
    rewritten_partitions = [
        path.name for path in job.output.glob("report/version=[23]/day=*")
    ]
    assert rewritten_partitions == ["day=2024-01-05"]
