"""End-to-end CLI tests, from plain text input to job output. All test data is synthetic."""

import os
from datetime import timedelta

import pytest

from tallyweir.cli import build_parser, main
from tallyweir.plans.ingestion.receiving import read_received
from tallyweir.sources.tables import SCHEMAS
from tests.support.compare import collect_rows
from tests.support.feeds import Feed, at, text_lines


def _run_cli(command):
    main(command.split())


def test_imported_text_feeds_batch_job(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, amounts in {"b.txt": [3, 9, 9], "a.txt": [5, 3]}.items():
        lines = [f"01-06-2024,June,Category1,Pen,{amount}\n" for amount in amounts]
        (tmp_path / "in" / name).write_text("".join(lines))
    _run_cli(f"import_text --source {tmp_path}/in --output {tmp_path}/lines")
    _run_cli(
        f"publish_rolling_aggregates --source {tmp_path}/lines --output {tmp_path}/out"
    )

    updates_by_label = {}
    for row in spark.read.parquet(f"{tmp_path}/out/updates").orderBy("seq").collect():
        updates_by_label.setdefault(row.label, []).append((row.value, row.purchase.seq))
    assert updates_by_label == {
        "Sum": [(5, 1), (8, 1), (11, 1), (20, 1), (29, 1)],
        "Minimum": [(5, 1), (3, 1), (3, 1), (3, 1), (3, 1)],
        "Min By": [(5, 1), (3, 2), (3, 2), (3, 2), (3, 2)],
        "Max By": [(5, 1), (5, 1), (5, 1), (9, 4), (9, 4)],
    }


def _run_on_text(tmp_path, job, **inputs):
    """Run a batch job on one text file per input and return its output directory."""
    for name, lines in inputs.items():
        (tmp_path / name).write_text("\n".join(lines))
    options = " ".join(f"--{name} {tmp_path}/{name}" for name in inputs)
    _run_cli(f"{job} {options} --source-format text --output {tmp_path}/out")
    return tmp_path / "out"


def test_joins_text_files_and_quarantines_malformed_lines(spark, tmp_path):
    persons = ["1,Ada", "2,Bo", "x,Cy"]
    locations = ["01,Quay", "1,Mill", "3,Pier", "2"]
    output_dir = _run_on_text(
        tmp_path, "write_all_matches", persons=persons, locations=locations
    )
    assert sorted(text_lines(output_dir / "lines")) == ["(1,Ada,Mill)", "(1,Ada,Quay)"]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "feed", "line"
    )
    assert dict(quarantine_df.collect()) == {"persons": "x,Cy", "locations": "2"}


def test_headcounts_follow_input_line_order(spark, tmp_path):
    assignments = ["E1 D1", "E2 D1", "E3 D2", "E1 D1"]
    lines = [
        assignment.replace(" ", ",Name,Clerk,Stores,") for assignment in assignments
    ]
    inputs = {"employees": lines, "resignations": lines[1:2]}
    output_dir = _run_on_text(tmp_path, "write_active_headcounts", **inputs)
    assert sorted(text_lines(output_dir / "lines")) == ["D1 -> 1", "D1 -> 2", "D2 -> 1"]


def test_route_by_parity_accepts_text_input(spark, tmp_path):
    output_dir = _run_on_text(tmp_path, "route_by_parity", source=["6", "7", "seven"])
    assert text_lines(output_dir / "numbers") == ["6", "7"]


def test_tag_column_is_derived_from_source_directory(spark, tmp_path):
    stocks = ["A", "B+ 100%", "Ü"]
    for stock in stocks:
        (tmp_path / "in" / stock).mkdir(parents=True)
        (tmp_path / "in" / stock / "trades.txt").write_text(f"from {stock}", "utf-8")
    _run_cli(
        f"start_receiving --source {tmp_path}/in --output {tmp_path}/received --tag stock"
    )
    received_df = read_received(spark, f"{tmp_path}/received").select("stock", "line")
    assert dict(received_df.collect()) == {stock: f"from {stock}" for stock in stocks}


def test_ingested_text_feeds_streaming_job(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {"z.txt": "1,1\n1,2\n1,3\n", "a.txt": "1,4\n1,5\n"}.items():
        (tmp_path / "in" / name).write_text(text)
        _run_cli(f"start_receiving --source {tmp_path}/in --output {tmp_path}/received")
    _run_cli(f"close_feed --feed {tmp_path}/received/feed")
    _run_cli(
        f"start_group_lists --feed {tmp_path}/received/feed --output {tmp_path}/out --size 2"
    )
    assert sorted(text_lines(tmp_path / "out/lines")) == ["( 1 2,3)", "( 3 4,7)"]


def _write_input_file(input_dir, name, offset_seconds):
    input_dir.mkdir(exist_ok=True)
    (input_dir / name).write_text(f"{name} one\n{name} two\n")
    os.utime(input_dir / name, (at(offset_seconds).timestamp(),) * 2)


def _read_ingested_rows(spark, output_dir):
    rows = collect_rows(read_received(spark, str(output_dir)).orderBy("seq"))
    return [(row["seq"], row["arrived_at"], row["line"]) for row in rows]


def test_sequence_numbers_follow_arrival_time_regardless_of_run_count(spark, tmp_path):
    arrivals = {"part9.txt": 0, "part10.txt": 300, "part1.txt": 301}
    ingest_command = (
        f"start_receiving --source {tmp_path}/in --heartbeats no --output {tmp_path}"
    )
    for name, offset_seconds in arrivals.items():
        _write_input_file(tmp_path / "in", name, offset_seconds)
        if offset_seconds != 300:
            _run_cli(f"{ingest_command}/twice")
    _run_cli(f"{ingest_command}/once")
    lines = [
        (at(arrivals[name]), f"{name} {word}")
        for name in arrivals
        for word in ("one", "two")
    ]
    expected = [(seq, *line) for seq, line in enumerate(lines, 1)]
    assert (
        _read_ingested_rows(spark, tmp_path / "once")
        == _read_ingested_rows(spark, tmp_path / "twice")
        == expected
    )

    _write_input_file(tmp_path / "in", "stale.txt", -30 * 86_400)
    _write_input_file(tmp_path / "in", f"copy@{int(at(400).timestamp())}000.txt", 0)
    _run_cli(f"{ingest_command}/once")
    _, stale_row, _, timestamped_row = _read_ingested_rows(spark, tmp_path / "once")[6:]
    assert stale_row == (8, at(301), "stale.txt two") and timestamped_row[:2] == (
        10,
        at(400),
    )


def test_writes_reports_and_alerts_to_configured_directories(spark, tmp_path):
    trades = [(1, "A/1", at(5), 100.0, 200), (2, "A/1", at(300), 75.0, 300)]
    spark.createDataFrame(trades, SCHEMAS["trades"]).write.parquet(f"{tmp_path}/trades")
    for job in "write_report_lines", "write_window_alerts", "write_trade_history":
        _run_cli(f"{job} --source {tmp_path}/trades --output {tmp_path}/{job}")
    expected_reports = [
        "2024-01-02T08:00:05-2024-01-02T08:00:05\t100.0\t100.0\t200\t200\t0.0\t0.0",
        "2024-01-02T08:05-2024-01-02T08:05\t75.0\t75.0\t300\t300\t-25.0\t50.0",
    ]
    expected_alerts = [
        "Large Change Detected of -25.0 (100.0 - 75.0) at 2024-01-02T08:05"
    ]
    for subdir in "write_report_lines", "write_trade_history/report_lines":
        assert sorted(text_lines(tmp_path / subdir)) == expected_reports
    for subdir in "write_window_alerts", "write_trade_history/alert_lines":
        assert text_lines(tmp_path / subdir) == expected_alerts


def test_ingestion_emits_heartbeats_on_empty_input(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for _ in range(2):
        _run_cli(f"start_receiving --source {tmp_path}/in --output {tmp_path}/received")
    heartbeats_df = spark.read.parquet(f"{tmp_path}/received/feed/*").distinct()
    assert heartbeats_df.select("seq", "line").collect() == [(None, None)] * 2


def test_prints_published_counts_to_stdout(spark, tmp_path, capsys):
    Feed(tmp_path / "feed").send("to be or not to be")
    _run_cli(f"start_word_counts --feed {tmp_path}/feed --output {tmp_path}/out")
    _run_cli(f"start_printing --table {tmp_path}/out/counts")
    assert "|be|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_parses_options_by_type():
    command = (
        "--conf spark.driver.memory=8g start_window_matches --persons old,new --locations places "
        "--output out --size 2m"
    )
    options = build_parser().parse_args(command.split())
    assert options.conf == [("spark.driver.memory", "8g")]
    assert (options.persons, options.size) == (["old", "new"], timedelta(minutes=2))


def test_query_writes_result_to_parquet(spark, data_dir, duck, tmp_path):
    _run_cli(f"category_purchases_nested --data-dir {data_dir} --output {tmp_path}/out")
    expected_count = len(
        duck.sql("SELECT * FROM purchases WHERE category = 'Category5'")
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == expected_count


def test_invalid_duration_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        _run_cli("start_purchase_windows --feed in --output out --size soon")
    assert "not a duration" in capsys.readouterr().err
