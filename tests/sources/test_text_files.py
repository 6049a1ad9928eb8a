"""Round-trip tests for text files and CSV tables."""

from functools import partial

from tallyweir.plans.numbers.routing import route_by_parity
from tallyweir.plans.purchases.rollups import insert_monthly_profit, write_sql_rollup
from tallyweir.plans.text.archives import read_channel_files, write_channel_files
from tallyweir.session import default_settings, run_concurrently
from tallyweir.sources.text_files import read_numbered_lines
from tests.support.feeds import text_lines


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if number % 7 == 0 else f"é{number}" * (number % 90) for number in range(400)
    ]
    (tmp_path / "log.txt").write_text(
        "\n".join(lines) + "\nno final line feed", "utf-8"
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = (
            read_numbered_lines(spark, str(tmp_path))
            .select("line_no", "line")
            .collect()
        )
    assert sorted(actual) == list(enumerate([*lines, "no final line feed"], 1))


def test_channel_written_by_multiple_tasks_is_merged_into_one_file(spark, tmp_path):
    rows = [(-seq, "big", f"\ufeff{seq}") for seq in range(25)] + [
        (1, "small", "a\r\nb")
    ]
    lines = spark.createDataFrame(rows, "seq BIGINT, channel STRING, line STRING")
    write_channel_files(lines, str(tmp_path))
    merged_file, _ = sorted(tmp_path.glob("files/*/*/part-*"))
    assert ".whole." in merged_file.name
    expected = [("big", line_no, f"\ufeff{25 - line_no}") for line_no in range(1, 26)]
    actual = read_channel_files(spark, str(tmp_path)).collect()
    assert sorted(actual) == [*expected, ("small", 1, "a  b")]


def _write_purchases_csv(tmp_path):
    lines = [
        "any,July,Category5,P,2147483647",
        "any,July,Category5,P,2147483647",
        'any, "May ,Category5,P,7',
        "any,,Category5,P,-3",
        "any,July,Category1,P,1",
        "any,July,Category5,P,1,one field too many",
    ]
    (tmp_path / "purchases.csv").write_text("\n".join(lines))
    return str(tmp_path / "purchases.csv")


def test_sql_rollup_is_written_in_order(spark, tmp_path):
    write_sql_rollup(spark, _write_purchases_csv(tmp_path), str(tmp_path / "out"))
    assert text_lines(tmp_path / "out") == ["(,-3)", '( "May ,7)', "(July,4294967294)"]


def test_concurrent_rollups_read_only_their_own_source(spark, tmp_path):
    def run_rollup(profit):
        (tmp_path / f"{profit}.csv").write_text(f"any,July,Category5,P,{profit}")
        return write_sql_rollup(
            spark, f"{tmp_path}/{profit}.csv", f"{tmp_path}/{profit}"
        ).first()

    results = run_concurrently(
        spark, [partial(run_rollup, profit) for profit in range(6)]
    )
    assert [row.total for row in results] == list(range(6))


def test_inserted_rows_round_trip_unchanged(spark, tmp_path):
    result_df = insert_monthly_profit(
        spark, _write_purchases_csv(tmp_path), str(tmp_path / "out")
    )
    assert sorted(result_df.collect()) == [
        ("", -3),
        (' "May ', 7),
        ("July", 4294967294),
    ]
    assert text_lines(tmp_path / "out") == ['"",-3', '" ""May ",7', "July,4294967294"]


def test_every_number_is_routed_or_quarantined(spark, tmp_path):
    lines = [("+04",), ("-3",), ("0",), ("12,000",), (None,)]
    spark.createDataFrame(lines, "line STRING").write.parquet(str(tmp_path / "in"))
    route_by_parity(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(text_lines(tmp_path / "out/numbers/label=even")) == ["0", "4"]
    assert text_lines(tmp_path / "out/numbers/label=odd") == ["-3"]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert dict(quarantine.collect()) == {"12,000": "long", None: "short"}
