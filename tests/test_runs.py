"""Test the outputs, error handling and rerun behaviour of the end-of-day jobs."""

import gzip
from dataclasses import replace
from datetime import timedelta

import pytest
from coilwatch.operators.scorecard import SCORECARD_COLUMNS, scorecard
from coilwatch.plans import inputs, runs, schedule
from coilwatch.plans.bars import price_history, read_chart
from coilwatch.settings import ScreenSettings, Thresholds
from tests import markets
from tests.markets import (
    FIRST_DOWNLOAD_DATE,
    RUN_DATE,
    at,
    make_flat_series,
    write_simple_market,
)
from tests.support import to_sorted_tuples

UNREACHABLE_VOLUME_SETTINGS = ScreenSettings(thresholds=Thresholds(volume_multiple=50))


@pytest.fixture
def market(tmp_path):
    return write_simple_market(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_daily_run_writes_outputs_and_rerun_overwrites_them(spark, market, output):
    def read_output(table, *columns):
        return to_sorted_tuples(spark.read.parquet(f"{output}/{table}"), *columns)

    results_df = runs.daily_screen_run(spark, market, output_dir=output, strict=True)
    assert to_sorted_tuples(
        results_df, "rank_no", "symbol", "close_px", "volume", "bar_date"
    ) == [
        (1, "STRONG", 170.5, 3_000_000, "2025-06-30"),
        (2, "STEADY", 167.5, 3_000_000, "2025-06-30"),
    ]
    assert read_output("missing_symbols", "symbol") == [("UNKNOWN",), ("YOUNG",)]
    assert read_output("reports", "run_date", "breakouts") == [(RUN_DATE, 2)]

    runs.daily_screen_run(
        spark,
        market,
        output_dir=output,
        settings=UNREACHABLE_VOLUME_SETTINGS,
        alert=False,
    )
    assert read_output("results") == []
    assert "No breakouts today" in read_output("reports", "body")[0][0]


@pytest.mark.parametrize(
    ("text", "winner"),
    [("# mine\nstrong.ns", "STRONG"), ("# only\n", "STEADY"), (None, "STEADY")],
)
def test_symbol_file_is_used_unless_empty_or_missing(
    spark, market, tmp_path, text, winner
):
    path = tmp_path / "mine.txt"
    if text:
        path.write_text(text, encoding="utf-8")
    screen = inputs.screen_default_list(spark, market, ScreenSettings(), str(path))
    assert to_sorted_tuples(screen.winners, "symbol") == [(winner,)]


def test_corrupt_watchlist_file_does_not_block_other_watchlists(
    spark, market, tmp_path, output
):
    watchlist_dir = tmp_path / "lists"
    watchlist_dir.mkdir()
    (watchlist_dir / "my picks.txt").write_text("steady strong", encoding="utf-8")
    # Simulate a corrupt file: it has a .gz extension but is not gzip data.
    (watchlist_dir / "broken.txt.gz").write_bytes(b"\xff\xfe not gzip")
    runs.watchlist_screen_runs(
        spark, market, output_dir=output, symbol_folder=str(watchlist_dir)
    )
    results_df = runs.read_list_results(spark, output, "my picks")
    assert to_sorted_tuples(results_df, "rank_no", "symbol") == [
        (1, "STRONG"),
        (2, "STEADY"),
    ]
    assert runs.read_list_results(spark, output, "unknown").isEmpty()


def test_truncated_or_unreadable_watchlist_is_reported(spark, market, tmp_path, caplog):
    watchlist_dir = tmp_path / "lists"
    watchlist_dir.mkdir()
    compressed = gzip.compress("\n".join(["strong", *map(str, range(50_000))]).encode())
    # Simulate a gzip file truncated by an interrupted download.
    (watchlist_dir / "cut.txt.gz").write_bytes(compressed[: len(compressed) // 2])
    (watchlist_dir / "packed.txt.gz").write_bytes(
        gzip.compress(b"# mine\r\nstrong\r\ndull")
    )
    (watchlist_dir / "_100% mine.txt").write_text("strong")
    (watchlist_dir / "empty.txt").touch()
    summary_df = runs.run_summary(spark, market, symbol_folder=str(watchlist_dir))
    assert to_sorted_tuples(
        summary_df, "list_name", "status", "from_bundle", "universe_size"
    ) == [
        ("_100% mine", "unreadable", None, 0),
        ("cut", "unreadable", None, 0),
        ("empty", "ok", True, 2),
        ("main", "ok", True, 2),
        ("packed", "ok", False, 2),
    ]
    assert "list_name=cut" in caplog.text


def test_adjusted_run_detects_breakout_masked_by_stock_split(spark, tmp_path, output):
    series = markets.make_breakout_series("STRONG.NS")
    for row in series[:-20]:
        row.update(
            {
                name: 2 * row[name]
                for name in ("open_px", "high_px", "low_px", "close_px")
            }
        )
    series[-20]["adj_close"] = series[-20]["close_px"]
    old_adjusted_bar = markets.make_bar(
        "STRONG.NS", RUN_DATE - timedelta(days=900), 50.0, adj_close=25.0
    )
    bars = [*make_flat_series(markets.BENCHMARK), old_adjusted_bar, *series]
    data_dir = write_simple_market(tmp_path / "data", raw_bars=bars)
    assert runs.daily_screen_run(spark, data_dir, output_dir=output).isEmpty()
    adjusted_df = runs.adjusted_screen_run(spark, data_dir, output_dir=output)
    assert to_sorted_tuples(adjusted_df, "symbol", "close_px", "resistance_50") == [
        ("STRONG", 167.5, 165.0)
    ]
    assert spark.read.parquet(f"{output}/results").isEmpty()


def test_scheduled_run_includes_bars_fetched_exactly_at_start_time(spark, tmp_path):
    run_start = at(RUN_DATE, 10, 30)
    on_time, late = (
        markets.make_breakout_series(ticker) for ticker in ("STRONG.NS", "STEADY.NS")
    )
    on_time[-1]["fetched_at"], late[-1]["fetched_at"] = (
        run_start,
        run_start + timedelta(microseconds=1),
    )
    data_dir = write_simple_market(
        tmp_path, raw_bars=make_flat_series(markets.BENCHMARK) + on_time + late
    )
    actual = to_sorted_tuples(
        schedule.scheduled_screen_runs(spark, data_dir), "run_date", "winners"
    )
    assert actual[-1] == (RUN_DATE, ["STRONG"])


def test_charts_are_looked_up_by_ticker(spark, market, output):
    price_history(spark, market, output_dir=output, chart_bars=2)
    assert to_sorted_tuples(read_chart(spark, output, "STEADY.NS"), "closes") == [
        ([164.5, 167.5],)
    ]
    assert read_chart(spark, output, "YOUNG.NS").isEmpty()
