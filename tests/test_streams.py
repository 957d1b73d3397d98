"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import date, timedelta
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from coilwatch.operators.scorecard import last_bars
from coilwatch.session import stage
from coilwatch.settings import ScreenSettings
from coilwatch.sources.tables import read_table
from coilwatch.streaming import rescreen, tape
from tests import markets
from tests.markets import RUN_DATE, at, make_rows, write_parquet
from tests.support import (
    ReadCounter,
    assert_tables_equal,
    read_rows,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return markets.write_edge_case_market(tmp_path_factory.mktemp("data"), seed=4)


def test_replay_resumes_from_failed_batch(spark, market, tmp_path, monkeypatch):
    original_apply = tape.TradingSessions.apply
    labels = []

    def crash_once(job, batch_df, label):
        labels.append(label)
        if len(labels) == 2:
            raise OSError("the machine is gone")
        original_apply(job, batch_df, label)

    monkeypatch.setattr(tape.TradingSessions, "apply", crash_once)
    with pytest.raises(StreamingQueryException):
        tape.stream_trading_spells(spark, market, output_dir=str(tmp_path))
    resumed_df = tape.stream_trading_spells(spark, market, output_dir=str(tmp_path))
    assert labels == ["portion-0", "portion-1", "portion-1", "portion-2"]
    assert_tables_equal(resumed_df, run_sql("stream_trading_spells", market))


def test_new_run_date_rescreens_tickers_without_new_bars(spark, tmp_path):
    def run_screen(run_date, rows):
        write_parquet(tmp_path / "inbox" / f"{run_date}.parquet", "raw_bars", rows)
        job = rescreen.Rescreen(
            spark, str(tmp_path), f"{tmp_path}/out", ScreenSettings(run_date)
        )
        return to_sorted_tuples(job.follow(f"{tmp_path}/inbox"), "bar_date", "passes")

    *benchmark_bars, last_benchmark_bar = markets.make_flat_series(markets.BENCHMARK)
    prev_date = benchmark_bars[-1]["bar_date"]
    assert run_screen(
        prev_date, benchmark_bars + markets.make_breakout_series("A.NS")
    ) == [(prev_date, False)]
    assert run_screen(RUN_DATE, [last_benchmark_bar]) == [(RUN_DATE, True)]


def test_future_dated_trade_does_not_mark_other_trades_late(spark, tmp_path):
    def make_trade(trade_id, traded_at, received_at, qty=1):
        return make_rows(
            "trade_ticks", [(trade_id, "A", traded_at, 1.0, qty, received_at)]
        )

    now, hour = at(RUN_DATE), timedelta(hours=1)
    batches = [
        make_trade(1, now, now) + make_trade(2, now + timedelta(days=400), now),
        make_trade(3, now, now, qty=0) + make_trade(4, now - 2 * hour, now),
        make_trade(5, now - hour, now) + make_trade(1, now, now + hour),
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", "trade_ticks", rows)
        bars_df = tape.DailyBars(spark, str(tmp_path), f"{tmp_path}/out").follow(
            f"{tmp_path}/inbox"
        )
    assert to_sorted_tuples(bars_df, "bar_date", "trades") == [
        (RUN_DATE, 2),
        (RUN_DATE + timedelta(400), 1),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_ticks")
    assert to_sorted_tuples(rejected_df, "trade_id", "reason") == [
        (3, "invalid_qty"),
        (4, "late"),
    ]


def test_large_batches_are_merged_without_staging(spark, tmp_path, monkeypatch):
    stage_spy = Mock(wraps=stage)
    monkeypatch.setattr("coilwatch.sources.stored.stage", stage_spy)
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_STEP_ROWS", 0)
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_CHANGE_BYTES", 0)
    *history, last_bar = markets.make_breakout_series("A.NS")
    bars = [
        *history,
        {**last_bar, "volume": 1.0},
        *markets.make_flat_series(markets.BENCHMARK),
        last_bar,
    ]
    rows = read_rows(markets.write_market(tmp_path, raw_bars=bars), "raw_bars")
    job = rescreen.Rescreen(spark, str(tmp_path))
    for name, batch in (("first", rows[:300]), ("second", rows[300:])):
        write_parquet(tmp_path / "inbox" / f"{name}.parquet", "raw_bars", batch)
        scores_df = job.follow(f"{tmp_path}/inbox")
    assert to_sorted_tuples(scores_df, "ticker", "passes") == [("A.NS", True)]
    assert {call.args[0].count() for call in stage_spy.call_args_list} == {1}


def test_rescreen_reads_stored_bars_with_one_scan_and_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    # Synthetic bad data: null tickers, null dates and duplicate rows.
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_CHANGE_BYTES", 0)
    history = [row for ticker in "ABC" for row in markets.make_flat_series(ticker)]
    null_key_rows = [{**history[0], "ticker": None}, {**history[0], "bar_date": None}]
    corrections = [
        markets.make_bar("A", RUN_DATE, 7.0, ingest_seq=2_000),
        markets.make_bar("B", RUN_DATE, 7.0, ingest_seq=0),
        markets.make_bar("C", RUN_DATE, 7.0, ingest_seq=2_001, volume=None),
        markets.make_bar("D", RUN_DATE, 7.0, ingest_seq=2_002, close_px=None),
    ]
    batches = [history + markets.make_flat_series("D", 210), corrections * 2]
    job = rescreen.Rescreen(spark, str(tmp_path))
    assert job.result().isEmpty()
    for batch_id, batch in enumerate(batches):
        write_parquet(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "raw_bars",
            batch + null_key_rows,
        )
        scores_df = job.follow(f"{tmp_path}/inbox")
    expected = [
        ("A", RUN_DATE, 7.0),
        ("B", RUN_DATE, 100.0),
        ("C", markets.sessions(2)[0], 100.0),
    ]
    assert to_sorted_tuples(scores_df, "ticker", "bar_date", "close_px") == expected
    last_bars(job._history()).explain()
    plan = capsys.readouterr().out
    # The extra scan reads the retries, and the extra sort selects each ticker's latest bars.
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort [")] == [
        2,
        1,
        2,
    ]


def test_batch_size_and_tickers_are_computed_in_one_pass(spark, tmp_path, monkeypatch):
    merge_mock, counter = Mock(), ReadCounter(spark)
    monkeypatch.setattr(rescreen, "merge_load", merge_mock)
    data_dir = markets.write_market(
        tmp_path, raw_bars=markets.make_flat_series("A", 30)
    )
    job = rescreen.Rescreen(spark, data_dir)
    for label in ("first", "second"):
        job.apply(counter.watch(read_table(spark, data_dir, "raw_bars")), label)
    row_count, months = merge_mock.call_args.args[3]
    assert (counter.rows, row_count, len(months)) == (2 * 30, 30, 2)
