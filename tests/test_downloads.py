"""Tests for batch downloads of bars from a fake quote service and from recorded responses."""

from datetime import timedelta

import pytest

from coilwatch.plans.bars import history_load
from coilwatch.plans.downloads import history_download
from coilwatch.settings import ScreenSettings
from coilwatch.sources.quotes import url_client
from coilwatch.sources.wide_csv import OHLCV_FIELDS
from tests.markets import (
    BENCHMARK,
    RUN_DATE,
    at,
    make_symbol_lines,
    make_rows,
    sessions,
    write_simple_market,
    write_market,
)
from tests.support import read_rows, run_sql, to_sorted_tuples


def test_retries_incomplete_and_failed_tickers_individually(spark, tmp_path):
    days = sessions(220)

    def fake_client(tickers, first, last):
        if "POISON.NS" in tickers:
            raise ConnectionError
        bar_count = 100 if "CUT.NS" in tickers and len(tickers) > 1 else len(days)
        header = [
            f"{ticker}|{field}" for ticker in tickers for field in OHLCV_FIELDS.values()
        ]
        rows = [
            [str(day), *["5"] * len(header)]
            for day in days[-bar_count:]
            if first <= day <= last
        ]
        return "\n".join(",".join(row) for row in [["Date", *header], *rows])

    data_dir = write_market(
        tmp_path, symbol_lines=make_symbol_lines(main="a b poison", other="b cut d")
    )
    output_dir = f"{tmp_path}/out"
    summary_df = history_download(
        spark, data_dir, output_dir=output_dir, client=fake_client, batch_size=2
    )
    assert to_sorted_tuples(
        summary_df, "list_name", "batch_no", "ticker", "batch_bars", "retry_bars"
    ) == [
        ("main", 1, "A.NS", 220, 0),
        ("main", 1, "B.NS", 220, 0),
        ("main", 2, "POISON.NS", 0, 0),
        ("main", 2, BENCHMARK, 220, 0),
        ("other", 1, "B.NS", 220, 0),
        ("other", 1, "CUT.NS", 100, 220),
        ("other", 2, "D.NS", 220, 0),
        ("other", 2, BENCHMARK, 220, 0),
    ]
    assert to_sorted_tuples(summary_df.where("not usable"), "ticker") == [
        ("POISON.NS",)
    ]
    assert history_load(spark, output_dir, strict=True).count() == 5 * 220

    history_download(spark, data_dir, output_dir=output_dir, client=lambda *_: 1 / 0)
    assert history_load(spark, output_dir, strict=True).count() == 5 * 220


def test_download_does_not_overwrite_input_bars(spark, tmp_path):
    data_dir = write_simple_market(tmp_path)
    original_rows = read_rows(data_dir, "raw_bars")
    with pytest.raises(FileExistsError):
        history_download(spark, data_dir, output_dir=data_dir, client=lambda *_: 1 / 0)
    assert read_rows(data_dir, "raw_bars") == original_rows


def test_parses_recorded_responses_and_retries_failed_batches(spark, tmp_path):
    def make_bars(price_ticks, count=3):
        return [
            (day, price_ticks, price_ticks, price_ticks, price_ticks, 10)
            for day in sessions(count)
        ]

    future_bars = [(RUN_DATE + timedelta(days=1), 1, 1, 1, 1, 1)]
    responses = [
        ("A.NS", 200, make_bars(20) + make_bars(41, 1) + future_bars),
        ("B.NS", 503, make_bars(20)),
        ("B.NS", 200, make_bars(60)),
        ("C.NS", 200, make_bars(80)),
        (BENCHMARK, 200, None),
    ]
    response_rows = [
        (n, ticker, at(RUN_DATE), *rest) for n, (ticker, *rest) in enumerate(responses)
    ]
    data_dir = write_market(
        tmp_path,
        symbol_lines=make_symbol_lines(main="a b c"),
        quote_answers=make_rows("quote_answers", response_rows),
        failed_batches=make_rows("failed_batches", [(1, RUN_DATE, "main", 2, None)]),
    )
    options = {"output_dir": f"{tmp_path}/out", "settings": ScreenSettings(min_bars=3)}
    summary_df = history_download(spark, data_dir, batch_size=2, **options)
    expected = [("A.NS", 3, 0), ("B.NS", 0, 3), ("C.NS", 0, 3), (BENCHMARK, 0, 0)]
    assert (
        to_sorted_tuples(summary_df, "ticker", "batch_bars", "retry_bars") == expected
    )
    loaded_df = history_load(spark, f"{tmp_path}/out", **options).where(
        f"bar_date = '{RUN_DATE}'"
    )
    assert to_sorted_tuples(loaded_df, "ticker", "close_px") == [
        ("A.NS", 2.05),
        ("B.NS", 3.0),
        ("C.NS", 4.0),
    ]


def test_batches_match_download_plan(spark, sample_market):
    summary_df = history_download(spark, sample_market)
    columns = ("list_name", "batch_no", "ticker")
    assert to_sorted_tuples(summary_df, *columns) == to_sorted_tuples(
        run_sql("download_plan", sample_market), *columns
    )
    assert summary_df.where("usable").count() > summary_df.count() / 2


def test_url_client_formats_url_template(tmp_path):
    (tmp_path / f"M&M.NS,^X-{RUN_DATE}.csv").write_text("Date", encoding="utf-8-sig")
    client = url_client(tmp_path.as_uri() + "/{tickers}-{last}.csv")
    assert client(["M&M.NS", "^X"], RUN_DATE, RUN_DATE) == "Date"
