"""Tests for stored tables and the jobs that update them incrementally."""

from datetime import date, timedelta
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from coilwatch.functions.times import utc_date
from coilwatch.operators.bars import BAR_KEY, get_download_dates
from coilwatch.operators.indicators import INDICATORS
from coilwatch.operators.skew import sift
from coilwatch.plans import store
from coilwatch.plans.bars import ticks_to_daily_bars
from coilwatch.plans.indexes import membership_history
from coilwatch.plans.signals import signal_history
from coilwatch.sources import outputs
from coilwatch.sources.stored import FIRST_COMMIT, StoredTable
from coilwatch.sources.tables import read_table
from tests import markets
from tests.markets import RUN_DATE, at, write_edge_case_market, write_market
from tests.support import (
    ReadCounter,
    assert_tables_equal,
    read_rows,
    run_sql,
    to_sorted_tuples,
)

SCHEMA = "name string, value int"


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("data"), seed=2)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_upsert_keeps_latest_value_and_is_idempotent_per_label(table, rows):
    table.upsert("first", rows(a=1, b=1, c=1))
    table.upsert("second/2.0", rows(a=2), remove=rows(a=0, b=0))
    table.upsert("first", rows(a=9))
    assert to_sorted_tuples(table.read()) == [("a", 2), ("c", 1)]
    assert table.labels() == {"first", "second/2.0"}


def test_upsert_deletes_keys_matching_condition(table, rows):
    table.upsert("first", rows(a=1, b=1, c=1))
    table.upsert("second", rows(a=2, b=0, c=None), remove=F.col("value") == 0)
    assert to_sorted_tuples(table.read()) == [("a", 2), ("c", None)]
    assert to_sorted_tuples(table.written_by("second")) == [
        ("a", 2),
        ("b", None),
        ("c", None),
    ]


@pytest.mark.parametrize(("base_rows", "rewritten"), [(2, True), (20_000, False)])
def test_compaction_preserves_rows_and_deletes_without_rewriting_large_base(
    spark, table, rows, base_rows, rewritten
):
    table.replace(
        "base", spark.range(base_rows).selectExpr("'key' || id as name", "0 as value")
    )
    for i in range(5):
        table.upsert(str(i), rows(key0=i), remove=rows(key1=0) if i == 0 else None)
    assert len(table.log.current()) <= 3
    assert (table.log.current()[0].label != "base") == rewritten
    assert len(table.labels()) == 6
    assert table.read().count() == base_rows - 1
    assert to_sorted_tuples(table.read().where("name in ('key0', 'key1')")) == [
        ("key0", 4)
    ]


def test_append_only_table_is_compacted(spark, tmp_path, rows):
    append_only_table = StoredTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    for i in range(4):
        append_only_table.upsert(str(i), rows(a=1))
    assert len(append_only_table.log.current()) <= 2
    assert to_sorted_tuples(append_only_table.read()) == [("a", 1)] * 4


def test_reads_are_isolated_from_failed_and_later_commits(table, rows):
    table.upsert("first", rows(a=1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.upsert(
            "second", rows(a=2).withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert("second", rows(a=2))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_daily_loads_are_order_independent_and_idempotent(spark, market, tmp_path):
    raw_df = read_table(spark, market, "raw_bars")
    for day in get_download_dates(raw_df)[:-3:-1] * 2:
        store.merge_daily_loads(
            raw_df.where(utc_date("fetched_at") == day), str(tmp_path)
        )
    result_df = store.bar_store_upsert(spark, market, output_dir=str(tmp_path))
    assert_tables_equal(result_df, run_sql("bar_store_upsert", market))


def test_partial_and_failed_daily_loads_cause_no_data_loss(
    spark, market, tmp_path, monkeypatch
):
    raw_df = read_table(spark, market, "raw_bars")
    store.merge_daily_loads(raw_df.where("ingest_seq % 3 = 0"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "merge_load", lambda *_: 1 / 0)
        store.merge_daily_loads(raw_df.where("ingest_seq % 3 < 2"), str(tmp_path))
    result_df = store.bar_store_upsert(spark, market, output_dir=str(tmp_path))
    assert_tables_equal(result_df, run_sql("bar_store_upsert", market))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 100).selectExpr("int(id) as id")
    candidates_df, unmatched_df = sift(spark.range(50_000), keys_df, ["id"], 500)
    assert unmatched_df.where("id % 100 = 0").isEmpty()
    assert 500 <= candidates_df.count() == 50_000 - unmatched_df.count() < 600


def test_large_merges_prefilter_join_input_and_preserve_deletes(
    spark, table, rows, monkeypatch
):
    def sum_by_name(versions_df):
        return versions_df.groupBy("name").agg(
            F.sum("value").cast("int").alias("value")
        )

    sift_spy = Mock(wraps=sift)
    monkeypatch.setattr("coilwatch.sources.stored.sift", sift_spy)
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_STEP_ROWS", 0)
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_CHANGE_BYTES", 0)
    table.merge("first", rows(a=1, b=1, c=1, d=1).union(rows(a=1)), sum_by_name)
    table.upsert("second", rows(e=1), remove=rows(b=0, c=0))
    for _ in range(2):
        table.merge("third", rows(a=5, b=5), sum_by_name)
    assert to_sorted_tuples(table.read()) == [("a", 7), ("b", 5), ("d", 1), ("e", 1)]
    assert to_sorted_tuples(table.written_by("third")) == [("a", 7), ("b", 5)]
    assert sift_spy.call_count == 2


def test_later_commits_override_prefetched_rows_even_after_compaction(table, rows):
    def sum_by_name(versions_df):
        return versions_df.groupBy("name").agg(
            F.sum("value").cast("int").alias("value")
        )

    table.upsert("first", rows(a=1, b=1, c=1))
    batch_stats = Row(rows=3, periods=[])
    prefetched = table.excerpt(rows(a=0, b=0, c=0), [batch_stats])
    table.upsert("second", rows(a=2), remove=rows(b=0, c=0))
    table.merge("third", rows(a=5, b=5), sum_by_name, batch_stats, prefetched)
    table.upsert("fourth", rows(d=1))
    assert len(table.log.current()) == 1
    table.merge("fifth", rows(a=5, c=5), sum_by_name, batch_stats, prefetched)
    assert to_sorted_tuples(table.read()) == [("a", 12), ("b", 5), ("c", 5), ("d", 1)]


@pytest.mark.parametrize("small_step_rows", [100_000, 2])
def test_small_loads_share_one_store_scan(
    spark, tmp_path, monkeypatch, small_step_rows
):
    history = [
        {**row, "fetched_at": at(RUN_DATE)} for row in markets.make_flat_series("A", 40)
    ]
    corrections = [
        markets.make_bar(
            ticker, RUN_DATE, float(delay), fetched_at=at(RUN_DATE + timedelta(delay))
        )
        for delay, tickers in enumerate(["AB", "ABC", "A"], start=1)
        for ticker in tickers
    ]
    data_dir = write_market(tmp_path, raw_bars=history + corrections[::-1])
    original_scan = StoredTable._scan
    scanned_commits = []

    def record_scan(table, commits, wanted=None):
        scanned_commits.extend(commit.number for commit in commits)
        return original_scan(table, commits, wanted)

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    monkeypatch.setattr("coilwatch.sources.stored.SMALL_STEP_ROWS", small_step_rows)
    bar_store = store.merge_daily_loads(
        read_table(spark, data_dir, "raw_bars"), f"{tmp_path}/out"
    )
    assert scanned_commits.count(FIRST_COMMIT) == 1
    assert len(bar_store.labels()) == 4
    assert_tables_equal(bar_store.read(), run_sql("bar_store_upsert", data_dir))


def test_loads_handle_null_keys_duplicates_and_empty_input(spark, tmp_path):
    # Synthetic bad data: null tickers, null dates and duplicate rows.
    history = [
        {**row, "fetched_at": at(RUN_DATE)} for row in markets.make_flat_series("A", 40)
    ]
    dirty_rows = [
        {
            **history[-1],
            **overrides,
            "ingest_seq": 50 + delay,
            "fetched_at": at(RUN_DATE, hour=24 * delay),
        }
        for delay in (1, 2)
        for overrides in ({}, {"ticker": None}, {"bar_date": None})
    ]
    bars_df = store.bar_store_upsert(
        spark, write_market(tmp_path, raw_bars=history + dirty_rows * 2)
    )
    assert to_sorted_tuples(
        bars_df.where("deliveries > 1"), *BAR_KEY, "ingest_seq", "deliveries"
    ) == [
        (None, RUN_DATE, 51, 2),
        (None, RUN_DATE, 52, 2),
        ("A", None, 51, 2),
        ("A", None, 52, 2),
        ("A", RUN_DATE, 52, 5),
    ]
    assert store.bar_store_upsert(spark, write_market(tmp_path, raw_bars=[])).isEmpty()


def test_small_load_and_recent_read_prune_month_partitions(spark, tmp_path):
    history = markets.make_flat_series("A", 100)
    output_dir = f"{tmp_path}/out"
    store.bar_store_upsert(
        spark, write_market(tmp_path, raw_bars=history), output_dir=output_dir
    )
    # Corrupt the earlier month partitions so that any scan of them fails.
    older_files = list(
        Path(output_dir).glob("bar_store/*/_period=2025-0[1-5]-01/*.parquet")
    )
    for path in older_files:
        path.write_bytes(b"not Parquet")
    correction = markets.make_bar("A", RUN_DATE, 7.0, fetched_at=at(RUN_DATE, hour=12))
    data_dir = write_market(tmp_path, raw_bars=[*history, correction])
    bar_store = store.merge_daily_loads(
        read_table(spark, data_dir, "raw_bars"), output_dir
    )
    assert len(older_files) >= 4
    assert to_sorted_tuples(
        bar_store.read(since=F.lit(RUN_DATE)), "close_px", "deliveries"
    ) == [(7.0, 2)]


@pytest.mark.parametrize("whole_run", [False, True])
def test_failed_write_preserves_existing_rows(spark, rows, tmp_path, whole_run):
    def write(df):
        if whole_run:
            outputs.write_run_partition(df, str(tmp_path), RUN_DATE)
        else:
            dated_df = df.withColumn("day", F.lit(RUN_DATE))
            outputs.write_date_partitions(
                dated_df, str(tmp_path), "day", covered=[RUN_DATE]
            )

    write(rows(a=1))
    with pytest.raises(PySparkException):
        write(rows(a=2).withColumn("value", F.raise_error("lost").cast("int")))
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "name", "value") == [
        ("a", 1)
    ]


def test_indicator_refresh_matches_full_build_and_is_idempotent(
    spark, market, tmp_path
):
    first_run_df = store.indicator_refresh(spark, market, output_dir=str(tmp_path))
    indicator_store = store.open_indicator_store(spark, str(tmp_path))
    commits = indicator_store.log.commits()
    assert_tables_equal(
        store.indicator_refresh(spark, market, output_dir=str(tmp_path)), first_run_df
    )
    assert indicator_store.log.commits() == commits
    columns = [*BAR_KEY, *INDICATORS]
    assert_tables_equal(
        indicator_store.read().select(columns),
        run_sql("indicator_table", market).select(columns),
    )


def test_refresh_deletes_retracted_bar_and_rewrites_only_later_bars(spark, tmp_path):
    first_fetched_at = at(markets.FIRST_DOWNLOAD_DATE)
    bars = [
        {**row, "fetched_at": first_fetched_at}
        for row in markets.make_flat_series("A", 9)
    ]
    late_bars = [{**bars[0], "fetched_at": at(RUN_DATE)}]
    late_bars.append({**bars[-2], "close_px": None, "fetched_at": at(RUN_DATE)})
    changes_df = store.indicator_refresh(
        spark, write_market(tmp_path, raw_bars=bars + late_bars)
    )
    expected = [(bars[-2]["bar_date"], "delete"), (RUN_DATE, "update")]
    assert to_sorted_tuples(changes_df, "bar_date", "action") == expected


def test_refresh_counts_and_deduplicates_raw_bars_once(spark, market, monkeypatch):
    raw_df = read_table(spark, market, "raw_bars")
    counter = ReadCounter(spark)
    monkeypatch.setattr(store, "read_table", lambda *_: counter.watch(raw_df))
    monkeypatch.setattr("coilwatch.operators.bars.CROWDED_TICKER_ROWS", 250)
    assert_tables_equal(
        store.indicator_refresh(spark, market), run_sql("indicator_refresh", market)
    )
    # One scan each for counting, deduplicating skewed tickers, the initial build and the diff.
    assert counter.rows == 4 * raw_df.count()


def test_refresh_handles_null_keys_duplicates_and_empty_input(spark, tmp_path):
    # Synthetic bad data: null tickers, dates and fetch timestamps, with every row duplicated.
    day1, day2, day3 = markets.sessions(3)
    early_fetch = {"fetched_at": at(markets.FIRST_DOWNLOAD_DATE)}
    late_fetch = {"fetched_at": at(RUN_DATE)}
    bars = [
        markets.make_bar("A", day1, 1.0, **early_fetch),
        markets.make_bar("A", day2, 1.0, **early_fetch),
        markets.make_bar("A", day1, 1.0, bar_date=None, **early_fetch),
        markets.make_bar(None, day1, 1.0, **early_fetch),
        markets.make_bar(None, day1, 2.0, **late_fetch),
        markets.make_bar("A", day2, 1.0, volume=None, **late_fetch),
        markets.make_bar("A", day3, 1.0, fetched_at=None),
        markets.make_bar("A", date.max, 1.0, **late_fetch),
    ]
    duplicated_bars = [{**row, "ingest_seq": seq} for seq, row in enumerate(bars)] * 2
    changes_df = store.indicator_refresh(
        spark, write_market(tmp_path, raw_bars=duplicated_bars)
    )
    # If deleted bars were counted, the last bar would reach the five-bar minimum for a streak.
    assert to_sorted_tuples(
        changes_df, "ticker", "bar_date", "action", "vcp_streak"
    ) == [
        ("A", None, "delete", None),
        ("A", day2, "delete", None),
        ("A", day3, "insert", None),
        ("A", date.max, "insert", None),
    ]
    assert store.indicator_refresh(spark, write_market(tmp_path, raw_bars=[])).isEmpty()


@pytest.mark.parametrize("in_order", [True, False])
def test_incremental_membership_history_matches_full_build(
    spark, market, tmp_path, in_order
):
    files = read_rows(market, "constituent_files")
    files.sort(key=lambda file: (file["fetched_at"], file["file_id"]))
    if not in_order:
        Random(0).shuffle(files)
    for file_count in (9, 25, len(files), len(files)):
        data_dir = write_market(tmp_path, constituent_files=files[:file_count])
        intervals_df = membership_history(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_tables_equal(intervals_df, run_sql("membership_history", market))


def test_backfill_removes_signal_invalidated_by_correction(spark, tmp_path):
    bars = markets.make_flat_series(markets.BENCHMARK) + markets.make_breakout_series(
        "A.NS"
    )
    output_dir = f"{tmp_path}/out"
    signals_df = signal_history(
        spark, write_market(tmp_path, raw_bars=bars), output_dir=output_dir
    )
    assert to_sorted_tuples(signals_df, "ticker", "bar_date") == [("A.NS", RUN_DATE)]
    corrected_dir = write_market(
        tmp_path, raw_bars=[*bars, {**bars[-1], "volume": 1.0}]
    )
    assert signal_history(spark, corrected_dir, output_dir=output_dir).isEmpty()


def test_invalid_trades_are_quarantined_and_duplicates_dropped(spark, tmp_path):
    now = at(RUN_DATE)
    trades = [(1, 10.0, 5, 0), (1, 10.0, 5, 9), (2, None, 5, 0), (3, 11.0, 0, 0)]
    ticks = markets.make_rows(
        "trade_ticks",
        [
            (trade_id, "A", now, price, qty, now + timedelta(delay))
            for trade_id, price, qty, delay in trades
        ],
    )
    data_dir = write_market(tmp_path, trade_ticks=ticks)
    for _ in range(2):
        bars_df = ticks_to_daily_bars(spark, data_dir, output_dir=f"{data_dir}/out")
    assert to_sorted_tuples(bars_df, "volume", "trades") == [(5, 1)]
    quarantined_df = spark.read.parquet(f"{data_dir}/out/quarantined_ticks")
    assert to_sorted_tuples(quarantined_df, "trade_id", "reason") == [
        (2, "invalid_price"),
        (3, "invalid_qty"),
    ]
    next_day_ticks = [
        {**tick, "traded_at": now + timedelta(days=1)} for tick in ticks[:1]
    ]
    write_market(tmp_path, trade_ticks=next_day_ticks)
    ticks_to_daily_bars(spark, data_dir, output_dir=f"{data_dir}/out")
    assert spark.read.parquet(f"{data_dir}/out/quarantined_ticks").count() == 2
