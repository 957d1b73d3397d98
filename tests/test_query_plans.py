"""Test the physical plans of the jobs that process the most data."""

import math
import re

import pytest

from coilwatch.operators.bars import (
    CROWDED_TICKER_ROWS,
    clean_bars,
    deduplicate_hot_tickers,
)
from coilwatch.operators.history import (
    clean_history,
    build_close_charts,
    usable_history,
)
from coilwatch.operators.revisions import compute_indicator_changes
from coilwatch.operators.scorecard import last_bars
from coilwatch.operators.series import TASK_BYTES_CONF_KEY
from coilwatch.plans import inputs
from coilwatch.plans.indicators import (
    contraction_episodes,
    indicator_table,
    moving_average_crosses,
)
from coilwatch.plans.quality import tape_reconciliation
from coilwatch.plans.repairs import frozen_price_runs, suspected_splits
from coilwatch.plans.signals import gate_history, trailing_stop_exits
from coilwatch.plans.tuning import contraction_rule_variants
from coilwatch.session import stage
from coilwatch.sources.tables import read_downloaded_bars
from tests import markets
from tests.support import assert_tables_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def ticker_tasks(spark, plan_of, tmp_path):
    """Return a function listing a job's partition count per ticker shuffle, on input sized for 7 tasks."""
    market_path = tmp_path / "some bars"
    data_dir = markets.write_simple_market(market_path)
    session = spark.newSession()
    size_bytes = (market_path / "raw_bars.parquet").stat().st_size
    session.conf.set(TASK_BYTES_CONF_KEY, math.ceil(size_bytes / 7))
    shuffle_pattern = re.compile(r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)")
    return lambda job: [
        int(count) for count in shuffle_pattern.findall(plan_of(job(session, data_dir)))
    ]


@pytest.mark.parametrize("job", [indicator_table, contraction_episodes])
def test_indicators_deduplicate_map_side_and_shuffle_twice(
    spark, sample_market, plan_of, job
):
    plan = plan_of(job(spark, sample_market))
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan
    assert "Python" not in plan


def test_screen_pushes_down_date_filter_and_prunes_columns(
    spark, sample_market, plan_of
):
    latest_df = last_bars(
        clean_history(inputs.read_bar_deliveries(spark, sample_market))
    )
    assert plan_of(latest_df).count("Exchange") == 2
    formatted_plan = plan_of(latest_df, "formatted")
    assert "GreaterThanOrEqual(bar_date,2023-06-30)" in formatted_plan
    assert "open_px" not in formatted_plan


def test_unused_indicators_are_pruned(spark, sample_market, plan_of):
    assert "high_px" not in plan_of(
        moving_average_crosses(spark, sample_market), "formatted"
    )


def test_trailing_stop_exits_add_no_shuffle(spark, sample_market, plan_of):
    gates_plan = plan_of(gate_history(spark, sample_market))
    exits_plan = plan_of(trailing_stop_exits(spark, sample_market))
    assert exits_plan.count("Exchange") == gates_plan.count("Exchange")
    assert exits_plan.count("Join") == exits_plan.count("BroadcastHashJoin") == 1


def test_reconciliation_pushes_down_feed_date_filter(spark, sample_market, plan_of):
    formatted_plan = plan_of(tape_reconciliation(spark, sample_market), "formatted")
    assert "GreaterThanOrEqual(bar_date," in formatted_plan


@pytest.mark.parametrize("job", [frozen_price_runs, suspected_splits])
def test_anomaly_detection_partitions_scale_with_input_size(ticker_tasks, job):
    assert ticker_tasks(job) == [7]


def test_cleaning_comparing_and_refreshing_share_one_shuffle(spark, plan_of, tmp_path):
    raw_df = read_downloaded_bars(spark, markets.write_simple_market(tmp_path))
    recomputed_df, _ = compute_indicator_changes(stage(clean_bars(raw_df)), raw_df)
    assert plan_of(recomputed_df).count("Exchange") == 1


def test_only_hot_tickers_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = markets.make_flat_series(markets.BENCHMARK, 2) * CROWDED_TICKER_ROWS
    data_dir = markets.write_market(
        tmp_path, raw_bars=duplicates + markets.make_flat_series("A", 3) * 2
    )
    raw_df = read_downloaded_bars(spark, data_dir)
    deduplicated_df = deduplicate_hot_tickers(raw_df)
    assert deduplicated_df.count() == 2 + 6
    assert_tables_equal(clean_bars(deduplicated_df), clean_bars(raw_df))


@pytest.mark.parametrize(
    ("job", "tasks"),
    [
        (contraction_rule_variants, [7, 2]),
        (gate_history, [7, 2]),
        (indicator_table, [7]),
    ],
)
def test_indicator_partitions_scale_with_input_size(ticker_tasks, job, tasks):
    # The second shuffle contains only the benchmark's trading calendar.
    assert ticker_tasks(job) == tasks


def test_chart_partitions_scale_with_input_size(ticker_tasks):
    def build_charts(session, data_dir):
        return build_close_charts(
            usable_history(inputs.read_bar_deliveries(session, data_dir)), 90
        )

    assert ticker_tasks(build_charts) == [7]
