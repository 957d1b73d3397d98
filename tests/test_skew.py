"""Test that slicing and salting distribute skewed groups without changing results."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coilwatch.operators import skew
from coilwatch.operators.scans import assign_scans
from coilwatch.operators.series import cumulative_window, whole
from tests.markets import RUN_DATE, at
from tests.support import assert_tables_equal, to_sorted_tuples


@pytest.fixture
def rows(splitting_spark):
    """Return a skewed DataFrame with tied values and half of its rows in one group."""
    return splitting_spark.range(4_000).selectExpr(
        "id", "if(id % 2 = 0, 0, 1 + id % 301) as team", "pmod(hash(id), 500) as value"
    )


def test_sliced_windows_match_native_windows(rows):
    order_cols = ["value", "id"]
    window = Window.partitionBy("team").orderBy(*order_cols)
    sliced_df = skew.with_window_measures(
        rows,
        ["team"],
        order_cols,
        place=skew.row_number(),
        size=skew.group_size(),
        running=skew.running_sum("value"),
        previous=skew.previous(F.col("id")),
        following=skew.following(F.col("id")),
    )
    native_cols = {
        "place": F.row_number().over(window).cast("bigint"),
        "size": F.count("*").over(whole(window)),
        "running": F.sum("value").over(cumulative_window(window)),
        "previous": F.lag("id").over(window),
        "following": F.lead("id").over(window),
    }
    assert_tables_equal(
        sliced_df.select(*rows.columns, *native_cols), rows.withColumns(native_cols)
    )


def test_ties_have_same_rank_across_slices(rows):
    ranked_df = skew.with_window_measures(
        rows, ["team"], [-F.col("value")], rank=skew.rank()
    )
    native_rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    assert to_sorted_tuples(ranked_df, "id", "rank") == to_sorted_tuples(
        rows.select("id", native_rank)
    )


def test_skewed_group_is_split_into_slices(rows):
    sliced_df = skew.SlicedGroups.of(rows, ["team"], ["id"]).rows.where("team = 0")
    slice_sizes = [
        size
        for (size,) in to_sorted_tuples(sliced_df.groupBy("_slice").count(), "count")
    ]
    assert sum(slice_sizes) == 2_000
    assert max(slice_sizes) < 800


def test_median_flag_yields_exact_median(rows):
    with_nulls_df = rows.withColumn("value", F.expr("if(id % 7 = 0, null, value)"))
    median_rows_df = skew.with_median_flag(with_nulls_df, ["team"], "value").where(
        "is_middle"
    )
    assert_tables_equal(
        median_rows_df.groupBy("team").agg(F.avg("value").alias("median")),
        with_nulls_df.groupBy("team").agg(F.median("value").alias("median")).dropna(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    small_df = rows.sparkSession.range(300).selectExpr(
        "id % 150 as team", "id as other"
    )
    assert_tables_equal(
        skew.salted_join(rows, small_df, ["team"], how, fan_out=2),
        rows.join(small_df, "team", how),
    )


def test_assign_scans_matches_sequential_reference_for_continuously_active_chat(spark):
    rng = Random(0)
    requests = [
        (
            update_id,
            "busy" if update_id % 50 else "calm",
            at(RUN_DATE, second=rng.randrange(20_000)),
        )
        for update_id in range(5_000)
    ]
    expected, latest_scans = [], {}
    for update_id, chat_id, sent_at in sorted(
        requests, key=lambda request: (request[2], request[0])
    ):
        if chat_id not in latest_scans or sent_at - latest_scans[chat_id][
            1
        ] >= timedelta(seconds=60):
            latest_scans[chat_id] = (update_id, sent_at)
        expected.append((update_id, latest_scans[chat_id][0]))
    requests_df = spark.createDataFrame(
        requests, "update_id bigint, chat_id string, sent_at timestamp"
    )
    assert to_sorted_tuples(
        assign_scans(requests_df), "update_id", "served_by"
    ) == sorted(expected)


def test_request_burst_is_throttled_to_one_scan_per_minute(spark):
    requests_df = spark.range(400_000).selectExpr(
        "id as update_id", "'busy' as chat_id", "timestamp_micros(id * 1000) as sent_at"
    )
    request_counts_df = assign_scans(requests_df).groupBy("served_by").count()
    assert to_sorted_tuples(request_counts_df) == [
        (n * 60_000, 60_000 if n < 6 else 40_000) for n in range(7)
    ]
