"""Streaming aggregations of the live trade feed: daily bars, sliding windows and sessions."""

from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.times import to_micros, shift_timestamp, utc_date
from coilwatch.operators import trades
from coilwatch.sources.stored import StoredTable
from coilwatch.streaming.runner import StreamJob

# Spark drops a row that lies exactly on the watermark, so add a margin to the maximum delay.
_WATERMARK = f"{(trades.MAX_DELAY + timedelta(seconds=1)).total_seconds():.0f} seconds"
# Spark's watermark starts at the Unix epoch and drops earlier rows. Shift event time forward by
# enough whole days that even timestamps in year 1 fall after the epoch.
_WATERMARK_CLOCK_OFFSET = timedelta(days=730_000)


def deduplicate_on_time_trades(ticks: DataFrame) -> DataFrame:
    """Drop late, invalid and duplicate trades from a stream, keeping about an hour of state.

    Arrival time is also watermarked, on a branch that emits no rows. Spark uses the minimum of
    the two watermarks, so a future-dated trade cannot cause on-time trades to be dropped as late.
    """
    valid_ticks = trades.filter_valid_ticks(ticks.where(~trades.is_late()))
    shifted_ticks = valid_ticks.withColumn(
        "clock", shift_timestamp("traded_at", _WATERMARK_CLOCK_OFFSET)
    )
    arrival_watermark = (
        ticks.select(
            shift_timestamp("received_at", _WATERMARK_CLOCK_OFFSET).alias("clock")
        )
        .withWatermark("clock", _WATERMARK)
        .where(F.col("clock").isNull())
    )
    return (
        shifted_ticks.withWatermark("clock", _WATERMARK)
        .unionByName(arrival_watermark, allowMissingColumns=True)
        .dropDuplicates([*trades.TRADE_KEY, "clock"])
    )


class TradeStream(StreamJob):
    """Base class for trade feed jobs. Input files must arrive in ``received_at`` order."""

    table = "trade_ticks"
    arrival = "received_at"
    keeps_state = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_on_time_trades(stream)


class DailyBars(TradeStream):
    """Upserts bars into ``live_bars`` and appends late and invalid rows to ``rejected_ticks``."""

    output_mode = "update"

    @cached_property
    def bars(self) -> StoredTable:
        """Output table with one bar per ticker and day."""
        schema = (
            "ticker string, bar_date date, open_px double, high_px double, low_px double, "
            "close_px double, volume bigint, trades bigint"
        )
        return self.stored("live_bars", schema, "ticker", "bar_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_groups = deduplicate_on_time_trades(stream).groupBy(
            "ticker", F.window("clock", "1 day")
        )
        bar_date = utc_date(shift_timestamp("window.start", -_WATERMARK_CLOCK_OFFSET))
        return daily_groups.agg(*trades.trade_aggregates()).withColumn(
            "bar_date", bar_date
        )

    def side_outputs(self, stream: DataFrame) -> Mapping[str, DataFrame]:
        reason = F.when(trades.is_late(), "late").otherwise(trades.invalid_reason())
        return {
            "rejected_ticks": stream.withColumn("reason", reason).dropna(
                subset="reason"
            )
        }

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.bars.upsert(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self.bars.read()


class SlidingActivity(TradeStream):
    """Upserts sliding-window aggregates into ``activity``, including windows still open."""

    output_mode = "update"
    length = "15 minutes"
    step = "5 minutes"

    @cached_property
    def intervals(self) -> StoredTable:
        """Output table with one row per ticker and non-empty window."""
        schema = (
            "ticker string, interval_start timestamp, trades bigint, volume bigint, "
            "high_px double, vwap double"
        )
        return self.stored("activity", schema, "ticker", "interval_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_on_time_trades(stream)
            .groupBy("ticker", F.window("clock", self.length, self.step))
            .agg(*trades.trade_aggregates("trades", "volume", "high_px", "vwap"))
            .withColumn(
                "interval_start",
                shift_timestamp("window.start", -_WATERMARK_CLOCK_OFFSET),
            )
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.intervals.upsert(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self.intervals.read()


class TradingSessions(TradeStream):
    """Updates ``spells`` by merging new trades with stored sessions within the session gap.

    Spark's built-in session windows would emit a session only after it closes, and would send
    all trades of a hot ticker to a single task.
    """

    @cached_property
    def spells(self) -> StoredTable:
        """Output table with one row per session, open or closed."""
        schema = (
            "ticker string, first_trade_at timestamp, last_trade_at timestamp, trades bigint, "
            "volume bigint"
        )
        return self.stored(
            "spells", schema, "ticker", "last_trade_at", by_day="last_trade_at"
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        (earliest_micros,) = batch_df.agg(F.min(F.unix_micros("traded_at"))).first()
        lookback_start = F.timestamp_micros(
            F.lit(earliest_micros - to_micros(trades.SESSION_GAP))
        )
        recent_sessions = self.spells.read(since=lookback_start)
        merged = trades.merge_into_sessions(
            recent_sessions.unionByName(trades.aggregate_time_buckets(batch_df))
        )
        self.spells.upsert(batch_label, merged, remove=recent_sessions)

    def result(self) -> DataFrame:
        return self.spells.read()


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Build daily bars from live trades, rejecting trades that arrive over an hour late."""
    return DailyBars(spark, data_dir, output_dir).run(input_dir, trigger_interval)


def stream_sliding_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Compute volume and VWAP per ticker over 15-minute windows that slide every 5 minutes."""
    return SlidingActivity(spark, data_dir, output_dir).run(input_dir, trigger_interval)


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    input_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Sessionize each ticker's trades on gaps over 30 minutes to expose halts and feed outages."""
    return TradingSessions(spark, data_dir, output_dir).run(input_dir, trigger_interval)
