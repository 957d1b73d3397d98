"""Streaming jobs that raise intraday alerts when live trades cross a level set by earlier bars."""

from abc import abstractmethod
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilwatch.functions.times import date_constant, time_bucket
from coilwatch.operators import skew, trades
from coilwatch.operators.series import rolling_max, rolling_sum, cumulative_window
from coilwatch.operators.trades import TRADE_ORDER, TRADING_DAY_KEY
from coilwatch.plans import inputs
from coilwatch.session import stage
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.stored import StoredTable
from coilwatch.sources.tables import get_table_versions
from coilwatch.streaming.tape import TradeStream

_MINUTE = timedelta(minutes=1)
_LATE_TRADE_ALLOWANCE = timedelta(days=7)
_TRADE_SCHEMA = "ticker string, trade_date date, trade_id bigint, traded_at timestamp, price double, qty bigint"


class _CachedLevels(NamedTuple):
    rows: DataFrame
    since: date
    version: list


class LevelAlerts(TradeStream):
    """Base class for jobs that maintain at most one alert per ticker and day.

    Levels are computed on the first micro-batch and cached, covering its earliest trade date
    onward. They are recomputed only when the downloaded bars change or a trade predates the cache.
    """

    _known: _CachedLevels | None = None

    @abstractmethod
    def level(self) -> Column:
        """Return the level that a bar sets for subsequent days, or null if it sets none."""

    def levels_for(self, batch_df: DataFrame, min_date: date) -> DataFrame:
        """Return the ``level`` for each ticker and day in the micro-batch that has one."""
        version = get_table_versions(self.spark, self.data_dir, "raw_bars")
        if (
            not self._known
            or self._known.version != version
            or self._known.since > min_date
        ):
            since = min_date - min(_LATE_TRADE_ALLOWANCE, min_date - date.min)
            levels = trades.compute_price_levels(
                inputs.bars(self.spark, self.data_dir), self.level()
            )
            active_levels = stage(
                levels.where(F.col("valid_until") >= date_constant(since))
            )
            self._known = _CachedLevels(active_levels, since, version)
        return trades.join_price_levels(
            batch_df.select(*TRADING_DAY_KEY).distinct(), self._known.rows
        )


class ResistanceCrosses(LevelAlerts):
    """Maintains the ``resistance_alerts`` table.

    The first crossing is a min aggregate, which tolerates duplicates and late trades. No watermark
    or streaming state is needed: an earlier trade simply replaces the stored alert.
    """

    keeps_state = False

    @cached_property
    def alerts(self) -> StoredTable:
        """The first trade above resistance, per ticker and day."""
        schema = f"{_TRADE_SCHEMA}, resistance double, within_chase boolean"
        return self.stored(
            "resistance_alerts", schema, *TRADING_DAY_KEY, by_day="trade_date"
        )

    def level(self) -> Column:
        resistance = rolling_max("high_px", self.settings.spans.resistance_bars)
        return F.when(resistance > 0, resistance)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trades.filter_valid_ticks(stream)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        (min_date,) = batch_df.agg(F.min("trade_date")).first()
        price, level = F.col("price"), F.col("level")
        within_chase = price <= level * self.settings.thresholds.chase_limit
        crossings = (
            skew.salted_join(
                batch_df.distinct(),
                self.levels_for(batch_df, min_date),
                TRADING_DAY_KEY,
            )
            .where(price > level)
            .withColumns({"resistance": level, "within_chase": within_chase})
        )
        self.alerts.merge(label, crossings, _get_first_per_trading_day)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("qty")


class VolumeAlerts(LevelAlerts):
    """Maintains ``volume_alerts`` without sorting a full day of trades for a high-volume ticker.

    Per-minute volumes identify the minute in which the threshold is crossed, and only that minute's
    trades are sorted. A new trade can only move an alert earlier, and only if it precedes the
    alert, so alerts before a micro-batch's first trade are not recomputed.
    """

    @cached_property
    def alerts(self) -> StoredTable:
        """The trade that crossed the volume threshold, per ticker and day."""
        schema = f"{_TRADE_SCHEMA}, running_volume bigint, prior_volume double"
        return self.stored("volume_alerts", schema, *TRADING_DAY_KEY)

    @cached_property
    def tape(self) -> StoredTable:
        """All trades included in the volume totals."""
        return self.stored(
            "counted_trades", f"{_TRADE_SCHEMA}, minute bigint", by_day="trade_date"
        )

    @cached_property
    def minutes(self) -> StoredTable:
        """The volume added by each micro-batch, per ticker and minute."""
        schema = "ticker string, trade_date date, minute bigint, volume bigint"
        return self.stored("minute_volumes", schema, by_day="trade_date")

    def level(self) -> Column:
        return rolling_sum("volume", max(self.settings.spans.volume_bars - 1, 1))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        minute = time_bucket("traded_at", _MINUTE).alias("minute")
        self.tape.upsert(label, batch_df.select("*", minute))
        per_minute = batch_df.groupBy(*TRADING_DAY_KEY, minute).agg(
            *trades.trade_aggregates("volume")
        )
        self.minutes.upsert(label, per_minute)

        min_date, first_minute = batch_df.agg(
            F.min("trade_date"), F.min(minute)
        ).first()
        volumes_df = self.minutes.read(since=date_constant(min_date))
        crossing_minutes = self._deciding_minutes(
            volumes_df, self.levels_for(batch_df, min_date)
        )
        recent_df = self.tape.read(date_constant(min_date)).where(
            F.col("minute") >= first_minute
        )
        cumulative_df = skew.with_window_measures(
            recent_df.join(crossing_minutes, [*TRADING_DAY_KEY, "minute"]),
            TRADING_DAY_KEY,
            TRADE_ORDER,
            in_minute=skew.running_sum("qty"),
        )
        running_volume = F.col("volume_before") + F.col("in_minute")
        crossings = cumulative_df.where(self._passes(running_volume)).withColumns(
            {"running_volume": running_volume, "prior_volume": F.col("level")}
        )
        self.alerts.upsert(label, _get_first_per_trading_day(crossings))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("price", "qty")

    def _deciding_minutes(
        self, volumes_df: DataFrame, levels_df: DataFrame
    ) -> DataFrame:
        window = cumulative_window(
            Window.partitionBy(*TRADING_DAY_KEY).orderBy("minute")
        )
        before = F.col("volume_before")
        after = F.col("volume_before") + F.col("volume")
        return (
            volumes_df.groupBy(*TRADING_DAY_KEY, "minute")
            .agg(F.sum("volume").alias("volume"))
            .join(levels_df, list(TRADING_DAY_KEY))
            .withColumn("volume_before", F.sum("volume").over(window) - F.col("volume"))
            .where(self._passes(after) & ~self._passes(before))
        )

    def _passes(self, volume: Column) -> Column:
        """Check whether today's ``volume`` exceeds the volume threshold.

        The moving average includes today's volume, so the inequality is solved for that volume.
        """
        thresholds = self.settings.thresholds
        weight = self.settings.spans.volume_bars - thresholds.volume_multiple
        is_spike = volume * weight > F.col("level") * thresholds.volume_multiple
        return (volume > thresholds.volume_floor) & is_spike


def stream_resistance_crosses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Alert once per ticker and day, on the first live trade above its resistance."""
    return ResistanceCrosses(spark, data_dir, output_dir, settings).run(inbox, every)


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Alert on the trade that takes a ticker's cumulative daily volume above the threshold."""
    return VolumeAlerts(spark, data_dir, output_dir, settings).run(inbox, every)


def _get_first_per_trading_day(rows: DataFrame) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in (*TRADING_DAY_KEY, *TRADE_ORDER)
    ]
    first_trade = F.min(F.struct(*TRADE_ORDER, *value_cols)).alias("first")
    return (
        rows.groupBy(*TRADING_DAY_KEY)
        .agg(first_trade)
        .select(*TRADING_DAY_KEY, "first.*")
    )
