"""Update the scorecard incrementally as new, late and corrected bars arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coilwatch.functions.times import date_constant
from coilwatch.operators.bars import BAR_KEY, clean_bars, is_blank
from coilwatch.operators.gates import GATE_FLAGS
from coilwatch.operators.history import (
    in_history_window,
    history_start_date,
    with_origin,
)
from coilwatch.operators.scorecard import judge, last_bars
from coilwatch.plans.store import bar_store, merge_load
from coilwatch.session import materialize, stage
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.stored import StoredTable
from coilwatch.sources.tables import BAR_VALUES, read_downloaded_bars
from coilwatch.streaming.runner import StreamJob

_LAST_BAR_SCHEMA = (
    "run_date date, ticker string, bars bigint, bar_date date, close_px double, volume double, "
    "sma_50 double, sma_200 double, prior_atr_10 double, prior_atr_50 double, vcp_streak int, "
    "vol_sma_20 double, resistance_50 double, return_50d double"
)
_SCORECARD_SCHEMA = (
    "ticker string, bar_date date, close_px double, return_50d double, "
    + "benchmark_return_50d double, "
    + "".join(f"{flag} boolean, " for flag in GATE_FLAGS)
    + "gates_passed int, ready boolean, passes boolean"
)


class Rescreen(StreamJob):
    """Maintains ``bar_store``, ``last_bars`` and ``scorecard``; files may arrive out of order.

    Indicators are recomputed only for the tickers in a micro-batch. The gates are then evaluated on
    every ticker's latest bar, because a benchmark bar affects all tickers' results. Each run date
    has its own ``last_bars`` and ``scorecard`` tables, initialized from all stored bars.
    """

    table = "raw_bars"
    arrival = "fetched_at"

    @cached_property
    def bars(self) -> StoredTable:
        """The latest version of every bar."""
        return bar_store(self.spark, self.folder)

    @cached_property
    def latest(self) -> StoredTable:
        """The latest bar and indicators for every eligible ticker."""
        return self.stored(
            f"last_bars/{self.settings.run_date}", _LAST_BAR_SCHEMA, "ticker"
        )

    @cached_property
    def scorecard(self) -> StoredTable:
        """The screening result for every eligible equity."""
        return self.stored(f"scorecard/{self.settings.run_date}", _SCORECARD_SCHEMA)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        metrics = Observation()
        tickers = stage(
            batch_df.observe(metrics, self.bars.extent()).select("ticker").distinct()
        )
        merge_load(self.bars, label, batch_df, metrics.get["extent"])
        if self.latest.labels():
            history = self._history().join(tickers, "ticker", "left_semi")
            self.latest.upsert(label, last_bars(history, self.settings), remove=tickers)
        else:
            self.latest.replace(label, last_bars(self._history(), self.settings))
        self.scorecard.replace(label, judge(self.latest.read(), self.settings))

    def result(self) -> DataFrame:
        """Return the stored scorecard, or compute it if the run date has no committed batch yet."""
        if self.scorecard.labels():
            return self.scorecard.read()
        latest_bars = materialize(last_bars(self._history(), self.settings))
        return judge(latest_bars, self.settings).select(*self.scorecard.columns)

    def _history(self) -> DataFrame:
        """Return the cleaned stored and retry bars within the history window.

        Bar versions are deduplicated using the shuffle and sort order that ``last_bars`` already
        needs. Compaction bounds the number of versions, so no ticker becomes a hot key.
        """
        start_date = date_constant(
            history_start_date(self.settings.run_date, self.settings)
        )
        stored_df = self.bars.versions(start_date).where(
            in_history_window(self.settings)
        )
        retry_df = self._retried.withColumn("_step", F.lit(0))
        window = Window.partitionBy("ticker", "origin").orderBy(
            F.desc("bar_date"), F.desc("_step")
        )
        return (
            with_origin(stored_df.select(*retry_df.columns), retry_df)
            .repartition("ticker")
            .withColumn(
                "replaced", F.lag("bar_date").over(window).eqNullSafe(F.col("bar_date"))
            )
            .where(~F.col("replaced") & ~is_blank())
            .drop("replaced", "_step")
        )

    @cached_property
    def _retried(self) -> DataFrame:
        retry_df = read_downloaded_bars(self.spark, self.data_dir, "retry_bars")
        return stage(
            clean_bars(retry_df.where(in_history_window(self.settings))).select(
                *BAR_KEY, *BAR_VALUES
            )
        )


def stream_rescreen(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Update the scorecard for one run date as new, late and corrected bars arrive."""
    return Rescreen(spark, data_dir, output_dir, settings).run(inbox, every)
