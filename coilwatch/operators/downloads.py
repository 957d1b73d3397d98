"""Parse wide-format downloads into bars and merge the batches of each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.operators import skew
from coilwatch.operators.bars import drop_blanks, with_finite_values
from coilwatch.session import materialize
from coilwatch.sources import wide_csv
from coilwatch.sources.tables import BAR_VALUES

_TYPICAL_DATES_PER_RUN = 500


def parse_wide_bars(downloads: DataFrame) -> DataFrame:
    """Unpivot wide-format files into cleaned bars per ``run_id`` and ``download_id``."""
    return drop_blanks(with_finite_values(wide_csv.unpivot_downloads(downloads)))


def merge_batches(downloads: DataFrame) -> DataFrame:
    """Build each run's full ticker-date grid, with the latest file's bar or nulls if missing."""
    dated_lines = wide_csv.parse_data_lines(downloads).where(
        F.col("bar_date").isNotNull()
    )
    dates = dated_lines.select("run_id", "bar_date").distinct()
    tickers = materialize(
        wide_csv.get_complete_tickers(downloads)
        .join(
            dated_lines.select(*wide_csv.FILE_KEY).distinct(),
            wide_csv.FILE_KEY,
            "left_semi",
        )
        .select("run_id", "ticker")
        .distinct()
    )
    join_keys = ["run_id", "ticker", "bar_date"]
    latest_values = [F.max_by(name, "download_id").alias(name) for name in BAR_VALUES]
    latest_download_id = F.max("download_id").alias("download_id")
    bars = (
        parse_wide_bars(downloads)
        .groupBy(*join_keys)
        .agg(latest_download_id, *latest_values)
    )
    grid = skew.salted_join(tickers, dates, ["run_id"], fan_out=_TYPICAL_DATES_PER_RUN)
    return grid.join(bars, join_keys, "left")
