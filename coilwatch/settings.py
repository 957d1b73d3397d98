"""Screening parameters and their defaults. Jobs accept these settings as arguments."""

from dataclasses import astuple, dataclass
from datetime import date, timedelta, timezone

DEFAULT_LIST = "main"
EXCHANGE_SUFFIX = ".NS"
CHART_BARS = 90

# The daily run starts at 16:00 India time, half an hour after market close.
INDIA_TIME = timezone(timedelta(hours=5, minutes=30), "IST")
RUN_START_UTC = timedelta(hours=10, minutes=30)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds applied by the screening gates."""

    volume_multiple: float = 1.5
    chase_limit: float = 1.08
    volume_floor: int = 1_000_000
    min_streak: int = 3


@dataclass(frozen=True)
class Spans:
    """Indicator windows in bars. Columns such as ``sma_50`` keep their names when these change."""

    fast_mean_bars: int = 50
    slow_mean_bars: int = 200
    fast_range_bars: int = 10
    slow_range_bars: int = 50
    streak_bars: int = 5
    volume_bars: int = 20
    resistance_bars: int = 50
    return_bars: int = 50

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"every span needs at least one bar: {self}")
        if min(self.fast_range_bars, self.slow_range_bars) < 2:
            raise ValueError(f"a true-range average needs at least two bars: {self}")


@dataclass(frozen=True)
class ScreenSettings:
    """Configuration for one screening run: the run date, history window and rules.

    To keep calls reproducible, the library never derives the run date from the system clock. Pass
    ``run_date`` explicitly, as the CLI does with today's date.
    """

    run_date: date = date(2025, 6, 30)
    benchmark: str = "^NSEI"
    history_months: int = 24
    min_bars: int = 210
    thresholds: Thresholds = Thresholds()
    spans: Spans = Spans()

    def __post_init__(self) -> None:
        if self.history_months < 1 or self.min_bars < 1:
            raise ValueError("history_months and min_bars must be positive")


DEFAULTS = ScreenSettings()
