"""Compare tickers with the benchmark, their peers, their industry and their indexes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.operators import skew
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.benchmark import benchmark_closes, equities, with_session_no
from coilwatch.operators.gates import with_metrics
from coilwatch.operators.membership import join_membership_intervals
from coilwatch.operators.series import (
    bar_no,
    ticker_window,
    earlier,
    lead_by_ticker,
    rolling_max,
    rolling_mean,
    cumulative_window,
    with_daily_returns,
)

STRENGTH_HIGH_SESSIONS = 50
RANK_GAIN_BARS = 20
BETA_PAIRS = 50

_TYPICAL_BARS_PER_TICKER = 500
_TYPICAL_SIGNALS_PER_TICKER = 5


def compute_breadth(indicators: DataFrame) -> DataFrame:
    """Count each day's advancers, decliners, closes above the slow SMA and new highs.

    The cumulative advance-decline line is computed after aggregation, so its unpartitioned window
    covers only one row per day.
    """
    close = F.col("close_px")
    advance_decline = F.sum(F.col("advancers") - F.col("decliners")).over(
        cumulative_window(Window.orderBy("bar_date"))
    )
    return (
        indicators.groupBy("bar_date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(close > F.col("previous_close")).alias("advancers"),
            F.count_if(close < F.col("previous_close")).alias("decliners"),
            F.count("sma_200").alias("with_sma_200"),
            F.count_if(close > F.col("sma_200")).alias("above_sma_200"),
            F.count_if(close > F.col("resistance_50")).alias("new_highs"),
        )
        .withColumn("advance_decline_line", advance_decline)
    )


def compute_strength_ranks(
    indicators: DataFrame, gain_bars: int = RANK_GAIN_BARS
) -> DataFrame:
    """Compute each bar's exact rank and percentile by trailing return within its date.

    A date partition contains the whole market, so large partitions are ranked in slices.
    """
    returns = indicators.select(*BAR_KEY, "return_50d").where(
        F.col("return_50d").isNotNull()
    )
    ranked = skew.with_window_measures(
        returns,
        ["bar_date"],
        [-F.col("return_50d")],
        peers=skew.group_size(),
        strength_rank=skew.rank(),
        not_weaker=skew.running_count_with_ties(),
    )
    weaker_count = F.col("peers") - F.col("not_weaker")
    return ranked.select(
        *returns.columns,
        "peers",
        "strength_rank",
        F.try_divide(100 * weaker_count, F.col("peers") - 1).alias("percentile"),
        (earlier("strength_rank", gain_bars) - F.col("strength_rank")).alias(
            "rank_gain"
        ),
    )


def compute_strength_line(
    bars: DataFrame, benchmark: str, high_sessions: int = STRENGTH_HIGH_SESSIONS
) -> DataFrame:
    """Compute each ticker's close as a percentage of the benchmark close, per session.

    Covers every session from the ticker's first bar to its last. Gaps are forward-filled by
    repeating each bar until the next one.
    """
    valid_bars = bars.where(F.col("close_px") > 0)
    benchmark_bars = benchmark_closes(valid_bars, benchmark)
    calendar = benchmark_bars.selectExpr(
        "session_no", "bar_date", "close_px as benchmark_close"
    )
    return (
        with_session_no(equities(valid_bars, benchmark), benchmark_bars)
        .withColumn("first_no", F.expr("if(on_session, session_no, session_no + 1)"))
        .withColumn("last_no", F.coalesce(lead_by_ticker("first_no") - 1, "session_no"))
        .where(F.col("first_no") <= F.col("last_no"))
        .select(
            "ticker",
            "close_px",
            F.col("bar_date").alias("closed_on"),
            F.explode(F.sequence("first_no", "last_no")).alias("session_no"),
        )
        .join(F.broadcast(calendar), "session_no")
        .select(
            *BAR_KEY,
            "close_px",
            (F.col("closed_on") < F.col("bar_date")).alias("carried"),
            (100 * F.col("close_px") / F.col("benchmark_close")).alias("strength"),
        )
        .withColumn("strength_high_50", rolling_max("strength", high_sessions, skip=1))
    )


def compute_betas(
    bars: DataFrame, benchmark: str, window_size: int = BETA_PAIRS
) -> DataFrame:
    """Compute rolling beta and alpha by regressing ticker returns on same-day benchmark returns.

    Both are null when the benchmark return is constant over the window. This is detected from when
    it last changed, because a variance computed from floating-point sums may not be exactly zero.
    """
    benchmark_bars = bars.where(F.col("ticker") == benchmark).selectExpr(
        "bar_date", "close_px as level"
    )
    joined = equities(bars, benchmark).join(
        F.broadcast(benchmark_bars), "bar_date", "left"
    )
    moments = {"x": "market", "y": "own", "xx": "market * market", "xy": "market * own"}
    change_bar_no = F.when(F.col("market") != earlier("market"), bar_no())
    has_variance = (
        F.max(change_bar_no).over(cumulative_window(ticker_window()))
        > bar_no() - window_size + 1
    )
    return (
        with_daily_returns(joined, own="close_px", market="level")
        .dropna(subset=["own", "market"])
        .select(
            *BAR_KEY,
            has_variance.alias("varies"),
            *(
                rolling_mean(expr, window_size).alias(name)
                for name, expr in moments.items()
            ),
        )
        .where("x is not null")
        .withColumn(
            "beta", F.expr("if(varies, try_divide(xy - x * y, xx - x * x), null)")
        )
        .selectExpr(*BAR_KEY, "beta", "y - beta * x as alpha")
    )


def summarize_industries(scores: DataFrame, industry_lookup: DataFrame) -> DataFrame:
    """Return each industry's ready, trending and breakout counts, median strength and leader."""
    members = (
        with_metrics(scores.where("ready"))
        .join(industry_lookup, "ticker", "left")
        .fillna("unknown", ["industry"])
        .select(
            "industry",
            "ticker",
            "trend_ok",
            "passes",
            "return_50d",
            "relative_strength",
        )
    )
    return (
        skew.with_median_flag(members, ["industry"], "relative_strength")
        .groupBy("industry")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if("trend_ok").alias("trending"),
            F.count_if("passes").alias("breakouts"),
            F.avg(F.when(F.col("is_middle"), F.col("relative_strength"))).alias(
                "median_strength"
            ),
            F.min_by("ticker", F.struct(-F.col("return_50d"), "ticker")).alias(
                "leader"
            ),
        )
    )


def compute_equal_weight_levels(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute daily equal-weight index returns and levels (base 100) from point-in-time members."""
    returns = (
        with_daily_returns(bars, gain="close_px").select(*BAR_KEY, "gain").dropna()
    )
    index_window = cumulative_window(
        Window.partitionBy("index_name").orderBy("bar_date")
    )
    return (
        join_membership_intervals(memberships, returns, _TYPICAL_BARS_PER_TICKER)
        .where("member_then")
        .groupBy("index_name", "bar_date")
        .agg(F.count("*").alias("members"), F.avg("gain").alias("return_pct"))
        .withColumn(
            "level", 100 * F.product(1 + F.col("return_pct") / 100).over(index_window)
        )
    )


def assign_signals_to_indexes(signals: DataFrame, memberships: DataFrame) -> DataFrame:
    """Map each signal to every index its ticker was in on the signal date or is in currently."""
    strengths = with_metrics(signals).select(*BAR_KEY, "relative_strength")
    return (
        join_membership_intervals(memberships, strengths, _TYPICAL_SIGNALS_PER_TICKER)
        .where("member_then or member_now")
        .groupBy("index_name", *BAR_KEY)
        .agg(
            F.bool_or("member_then").alias("member_then"),
            F.bool_or("member_now").alias("member_now"),
            F.max("relative_strength").alias("relative_strength"),
        )
    )
