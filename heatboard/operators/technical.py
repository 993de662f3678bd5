"""Per-series technical analysis beyond the exported indicators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    trunc,
    try_sum,
    when,
)

from heatboard.functions import rolling
from heatboard.functions.numeric import pct_change, round_scaled
from heatboard.functions.signals import STANDARD_THRESHOLDS, Thresholds
from heatboard.operators.export import DECIMALS
from heatboard.operators.indicators import (
    MAX_BUFFERED_CLOSES,
    DEFAULT_PERIODS,
    IndicatorPeriods,
    bar_series_window,
    with_moving_averages,
)
from heatboard.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 250

# Band width must fall below this fraction of the prior minimum, to ignore floating-point noise.
SQUEEZE_MARGIN = 0.999999


def sweep_rsi_periods(
    bars: DataFrame,
    periods: Sequence[int] = (7, 9, 14, 21, 28),
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Return the high and low counts and latest value of the rounded RSI per code and period."""
    window = bar_series_window()
    close_cols = rolling.lag_column_names("close_price", rolling.MAX_LAGGED_DELTAS + 1)
    averages = {}
    for n in periods:
        averages[f"gain_{n}"], averages[f"loss_{n}"] = rolling.avg_gain_loss(
            close_cols, n, window
        )
    period_structs = [
        expr(f"struct({n} AS period, gain_{n} AS gain, loss_{n} AS loss)")
        for n in periods
    ]
    return (
        bars.withColumns(rolling.build_lag_columns(window, close_cols))
        .withColumns(averages)
        .select(*BAR_KEY, inline(array(*period_structs)))
        .withColumn("rsi", round_scaled(rolling.rsi("gain", "loss"), DECIMALS["rsi"]))
        .groupBy("code", "period")
        .agg(
            count("rsi").alias("n_valid"),
            count_if(col("rsi") >= thresholds.rsi_high).alias("n_high"),
            count_if(col("rsi") <= thresholds.rsi_low).alias("n_low"),
            max_by("rsi", "trade_date").alias("latest_rsi"),
        )
    )


def find_crosses(
    bars: DataFrame, period_pairs: Sequence[tuple[int, int]] = ((5, 25), (25, 75))
) -> DataFrame:
    """Find bars where a fast SMA crosses above (`golden`) or below (`dead`) a slow SMA."""
    window = bar_series_window()
    periods = sorted({n for pair in period_pairs for n in pair})

    def detect_crossover(fast_n: int, slow_n: int) -> Column:
        fast = col(f"ma_{fast_n}")
        slow = col(f"ma_{slow_n}")
        prev_fast = col(f"was_{fast_n}")
        prev_slow = col(f"was_{slow_n}")
        is_golden_cross = (fast > slow) & (prev_fast <= prev_slow)
        is_dead_cross = (fast < slow) & (prev_fast >= prev_slow)
        return struct(
            lit(fast_n).alias("fast_n"),
            lit(slow_n).alias("slow_n"),
            when(is_golden_cross, "golden").when(is_dead_cross, "dead").alias("kind"),
            fast.alias("fast_ma"),
            slow.alias("slow_ma"),
        )

    close_cols = rolling.lag_column_names("close_price", MAX_BUFFERED_CLOSES)
    bars_with_lags = bars.withColumns(rolling.build_lag_columns(window, close_cols))
    return (
        with_moving_averages(bars_with_lags, close_cols, window, periods)
        .withColumns({f"was_{n}": lag(f"ma_{n}").over(window) for n in periods})
        .select(
            *BAR_KEY, inline(array(*(detect_crossover(*pair) for pair in period_pairs)))
        )
        .filter(isnotnull("kind"))
    )


def find_squeezes(
    bars: DataFrame,
    lookback_bars: int = 75,
    periods: IndicatorPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Find bars whose relative Bollinger band width is below that of all prior `lookback_bars`.

    `later_close` is the close one band period later and shows the breakout direction.
    """
    window = bar_series_window()
    close_cols = rolling.lag_column_names("close_price", periods.band)
    width_cols = rolling.lag_column_names("band_width", math.isqrt(lookback_bars) + 1)
    std = rolling.rolling_std(close_cols)
    mean = rolling.sma(close_cols, periods.band, window)
    width = 2 * periods.band_reach * std / mean
    prior_min = rolling.moving_min(width_cols[1:], lookback_bars, window)
    has_full_lookback = col(rolling.ROW_NO) >= periods.band + lookback_bars
    return (
        bars.withColumns(rolling.build_lag_columns(window, close_cols))
        .select(*BAR_KEY, "close_price", width.alias("band_width"))
        .withColumns(rolling.build_lag_columns(window, width_cols))
        .select(
            *BAR_KEY,
            "close_price",
            "band_width",
            when(has_full_lookback, prior_min).alias("prior_min"),
            lead("close_price", periods.band).over(window).alias("later_close"),
        )
        .filter(col("band_width") < SQUEEZE_MARGIN * col("prior_min"))
    )


def resample_weekly(
    bars: DataFrame, rsi_period: int = DEFAULT_PERIODS.rsi
) -> DataFrame:
    """Resample to one row per code and week (starting Monday), with weekly change and RSI."""
    window = bar_series_window("week_start")
    weekly_bars = bars.groupBy(
        "code", trunc("trade_date", "week").alias("week_start")
    ).agg(
        min_by("close_price", "trade_date").alias("first_close"),
        F.max("close_price").alias("high_close"),
        F.min("close_price").alias("low_close"),
        max_by("close_price", "trade_date").alias("last_close"),
        try_sum("volume").alias("volume"),
        count("*").cast("int").alias("n_bars"),
    )
    close_cols = rolling.lag_column_names("last_close", rsi_period + 1)
    gain, loss = rolling.avg_gain_loss(close_cols, rsi_period, window)
    return (
        weekly_bars.withColumns(rolling.build_lag_columns(window, close_cols))
        .withColumns(
            {"change_pct": pct_change(*close_cols[:2]), "gain": gain, "loss": loss}
        )
        .select(
            *weekly_bars.columns, "change_pct", rolling.rsi("gain", "loss").alias("rsi")
        )
    )


def summarise_risk(bars: DataFrame) -> DataFrame:
    """Compute each code's annualised volatility and its maximum drawdown with dates."""
    window = bar_series_window()
    full_window = rolling.unbounded_window(window)
    close = col("close_price")
    trade_date = col("trade_date")
    drawdown = col("drawdown")
    at_peak = close == col("peak")
    is_max_drawdown = (drawdown == F.max(drawdown).over(full_window)) & (drawdown > 0)
    volatility = stddev_samp("change") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        bars.withColumns(
            {
                "change": pct_change(close, lag(close).over(window)),
                "peak": F.max(close).over(rolling.cumulative_window(window)),
            }
        )
        .withColumn("drawdown", (1 - close / col("peak")) * 100)
        .withColumn("is_deepest", is_max_drawdown)
        .withColumn(
            "trough", F.min(when(col("is_deepest"), trade_date)).over(full_window)
        )
        .groupBy("code")
        .agg(
            count("*").alias("n_bars"),
            volatility.alias("volatility_pct"),
            F.max("drawdown").alias("max_drawdown_pct"),
            F.max(when(at_peak & (trade_date < col("trough")), trade_date)).alias(
                "peak_date"
            ),
            F.min("trough").alias("trough_date"),
            F.min(when(at_peak & (trade_date > col("trough")), trade_date)).alias(
                "recovery_date"
            ),
        )
    )
