"""Moving averages, RSI, Bollinger bands and volume ratio for any number of price series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag

from heatboard.functions import rolling
from heatboard.functions.numeric import pct_change
from heatboard.schemas import SERIES_KEY

# Number of closes buffered as lag columns. Longer averages are computed in blocks of this size.
MAX_BUFFERED_CLOSES = 25


@dataclass(frozen=True)
class IndicatorPeriods:
    """Window lengths in bars, and the standard deviation multiplier for the Bollinger bands."""

    averages: tuple[int, ...] = (5, 25, 75)
    rsi: int = 14
    band: int = 20
    band_reach: float = 2.0
    volume: int = 5

    @property
    def warmup(self) -> int:
        """Number of preceding bars required to compute all indicators for a bar."""
        return max(*self.averages, self.rsi + 1, self.band, self.volume) - 1


DEFAULT_PERIODS = IndicatorPeriods()


def bar_series_window(order_col: str = "trade_date") -> WindowSpec:
    """Return a time-ordered window per code. Partitions are bounded at one row per trading day."""
    return Window.partitionBy("code").orderBy(order_col)


def record_series_window() -> WindowSpec:
    """Return a date-ordered window over the current records of each universe and code."""
    return Window.partitionBy(*SERIES_KEY).orderBy("trade_date")


def with_moving_averages(
    bars: DataFrame,
    close_lags: rolling.Terms,
    window: WindowSpec,
    lengths: Sequence[int],
    sums: rolling.PartialSums | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Add a moving average `ma_<n>` of `close_lags` per length, and `extra_cols` in the same pass.

    If all closes in a window are equal, that close is used directly to avoid floating-point error.
    `sums` holds the named partial sums referenced by `extra_cols`.
    """
    sums = sums or rolling.PartialSums()
    means = {f"ma_{n}": rolling.sma(close_lags, n, window, sums) for n in lengths}
    corrected_means = {
        f"ma_{n}": expr(f"if(_flat >= {n}, {close_lags[0]}, ma_{n})") for n in lengths
    }
    run_length = rolling.run_length(close_lags, window)
    sums_df = bars.withColumns(sums.columns())
    averages_df = sums_df.withColumns(
        {**means, **extra_cols, "_flat": run_length}
    ).withColumns(corrected_means)
    return averages_df.drop("_flat", *sums.columns())


def with_indicators(
    bars: DataFrame,
    window: WindowSpec | None = None,
    periods: IndicatorPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Add all moving averages, bands and indicators without rounding or dropping rows.

    `bars` must have one row per series and time step, with `trade_date`, `close_price` and
    `volume`. The added `window_start` is the date of the oldest bar that a row depends on. The
    computation takes two window passes that share the same partitioning and sort order.
    """
    window = window or bar_series_window()
    close_lags = rolling.lag_column_names(
        "close_price", max(MAX_BUFFERED_CLOSES, periods.band)
    )
    volume_lags = rolling.lag_column_names(
        "volume", min(MAX_BUFFERED_CLOSES, periods.volume)
    )
    lag_cols = rolling.build_lag_columns(window, close_lags, volume_lags)
    band_ma_col = f"ma_{periods.band}"
    volume_ma_col = f"volume_ma_{periods.volume}"
    sums = rolling.PartialSums()
    volume_terms = [f"double({name})" for name in volume_lags]
    avg_gain, avg_loss = rolling.avg_gain_loss(close_lags, periods.rsi, window, sums)
    window_cols = {
        "window_start": lag("trade_date", periods.warmup).over(window),
        "price_delta": rolling.price_delta(close_lags),
        "change_pct": pct_change(close_lags[0], close_lags[1]),
        "avg_gain": avg_gain,
        "avg_loss": avg_loss,
        "bb_std": col("_std"),
        volume_ma_col: rolling.sma(volume_terms, periods.volume, window, sums),
    }
    lower, upper = rolling.bollinger_bands(band_ma_col, "bb_std", periods.band_reach)
    derived_cols = {
        **{
            f"dev_{n}": rolling.ma_deviation("close_price", f"ma_{n}")
            for n in periods.averages
        },
        "rsi": rolling.rsi("avg_gain", "avg_loss"),
        "bb_mid": col(band_ma_col),
        "bb_upper": upper,
        "bb_lower": lower,
        "pct_b": rolling.percent_b("close_price", lower, upper),
        "volume_ratio": rolling.volume_ratio("volume", volume_ma_col),
    }
    lengths = [*periods.averages, periods.band]
    lagged_df = bars.withColumns(lag_cols).withColumn(
        "_std", rolling.rolling_std(close_lags[: periods.band])
    )
    averages_df = with_moving_averages(
        lagged_df, close_lags, window, lengths, sums, **window_cols
    )
    temp_cols = (
        lag_cols if periods.band in periods.averages else [*lag_cols, band_ma_col]
    )
    return averages_df.withColumns(derived_cols).drop("_std", *temp_cols)
