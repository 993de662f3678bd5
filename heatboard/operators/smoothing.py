"""Exponentially weighted moving averages, whose recursion cannot be expressed as a window frame."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from heatboard.functions import rolling
from heatboard.operators.indicators import (
    DEFAULT_PERIODS,
    IndicatorPeriods,
    bar_series_window,
)
from heatboard.schemas import BAR_KEY


def ewma(values: Column | str, alpha: float) -> Column:
    """Compute an array's EWMA, `previous + (value - previous) * alpha`, from its first non-null."""

    @arrow_udf("array<double>")
    def smooth(series: pa.Array) -> pa.Array:
        averages = series.flatten().to_numpy(zero_copy_only=False, writable=True)
        offsets = series.offsets.to_numpy() - series.offsets[0].as_py()
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each step is vectorized across all series in the batch.
        for step in range(1, lengths.max(initial=0)):
            indices = starts[lengths > step] + step
            previous = averages[indices - 1]
            value = averages[indices]
            averages[indices] = np.where(
                np.isnan(previous), value, previous + (value - previous) * alpha
            )
        return pa.ListArray.from_arrays(offsets, pa.array(averages, from_pandas=True))

    return smooth(values)


def with_ewma(
    bars: DataFrame, ewma_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add `bar_no` and an EWMA column for each `name: (source_column, alpha)` in `ewma_specs`.

    Each code's bars are collected into one array, which has at most one entry per trading day.
    """
    value_columns = [name for name in bars.columns if name not in BAR_KEY]
    history = sort_array(collect_list(struct("trade_date", *value_columns)))
    return (
        bars.groupBy("code")
        .agg(history.alias("bar"))
        .withColumns(
            {
                name: ewma(f"bar.{source_column}", alpha)
                for name, (source_column, alpha) in ewma_specs.items()
            }
        )
        .select("code", posexplode(arrays_zip("bar", *ewma_specs)))
        .select(
            "code",
            "col.bar.*",
            (col("pos") + 1).cast("long").alias("bar_no"),
            *(f"col.{name}" for name in ewma_specs),
        )
    )


def compute_emas(
    bars: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the exponential moving average `ema_<n>` of the close for each moving-average period."""
    ewma_specs = {f"ema_{n}": ("close_price", 2 / (n + 1)) for n in periods.averages}
    return with_ewma(bars.select(*BAR_KEY, "close_price"), ewma_specs).select(
        *BAR_KEY, "bar_no", "close_price", *ewma_specs
    )


def compute_wilder_rsi(bars: DataFrame, period: int = DEFAULT_PERIODS.rsi) -> DataFrame:
    """Compute Wilder's RSI: seed gain and loss with simple means, then smooth by `1 / period`."""
    series_window = bar_series_window()
    close_columns = rolling.lag_column_names("close_price", 2)
    n_changes = col(rolling.ROW_NO) - 1

    def seed_with_mean(change: Column) -> Column:
        initial_mean = (
            F.sum(change).over(rolling.cumulative_window(series_window)) / period
        )
        return when(n_changes == period, initial_mean).when(n_changes > period, change)

    gain, loss = (
        seed_with_mean(expr(change))
        for (change,) in rolling.gains_and_losses(close_columns)
    )
    price_changes = bars.withColumns(
        rolling.build_lag_columns(series_window, close_columns)
    ).select(*BAR_KEY, gain.alias("rise"), loss.alias("fall"))
    rsi = try_divide(100 * col("avg_gain"), col("avg_gain") + col("avg_loss"))
    return with_ewma(
        price_changes,
        {"avg_gain": ("rise", 1 / period), "avg_loss": ("fall", 1 / period)},
    ).select(*BAR_KEY, "avg_gain", "avg_loss", rsi.alias("rsi"))
