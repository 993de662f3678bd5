"""Rolling window expressions and technical indicator formulas.

Spark recomputes a sliding frame aggregate for every row, outside generated code. It is several
times faster to create lag columns once with `build_lag_columns` and apply plain arithmetic to
them. These functions take those columns as `lags`, a list of SQL expressions ordered newest to
oldest. Frames longer than the list are assembled from lagged blocks of the list's length.
Unlike a difference of cumulative sums, no result depends on a row outside its frame.

`window` is partitioned by the series key and ordered by time. Frames are row-based, so calendar
gaps are ignored, and a sum is null until its frame contains n non-null values.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from heatboard.functions.numeric import as_column, ratio_or_zero

ROW_NO = "_row_no"

# Each gain and loss adds a branch to the generated code, and the JVM does not JIT-compile methods
# over 8,000 bytes. Longer frames of price deltas are therefore split into blocks of this length.
MAX_LAGGED_DELTAS = 7

Terms = Sequence[str]
Fold = Callable[[Terms], str]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame that shares the sort order of the series' other windows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Fill nulls with the last non-null value, with no lookback limit."""
    return last(value, ignorenulls=True).over(cumulative_window(window))


def lag_column_names(column: str, depth: int) -> list[str]:
    """Return the column's name followed by names for its lags 1 through `depth - 1`."""
    return [column, *(f"_{column}_{offset}" for offset in range(1, depth))]


def build_lag_columns(window: WindowSpec, *lag_groups: Terms) -> dict[str, Column]:
    """Build the lag columns named by `lag_column_names`, plus `ROW_NO`, in one window pass."""
    lag_columns = {
        name: lag(column, offset).over(window)
        for column, *lag_names in lag_groups
        for offset, name in enumerate(lag_names, start=1)
    }
    return {**lag_columns, ROW_NO: row_number().over(window)}


class PartialSums:
    """A `Fold` that registers partial sums as `columns` to add alongside the lag columns.

    The window pass that lags the blocks then carries a few sums instead of every lag column.
    """

    def __init__(self) -> None:
        self._names: dict[str, str] = {}

    def __call__(self, terms: Terms) -> str:
        return self._names.setdefault(" + ".join(terms), f"_sum_{len(self._names)}")

    def columns(self) -> dict[str, Column]:
        """Return the partial sums registered so far, keyed by column name."""
        return {name: expr(sum_expr) for sum_expr, name in self._names.items()}


def _block_aggregates(
    lags: Terms, n: int, window: WindowSpec, agg_fn: Fold
) -> list[Column]:
    """Aggregate an n-row frame in blocks: the newest rows first, then full lagged blocks."""
    head_size = n % len(lags) or len(lags)
    offsets = range(head_size, n, len(lags))
    block = expr(agg_fn(lags))
    return [
        expr(agg_fn(lags[:head_size])),
        *(lag(block, k).over(window) for k in offsets),
    ]


def moving_sum(
    lags: Terms, n: int, window: WindowSpec, sum_fn: Fold = " + ".join
) -> Column:
    """Return the sum of the last n values."""
    return reduce(operator.add, _block_aggregates(lags, n, window, sum_fn))


def moving_min(lags: Terms, n: int, window: WindowSpec) -> Column:
    """Return the minimum of the last n values. Unlike the sums, this ignores nulls."""
    minima = _block_aggregates(
        lags, n, window, lambda terms: f"least(NULL, {', '.join(terms)})"
    )
    return least(lit(None), *minima)


def sma(lags: Terms, n: int, window: WindowSpec, sum_fn: Fold = " + ".join) -> Column:
    """Return the simple moving average of the last n values."""
    return moving_sum(lags, n, window, sum_fn) / n


def shifted_sums(lags: Terms) -> tuple[Column, Column]:
    """Return the sum and sum of squares of the differences from the newest value."""
    diffs = [f"({value} - {lags[0]})" for value in lags[1:]]
    return expr(" + ".join(diffs)), expr(
        " + ".join(f"{diff} * {diff}" for diff in diffs)
    )


def std_from_shifted_sums(total: Column, sum_squares: Column, n: int) -> Column:
    """Compute the sample standard deviation of n values from their `shifted_sums`."""
    return sqrt((n * sum_squares - total * total) / (n * (n - 1)))


def rolling_std(lags: Terms) -> Column:
    """Return the sample standard deviation of `lags`; exactly 0 if all values are equal.

    Shifting by one of the values avoids precision loss at high price levels.
    """
    return std_from_shifted_sums(*shifted_sums(lags), len(lags))


def run_length(lags: Terms, window: WindowSpec) -> Column:
    """Count consecutive equal values through the current row. Nulls never compare equal."""
    run_start = expr(f"if({lags[0]} = {lags[1]}, 0, {ROW_NO})")
    return col(ROW_NO) - F.max(run_start).over(cumulative_window(window)) + 1


def price_delta(closes: Terms) -> Column:
    """Return the difference from the previous close."""
    return expr(f"{closes[0]} - {closes[1]}")


def gains_and_losses(closes: Terms) -> tuple[Terms, Terms]:
    """Build SQL for close-to-close gain and loss magnitudes; opposite or null deltas count as 0."""
    diffs = [
        f"({close} - {previous})"
        for close, previous in pairwise(closes[: MAX_LAGGED_DELTAS + 1])
    ]
    return [f"greatest(0D, {diff})" for diff in diffs], [
        f"greatest(0D, -{diff})" for diff in diffs
    ]


def avg_gain_loss(
    closes: Terms, n: int, window: WindowSpec, sum_fn: Fold = " + ".join
) -> tuple[Column, Column]:
    """Return the simple averages of the last n gains and losses. Both are null before row n."""
    gain, loss = (sma(terms, n, window, sum_fn) for terms in gains_and_losses(closes))
    is_frame_full = col(ROW_NO) >= n
    return when(is_frame_full, gain), when(is_frame_full, loss)


def rsi(gain: Column | str, loss: Column | str) -> Column:
    """Compute the relative strength index: 100 with only gains, null with no gains or losses."""
    gain, loss = as_column(gain), as_column(loss)
    return when(loss > 0, 100 - 100 / (1 + try_divide(gain, loss))).when(
        gain > 0, 100.0
    )


def ma_deviation(close: Column | str, mean: Column | str) -> Column:
    """Return the percentage deviation of the close from its moving average."""
    return try_divide(as_column(close) - as_column(mean), mean) * 100


def bollinger_bands(
    mean: Column | str, std: Column | str, k: float
) -> tuple[Column, Column]:
    """Return the lower and upper Bollinger Bands, `k` standard deviations from the mean."""
    mean = as_column(mean)
    half_width = as_column(std) * k
    return mean - half_width, mean + half_width


def percent_b(close: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """Compute Bollinger %B: 0 at the lower band, 1 at the upper, and 0 if the bands are equal."""
    lower = as_column(lower)
    return ratio_or_zero(as_column(close) - lower, as_column(upper) - lower)


def volume_ratio(volume: Column | str, mean_volume: Column | str) -> Column:
    """Return the ratio of volume to its moving average, or 0 if the average is 0."""
    return ratio_or_zero(volume, mean_volume)
