"""Detect splits that a feed left unadjusted and back-adjust the price history."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from heatboard.functions.numeric import finite_or_null
from heatboard.functions.rolling import cumulative_window, unbounded_window
from heatboard.operators.indicators import bar_series_window
from heatboard.operators.quality import JUMP_FACTOR
from heatboard.operators.versions import dedup_latest
from heatboard.schemas import BAR_KEY

COMMON_SPLIT_FACTORS = (2, 3, 4, 5, 10)


def get_current_splits(notices: DataFrame) -> DataFrame:
    """Return the latest notice per split, excluding withdrawn splits and invalid factors."""
    latest = dedup_latest(notices, ["code", "ex_date"], ["announced_at", "action_id"])
    return latest.filter(
        (finite_or_null("split_factor") > 0) & (col("split_factor") != 1)
    )


def adjust_for_splits(
    bars: DataFrame,
    notices: DataFrame,
    factors: Sequence[float] = COMMON_SPLIT_FACTORS,
    tolerance: float = 0.08,
    window_size: int = 5,
) -> DataFrame:
    """Back-adjust positive closes and their volumes so that splits do not look like price drops.

    Price levels are medians of `window_size` closes on each side of a bar, for robustness to bad
    prints. A `split` requires a level shift within `tolerance` of its factor. Its `basis` is
    `announced` if a notice gives that factor, or `inferred` if the factor is one of `factors` or
    their reciprocals and both windows are full. Any other large shift is flagged as `doubtful`
    and left unadjusted.
    """
    window = bar_series_window()
    shift = col("shift")
    log_tolerance = math.log1p(tolerance)

    def shift_error(factor: Column) -> Column:
        return F.abs(shift - log(factor))

    announced = col("announced")
    is_announced = (shift_error(announced) <= log_tolerance) & (
        shift_error(announced) < F.abs(shift)
    )
    log_close = log("close_price")
    is_at_new_level = F.abs(log_close - col("after")) < F.abs(log_close - col("before"))
    is_shift = (F.abs(shift) >= math.log(JUMP_FACTOR)) & is_at_new_level

    def any_at_lags(flag_col: str, lags: range) -> Column:
        return greatest(
            *(F.lag(flag_col, lag).over(window) for lag in lags), lit(False)
        )

    is_unexplained = (
        col("is_shift")
        & ~any_at_lags("is_shift", range(1, window_size))
        & ~any_at_lags("is_announced", range(1 - window_size, window_size))
    )
    candidates = [
        lit(float(value)) for factor in factors for value in (factor, 1 / factor)
    ]
    matches = (
        when(col("is_complete") & (shift_error(factor) <= log_tolerance), factor)
        for factor in candidates
    )
    inferred = when(col("is_unexplained"), coalesce(*matches, lit(None).cast("double")))
    basis = when(col("is_announced"), "announced").when(
        inferred.isNotNull(), "inferred"
    )
    split_product = F.product(coalesce("split", lit(1.0)))
    return (
        _with_log_price_levels(
            _with_announced_factor(bars, get_current_splits(notices)), window_size
        )
        .withColumns({"is_announced": is_announced, "is_shift": is_shift})
        .withColumn("is_unexplained", is_unexplained)
        .select(
            *BAR_KEY,
            "close_price",
            "volume",
            when(col("is_announced"), announced).otherwise(inferred).alias("split"),
            basis.when(col("is_unexplained"), "doubtful").alias("basis"),
        )
        .withColumn(
            "factor",
            split_product.over(unbounded_window(window))
            / split_product.over(cumulative_window(window)),
        )
        .withColumn("adjusted_close", col("close_price") / col("factor"))
        .withColumn("adjusted_volume", col("volume") * col("factor"))
    )


def _with_announced_factor(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Add `announced`: the product of split factors with an ex-date in (previous bar, this bar]."""
    splits_by_code = splits.groupBy("code").agg(
        collect_list(struct("ex_date", "split_factor")).alias("splits")
    )
    prev_date = col("previous_date")
    trade_date = col("trade_date")
    effective_splits = F.filter(
        "splits", lambda x: (x.ex_date > prev_date) & (x.ex_date <= trade_date)
    )
    product = aggregate(effective_splits, lit(1.0), lambda acc, x: acc * x.split_factor)
    return (
        bars.withColumn("previous_date", F.lag("trade_date").over(bar_series_window()))
        .join(splits_by_code, "code", "left")
        .withColumn("announced", product)
    )


def _with_log_price_levels(bars: DataFrame, window_size: int) -> DataFrame:
    """Add the log median close `before` and `after` each bar, and their difference as `shift`.

    The `after` window includes the current bar.
    """

    def collect_closes(lags: range) -> Column:
        return array(
            *(F.lag("close_price", lag).over(bar_series_window()) for lag in lags)
        )

    arrays = {
        "before": collect_closes(range(1, window_size + 1)),
        "after": collect_closes(range(1 - window_size, 1)),
    }
    sorted_arrays = {name: sort_array(array_compact(name)) for name in arrays}
    log_medians = {
        name: log(get(name, ((size(name) - 1) / 2).cast("int"))) for name in arrays
    }
    return (
        bars.withColumns(arrays)
        .withColumns(sorted_arrays)
        .withColumn("is_complete", size("before") + size("after") == 2 * window_size)
        .withColumns(log_medians)
        .withColumn("shift", col("before") - col("after"))
    )
