"""Price performance of instruments relative to their universe and the market benchmark.

Only current bars with a positive close are included.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    first,
    greatest,
    inline_outer,
    lag,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from heatboard.functions import rolling
from heatboard.functions.numeric import pct_change
from heatboard.operators.indicators import bar_series_window
from heatboard.operators.skew import with_ranks
from heatboard.operators.versions import clean_bars, dedup_latest, priced_bars
from heatboard.schemas import BAR_KEY, BAR_VERSION

BENCHMARK_CODE = "0000001"
OUTLIER_RETURN_THRESHOLD = 0.1


def rank_trailing_returns(
    bars: DataFrame,
    instruments: DataFrame,
    as_of: Column,
    horizons: Sequence[int] = (1, 3, 6, 12, 24),
) -> DataFrame:
    """Rank instruments per universe by trailing return over each horizon (months before `as_of`)."""

    def compute_trailing_return(months: int) -> Column:
        trade_date = col("trade_date")
        eligible_base_date = when(trade_date <= add_months(as_of, -months), trade_date)
        return_pct = pct_change(
            max_by("close_price", trade_date), max_by("close_price", eligible_base_date)
        )
        return struct(
            lit(months).alias("months"),
            F.max(eligible_base_date).alias("base_date"),
            F.max("trade_date").alias("last_date"),
            return_pct.alias("return_pct"),
        )

    returns = (
        bars.groupBy("code")
        .agg(array(*map(compute_trailing_return, horizons)).alias("spans"))
        .join(instruments, "code")
        .select("code", "universe_id", inline_outer("spans"))
    )
    ranked_df = with_ranks(
        returns, ["universe_id", "months"], {"place": -col("return_pct")}
    )
    rank_no = col("place.rank").cast("int").alias("rank_no")
    return ranked_df.select(
        "code", "months", "universe_id", "base_date", "last_date", "return_pct", rank_no
    )


def build_composite_index(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build a base-100, equal-weight index per universe by chaining daily geometric mean growth.

    Each instrument contributes only the ratio of its own consecutive closes, so constituent
    additions, suspensions and removals cause no discontinuity in the index.
    """
    log_return = log(col("close_price") / lag("close_price").over(bar_series_window()))
    universe_window = Window.partitionBy("universe_id").orderBy("trade_date")
    return (
        bars.withColumn("log_ratio", log_return)
        .join(instruments, "code")
        .groupBy("universe_id", "trade_date")
        .agg(
            count("log_ratio").alias("n_ratios"),
            coalesce(avg("log_ratio"), lit(0.0)).alias("log_growth"),
        )
        .select(
            "universe_id",
            "trade_date",
            "n_ratios",
            exp("log_growth").alias("growth"),
            (
                100
                * exp(
                    F.sum("log_growth").over(rolling.cumulative_window(universe_window))
                )
            ).alias("index_level"),
        )
    )


def compare_to_benchmark(
    deliveries: DataFrame, benchmark_code: str = BENCHMARK_CODE, n: int = 75
) -> DataFrame:
    """Compute relative strength and rolling `n`-period beta and correlation against the benchmark.

    Only dates on which both the instrument and the benchmark have a close are used.
    """
    window = bar_series_window()
    is_benchmark = col("code") == benchmark_code
    market_closes = (
        clean_bars(dedup_latest(deliveries.filter(is_benchmark), BAR_KEY, BAR_VERSION))
        .filter(col("close_price") > 0)
        .select("trade_date", col("close_price").alias("market_close"))
    )
    price_ratio = col("close_price") / col("market_close")
    base_ratio = first(price_ratio).over(rolling.cumulative_window(window))
    # Safe to broadcast: the benchmark has one current bar per trading day at any market size.
    returns = (
        priced_bars(deliveries.filter(~is_benchmark))
        .join(broadcast(market_closes), "trade_date")
        .select(
            *BAR_KEY,
            (100 * price_ratio / base_ratio).alias("relative_strength"),
            (col("close_price") / lag("close_price").over(window) - 1).alias("own"),
            (col("market_close") / lag("market_close").over(window) - 1).alias(
                "market"
            ),
        )
    )
    covariance = expr("xm - x * m")
    market_variance = expr("mm - m * m")
    beta = when(col("own_run") >= n, 0.0).otherwise(
        try_divide(covariance, market_variance)
    )
    correlation = try_divide(covariance, sqrt(market_variance * expr("xx - x * x")))
    return _with_rolling_moments(returns, n).select(
        *BAR_KEY,
        "relative_strength",
        when(col("market_run") < n, beta).alias("beta"),
        when(greatest("market_run", "own_run") < n, correlation).alias("correlation"),
    )


def _with_rolling_moments(returns: DataFrame, n: int) -> DataFrame:
    """Add rolling means of the `own` (x) and `market` (m) returns and of their products.

    Returns are centred first, so steady drift cannot cause catastrophic cancellation in the
    variance. Constant returns are detected by run length, because a variance computed from means
    is not reliably 0 in floating point.
    """
    window = bar_series_window()
    own_lags, market_lags = (
        rolling.lag_column_names(name, math.isqrt(2 * n) + 1)
        for name in ("own", "market")
    )
    moment_terms = {
        "x": own_lags,
        "m": market_lags,
        "xx": [f"{x} * {x}" for x in own_lags],
        "mm": [f"{m} * {m}" for m in market_lags],
        "xm": [f"{x} * {m}" for x, m in zip(own_lags, market_lags, strict=True)],
    }
    centred_returns = {
        name: col(name) - _estimate_drift(name) for name in ("own", "market")
    }
    moments = {
        **{name: rolling.sma(terms, n, window) for name, terms in moment_terms.items()},
        "own_run": rolling.run_length(own_lags, window),
        "market_run": rolling.run_length(market_lags, window),
    }
    lag_cols = rolling.build_lag_columns(window, own_lags, market_lags)
    return (
        returns.withColumns(centred_returns).withColumns(lag_cols).withColumns(moments)
    )


def _estimate_drift(return_col: str) -> Column:
    """Compute the mean return per series, excluding outliers.

    This keeps a bad price from affecting window frames that do not contain it.
    """
    inlier_return = when(F.abs(return_col) < OUTLIER_RETURN_THRESHOLD, col(return_col))
    return coalesce(
        avg(inlier_return).over(rolling.unbounded_window(bar_series_window())), lit(0.0)
    )
