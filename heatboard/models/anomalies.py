"""Detect bars that are anomalous relative to their instrument's history.

Baselines are estimated from medians and quantiles, so they are robust to outliers in the
training data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile,
    when,
)

from heatboard.operators.indicators import bar_series_window
from heatboard.schemas import BAR_KEY

# Distance from the 10% to the 90% quantile of a normal distribution, in standard deviations.
INTERDECILE_RANGE = 2.563

# Prior spreads of log changes for an unseen code, the prior's weight as a pseudo-count of bars,
# and minimum spreads, so that a single tick in a flat series is not flagged.
PRIOR_SPREAD = {"price": 0.02, "volume": 1.0}
PRIOR_BARS = 10
MIN_SPREAD = {"price": 0.003, "volume": 0.25}


def with_moves(bars: DataFrame) -> DataFrame:
    """Add `price_move` and `volume_move`, the log changes since the previous valid bar.

    The `_skip` columns use a lag of two valid bars, so they stay normal after a one-day spike.
    """
    window = bar_series_window()
    log_values = {"price": log("close_price"), "volume": log("volume")}
    moves = {
        f"{metric}_{suffix}": col(f"log_{metric}")
        - _lag_ignore_nulls(f"log_{metric}", offset).over(window)
        for metric in log_values
        for suffix, offset in (("move", 1), ("skip", 2))
    }
    log_bars = bars.withColumns(
        {f"log_{metric}": value for metric, value in log_values.items()}
    )
    return log_bars.withColumns(moves).select(*BAR_KEY, "close_price", "volume", *moves)


def fit_profiles(moves: DataFrame) -> DataFrame:
    """Estimate the median and spread of price and volume moves for each code."""
    aggregates = []
    for metric, prior in PRIOR_SPREAD.items():
        deciles = percentile(f"{metric}_move", [0.1, 0.5, 0.9])
        n = count(f"{metric}_move")
        observed = coalesce((deciles[2] - deciles[0]) / INTERDECILE_RANGE, lit(0.0))
        spread = (n * observed + PRIOR_BARS * prior) / (n + PRIOR_BARS)
        aggregates.append(coalesce(deciles[1], lit(0.0)).alias(f"{metric}_centre"))
        aggregates.append(
            greatest(spread, lit(MIN_SPREAD[metric])).alias(f"{metric}_spread")
        )
    return moves.groupBy("code").agg(*aggregates)


def score_bars(
    moves: DataFrame, profiles: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Compute each bar's robust z-score for its code, with a `reason` at or above `threshold`.

    A missing or invalid close or volume scores at least twice the threshold. Zero volume is valid
    and means no trading that day. Codes without a profile fall back to the prior.
    """

    def compute_z_score(metric: str) -> Column:
        centre = coalesce(f"{metric}_centre", lit(0.0))
        deviation = least(
            *(F.abs(col(f"{metric}_{suffix}") - centre) for suffix in ("move", "skip"))
        )
        return deviation / coalesce(f"{metric}_spread", lit(PRIOR_SPREAD[metric]))

    invalid_reason = (
        when(isnull("close_price"), "missing_close")
        .when(col("close_price") <= 0, "nonpositive_close")
        .when(isnull("volume"), "missing_volume")
        .when(col("volume") < 0, "negative_volume")
    )
    outlier_reason = when(col("price_score") >= threshold, "price").when(
        col("volume_score") >= threshold, "volume"
    )
    min_score = when(invalid_reason.isNotNull(), 2 * threshold).otherwise(0.0)
    return (
        moves.join(profiles, "code", "left")
        .withColumns(
            {f"{metric}_score": compute_z_score(metric) for metric in PRIOR_SPREAD}
        )
        .select(
            *BAR_KEY,
            "close_price",
            "volume",
            "price_score",
            "volume_score",
            greatest("price_score", "volume_score", min_score).alias("score"),
            coalesce(invalid_reason, outlier_reason).alias("reason"),
        )
        .withColumn("is_suspect", isnotnull("reason"))
    )


def _lag_ignore_nulls(column: str, offset: int) -> Column:
    """Apply `lag` with IGNORE NULLS, which only the SQL function supports."""
    return call_function("lag", col(column), lit(offset), lit(None), lit(True))
