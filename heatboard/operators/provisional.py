"""Compute signals for provisional prices: intraday polls, drafts and later corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    struct,
)

from heatboard.functions import rolling
from heatboard.functions.numeric import round_scaled
from heatboard.functions.signals import classify_status
from heatboard.operators.export import DECIMALS
from heatboard.operators.indicators import (
    DEFAULT_PERIODS,
    IndicatorPeriods,
    bar_series_window,
)
from heatboard.operators.skew import (
    detect_skewed_groups,
    salted_join,
    estimate_num_partitions,
)
from heatboard.operators.versions import clean_bars, current_bars, union_records
from heatboard.schemas import BAR_KEY
from heatboard.workspace import stage_to_table

PRICE_COLUMNS = ("bar_id", *BAR_KEY, "close_price")


def compute_provisional_signals(
    deliveries: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute RSI, %B and status per delivery, treating it as the close after the prior final bars.

    Rolling sums over prior bars are computed once per date, and each delivery adds only its own
    close. Repartitioning by code co-locates deliveries with their sums. Skewed codes use a salted
    join instead, so their deliveries stay distributed across tasks.
    """
    close = col("close_price")
    delta = col("close_price") - col("previous")
    n = periods.band
    gain, loss = (
        expr(term) for (term,) in rolling.gains_and_losses(["close_price", "previous"])
    )
    rsi = rolling.rsi(
        (col("rises") + gain) / periods.rsi, (col("falls") + loss) / periods.rsi
    )
    std = rolling.std_from_shifted_sums(
        col("gaps") + delta, col("squares") + delta * delta, n
    )
    bands = rolling.bollinger_bands((col("total") + close) / n, std, periods.band_reach)
    signal_cols = [
        *PRICE_COLUMNS,
        round_scaled(rsi, DECIMALS["rsi"]).alias("rsi"),
        round_scaled(rolling.percent_b(close, *bands), DECIMALS["pct_b"]).alias(
            "pct_b"
        ),
    ]

    non_skewed_df, skewed_df = _split_skewed_codes(deliveries)
    skewed_signals = (
        _with_prior_sums_by_join(skewed_df, periods)
        .select(*signal_cols)
        .dropDuplicates(["bar_id", *BAR_KEY])
    )
    partitioned_df = non_skewed_df.repartition(
        *estimate_num_partitions(deliveries), "code"
    )
    non_skewed_signals = _with_prior_sums_by_window(partitioned_df, periods).select(
        *signal_cols
    )
    return non_skewed_signals.unionByName(skewed_signals).withColumn(
        "status", classify_status()
    )


def _split_skewed_codes(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into non-skewed and skewed codes, staging the latter for repeated reads."""
    is_skewed = detect_skewed_groups(deliveries, ["code"])
    if is_skewed is None:
        return deliveries, deliveries.limit(0)
    return deliveries.filter(~is_skewed), stage_to_table(deliveries.filter(is_skewed))


def _with_prior_sums_by_join(
    deliveries: DataFrame, periods: IndicatorPeriods
) -> DataFrame:
    """Attach prior-bar sums to each priced delivery with a salted join, keeping duplicates."""
    prices = clean_bars(deliveries).select(*PRICE_COLUMNS).dropna()
    prior_sums = _compute_prior_sums(current_bars(deliveries), periods)
    return salted_join(prices, prior_sums, BAR_KEY, ["bar_id"])


def _with_prior_sums_by_window(
    partitioned_df: DataFrame, periods: IndicatorPeriods
) -> DataFrame:
    """Deduplicate priced deliveries and attach prior-bar sums with a window.

    Each date's sums row has a null `bar_id`, so it sorts first and is forward-filled onto that
    date's deliveries. Both sides of the union read the same columns of `partitioned_df`, which is
    partitioned by code, so Spark writes its shuffle only once.
    """
    prior_sums = _compute_prior_sums(
        current_bars(partitioned_df, is_by_code=True), periods
    )
    sums_df = prior_sums.select(
        *BAR_KEY, struct(*prior_sums.drop(*BAR_KEY).columns).alias("sums")
    )
    prices = clean_bars(partitioned_df).select(*PRICE_COLUMNS, "fetched_at")
    day_window = Window.partitionBy(*BAR_KEY).orderBy(
        "bar_id", desc("close_price"), "fetched_at"
    )
    window_cols = {
        "sums": rolling.forward_fill("sums", day_window),
        "is_copy": equal_null(lag("bar_id").over(day_window), "bar_id"),
    }
    return (
        union_records(prices, sums_df)
        .withColumns(window_cols)
        .filter("NOT is_copy")
        .dropna(subset=[*PRICE_COLUMNS, "sums"])
        .select(*PRICE_COLUMNS, "sums.*")
    )


def _compute_prior_sums(bars: DataFrame, periods: IndicatorPeriods) -> DataFrame:
    """Compute rolling sums for each date with enough history, excluding that date's own close."""
    window = bar_series_window()
    close_lags = rolling.lag_column_names("close_price", periods.band - 1)
    shifted_sum, shifted_sum_squares = rolling.shifted_sums(close_lags)
    gains, losses = rolling.gains_and_losses(close_lags)
    sums = {
        "previous": col("close_price"),
        "gaps": shifted_sum,
        "squares": shifted_sum_squares,
        "total": rolling.moving_sum(close_lags, periods.band - 1, window),
        "rises": rolling.moving_sum(gains, periods.rsi - 1, window),
        "falls": rolling.moving_sum(losses, periods.rsi - 1, window),
    }
    return (
        bars.withColumns(rolling.build_lag_columns(window, close_lags))
        .withColumns({**sums, "trade_date": lead("trade_date").over(window)})
        .filter(isnotnull("total"))
        .select(*BAR_KEY, *sums)
    )
