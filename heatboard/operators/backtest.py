"""Forward returns and signal backtests across all universes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    first,
    inline,
    inline_outer,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
)

from heatboard.functions.numeric import price_return
from heatboard.functions.rolling import forward_fill, cumulative_window
from heatboard.functions.signals import NORMAL, UNDERVALUED, classify_status
from heatboard.operators.indicators import record_series_window
from heatboard.operators.skew import exact_median
from heatboard.operators.timeline import with_universe_date_axis
from heatboard.schemas import SERIES_KEY
from heatboard.workspace import materialize


def with_forward_returns(records: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add `return_<n>`: the percentage return n records ahead, if both closes are positive."""
    future_closes = {
        f"return_{n}": lead("close_price", n).over(record_series_window())
        for n in horizons
    }
    returns = {name: price_return(name, "close_price") for name in future_closes}
    return records.withColumns(future_closes).withColumns(returns)


def summarise_returns_by_status(
    records: DataFrame, horizons: Sequence[int] = (1, 5, 25, 75)
) -> DataFrame:
    """Compute the count, mean, exact median and positive rate of returns by status and horizon."""
    group_keys = ["status", "horizon"]
    return_columns = [f"return_{n}" for n in horizons]
    returns = with_forward_returns(
        records.withColumn("status", classify_status()), horizons
    )
    horizon_structs = [
        struct(lit(n).alias("horizon"), col(name).alias("change"))
        for n, name in zip(horizons, return_columns, strict=True)
    ]
    unpivoted = (
        materialize(returns.select("status", *return_columns))
        .select("status", inline(array(*horizon_structs)))
        .filter(isnotnull("change"))
    )
    return (
        unpivoted.groupBy(*group_keys)
        .agg(
            count("*").alias("n_cases"),
            avg("change").alias("mean_return"),
            avg((col("change") > 0).cast("int")).alias("share_up"),
        )
        .join(
            exact_median(unpivoted, group_keys, "change", "median_return"), group_keys
        )
        .select(*group_keys, "n_cases", "mean_return", "median_return", "share_up")
    )


def sweep_thresholds(
    records: DataFrame,
    rsi_limits: Sequence[int] = (60, 65, 70, 75, 80),
    band_percents: Sequence[int] = (80, 90, 100, 110, 120),
    horizon: int = 5,
) -> DataFrame:
    """Summarise signal counts and forward returns for each pair of overheating thresholds.

    Records are pre-aggregated by the highest thresholds they pass, so the parameter grid is applied
    to a few dozen rows instead of to every record.
    """
    forward_return = col(f"return_{horizon}")
    rsi_passed = [when(col("rsi") >= limit, limit) for limit in sorted(rsi_limits)]
    band_passed = [when(col("pct_b") > pct / 100, pct) for pct in sorted(band_percents)]
    totals = (
        with_forward_returns(records, [horizon])
        .filter(forward_return.isNotNull())
        .groupBy(
            coalesce(*reversed(rsi_passed)).alias("rsi_passed"),
            coalesce(*reversed(band_passed)).alias("band_passed"),
        )
        .agg(
            count("*").alias("cases"),
            count_if(forward_return < 0).alias("falls"),
            F.sum(forward_return).alias("total_return"),
        )
    )
    grid = [
        struct(lit(rsi).alias("rsi_limit"), lit(band).alias("band_pct"))
        for rsi, band in product(rsi_limits, band_percents)
    ]

    def sum_if_triggered(column: str) -> Column:
        is_triggered = expr("rsi_passed >= rsi_limit OR band_passed >= band_pct")
        return F.sum(when(is_triggered, col(column)).otherwise(0))

    # A global aggregate returns one row even for empty input, so every threshold pair is reported.
    return (
        totals.agg(collect_list(struct("*")).alias("totals"))
        .select(inline_outer("totals"))
        .select("*", inline(array(*grid)))
        .groupBy("rsi_limit", "band_pct")
        .agg(
            sum_if_triggered("cases").alias("n_fired"),
            sum_if_triggered("falls").alias("n_fell"),
            try_divide(
                sum_if_triggered("total_return"), sum_if_triggered("cases")
            ).alias("mean_return"),
        )
    )


def with_accounts(records: DataFrame) -> DataFrame:
    """Simulate trading each series of positive closes with an initial capital of 1.

    Trades execute one record after the signal: `undervalued` invests all cash and `overheated`
    closes the position. Adds `is_invested` (after the record), `trade` (1 for a buy, -1 for a
    sell), `worth` (account equity) and `held` (buy-and-hold equity).
    """
    window = record_series_window()
    close = col("close_price")
    trade = col("trade")
    last_signal = forward_fill(nullif(classify_status(), lit(NORMAL)), window)
    is_invested, was_invested = (
        lag("wants", offset, False).over(window) for offset in (1, 2)
    )
    gross_return = close / col("bought_at")
    cash = F.product(when(trade < 0, gross_return).otherwise(1.0)).over(
        cumulative_window(window)
    )
    return (
        records.withColumn("wants", equal_null(last_signal, lit(UNDERVALUED)))
        .withColumn("is_invested", is_invested)
        .withColumn("trade", is_invested.cast("int") - was_invested.cast("int"))
        .withColumn("bought_at", forward_fill(when(trade > 0, close), window))
        .withColumn(
            "worth", cash * when(col("is_invested"), gross_return).otherwise(1.0)
        )
        .withColumn("held", close / first(close).over(cumulative_window(window)))
        .drop("wants", "bought_at")
    )


def backtest_signals(records: DataFrame) -> DataFrame:
    """Compute trade counts and mean strategy and buy-and-hold equity per universe and date.

    Account equity is forward-filled over gaps and is 1 before the first record. It is summed
    independently for each date, so that one outlier price cannot corrupt later dates.
    """
    state = struct("trade_date", "next_date", "trade", "is_invested", "worth", "held")
    accounts = (
        with_accounts(records.filter(col("close_price") > 0))
        .withColumn("next_date", lead("trade_date").over(record_series_window()))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(state).alias("states"))
    )
    start, end = (
        array_position("axis", col(name)) for name in ("trade_date", "next_date")
    )
    effective_dates = F.slice("axis", start, coalesce(end, size("axis") + 1) - start)
    trade_on_day = when(col("day") == col("trade_date"), col("trade"))
    n_series = F.max("n_begun").over(Window.partitionBy("universe_id"))
    mean_equities = [
        ((col(column) + (n_series - col("n_begun"))) / n_series).alias(alias)
        for column, alias in (("worth", "equity"), ("held", "hold_equity"))
    ]
    return (
        with_universe_date_axis(accounts, "states.trade_date")
        .select("universe_id", "axis", inline("states"))
        .withColumn("day", explode(effective_dates))
        .groupBy("universe_id", "day")
        .agg(
            count_if(trade_on_day > 0).alias("n_buys"),
            count_if(trade_on_day < 0).alias("n_sells"),
            count_if("is_invested").alias("n_invested"),
            count("*").alias("n_begun"),
            *(F.sum(column).alias(column) for column in ("worth", "held")),
        )
        .withColumnRenamed("day", "trade_date")
        .select(
            "universe_id",
            "trade_date",
            "n_buys",
            "n_sells",
            "n_invested",
            *mean_equities,
        )
    )
