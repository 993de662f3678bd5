"""Transform price bars into the rounded indicator records used to build reports."""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from heatboard.functions.dates import run_timestamp
from heatboard.functions.numeric import round_scaled
from heatboard.functions.rolling import cumulative_window, unbounded_window
from heatboard.functions.text import ticker
from heatboard.operators.indicators import (
    DEFAULT_PERIODS,
    bar_series_window,
    with_indicators,
)
from heatboard.operators.versions import current_bars
from heatboard.schemas import INDICATORS, MEASURES, RECORD_FIELDS, SERIES_KEY

# Export settings: lookback period, record limit per code, local run time and decimal places.
LOOKBACK_MONTHS = 24
RECORDS_PER_CODE = 250
SCHEDULED_RUN_TIME = datetime.timedelta(hours=15, minutes=40)
DECIMALS = {
    "close_price": 1,
    "change_pct": 2,
    "dev_5": 2,
    "dev_25": 2,
    "dev_75": 2,
    "rsi": 1,
    "pct_b": 2,
    "volume_ratio": 2,
}


def as_of_date(df: DataFrame) -> Column:
    """Return the latest `trade_date` (null if none) as a literal, to allow predicate pushdown."""
    return lit(df.agg(F.max("trade_date")).first()[0]).cast("date")


def lookback_cutoff(as_of: Column, months: int = LOOKBACK_MONTHS) -> Column:
    """Return the exclusive start date of the lookback period."""
    return add_months(as_of, -months)


def filter_to_lookback(
    bars: DataFrame, as_of: Column, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Filter bars to the last `months` months, up to and including `as_of`."""
    trade_date = col("trade_date")
    return bars.filter(
        (trade_date > lookback_cutoff(as_of, months)) & (trade_date <= as_of)
    )


def attach_names(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `sector_name` with an inner join, dropping codes that are not in `instruments`."""
    return df.join(instruments.select("code", "sector_name"), "code")


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column, or in any `subset` column if given."""
    return df.dropna(how="any", subset=subset and list(subset))


def tail_per_series(
    df: DataFrame,
    n: int = RECORDS_PER_CODE,
    partition_cols: Sequence[str] = ("code",),
    order_col: str = "trade_date",
) -> DataFrame:
    """Return the latest `n` rows per series, using an ascending window to avoid an extra sort."""
    is_older = lead(lit(True), n, False).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return (
        df.withColumn("_is_older", is_older).filter("NOT _is_older").drop("_is_older")
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def select_latest_complete(
    df: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    """Drop incomplete rows, then keep the latest `RECORDS_PER_CODE` rows per series.

    Both steps share one filter applied after a window, because filtering directly on computed
    columns would make Spark evaluate every indicator twice.
    """
    complete_count = count_if("_complete")
    n_newer = complete_count.over(unbounded_window(window)) - complete_count.over(
        cumulative_window(window)
    )
    return (
        df.withColumn("_complete", is_complete(columns))
        .withColumn("_exported", col("_complete") & (n_newer < RECORDS_PER_CODE))
        .filter("_exported")
        .drop("_complete", "_exported")
    )


def to_records(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the identifying columns and rounded measures of a record, followed by `extra_cols`."""
    rounded_cols = [
        round_scaled(name, digits).alias(name) for name, digits in DECIMALS.items()
    ]
    return df.select("code", "sector_name", "trade_date", *rounded_cols, *extra_cols)


def export_order() -> list[Column]:
    """Return the export sort order: `trade_date` descending, then `code` descending."""
    return [desc("trade_date"), desc("code")]


def records_from_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build the latest complete records per instrument, dropping unknown codes before windowing."""
    indicators_df = with_indicators(attach_names(bars, instruments))
    return to_records(
        select_latest_complete(indicators_df, bar_series_window(), INDICATORS)
    )


def build_daily_export(deliveries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build the export records as of the latest trading day.

    `updated_at` is set to that day's scheduled run time, so reruns are idempotent.
    """
    as_of = as_of_date(deliveries)
    records = records_from_bars(
        current_bars(filter_to_lookback(deliveries, as_of)), instruments
    )
    updated_at = as_of.cast("timestamp_ntz") + lit(SCHEDULED_RUN_TIME)
    return records.withColumn("updated_at", updated_at).select(*RECORD_FIELDS)


def records_from_quotes(quotes: DataFrame) -> DataFrame:
    """Build records from fetched bars, using the order returned by the quote service.

    A bar with any null field produces no record but still counts towards the window frames.
    """
    window = bar_series_window("bar_no")
    latest_df = select_latest_complete(
        with_indicators(quotes, window), window, [*quotes.columns, *INDICATORS]
    )
    return to_records(
        latest_df, run_timestamp(col("requested_at")).alias("updated_at"), "bar_no"
    )


def explain_coverage(
    bars: DataFrame, instruments: DataFrame, as_of: Column
) -> DataFrame:
    """Count each instrument's warm-up, incomplete, trimmed and exported bars."""
    bar_stats = (
        with_indicators(filter_to_lookback(bars, as_of))
        .withColumn("complete", is_complete(INDICATORS))
        .groupBy("code")
        .agg(
            count("*").alias("n_bars"),
            count_if("complete").alias("n_complete"),
            F.max("trade_date").alias("last_bar_date"),
            F.max(when(col("complete"), col("trade_date"))).alias("last_record_date"),
        )
    )
    n_warmup = least("n_bars", lit(DEFAULT_PERIODS.warmup))
    n_exported = least("n_complete", lit(RECORDS_PER_CODE))
    return (
        instruments.join(bar_stats, "code", "left")
        .fillna(0, ["n_bars", "n_complete"])
        .select(
            "code",
            "universe_id",
            "n_bars",
            n_warmup.alias("n_warmup"),
            (col("n_bars") - n_warmup - col("n_complete")).alias("n_incomplete"),
            (col("n_complete") - n_exported).alias("n_trimmed"),
            n_exported.alias("n_exported"),
            "last_bar_date",
            "last_record_date",
            coalesce(col("last_record_date") == as_of, lit(False)).alias("is_current"),
        )
    )


def find_missing_series(
    instruments: DataFrame, bars: DataFrame, as_of: Column
) -> DataFrame:
    """Return instruments with no bars after the lookback cutoff, along with their last bar date."""
    last_bar_dates = bars.groupBy("code").agg(
        F.max("trade_date").alias("last_bar_date")
    )
    return (
        instruments.join(last_bar_dates, "code", "left")
        .filter(
            isnull("last_bar_date") | (col("last_bar_date") <= lookback_cutoff(as_of))
        )
        .select(
            "code",
            "sector_name",
            "universe_id",
            ticker().alias("ticker"),
            "last_bar_date",
        )
    )


def collect_latest_records(records: DataFrame, n: int = RECORDS_PER_CODE) -> DataFrame:
    """Aggregate the latest `n` complete records of each series into arrays, newest first."""
    entry = struct("trade_date", "close_price", "rsi")
    return (
        tail_per_series(drop_incomplete(records, MEASURES), n, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("sector_name", "trade_date").alias("sector_name"),
            sort_array(collect_list(entry), asc=False).alias("entries"),
        )
        .select(
            *SERIES_KEY,
            "sector_name",
            size("entries").alias("n_records"),
            col("entries.trade_date").alias("trade_dates"),
            col("entries.close_price").alias("closes"),
            col("entries.rsi").alias("rsi_values"),
        )
    )
