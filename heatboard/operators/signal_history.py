"""Status and trend history for each series of records."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    equal_null,
    explode,
    greatest,
    inline_outer,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from heatboard.functions.numeric import price_return
from heatboard.functions.rolling import cumulative_window
from heatboard.functions.signals import NORMAL, STATUSES, classify_status, signal_cause
from heatboard.operators.indicators import record_series_window
from heatboard.operators.timeline import aggregate_runs, with_universe_date_axis
from heatboard.operators.versions import validate_records
from heatboard.schemas import RECORD_KEY, SERIES_KEY

DEVIATION_COLUMNS = ("dev_5", "dev_25", "dev_75")


def find_signal_entries(records: DataFrame, min_volume_ratio: float = 1.5) -> DataFrame:
    """Find records where a series becomes overheated or undervalued, along with the cause."""
    status_window = Window.partitionBy(*SERIES_KEY, "status").orderBy("trade_date")
    previous_entry_date = lag("trade_date").over(status_window)
    is_confirmed = coalesce(col("volume_ratio") >= min_volume_ratio, lit(False))
    return (
        _with_previous_status(records)
        .filter((col("status") != NORMAL) & ~equal_null("status", "previous_status"))
        .select(
            *RECORD_KEY,
            "status",
            "previous_status",
            signal_cause().alias("cause"),
            is_confirmed.alias("volume_confirmed"),
            datediff("trade_date", previous_entry_date).alias("days_since_last"),
        )
    )


def find_streaks(records: DataFrame) -> DataFrame:
    """Split each series into runs of the same status, with their RSI range and price return."""
    first_close = min_by("close_price", "trade_date")
    last_close = max_by("close_price", "trade_date")
    streaks = aggregate_runs(
        records.withColumn("status", classify_status()),
        SERIES_KEY,
        "status",
        F.min("rsi").alias("min_rsi"),
        F.max("rsi").alias("max_rsi"),
        price_return(last_close, first_close).alias("move_pct"),
    )
    return streaks.select(
        *SERIES_KEY,
        "start_date",
        "end_date",
        "status",
        col("length").alias("n_records"),
        "min_rsi",
        "max_rsi",
        "move_pct",
        "is_open",
    )


def count_transitions(records: DataFrame) -> DataFrame:
    """Return the count and probability of all nine status transitions for each universe."""

    def aggregate_transition(from_status: str, to_status: str) -> Column:
        matches_from_status = col("previous_status") == from_status
        count = count_if(matches_from_status & (col("status") == to_status))
        return struct(
            lit(from_status).alias("from_status"),
            lit(to_status).alias("to_status"),
            count.alias("n_transitions"),
            try_divide(count, count_if(matches_from_status)).alias("probability"),
        )

    return (
        _with_previous_status(records)
        .groupBy("universe_id")
        .agg(
            array(
                *(aggregate_transition(*pair) for pair in product(STATUSES, STATUSES))
            ).alias("cells")
        )
        .select("universe_id", inline_outer("cells"))
    )


def screen_trends(records: DataFrame) -> DataFrame:
    """Return each series' current trend and its start date, from the signs of its three deviations."""
    trend = (
        when(isnull("dev_5") | isnull("dev_25") | isnull("dev_75"), "unknown")
        .when(least(*DEVIATION_COLUMNS) > 0, "up")
        .when(greatest(*DEVIATION_COLUMNS) < 0, "down")
        .otherwise("mixed")
    )
    latest_deviations = [
        max_by(name, "trade_date").alias(name) for name in DEVIATION_COLUMNS
    ]
    return (
        aggregate_runs(
            records.withColumn("trend", trend), SERIES_KEY, "trend", *latest_deviations
        )
        .filter("is_open")
        .select(
            *SERIES_KEY,
            col("end_date").alias("trade_date"),
            *DEVIATION_COLUMNS,
            "trend",
            col("start_date").alias("since_date"),
            col("length").alias("n_records"),
        )
    )


def build_point_in_time_panels(versions: DataFrame) -> DataFrame:
    """Build each universe's month-end status panels from the versions known at the time.

    Each series is first reduced to the latest version that became known in each month. The latest
    version to date is then forward-filled across month ends until another version arrives.
    """
    output_columns = ("record_id", "trade_date", "close_price", "rsi", "pct_b")
    version_order = ("trade_date", isnull("updated_at"), "updated_at", "record_id")
    precedence = struct(*version_order, "close_price", "rsi", "pct_b")
    known_from = last_day(greatest("trade_date", col("updated_at").cast("date")))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("known_from")
    validity_ranges = (
        validate_records(versions)
        .groupBy(*SERIES_KEY, known_from.alias("known_from"))
        .agg(
            F.max(precedence).alias("best"),
            collect_set(last_day("trade_date")).alias("ends"),
        )
        .withColumns(
            {
                "best": F.max("best").over(cumulative_window(series_window)),
                "until": lead("known_from").over(series_window),
            }
        )
    )

    def is_valid_at(month_end: Column) -> Column:
        return (month_end >= col("known_from")) & (
            isnull("until") | (month_end < col("until"))
        )

    month_ends = explode(F.filter("axis", is_valid_at)).alias("month_end")
    return (
        with_universe_date_axis(validity_ranges, "ends")
        .select(
            "universe_id",
            month_ends,
            "code",
            *(f"best.{name}" for name in output_columns),
        )
        .withColumn("status", classify_status())
    )


def _with_previous_status(records: DataFrame) -> DataFrame:
    classified = records.withColumn("status", classify_status())
    return classified.withColumn(
        "previous_status", lag("status").over(record_series_window())
    )
