"""Group a series into runs (gaps and islands) and attach its universe's trading calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lag,
    lead,
    sort_array,
    when,
)

from heatboard.functions.rolling import cumulative_window
from heatboard.operators.skew import salted_join
from heatboard.workspace import materialize


def aggregate_runs(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive rows in a series with the same `value_col`.

    The output includes `start_date`, `end_date`, `length`, `is_open` (true for the series' last
    run) and the `aggregates`. Nulls never compare equal, so each null forms its own run.
    """
    window = Window.partitionBy(*keys).orderBy("trade_date")
    run_start_flag = when(col(value_col) == lag(value_col).over(window), 0).otherwise(1)
    return (
        df.withColumns(
            {"_starts": run_start_flag, "_next": lead("trade_date").over(window)}
        )
        .withColumn("_run", F.sum("_starts").over(cumulative_window(window)))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("length"),
            bool_or(isnull("_next")).alias("is_open"),
            *aggregates,
        )
        .drop("_run")
    )


def with_universe_date_axis(series: DataFrame, dates_col: Column | str) -> DataFrame:
    """Add `axis`: the universe's distinct dates, ascending. Expects one row per series."""
    series = materialize(series)
    calendars = (
        series.select("universe_id", explode(dates_col).alias("day"))
        .groupBy("universe_id")
        .agg(sort_array(collect_set("day")).alias("axis"))
    )
    return salted_join(series, calendars, ["universe_id"], ["code"])
