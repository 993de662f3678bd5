"""Track when signals start and end, and evaluate their predictive value."""

from pyspark.sql import DataFrame, SparkSession

from heatboard.operators import backtest, signal_history
from heatboard.sources.tables import read_current_records, read_table


def signal_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which an instrument becomes overheated or undervalued, with the reason."""
    return signal_history.find_signal_entries(read_current_records(spark, data_dir))


def status_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each instrument's history into status streaks, with their length and price change."""
    return signal_history.find_streaks(read_current_records(spark, data_dir))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next-day status transition probabilities per universe."""
    return signal_history.count_transitions(read_current_records(spark, data_dir))


def trend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for instruments whose short, medium and long trends align, with the start date."""
    return signal_history.screen_trends(read_current_records(spark, data_dir))


def month_end_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time status panel for each month end, excluding later revisions."""
    return signal_history.build_point_in_time_panels(
        read_table(spark, data_dir, "archived_records")
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward returns by status at horizons of 1, 5, 25 and 75 records."""
    return backtest.summarise_returns_by_status(read_current_records(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals and subsequent price declines over a grid of overheating thresholds."""
    return backtest.sweep_thresholds(read_current_records(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying when undervalued and selling when overheated.

    Results are compared with buy-and-hold for each universe.
    """
    return backtest.backtest_signals(read_current_records(spark, data_dir))
