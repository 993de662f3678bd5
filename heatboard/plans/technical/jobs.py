"""Technical analysis of each code's full price history."""

from pyspark.sql import DataFrame, SparkSession

from heatboard.operators import smoothing, technical
from heatboard.operators.provisional import compute_provisional_signals
from heatboard.sources.tables import read_current_bars, read_priced_bars, read_table


def rsi_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RSI periods by how often each flags a code as overheated or undervalued."""
    return technical.sweep_rsi_periods(read_current_bars(spark, data_dir))


def moving_average_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 5/25-bar and 25/75-bar moving averages."""
    return technical.find_crosses(read_current_bars(spark, data_dir))


def band_squeezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the Bollinger bands are narrower than in all of the previous 75 bars."""
    return technical.find_squeezes(read_priced_bars(spark, data_dir))


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly bars and compute the weekly change and RSI."""
    return technical.resample_weekly(read_priced_bars(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each code's volatility and maximum drawdown."""
    return technical.summarise_risk(read_priced_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5, 25 and 75-bar exponential moving averages."""
    return smoothing.compute_emas(read_priced_bars(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, as used by most charting tools."""
    return smoothing.compute_wilder_rsi(read_priced_bars(spark, data_dir))


def provisional_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal for each delivered price as if it were the day's close."""
    return compute_provisional_signals(read_table(spark, data_dir, "daily_bars"))
