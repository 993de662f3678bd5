"""Rules for classifying records as overheated, undervalued or normal."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from heatboard.functions.numeric import as_column

OVERHEATED = "overheated"
UNDERVALUED = "undervalued"
NORMAL = "normal"
STATUSES = (OVERHEATED, UNDERVALUED, NORMAL)


@dataclass(frozen=True)
class Thresholds:
    """Signal thresholds for the `rsi` (inclusive) and `pct_b` (exclusive) columns."""

    rsi_low: float = 30.0
    rsi_high: float = 70.0
    band_low: float = 0.0
    band_high: float = 1.0


STANDARD_THRESHOLDS = Thresholds()


def is_overheated(thresholds: Thresholds = STANDARD_THRESHOLDS) -> Column:
    """Check whether RSI or %B is high. Never null: a null input only fails its own comparison."""
    is_high = (col("rsi") >= thresholds.rsi_high) | (
        col("pct_b") > thresholds.band_high
    )
    return coalesce(is_high, lit(False))


def classify_status(thresholds: Thresholds = STANDARD_THRESHOLDS) -> Column:
    """Classify a record's status. Overheated takes precedence when indicators conflict."""
    is_low = (col("rsi") <= thresholds.rsi_low) | (col("pct_b") < thresholds.band_low)
    return (
        when(is_overheated(thresholds), OVERHEATED)
        .when(is_low, UNDERVALUED)
        .otherwise(NORMAL)
    )


def signal_cause(thresholds: Thresholds = STANDARD_THRESHOLDS) -> Column:
    """Return the indicator that triggered the status: `rsi`, `band` or `both`; null if normal."""
    is_high = is_overheated(thresholds)
    rsi = col("rsi")
    pct_b = col("pct_b")
    by_rsi = when(is_high, rsi >= thresholds.rsi_high).otherwise(
        rsi <= thresholds.rsi_low
    )
    by_band = when(is_high, pct_b > thresholds.band_high).otherwise(
        pct_b < thresholds.band_low
    )
    return when(by_rsi & by_band, "both").when(by_rsi, "rsi").when(by_band, "band")


def status_counts(*statuses: str) -> list[Column]:
    """Build an `n_<status>` row count aggregate for each given value of the `status` column."""
    return [
        count_if(col("status") == status).alias(f"n_{status}") for status in statuses
    ]


def change_direction(change: Column | str = "change_pct") -> Column:
    """Return `up`, `down` or `flat` based on the sign of a change. Null maps to `flat`."""
    change = as_column(change)
    return when(change > 0, "up").when(change < 0, "down").otherwise("flat")
