"""Tests for the report, using a worked example, and for the report jobs' output files."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from heatboard.operators.versions import current_records, validate_records
from heatboard.sources.store import VersionedOutput

DAYS = (date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 9))

# Maps each code to (closes on the three days, RSI, %B).
SERIES = {
    "A": ((100.0, None, 110.0), 70.0, 0.5),
    "B": ((200.0, 210.0, 220.0), 50.0, 1.01),
    "C": ((None, 50.0, 60.0), 80.0, 0.9),
    "D": ((10.0, 12.0, None), 75.0, 0.9),
    "E": ((40.0, 41.0, 42.0), 25.0, 1.2),
    "F": ((80.0, 90.0, 100.0), 69.9, 1.0),
    "G": ((50.0, 49.0, 48.0), 30.0, 0.2),
    "H": ((50.0, 50.0, 49.0), 30.1, 0.0),
}


@pytest.fixture(scope="module")
def versions(spark):
    """Build versioned records: all series in universe 1, only non-overheated ones in universe 2."""
    updated_at = datetime(2024, 1, 9, 15, 41)
    rows = [
        (1, universe_id, code, code, day, close, 0.0, rsi, pct_b, updated_at)
        for universe_id, codes in ((1, "ABCDEFGH"), (2, "FGH"))
        for code in codes
        for closes, rsi, pct_b in [SERIES[code]]
        for day, close in zip(DAYS, closes, strict=True)
        if close is not None
    ]
    stale_row = (
        2,
        1,
        "B",
        "B",
        DAYS[2],
        999.0,
        0.0,
        50.0,
        0.5,
        updated_at.replace(minute=40),
    )
    schema = (
        "record_id long, universe_id long, code string, sector_name string, trade_date date, "
        "close_price double, change_pct double, rsi double, pct_b double, updated_at timestamp_ntz"
    )
    return spark.createDataFrame([*rows, stale_row], schema)


def list_stored_files(spark, path: Path, pattern: str) -> list[Path]:
    return sorted(Path(VersionedOutput(spark, str(path)).current_path()).rglob(pattern))


def test_updated_at_is_optional_but_trade_date_is_required(versions):
    assert (
        current_records(versions.drop("updated_at")).filter("close_price = 999").count()
        == 1
    )
    assert validate_records(versions.drop("trade_date")).isEmpty()
