"""Test that streaming indicators are stored exactly once and are unaffected by skewed codes."""

from collections import Counter
from datetime import date

import pytest

from heatboard.catalog import JOBS
from tests.compare import collect_rows
from tests.market import end_of_day_timestamp, weekdays, write_tables


def test_skewed_keys_with_duplicates_and_nulls(spark, tmp_path, split_early):
    # Simulate two skewed keys, one of them a null code, with every row delivered twice.
    first_day, second_day = weekdays(date(2024, 1, 1), date(2024, 1, 2))
    days = [None, None, first_day, first_day, second_day, first_day, None]
    bars = [
        (
            base_id + i,
            code,
            day,
            None if i % 2 else 5.0,
            None,
            end_of_day_timestamp(second_day),
        )
        for base_id, code in ((0, "1"), (10, None))
        for i, day in enumerate(days)
    ]
    data_dir = write_tables(tmp_path, {"daily_bars": 2 * bars})
    rows = collect_rows(JOBS["stream_indicators"](spark, data_dir))
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        bar[:5] for bar in bars
    )
    assert {row["bar_id"] for row in rows if not row["is_late"]} == {
        0,
        2,
        4,
        10,
        12,
        14,
    }
