"""Check each job against its reference SQL query or brute-force implementation."""

from datetime import date

import pytest
from heatboard.catalog import JOBS
from tests.brute_force import check_job
from tests.compare import collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "records_json_round_trip",
        "feed_reconciliation",
        "threshold_sweep",
        "lookalike_series_approx",
        "overheat_forecast",
        "indicator_regimes",
        "stream_indicators",
        "refresh_indicator_records",
        "signal_backtest",
    ],
)
def test_job_on_empty_tables(spark, empty_dir, name):
    check_job(name, collect_rows(JOBS[name](spark, empty_dir)), empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_indicator_records",
        "refresh_change_feed",
        "sector_rotation",
        "signal_backtest",
        "correlation_spanning_tree",
    ],
)
def test_job_on_many_tied_series(spark, crowded_dir, name):
    check_job(name, collect_rows(JOBS[name](spark, crowded_dir)), crowded_dir)
