"""Run one job: `python -m heatboard daily_run --data TABLES --out OUTPUT`."""

from collections.abc import Sequence

from heatboard.catalog import JOBS
from heatboard.command_line import run_job


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the market jobs."""
    description = "Turn daily price bars into indicators, statuses and sector reports."
    run_job("heatboard", description, JOBS, argv)


if __name__ == "__main__":
    main()
