"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from heatboard.plans.export import jobs as export
from heatboard.plans.ingest import jobs as ingest
from heatboard.plans.learning import jobs as learning
from heatboard.plans.market import jobs as market
from heatboard.plans.quality import jobs as quality
from heatboard.plans.report import jobs as report
from heatboard.plans.signals import jobs as signals
from heatboard.plans.technical import jobs as technical
from heatboard.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        export,
        report,
        ingest,
        quality,
        technical,
        signals,
        market,
        learning,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
