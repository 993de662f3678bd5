"""Command-line interface for running a selected job and writing its result."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from heatboard.session import build_session
from heatboard.sources.store import publish


def run_job(
    program: str,
    description: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run a job, write its result to `<out>/<job>/result` and show the first rows."""
    job_help = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog=program,
        description=description,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder for outputs; reuse it to resume"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    job = jobs[args.job]
    out_dir = f"{args.out}/{args.job}"
    job_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(build_session(args.master), args.data, **job_kwargs)
    publish(result, f"{out_dir}/result").show()
