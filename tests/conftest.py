"""Shared fixtures for the local SparkSession and the test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from heatboard.operators.skew import SKEW_THRESHOLD_SETTING
from heatboard.session import build_session
from heatboard.sources.store import VersionedOutput
from tests.market import generate_random_market, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to expose timestamps that are not handled as timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_early(configure) -> None:
    """Lower the skew threshold so that small tables exercise the skew-handling code paths."""
    configure(SKEW_THRESHOLD_SETTING, "2")


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a failure into a table's nth write, after writing the files but before the commit."""

    @contextmanager
    def inject_failure(table: str, write_no: int = 1) -> Iterator[None]:
        original_commit = VersionedOutput.commit
        write_counter = count(1)

        def failing_commit(
            output: VersionedOutput, write: Callable[[str], None], *options
        ) -> None:
            def failing_write(path: str) -> None:
                write(path)
                if (
                    output.path.endswith(f"/{table}")
                    and next(write_counter) == write_no
                ):
                    raise RuntimeError("stopped by the test")

            original_commit(output, failing_write, *options)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedOutput, "commit", failing_commit)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("crowded"), generate_random_market())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
