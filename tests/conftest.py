"""Shared fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import hostile
from ticksentry import build_session
from ticksentry.operators import feed_logs, joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return hostile.write_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small tables onto the large-scale code paths: no broadcast joins, hot-key handling and log slicing."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LANE_ROWS", 5)
    monkeypatch.setattr(feed_logs, "LOG_SLICE_ROWS", 16)


@pytest.fixture(params=["small", "huge"])
def either_scale(request, monkeypatch) -> None:
    if request.param == "huge":
        lower_size_thresholds(monkeypatch)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool for the ``name`` parameter of each selected test in the class.

    Jobs run concurrently because a single Spark job on small data leaves most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    executor = ThreadPoolExecutor(5)
    try:
        yield {name: executor.submit(run, name) for name in names}
    finally:
        executor.shutdown(cancel_futures=True)
