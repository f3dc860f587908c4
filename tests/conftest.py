"""Shared fixtures for the Spark session and the source data directories."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom.operators import skew
from ledgerloom.period import TODAY_ENV_VAR
from ledgerloom.session import create_session_builder
from tests.made_up import generate_messy_tables, write_source

# Some tests read task metrics from the event log. These events are excluded because they would bloat it.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Report shuffle block sizes the same way as in a cluster shuffle with many partitions.
        .config("spark.shuffle.minNumPartitionsToHighlyCompress", "16")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(PLAN_EVENTS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def on_the_day_of_the_samples(monkeypatch) -> None:
    """Pin the current date to the as-of date of the sample tables and the plain SQL statements."""
    monkeypatch.setenv(TODAY_ENV_VAR, "2024-04-30")


@pytest.fixture
def configure(spark: SparkSession):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Simulate large tables by disabling automatic broadcast joins and lowering the hot key threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)


@pytest.fixture
def task_metrics(spark: SparkSession) -> Callable[[Callable], list[dict]]:
    """Return a function that runs an action and reads its per-task metrics from the Spark event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def collect_metrics(action: Callable) -> list[dict]:
        listener_bus.waitUntilEmpty()
        with log_path.open() as events:
            events.seek(0, 2)
            action()
            listener_bus.waitUntilEmpty()
            return [
                json.loads(event)["Task Metrics"]
                for event in events
                if '"Task Metrics"' in event
            ]

    return collect_metrics


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables, synthetic tables with edge cases, and empty tables."""
    return request.getfixturevalue(request.param)
