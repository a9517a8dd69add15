import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from cabstand.operators import ordering, skew
from cabstand.session import build_session
from cabstand.sources import folders
from cabstand.sources.tables import Table
from tests.awkward import EDGE_CASE_DATASETS
from tests.support import SimulatedCrash, Stage, dataset_folder, write_datasets

UNLOGGED_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated():
    return dataset_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_DATASETS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty dataset folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(tmp_path):
    """Return a path for a table that does not exist yet."""
    return str(tmp_path / "trips")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower thresholds so small inputs exercise the code paths for hot keys and large lookups, writes and scans."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(folders, "ROWS_PER_FILE", 3)
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 0)


@pytest.fixture
def crash_on_publish(monkeypatch):
    """Return a context manager that simulates a crash once a table's files are written, before or after the commit."""
    original_publish = Table.publish

    @contextmanager
    def inject_crash(location, after_commit=False):
        def failing_publish(table, *pending_writes):
            if table.location != location:
                return original_publish(table, *pending_writes)
            if after_commit:
                original_publish(table, *pending_writes)
            raise SimulatedCrash

        with monkeypatch.context() as patch:
            patch.setattr(Table, "publish", failing_publish)
            yield

    return inject_crash


@pytest.fixture
def stages_of(spark):
    """Return a function that runs a job and reads per-stage input and shuffle row counts from Spark's event log."""
    [event_log] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def collect_stage_metrics(job):
        flush_events()
        with event_log.open() as lines:
            lines.seek(event_log.stat().st_size)
            job()
            flush_events()
            completed = [
                event
                for event in map(json.loads, lines)
                if event["Event"] == "SparkListenerStageCompleted"
            ]
        return [Stage.of(event["Stage Info"]) for event in completed]

    return collect_stage_metrics
