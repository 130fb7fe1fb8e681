import itertools
import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from claimlens import Warehouse, build_session, open_tables
from claimlens.sources.files import Folder
from tests.books import generate_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sharded(spark):
    """Return a session that simulates large tables by disabling auto-broadcast joins and partition coalescing.

    This forces small inputs through the salted and range-partitioned code paths. The time zone deliberately observes DST.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", "256")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def book(spark, tmp_path_factory):
    """Return a factory that builds a `Tables` bundle from lists of rows. Omitted tables are empty."""
    return lambda **rows: open_tables(
        spark, write_dataset(tmp_path_factory.mktemp("book"), **rows)
    )


@pytest.fixture
def warehouse_on(spark, tmp_path_factory):
    """Return a factory that creates an empty warehouse with the given rows in its source directory."""

    def create_warehouse(**rows):
        source_dir = write_dataset(tmp_path_factory.mktemp("source"), **rows)
        return Warehouse(spark, tmp_path_factory.mktemp("warehouse"), source_dir)

    return create_warehouse


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that runs an action and counts its shuffle write records."""

    def count_shuffle_records(action):
        context = spark.sparkContext
        job_group = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        jvm_context = context._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        attempts = (
            jvm_context.statusStore().lastStageAttempt(stage)
            for stage in stages
            if tracker.getStageInfo(stage)
        )
        return sum(attempt.shuffleWriteRecords() for attempt in attempts)

    return count_shuffle_records


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Provide a context manager that fails the n-th commit after its data has been written."""

    @contextmanager
    def inject_commit_failure(n=1):
        commit_counter = itertools.count(1)
        original_create_text = Folder.create_text

        def create_text_or_fail(folder, name, text):
            if next(commit_counter) == n:
                raise SimulatedCrash("stopped before the commit")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before the commit"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def dataset(request, spark, sharded, data_dir, awkward_dir, empty_dir):
    """Return a session and a data directory for tests that check invariants of query results."""
    return {
        "large": (spark, str(data_dir / "sf0.1")),
        "awkward": (sharded, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]
