"""Shared fixtures for the Spark session, sample datasets and generated test tables."""

import itertools
import os
from collections.abc import Iterator

import pytest

from casebook.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def shuffled(spark, request) -> Iterator:
    """Yield a function that returns the shuffle bytes written by the current test so far."""
    context = spark.sparkContext

    def get_shuffle_write_bytes() -> int:
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = filter(
            tracker.getStageInfo,
            set(itertools.chain.from_iterable(job.stageIds for job in jobs)),
        )
        return sum(
            store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    context.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_shuffle_write_bytes
    context.setLocalProperty("spark.jobGroup.id", None)
