"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changeloom.session import RANGE_BYTES, build_session
from changeloom.storage import files
from changeloom.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.builders import SMALL_RANGE_BYTES, FeedFolder, get_sample_dir

STOP_MESSAGE = "stopped on purpose"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one far from UTC that observes DST.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample feeds."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> FeedFolder:
    """Create small edge-case feeds with ties, nulls, duplicates, extreme values and skewed keys."""
    folder = FeedFolder(spark, tmp_path_factory.mktemp("awkward"))
    for feed, rows in generate_edge_case_rows().items():
        folder.deliver(feed, rows)
    return folder


@pytest.fixture
def small_ranges(spark: SparkSession) -> Iterator[None]:
    """Reduce the range size so that even a 100-row table spans several key ranges."""
    spark.conf.set(RANGE_BYTES, SMALL_RANGE_BYTES)
    yield
    spark.conf.unset(RANGE_BYTES)


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> FeedFolder:
    """Return an empty feed directory that a test can write its own rows to."""
    return FeedFolder(spark, tmp_path / "feeds")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopping_at(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that injects a failure between writing and publishing a table."""
    original_publish = files.publish_text

    @contextmanager
    def fail_before_publish(table: str) -> Iterator[None]:
        def publish_or_fail(spark: SparkSession, file: str, text: str) -> None:
            if f"{table}/" in file:
                raise OSError(STOP_MESSAGE)
            original_publish(spark, file, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=STOP_MESSAGE
        ):
            patch.setattr(files, "publish_text", publish_or_fail)
            yield

    return fail_before_publish
