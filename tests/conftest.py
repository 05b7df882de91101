"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
import time
from contextlib import chdir, contextmanager, suppress
from pathlib import Path

import pytest

from shelfwise.session import start_session
from shelfwise.sources import files
from shelfwise.sources.warehouse import Warehouse
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # One test simulates shuffle output loss far more often than it would occur on a cluster.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start in a temporary directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = start_session("shelfwise-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a context manager that makes the named table's commit fail after its data files are written."""

    @contextmanager
    def inject_commit_failure(table_name: str):
        original_write_json = files.write_json

        def failing_write_json(spark, path, content):
            if f"/{table_name}/" in path:
                raise OSError("simulated power cut")
            original_write_json(spark, path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated power cut"
        ):
            patch.setattr(files, "write_json", failing_write_json)
            yield

    return inject_commit_failure


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def shuffle_sizes(spark):
    """Return a context manager yielding a list, filled on exit with byte sizes of new shuffle files still on disk."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    @contextmanager
    def track_shuffle_sizes():
        existing_files, sizes = list_shuffle_files(), []
        yield sizes
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes.append(file.stat().st_size)

    return track_shuffle_sizes


@pytest.fixture
def shuffles_left(spark):
    """Return a context manager yielding a set, filled on exit with the IDs of new shuffles still on disk."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    @contextmanager
    def track_remaining_shuffles():
        existing_ids = list_shuffle_ids()
        remaining_ids = set()
        yield remaining_ids
        # Spark cleans up shuffle files asynchronously.
        time.sleep(2)
        remaining_ids.update(list_shuffle_ids() - existing_ids)

    return track_remaining_shuffles
