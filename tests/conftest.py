"""Shared fixtures for the Spark session and test warehouse directories."""

from __future__ import annotations

import os

import pytest

from cashtide.session import build_local_session
from cashtide.sources import filesystem
from cashtide.sources.warehouse import Warehouse
from tests.warehouses import make_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("cashtide tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Return the path of the dataset with extra nulls and duplicate rows, or skip if it is missing."""
    if not os.path.isdir(path := os.path.join(data_root, "odd")):
        pytest.skip("TEST_DATA_DIR holds no odd tables")
    return path


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), small_dir, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir) -> Warehouse:
    return Warehouse(spark, small_dir)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic large datasets."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a cluster crash by failing the next matching commit after its data is written."""
    original_create_marker = filesystem.create_marker

    def inject_failure(folder_name: str = "", label: str = "") -> None:
        def fail_once(spark, path: str) -> None:
            if f"{folder_name}/_commits/" in path and path.endswith(label):
                monkeypatch.setattr(filesystem, "create_marker", original_create_marker)
                raise InterruptedError("stopped before the commit")
            original_create_marker(spark, path)

        monkeypatch.setattr(filesystem, "create_marker", fail_once)

    return inject_failure
