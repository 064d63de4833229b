"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shipgauge.runtime import cleanup_scratch
from shipgauge.session import build_session
from shipgauge.sources.files import Location
from shipgauge.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.cluster import as_if_large
from tests.rows import write_tables

# Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
SESSION_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shipgauge-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": SESSION_ZONE,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(spark):
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def data(tmp_path):
    """Return a function that appends rows to this test's tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def break_once(monkeypatch):
    """Make a table's next write fail after its files are written but before it is published."""
    original_create = Location.create
    pending_failures = {}

    def create_or_fail(location: Location, text: str = "") -> None:
        for table in list(pending_failures):
            if f"/{table}/_published/" in location.path:
                raise pending_failures.pop(table)
        original_create(location, text)

    def inject_failure(table: str, failure: BaseException | None = None) -> None:
        pending_failures[table] = failure or OSError(
            "storage failure made up for the test"
        )

    monkeypatch.setattr(Location, "create", create_or_fail)
    return inject_failure


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
