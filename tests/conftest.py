from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.sinks.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "playmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run a lot of new code on few rows, so the optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sql_comparisons(spark, request):
    """Yield ``assert_matches_sql`` futures keyed by each selected test's ``query`` and ``folder``.

    A query on a small dataset uses at most one core, so several run concurrently.
    """
    cases = [
        (test.callspec.params["query"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module and "sql_comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        submit = partial(pool.submit, assert_matches_sql, spark)
        yield {
            (q, folder): submit(q, request.getfixturevalue(folder))
            for q, folder in cases
        }
        pool.shutdown(cancel_futures=True)
