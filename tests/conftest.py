"""Shared test fixtures, including the local SparkSession and the input datasets."""

import os

import pytest

from dosemart.operators.joins import BROADCAST_LIMIT_SETTING
from dosemart.session import build_session
from dosemart.storage.warehouse import Warehouse
from tests.inputs import write_tables
from tests.odd_rows import make_edge_case_tables, make_skewed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_fits_a_broadcast(configure):
    """Disable broadcast joins so that small inputs exercise the large-table code paths."""
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that simulates a crash by failing a method once, on the first call matching `when`."""

    def inject_failure(target, method, when=lambda *args: True):
        original = getattr(target, method)

        def fail_once(*args, **kwargs):
            if when(*args):
                monkeypatch.setattr(target, method, original)
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, method, fail_once)

    return inject_failure


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def skewed_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("skewed"), **make_skewed_tables())


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
