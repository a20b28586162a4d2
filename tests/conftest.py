import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import (
    generate_edge_case_tables,
    generate_clustered_tables,
    write_tables,
)
from tests.stopping import FailureInjector
from tunekin.operators import pairing, skew
from tunekin.session import build_session
from tunekin.sources import checkpoints

_outcomes = {}


def pytest_pyfunc_call(pyfuncitem):
    """Run the `side_by_side` tests of a module or class concurrently, since small Spark jobs leave most cores idle.

    These tests may use parametrization, `tmp_path`, and fixtures that are safe to share between them.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None

    def resolve_argument(item, name):
        get_fixture = pyfuncitem._request.getfixturevalue
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "tmp_path":
            return get_fixture("tmp_path_factory").mktemp("case")
        return parameters[name] if name in parameters else get_fixture(name)

    if pyfuncitem not in _outcomes:
        with ThreadPoolExecutor(8) as pool:
            for item in pyfuncitem.session.items:
                if item.parent is pyfuncitem.parent and item.get_closest_marker(
                    "side_by_side"
                ):
                    arguments = [
                        resolve_argument(item, name)
                        for name in inspect.signature(item.obj).parameters
                    ]
                    _outcomes[item] = pool.submit(item.obj, *arguments)
    _outcomes[pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual time zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to realistic listening data: taste clusters, popular tracks, bulk accounts and duplicates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def learnable_dirs(tmp_path_factory, sample_dir):
    return {
        "built": write_tables(
            tmp_path_factory.mktemp("grouped"), generate_clustered_tables()
        ),
        "sample": sample_dir,
    }


@pytest.fixture
def stopped(monkeypatch):
    return FailureInjector(monkeypatch)


@pytest.fixture
def large_data_limits(spark, monkeypatch):
    """Lower all size thresholds so that a few hundred rows exercise the code paths for large datasets."""
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "TASK_ROWS", 40)
    monkeypatch.setattr(skew, "MAX_PARTITIONS", 8)
    monkeypatch.setattr(pairing, "CROWD", 15)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
