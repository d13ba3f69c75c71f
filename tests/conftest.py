import os
from pathlib import Path

import pytest

from tests.samples import write_edge_case_data, write_empty_data
from tickloom.operators import ordered
from tickloom.session import build_session
from tickloom.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC and with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def market_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["market_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def outage(monkeypatch):
    """Inject failures into a table's next writes.

    A write fails either "before" or "after" its files are written. In "crash" mode, the files are
    written and the rollback is skipped.
    """
    pending_failures, crashed_paths = {}, set()
    original_save = Table._save
    original_rollback = Table._try_to_withdraw

    def flaky_save(table, *args, **kwargs):
        failure_mode = (
            pending_failures[table.path].pop()
            if pending_failures.get(table.path)
            else None
        )
        (crashed_paths.add if failure_mode == "crash" else crashed_paths.discard)(
            table.path
        )
        if failure_mode != "before":
            original_save(table, *args, **kwargs)
        if failure_mode:
            raise OSError("storage outage")

    def schedule_failures(table, failure_mode, times=1):
        pending_failures[table.path] = [failure_mode] * times

    monkeypatch.setattr(Table, "_save", flaky_save)
    monkeypatch.setattr(
        Table,
        "_try_to_withdraw",
        lambda table, step: table.path in crashed_paths
        or original_rollback(table, step),
    )
    return schedule_failures


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written, counted or collected during a test."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.fixture
def setting(spark):
    """Override Spark session config values for one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(params=[3, 40, 150])
def small_slices(request, monkeypatch):
    """Split keys into slices of about `request.param` rows. Smaller sizes also make tied values hot."""
    monkeypatch.setattr(ordered, "SLICES_PER_TASK", 1_000)
    monkeypatch.setattr(ordered, "SAMPLE_ROWS_PER_SLICE", request.param)
