import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from lotledger.operators import joins
from lotledger.session import build_session
from lotledger.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark: SparkSession):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_after(monkeypatch: pytest.MonkeyPatch):
    """A context manager that simulates a crash right after a write to the given table or a directory under it."""

    def wrap_with_crash(write, table: str):
        def write_then_crash(self, name, *args):
            result = write(self, name, *args)
            if name.partition("/")[0] == table:
                raise InterruptedError("made-up crash")
            return result

        return write_then_crash

    @contextmanager
    def inject_crash(table: str) -> Iterator[None]:
        with monkeypatch.context() as patch:
            for method in ("_write", "add_folder"):
                patch.setattr(
                    Warehouse,
                    method,
                    wrap_with_crash(getattr(Warehouse, method), table),
                )
            yield

    return inject_crash


@pytest.fixture
def shuffled_bytes(spark: SparkSession):
    """A function that runs a job and returns its shuffle write size in bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(job) -> int:
        bytes_before = get_total_shuffle_bytes()
        job()
        return get_total_shuffle_bytes() - bytes_before

    return measure


@pytest.fixture
def no_broadcasts(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins so that every join runs as if both sides were large."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Configure skew detection to treat the 24 most frequent repeated keys as hot keys."""
    for name, value in {
        "PROBED_SHARE": 1.0,
        "HOT_ROWS": 2,
        "ROUTED_KEYS_PER_PARTITION": 3,
    }.items():
        monkeypatch.setattr(joins, name, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test with and without broadcast joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture(scope="session")
def given_dir() -> str:
    """A data directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of edge cases: nulls, blanks, ties and extreme values."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of empty tables."""
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
