import os
from pathlib import Path

import pytest

from shoreledger.session import build_session
from shoreledger.sources.store import Store
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shoreledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Hadoop spawns a process for each local file it creates. Use vfork to cut that cost, and skip checksum files.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write small edge-case tables with ties, boundary values, nulls and malformed data."""
    return awkward.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["awkward", "sample"])
def tables(request) -> str:
    """Return the input table directory, parametrized over the edge-case and sample datasets."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    return str(request.getfixturevalue("data_dir") / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
