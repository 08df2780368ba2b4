import os
from itertools import count

import pytest

from tallyward.session import build_session
from tallyward.sources.tables import Tables
from tallyward.stores.folder import OutputFolder
from tests.messy_tables import generate_messy_tables
from tests.support import SMALL_METADATA, write_tables

# Tests run many tiny queries, for which full JIT optimisation never pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages"
TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions {FAST_STARTUP_JVM_OPTIONS}",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(settings):
    """Disable automatic broadcast joins and partition coalescing so tiny tables take the large-data code paths."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy") / "tables", **generate_messy_tables()
    )


@pytest.fixture
def make_tables(spark, tmp_path):
    """Return a factory that builds input tables from entries; any `SMALL_METADATA` table can be overridden by name."""
    counter = count()

    def factory(entries=(), **overrides) -> Tables:
        table_data = SMALL_METADATA | {"data_values": entries} | overrides
        return Tables(
            spark, write_tables(tmp_path / f"tables{next(counter)}", **table_data)
        )

    return factory


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
