import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetsift import JobContext
from fleetsift.queries.support import SETTINGS
from fleetsift.session import session_builder
from tests.landing import LandingZone
from tests.unruly import land_fuzzed_feeds

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a daylight saving time zone to catch time-zone-dependent results."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # The tests run many short queries, which don't benefit from the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_feeds(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly_feeds(spark, tmp_path_factory) -> str:
    return land_fuzzed_feeds(
        LandingZone(tmp_path_factory.mktemp("unruly")), seed=1
    ).path


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "feeds")


@pytest.fixture
def context(spark, landing, tmp_path) -> JobContext:
    return JobContext.open(spark, landing.path, str(tmp_path / "warehouse"), SETTINGS)
