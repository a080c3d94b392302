import os
import re
from pathlib import Path

import pytest

from meterbook import Ledger, UsageStore, build_session
from meterbook.operators import slicing

pytest.register_assert_rewrite("tests.comparison")

# Both zones have a DST gap in March 2021, which exposes unintended time zone conversions of local timestamps.
JVM_ZONE = "America/New_York"
SESSION_ZONE = "Europe/Berlin"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    jvm_options = [
        "-XX:+UseParallelGC",
        f"-Duser.timezone={JVM_ZONE}",
        f"-Dderby.system.home={folder}",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": SESSION_ZONE,
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(jvm_options),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def task_total(spark, tmp_path_factory):
    """Yield a function that sums the metric values matched by a regex in this test's own Spark event log."""
    log_dir = tmp_path_factory.mktemp("events")
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        jvm.SparkConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )

    def sum_metric(pattern: str) -> int:
        spark_context.listenerBus().waitUntilEmpty()
        events = (log_dir / "test.inprogress").read_text()
        return sum(map(int, re.findall(pattern, events)))

    listener.start()
    spark_context.addSparkListener(listener)
    yield sum_metric
    spark_context.removeSparkListener(listener)
    listener.stop()


@pytest.fixture
def rows_read(task_total):
    """Return a function that counts the rows read from files by this test's tasks."""
    return lambda: task_total(r'"Input Metrics":{"Bytes Read":\d+,"Records Read":(\d+)')


@pytest.fixture
def rows_shuffled(task_total):
    """Return a function that counts the shuffle records written by this test's tasks."""
    return lambda: task_total(r'"Shuffle Records Written":(\d+)')


@pytest.fixture
def thin_slices(monkeypatch):
    """Lower the slicing thresholds so that small tables are split into many slices, like large ones."""
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 2)


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger(spark, tmp_path / "ledger")


@pytest.fixture
def usage_store(spark, tmp_path) -> UsageStore:
    return UsageStore(spark, tmp_path / "usage-store")
