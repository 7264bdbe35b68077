"""Shared pytest fixtures for the Spark session and temporary storage."""

from collections import defaultdict
from collections.abc import Iterator
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrame, SparkSession

from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import build_session, session_settings
from martkit.sources.tables import TableStore, Table
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import write_warehouse

FAILURE_INTERVAL_SECONDS = 1.5
MAX_INJECTED_FAILURES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.leafNodeDefaultParallelism": "3",
            # Stop RocksDB from preallocating megabytes of disk for every small state partition.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            # The default local file system writes a checksum file for every file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def published(monkeypatch) -> dict[str, list[DataFrame]]:
    """Record every snapshot published to readers during the test, keyed by table name."""
    snapshots = defaultdict(list)
    original_publish = Table.publish

    def publish_and_record(table: Table, manifest, **metadata) -> None:
        original_publish(table, manifest, **metadata)
        snapshots[table.root.rpartition("/")[2]].append(table.read())

    monkeypatch.setattr(Table, "publish", publish_and_record)
    return snapshots


@pytest.fixture
def few_partitions(spark) -> Iterator[None]:
    """Use fewer shuffle partitions, as streams checkpoint every state partition after each batch."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["whole groups", "sliced hot keys"])
def any_skew(request, spark) -> Iterator[None]:
    """Run a test with the default hot-key threshold, then with a low one to force skew handling."""
    settings = {HOT_KEY_ROWS_SETTING: "8"} if request.param == "sliced hot keys" else {}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def failing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output and cached blocks a few times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def inject_executor_failures() -> None:
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    failure_thread = Thread(target=inject_executor_failures)
    failure_thread.start()
    yield
    stop_event.set()
    failure_thread.join()
