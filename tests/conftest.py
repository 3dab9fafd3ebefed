"""Shared fixtures for the Spark session and test data folders."""

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cupel.session import build_session, override_settings
from cupel.sources.folders import OwnFolder
from cupel.sources.warehouse import Warehouse, registered_scratch_warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once, since a cluster would also retry it.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone far from UTC with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["as_is", "as_if_large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once on the code paths for small data, and once on those for large, skewed data."""
    with override_settings(
        spark, LARGE_TABLE_CONF if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def data_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_folders: Path) -> str:
    return str(data_folders / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_folders: Path) -> str:
    return str(data_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse that is registered in the catalog."""
    with registered_scratch_warehouse(spark) as scratch_warehouse:
        yield scratch_warehouse


@pytest.fixture
def start_new_run(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that simulates a process restart by clearing the registry of folders created by this run."""
    return lambda: monkeypatch.setattr(OwnFolder, "_made", {})


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during the test, before adaptive query execution."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


@pytest.fixture
def lost_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering one map output of each shuffle that completes during the test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.05):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                # Spark may have cleaned up the shuffle in the meantime.
                with suppress(Py4JError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        lost_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    yield lost_ids
    stop_event.set()
    thread.join()
