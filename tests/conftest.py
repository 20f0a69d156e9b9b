import os
from pathlib import Path

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter

from idweave.session import get_or_create_session
from idweave.settings import TASK_ROWS_KEY, session_settings
from idweave.skew import joins
from idweave.sources.scratch import scratch_scope
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = get_or_create_session(
        {
            # Allow one retry per task, to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run many small jobs, for which full JIT optimization costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Far from UTC, so that a job which depends on the time zone fails its test.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def small_tasks(spark):
    """Yield a session in which a few dozen rows exercise the code paths used for billions on a cluster."""
    with session_settings(
        spark, {TASK_ROWS_KEY: "80", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield spark


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each Parquet table the test writes, in order."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        row_counts.append(dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return row_counts


@pytest.fixture
def looked_up(spark, monkeypatch):
    """Record the number of rows each lookup shuffles, with automatic broadcast joins disabled."""
    row_counts = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(df, keys):
        row_counts.append(df.count())
        return original_hot_keys(df, keys)

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield row_counts


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Create a data directory with the sf0.001 tables plus the edge-case rows."""
    return write_data_dir(
        tmp_path_factory.mktemp("data"),
        data_root / "sf0.001",
        EDGE_CASE_ROWS,
        keep_rows=True,
    )


@pytest.fixture
def make_folder(data_root, tmp_path_factory):
    """Return a factory for data directories whose tables contain only the given rows."""
    return lambda **rows: write_data_dir(
        tmp_path_factory.mktemp("data"), data_root / "sf0.001", rows, keep_rows=False
    )
