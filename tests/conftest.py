import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.models.store import ModelStore
from tallyhouse.plans.balance import ROWS_PER_TASK
from tallyhouse.plans.lookups import BROADCAST_BYTES
from tallyhouse.session import build_session, configured

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Collected timestamps use the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        # Use four cores and retry failed tasks once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths on a few hundred rows: split large groups and disable broadcast joins."""
    conf = {
        ROWS_PER_TASK: "40",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "store"))
