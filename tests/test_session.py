"""Test checkpointing to the shared directory, temporary config overrides and concurrent steps."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import (
    run_concurrently,
    configured,
    materialize,
    materialize_with_metrics,
    new_scratch_dir,
    get_checkpoint_dir,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(5).select(F.expr("uuid()")))

    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert df.collect() == df.collect()
    assert spark.conf.get("spark.checkpoint.dir", "") in new_scratch_dir(spark, "test")


def test_materialize_with_metrics_returns_aggregates_even_for_empty_input(spark):
    assert materialize_with_metrics(spark.range(4), F.count("*"), F.max("id"))[1:] == (
        4,
        3,
    )
    assert materialize_with_metrics(
        spark.range(4).filter("false"), F.count("*"), F.max("id")
    )[1:] == (0, None)


def test_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), configured(
        spark, {"spark.sql.shuffle.partitions": "3", "some.key": "x"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert spark.conf.get("some.key", None) is None


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
