"""Fault injection helpers that simulate driver and task failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.sources import files


class SimulatedDriverFailure(Exception):
    """Raised to simulate the loss of the driver node."""


@contextmanager
def failing_publication(table_name: str, times: int = 1000) -> Iterator[None]:
    """Fail the first ``times`` writes to ``table_name`` after the data is written but before it is committed."""
    write_text = files.write_text
    attempts = iter(range(times))

    def write_or_fail(spark, path: str, text: str) -> None:
        if f"/{table_name}/" in path and next(attempts, None) is not None:
            raise SimulatedDriverFailure(path)
        write_text(spark, path, text)

    with patch.object(files, "write_text", write_or_fail):
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task that reads them fail its first attempt after partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError(
                    "This loss of an executor is made up for the test"
                )
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(fail_first_attempt, df.schema)
