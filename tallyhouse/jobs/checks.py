"""Data quality checks that must pass before a table write is committed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.sources.tables import Check


def has_row_count(expected: int) -> Check:
    def check(df: DataFrame) -> None:
        actual = df.count()
        if actual != expected:
            raise VerificationError(
                f"{actual} rows were stored, but {expected} were expected"
            )

    return check


def has_unique(key: str) -> Check:
    def check(df: DataFrame) -> None:
        duplicate_count, example = (
            df.groupBy(key)
            .count()
            .filter("count > 1")
            .agg(F.count("*"), F.min(key))
            .first()
        )
        if duplicate_count:
            raise VerificationError(
                f"{duplicate_count} values of {key} would be repeated, such as {example!r}"
            )

    return check
