"""JDBC source and sink for a relational warehouse. The JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import use_utc


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``connections`` limits the number of tasks that access the database concurrently."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 10_000

    def read(self, spark: SparkSession, partition_column: str = "tx_time") -> DataFrame:
        """Read the table in parallel, partitioned on a numeric or time column whose bounds the database computes."""
        use_utc(spark)
        query = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {self.table}"
        bounds_df = (
            spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=query)
            .load()
        )
        lower_bound, upper_bound = bounds_df.selectExpr(
            "CAST(low AS string)", "CAST(high AS string)"
        ).first()
        return (
            spark.read.format("jdbc")
            .options(**self.read_options(partition_column, lower_bound, upper_bound))
            .load()
        )

    def read_options(
        self, partition_column: str, lower_bound: str | None, upper_bound: str | None
    ) -> dict[str, str]:
        """Build the JDBC reader options. The bounds only set the partition stride; they do not filter rows."""
        options = {
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
            "fetchsize": str(self.batch_size),
        }
        if lower_bound is not None and upper_bound is not None:
            options.update(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=str(self.connections),
            )
        return options

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` in batches, creating the table if it does not exist."""
        df.write.format("jdbc").options(**self.write_options()).mode("append").save()

    def write_options(self) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
        }
