"""Incrementally maintain account totals from new and corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.stats import total
from tallyhouse.operators.cleaning import get_latest_versions
from tallyhouse.operators.selection import filter_not_null
from tallyhouse.schemas import column_names
from tallyhouse.session import materialize, materialize_with_metrics
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import start_foreach_batch, result_location

_VALUE_COLUMNS = ("account_id", "tx_time", "amount")
_VERSION_SCHEMA = (
    "row_id bigint, account_id string, tx_time timestamp, amount decimal(15,2)"
)

TRANSACTIONS_SCHEMA = (
    f"tx_id string, {_VERSION_SCHEMA}, replaced struct<{_VERSION_SCHEMA}>"
)
TOTALS_SCHEMA = "account_id string, transaction_count bigint, total_amount decimal(25,2), last_time timestamp"


class AccountTotals:
    """Maintains the latest version of each transaction and per-account totals over those versions.

    Each micro-batch upserts only the changed transactions and accounts. Every stored version includes the
    version it replaced, so the deltas to the totals can be recomputed if a batch is replayed.

    The tables are clustered by their lookup keys, so a small batch reads only a few pages per transaction ID and
    account, regardless of history size. Counts by account and timestamp avoid rescanning an account's transactions.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.transactions = Table(
            spark, f"{output}/transactions", keys=["tx_id"], cluster_by="tx_id"
        )
        self._times = Table(spark, f"{output}/times", cluster_by="account_id")
        self._totals = Table(
            spark, result_location(output), keys=["account_id"], cluster_by="account_id"
        )
        self.transactions.create(TRANSACTIONS_SCHEMA)
        self._totals.create(TOTALS_SCHEMA)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(feed, self.apply, self._output, interval)

    def read(self) -> DataFrame:
        """Return the totals for accounts with at least one transaction."""
        return self._totals.read().filter("transaction_count > 0")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.transactions.has_label(batch_id):
            self.transactions.add_batch(self._newer_versions(batch_df), batch_id)
        if not self._totals.has_label(batch_id):
            deltas = _build_deltas(self.transactions.read_label(batch_id))
            self._times.add_batch(_count_by_account_and_time(deltas), batch_id)
            self._totals.add_batch(self._changed_totals(deltas), batch_id)

    def _newer_versions(self, batch_df: DataFrame) -> DataFrame:
        incoming = materialize(get_latest_versions(batch_df, _VALUE_COLUMNS))
        replaced = F.struct("row_id", *_VALUE_COLUMNS).alias("replaced")
        existing = self.transactions.read_matching(incoming.select("tx_id")).select(
            "tx_id", replaced
        )
        return incoming.join(existing, "tx_id", "left").filter(
            "replaced IS NULL OR row_id > replaced.row_id"
        )

    def _changed_totals(self, deltas: DataFrame) -> DataFrame:
        time_columns = {"last_time": F.expr("if(transaction_count > 0, tx_time, NULL)")}
        time_columns["withdrawn_time"] = F.expr(
            "if(transaction_count < 0, tx_time, NULL)"
        )
        changes = materialize(_merge_totals(deltas.withColumns(time_columns)))
        existing = self._totals.read_matching(changes.select("account_id"))

        # Counts and sums can be updated from deltas. The latest timestamp must be recomputed, but only
        # for accounts where the version with that timestamp was retracted.
        is_stale = F.col("withdrawn_time") == F.col("last_time")
        totals, stale_count = materialize_with_metrics(
            _merge_totals(changes.unionByName(existing, allowMissingColumns=True)),
            F.count_if(is_stale),
        )
        if stale_count:
            remaining_times = _count_by_account_and_time(
                self._times.read_matching(totals.filter(is_stale).select("account_id"))
            )
            latest_times = remaining_times.groupBy("account_id").agg(
                F.max("tx_time").alias("latest")
            )
            last_time = F.when(is_stale, F.col("latest")).otherwise(F.col("last_time"))
            totals = totals.join(latest_times, "account_id", "left").withColumn(
                "last_time", last_time
            )
        return totals.select(*column_names(TOTALS_SCHEMA))


def _build_deltas(versions: DataFrame) -> DataFrame:
    """Return a positive delta per new version and a negative one per replaced version, excluding null accounts."""
    additions, retractions = (
        df.selectExpr(
            "account_id",
            "tx_time",
            f"{sign}1L AS transaction_count",
            f"{sign}amount AS total_amount",
        )
        for df, sign in ((versions, "+"), (versions.select("replaced.*"), "-"))
    )
    return filter_not_null(additions.unionByName(retractions), "account_id")


def _count_by_account_and_time(deltas: DataFrame) -> DataFrame:
    counts = deltas.groupBy("account_id", "tx_time").agg(
        F.sum("transaction_count").alias("transaction_count")
    )
    return counts.filter("transaction_count != 0")


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("account_id").agg(
        F.sum("transaction_count").alias("transaction_count"),
        total("total_amount").alias("total_amount"),
        F.max("last_time").alias("last_time"),
        F.max("withdrawn_time").alias("withdrawn_time"),
    )
