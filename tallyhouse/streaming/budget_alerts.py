"""Streaming budget alerts that handle late and out-of-order transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.budgets import find_budget_breaches, monthly_charges
from tallyhouse.plans.lookups import prune_by_values, materialize_and_measure
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import start_foreach_batch, result_location

_ACCOUNT_MONTH_KEYS = ["account_id", "month_start"]

ALERTS_SCHEMA = """
    account_id string, month_start date, alert_limit decimal(25,4), tx_id string, tx_time timestamp,
    spend_at_alert decimal(25,2), month_spend decimal(25,2)
"""


class BudgetAlerts:
    """Tracks the first transaction that pushed spending over the alert limit for each account and month.

    A late refund can change or retract an alert, so the charges are stored, partitioned by month and clustered by
    account. Each micro-batch reads only the affected months and rewrites only the affected accounts' alerts.
    Small batches further prune the read to the pages containing their accounts.
    """

    def __init__(self, budgets: DataFrame, output: str):
        spark = budgets.sparkSession
        self._budgets = budgets
        self._output = output
        self._charges = Table(
            spark, f"{output}/charges", ["month_start"], cluster_by="account_id"
        )
        self._alerts = Table(spark, result_location(output), keys=_ACCOUNT_MONTH_KEYS)

    def start(
        self, transactions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        self._alerts.create(ALERTS_SCHEMA)
        return start_foreach_batch(
            monthly_charges(transactions), self.apply, self._output, interval
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read().filter("spend_at_alert IS NOT NULL")

    def apply(self, charges: DataFrame, batch_id: int) -> None:
        self._charges.add_batch(charges, batch_id)
        batch_keys, can_broadcast = materialize_and_measure(
            charges.select(*_ACCOUNT_MONTH_KEYS).distinct()
        )
        (months,) = batch_keys.agg(F.collect_set("month_start")).first()
        affected_charges = self._charges.read().filter(
            F.col("month_start").isin(months)
        )
        # Filtering on many accounts would need an extra shuffle, which costs as much as recomputing all accounts.
        if can_broadcast:
            affected_charges = prune_by_values(
                affected_charges, batch_keys, "account_id"
            )
            affected_charges = materialize(
                affected_charges.join(
                    F.broadcast(batch_keys), _ACCOUNT_MONTH_KEYS, "semi"
                )
            )
        # A month without a breach is stored as a row of nulls, which acts as a tombstone for any earlier alert.
        updates = batch_keys.join(
            find_budget_breaches(affected_charges, self._budgets),
            _ACCOUNT_MONTH_KEYS,
            "left",
        )
        self._alerts.add_batch(updates, batch_id)
