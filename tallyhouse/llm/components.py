"""Distributed connected components. Edges are never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.balance import task_count
from tallyhouse.plans.lookups import join_lookup, materialize_and_measure
from tallyhouse.session import materialize_with_metrics


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the root (minimum node) of its component as ``parent``.

    ``edges`` is a materialized DataFrame of (node, parent) pairs with parent < node. Each iteration points a node
    at its minimum parent's minimum parent (pointer jumping) and reconnects its other parents to its minimum parent.
    The edge count never grows, and path lengths halve until every component is a star.
    """
    # The session's shuffle partition count is sized for far more rows than there are edges.
    num_partitions = task_count(edges.sparkSession, edges.count())
    while True:
        edges = edges.coalesce(num_partitions)
        min_parents, is_small = materialize_and_measure(
            edges.groupBy("node").agg(F.min("parent")).coalesce(num_partitions)
        )
        joined = edges
        for key, other_col, alias in (
            ("node", "parent", "least"),
            ("parent", "node", "grandparent"),
        ):
            joined = join_lookup(
                joined,
                min_parents.toDF(key, alias),
                [key],
                other_col,
                skewed_like=edges,
                is_small=is_small,
            )

        is_min_parent = F.col("parent") == F.col("least")
        endpoints = F.when(is_min_parent, F.col("node")).otherwise(
            F.col("least")
        ), F.coalesce("grandparent", "parent")
        changed = F.max(~is_min_parent | F.col("grandparent").isNotNull()).alias(
            "moved"
        )
        updated = joined.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        ).agg(changed)
        updated, any_changed = materialize_with_metrics(
            updated.coalesce(num_partitions), F.max("moved")
        )
        edges = updated.filter("node != parent").drop("moved")
        if not any_changed:
            return edges
