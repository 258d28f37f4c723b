"""Gradient-boosted trees for binary classification, trained with SQL aggregates and scored as a SQL expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.balance import task_count
from tallyhouse.session import materialize_with_metrics

TREES = 12
DEPTH = 3
BINS = 32
LEARNING_RATE = 0.5

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0
# Clip Newton steps, which would overshoot badly on imbalanced classes.
_MAX_DELTA_STEP = 4.0


@dataclass(frozen=True)
class Tree:
    """Decision tree rooted at node 1. Node ``n`` routes to ``2n`` if ``feature <= threshold``, else to ``2n + 1``."""

    splits: dict[int, tuple[str, float]]
    values: dict[int, float]

    def sql(self, leaf_values: dict[int, float], node_id: int = 1) -> str:
        if node_id not in self.splits:
            return f"{leaf_values[node_id]!r}D"
        feature, threshold = self.splits[node_id]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node_id)}, {self.sql(leaf_values, 2 * node_id + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = TREES,
    depth: int = DEPTH,
    num_bins: int = BINS,
) -> BoostedTrees:
    """Fit a model on all rows by minimizing log loss on the boolean ``label``. ``features`` must be finite numbers.

    Features are discretized into ``num_bins`` quantile bins, and rows with identical bins are aggregated. Each tree
    level then takes one aggregation, which collects only the best split per node. Boosting stops early when no
    split reaches the minimum gain. If either class is absent, the model predicts a constant probability.
    """
    df = df.select(
        *(F.col(name).cast("double") for name in features),
        F.col(label).cast("long").alias("_yes"),
    )
    df, row_count, positive_count = materialize_with_metrics(
        df, F.count("*"), F.sum("_yes")
    )
    # With no training data, the smoothed prior favours the negative class.
    model = BoostedTrees(
        math.log(
            ((positive_count or 0) + 0.5) / (row_count - (positive_count or 0) + 1)
        )
    )
    if not 0 < (positive_count or 0) < row_count:
        return model

    quantile_levels = [i / num_bins for i in range(num_bins + 1)]
    quantiles = df.agg(
        *(F.percentile_approx(name, quantile_levels) for name in features)
    ).first()
    binned_columns = [
        _bin_feature(name, sorted(set(edges))).alias(name)
        for name, edges in zip(features, quantiles)
    ]
    binned_df, group_count = materialize_with_metrics(
        df.groupBy(*binned_columns).agg(
            F.count("*").alias("_rows"), F.sum("_yes").alias("_yes")
        ),
        F.count("*"),
    )
    binned_df = binned_df.coalesce(
        task_count(df.sparkSession, group_count * len(features))
    )
    for _ in range(trees):
        tree = _grow_tree(
            binned_df.withColumn("_chance", model.probability()), features, depth
        )
        if not tree.splits:
            break
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _bin_feature(name: str, edges: list[float]) -> Column:
    return F.expr(
        f"case {' '.join(f'when `{name}` <= {edge!r}D then {edge!r}D' for edge in edges)} end"
    )


def _grow_tree(binned_df: DataFrame, features: Sequence[str], depth: int) -> Tree:
    tree = Tree({}, {1: 0.0})
    for level in range(depth):
        node_expr = F.expr(
            tree.sql({node_id: node_id for node_id in tree.values})
        ).cast("int")
        splits = _find_best_splits(
            binned_df.withColumn("_node", node_expr).filter(F.col("_node") >= 2**level),
            features,
        ).collect()
        for node_id, (_, feature_index, threshold, left_step, right_step) in splits:
            tree.splits[node_id] = (features[feature_index], threshold)
            for child_id, step in (
                (2 * node_id, left_step),
                (2 * node_id + 1, right_step),
            ):
                tree.values[child_id] = LEARNING_RATE * max(
                    -_MAX_DELTA_STEP, min(step, _MAX_DELTA_STEP)
                )
        if not splits:
            break
    return tree


def _find_best_splits(binned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each node's best split (gain, feature, threshold and both Newton steps) if it meets the minimum gain."""
    neg_gradient = F.col("_yes") - F.col("_rows") * F.col("_chance")
    hessian = F.col("_rows") * F.col("_chance") * (1 - F.col("_chance"))
    histogram_df = (
        binned_df.select(
            "_node",
            neg_gradient.alias("slope"),
            hessian.alias("curvature"),
            F.array(*features).alias("values"),
        )
        .select("*", F.posexplode("values").alias("feature", "value"))
        .groupBy("_node", "feature", "value")
        .agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature"))
        # One partition is enough: there is one row per node, feature and bin, regardless of input size.
        .coalesce(1)
    )
    window = Window.partitionBy("_node", "feature").orderBy("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = [
        window.rowsBetween(*bounds) for bounds in ((start, 0), (1, end), (start, end))
    ]
    neg_grad_sums, hess_sums = (
        [F.sum(name).over(frame) for frame in frames] for name in ("slope", "curvature")
    )
    left_step, right_step, parent_step = (
        neg_grad / (hess + _L2_PENALTY)
        for neg_grad, hess in zip(neg_grad_sums, hess_sums)
    )
    # Round to single precision so that equally good splits tie regardless of summation order.
    gain = (
        (
            left_step * neg_grad_sums[0]
            + right_step * neg_grad_sums[1]
            - parent_step * neg_grad_sums[2]
        )
        .cast("float")
        .alias("gain")
    )
    candidates_df = histogram_df.select(
        "_node",
        F.struct(gain, "feature", "value", left_step, right_step).alias("split"),
    )
    return (
        candidates_df.filter(F.col("split.gain") >= _MIN_SPLIT_GAIN)
        .groupBy("_node")
        .agg(F.max("split"))
    )
