"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

By design each tree is trained on a small random subsample, so model size is independent of table size.
Spark draws the samples, fits the trees in parallel and scores every row in Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.detector import Detector
from tallyhouse.models.scaling import FeatureScaling
from tallyhouse.session import get_default_parallelism

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 100
CONTAMINATION = 0.1
SEED = 42
DEPTH = 8
ROWS_PER_TREE = 2**DEPTH

_TREE_SCHEMA = "tree int, split_features array<int>, split_values array<double>, path_lengths array<double>"


@dataclass(frozen=True)
class IsolationForest(Detector):
    """A forest stored as complete binary trees in heap order, with the normalized path length at each leaf."""

    split_features: list[list[int]]
    split_values: list[list[float]]
    path_lengths: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaling: FeatureScaling,
        num_trees: int = TREES,
        seed: int = SEED,
    ) -> IsolationForest:
        """Fit the trees on the standardized features.

        Rows are sampled by hashing ``tx_id``, so the forest does not depend on the partitioning.
        """

        def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(sample["tree"].iloc[0])
            points = np.stack(sample.nsmallest(ROWS_PER_TREE, "draw")["point"])
            return pd.DataFrame(
                [(tree_id, *_grow_tree(points, np.random.default_rng([seed, tree_id])))]
            )

        # Downsample to the combined size of all subsamples first, so only those rows are replicated per tree.
        pool_size = min(scaling.row_count, num_trees * ROWS_PER_TREE)
        fitted_trees = (
            df.where(
                _hash_to_uniform(F.lit(seed), "tx_id") < pool_size / scaling.row_count
            )
            .select("tx_id", F.array(*scaling.standardized()).alias("point"))
            .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(num_trees))))
            .select(
                "tree",
                "point",
                _hash_to_uniform(F.lit(seed), "tree", "tx_id").alias("draw"),
            )
            .where(F.col("draw") < 1.25 * ROWS_PER_TREE / pool_size)
            .repartition(
                min(num_trees, get_default_parallelism(df.sparkSession)), "tree"
            )
            .groupBy("tree")
            .applyInPandas(fit_tree, _TREE_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        return cls(scaling, **fitted_trees.drop_columns("tree").to_pydict())

    def anomaly_score(self) -> Column:
        """Return a score in (0, 1]; a row with an average path length scores about 0.5."""
        trees = list(
            zip(
                *map(
                    np.array,
                    (self.split_features, self.split_values, self.path_lengths),
                )
            )
        )

        def isolation_score(*features: pd.Series) -> pd.Series:
            return pd.Series(2.0 ** -_mean_path_length(np.stack(features), trees))

        return F.pandas_udf(isolation_score, "double")(*self.scaling.standardized())


def _hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def _expected_depth(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return num_points - 1.0
    return (
        2 * (np.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Build one isolation tree. Unsplit nodes route all points left, to the leaf that stores their path length."""
    split_features = np.zeros(2**DEPTH, dtype=np.int32)
    split_values = np.full(2**DEPTH, sys.float_info.max)
    path_lengths = np.ones(2**DEPTH)
    stack = [(1, 0, points)] if len(points) > 1 else []
    while stack:
        node, depth, node_points = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        candidate_features = np.flatnonzero(mins < maxs)
        if depth == DEPTH or not candidate_features.size:
            leaf = (node << (DEPTH - depth)) - 2**DEPTH
            path_lengths[leaf] = (
                depth + _expected_depth(len(node_points))
            ) / _expected_depth(len(points))
            continue
        feature = split_features[node] = candidate_features[
            rng.integers(candidate_features.size)
        ]
        low, high = mins[feature], maxs[feature]
        split_values[node] = min(rng.uniform(low, high), np.nextafter(high, low))
        right_mask = node_points[:, feature] > split_values[node]
        stack += [
            (2 * node, depth + 1, node_points[~right_mask]),
            (2 * node + 1, depth + 1, node_points[right_mask]),
        ]
    return split_features, split_values, path_lengths


def _mean_path_length(
    features: np.ndarray, trees: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return each point's mean normalized path length, using a vectorized level-by-level traversal.

    ``features`` has shape ``(num_features, num_points)``.
    """
    num_points = features.shape[1]
    flat_features = features.ravel()
    point_idx = np.arange(num_points)
    total_lengths = np.zeros(num_points)
    for split_features, split_values, path_lengths in trees:
        nodes = np.ones(num_points, dtype=np.intp)
        feature_offsets = split_features * num_points
        for _ in range(DEPTH):
            right_mask = flat_features.take(
                feature_offsets.take(nodes) + point_idx
            ) > split_values.take(nodes)
            nodes += nodes + right_mask
        total_lengths += path_lengths.take(nodes - 2**DEPTH)
    return total_lengths / len(trees)
