"""Random forest regression for small daily series, using fully grown trees with exact splits.

MLlib distributes rows across tasks, running a job per tree level and building a histogram per node. With
one row per calendar day, it is far cheaper to distribute the trees and replicate all rows to each task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_default_parallelism

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 100
SEED = 42


def fit_predict_forest(
    daily_df: DataFrame, num_trees: int = TREES, seed: int = SEED
) -> DataFrame:
    """Train on the ``features`` of rows with a ``target`` and return a ``prediction`` for each ``ds`` without one."""
    num_tasks = min(num_trees, get_default_parallelism(daily_df.sparkSession))

    def fit_predict_trees(pdf: pd.DataFrame) -> pd.DataFrame:
        train_pdf = pdf.dropna(subset="target").sort_values("ds")
        query_pdf = pdf[pdf.target.isna()]
        features = np.stack(train_pdf.features)
        targets = train_pdf.target.to_numpy()
        query_features = np.stack(query_pdf.features)
        predictions = []
        for tree_id in range(pdf.task.iloc[0], num_trees, num_tasks):
            bootstrap_idx = np.random.default_rng([seed, tree_id]).integers(
                len(train_pdf), size=len(train_pdf)
            )
            predictions.append(
                pd.DataFrame(
                    {
                        "ds": query_pdf.ds,
                        "vote": _fit_predict_tree(
                            features[bootstrap_idx],
                            targets[bootstrap_idx],
                            query_features,
                        ),
                    }
                )
            )
        return pd.concat(predictions)

    task_id = F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))).alias("task")
    replicated_df = daily_df.select(
        "ds", "features", F.col("target").cast("double"), task_id
    ).repartitionById(num_tasks, "task")
    tree_predictions = replicated_df.groupBy("task").applyInPandas(
        fit_predict_trees, "ds date, vote double"
    )
    # Sum in sorted order for determinism, and clamp so rounding cannot push the mean outside the predictions' range.
    total = F.aggregate(
        F.sort_array(F.collect_list("vote")), F.lit(0.0), lambda acc, x: acc + x
    )
    mean = F.least(F.greatest(total / num_trees, F.min("vote")), F.max("vote"))
    return tree_predictions.groupBy("ds").agg(mean.alias("prediction"))


def _fit_predict_tree(
    features: np.ndarray, targets: np.ndarray, query_features: np.ndarray
) -> np.ndarray:
    """Fit a full-depth least-squares tree and predict for ``query_features``, skipping branches no query reaches."""
    predictions = np.empty(len(query_features))
    stack = [(np.arange(len(targets)), np.arange(len(query_features)))]
    while stack:
        train_idx, query_idx = stack.pop()
        order = np.argsort(features[train_idx], axis=0, kind="stable")
        sorted_values = np.take_along_axis(features[train_idx], order, axis=0)
        mean = targets[train_idx].mean()
        can_split = sorted_values[1:] > sorted_values[:-1]
        if not can_split.any() or np.ptp(targets[train_idx]) == 0:
            predictions[query_idx] = np.clip(
                mean, targets[train_idx].min(), targets[train_idx].max()
            )
            continue
        left_sums = np.cumsum(targets[train_idx][order] - mean, axis=0)[:-1]
        left_counts = np.arange(1, len(train_idx))[:, None]
        gains = np.where(
            can_split, left_sums**2 / (left_counts * (len(train_idx) - left_counts)), -1
        )
        split_idx, feature = np.unravel_index(gains.argmax(), gains.shape)
        left_mask = (
            query_features[query_idx, feature]
            <= sorted_values[split_idx : split_idx + 2, feature].mean()
        )
        children = zip(
            np.split(train_idx[order[:, feature]], [split_idx + 1]),
            (query_idx[left_mask], query_idx[~left_mask]),
        )
        stack += [child for child in children if len(child[1])]
    return predictions
