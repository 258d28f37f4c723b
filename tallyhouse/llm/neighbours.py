"""Approximate nearest neighbour search by inner product, using one vantage-point tree per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so clustered vectors do not cause
task skew. Each query block searches every shard's tree, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import is_run_start
from tallyhouse.llm.vantage_tree import LEAF_SIZE, VantageTree
from tallyhouse.plans.ranking import top_n_per_group
from tallyhouse.session import get_fixed_shuffle_partitions

# Keeps recall above 0.9 even for low-dimensional or unnormalized vectors. Unit vectors tolerate much higher values.
RELAXATION = 1.5
SHARD_BYTES = 8 * 1024**2

# Bounds the number of candidates per search, even if all vectors in a shard tie.
_QUERIES_PER_SEARCH = 512
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_bytes: int = SHARD_BYTES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors, excluding its own id, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision
    inner product. Rank 1 has the highest score, and ties go to the smaller id. A ``relaxation`` of 1 gives exact
    results; higher values prune the trees more aggressively and may miss neighbours.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain a null or non-finite
    component. Only vectors of the same dimension are compared. Rows with the same id and dimension are
    deduplicated, keeping the lexicographically smallest vector. A query with fewer than ``k`` candidates returns
    all of them, and empty inputs produce no rows.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("The relaxation and the count must be at least 1")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _RESULT_SCHEMA.empty_table()
        # Use k + 1 because a query may match itself.
        ids, matrix = _limit_duplicate_vectors(*_deduplicate_by_id(shard), k + 1)
        query_ids, query_matrix = _deduplicate_by_id(query_block)
        tree, results = VantageTree(matrix, leaf_size), []
        for start in range(0, len(query_ids), _QUERIES_PER_SEARCH):
            query_idx, vec_idx = tree.search(
                query_matrix[start : start + _QUERIES_PER_SEARCH], k + 1, relaxation
            )
            query_idx += start
            # Sum component by component so that scores do not depend on the vectors' positions in the matrices.
            scores = sum(
                left[query_idx] * right[vec_idx]
                for left, right in zip(query_matrix.T, matrix.T)
            )
            order = np.lexsort((ids[vec_idx], -scores, query_idx))
            order = order[query_ids[query_idx[order]] != ids[vec_idx[order]]]
            order = order[_index_within_run(query_idx[order]) < k]
            results.append(
                pa.table(
                    [query_ids[query_idx[order]], ids[vec_idx[order]], scores[order]],
                    schema=_RESULT_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = _estimate_num_partitions(vectors, shard_bytes)
    n_blocks = _estimate_num_partitions(queries, shard_bytes)
    keys = ["shard", "block", "dimensions"]
    n_partitions = get_fixed_shuffle_partitions(vectors.sparkSession)
    vectors = vectors.withColumn("shard", _hash_partition_id(n_shards)).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    queries = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    cogrouped = (
        vectors.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .cogroup(queries.repartition(n_partitions, *keys).groupBy(*keys))
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return (
        df.dropna()
        .filter(is_finite & is_nonzero)
        .withColumn("dimensions", F.size("vector"))
    )


def _estimate_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    return math.ceil(
        8 * (df.agg(F.sum("dimensions")).first()[0] or 1) / partition_bytes
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the matrix of their vectors."""
    ids = table["vec_id"].to_numpy()
    matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids)
    if not is_run_start(ids[order]).all():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[is_run_start(ids[order])]
    return ids[order], matrix[order]


def _limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``k`` copies of each vector. Duplicates tie on every query, so the rest never reach the top k."""
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    keep_idx = np.sort(order[_index_within_run(row_bytes[order]) < k])
    return ids[keep_idx], matrix[keep_idx]


def _index_within_run(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))
