"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

The similarity of two texts is the fraction of matching columns in the best alignment of their shingles.
For texts that differ by in-place edits it equals the Jaccard similarity; reordering passages lowers it.

Candidate pairs are never materialized as rows. Texts that share a sketch form a *bucket* and are shuffled to one
comparison *cell*, whose task returns a spanning forest of their similarity edges. Oversized buckets are split into
cells of bounded size, differently for each sketch, which connects a large group of near-duplicates at linear cost.
Members that could still match another cluster are then compared block by block, so that no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import has_common_subsequence
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    add_derived_columns,
    map_batches,
    is_run_start,
    slice_batches,
)
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.order_minhash import OrderMinHash, hash_occurrences
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.ranking import first_row
from tallyhouse.session import materialize, materialize_with_metrics

THRESHOLD = 0.8
TEXTS_PER_CELL = 1024

# A text with more shingles than this counts as several texts towards a cell's capacity.
_SHINGLES_PER_TEXT = 1024
_OVERLAP_COLUMNS = 4096
_LINKS_PER_BATCH = 10_000
_EPSILON = 1e-9


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
    cell_texts: int = TEXTS_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of similar texts.

    Words are split on whitespace, and case is ignored. A text shorter than one shingle matches only its exact
    duplicates; null, empty and blank texts are duplicates of one another. There is no limit on text length.
    Duplicate rows are preserved, and a null ``doc_id`` gets a null ``class_id``. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = materialize(hasher.sketch(texts))

    # In each group of exact duplicates, only the lowest doc_id is compared with other texts.
    exact_groups = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    exact_groups = join_lookup(
        sketched, exact_groups.filter("copies > 1").drop("copies"), ["digest"], "doc_id"
    )
    exact_groups = exact_groups.withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    )
    deduped = (
        exact_groups.filter("doc_id = node")
        .groupBy(*sketched.columns)
        .agg((F.count("*") > 1).alias("is_repeated"))
    )
    members = _get_bucket_members(deduped, cell_texts)
    members, has_split_buckets, has_duplicate_rows = materialize_with_metrics(
        members, F.max("parts") > 1, F.max("is_repeated")
    )

    if has_split_buckets or has_duplicate_rows:
        # Filter the corpus to the members' texts and materialize them once: split buckets read them three
        # times, and duplicate rows would push their cells over capacity.
        texts = join_lookup(
            texts, members.select("doc_id").distinct(), ["doc_id"], "text", "semi"
        )
        texts = materialize(texts.distinct() if has_duplicate_rows else texts)

    find_edges = partial(_link_cells, texts, hasher, threshold)
    cells = members.select(
        "doc_id",
        F.col("doc_id").alias("class_id"),
        F.xxhash64("bucket", _hash_partition_id("parts")).alias("cell"),
    )
    roots = find_component_roots(find_edges(cells))
    if has_split_buckets:
        split_members = _with_class_id(
            members.filter("parts > 1").withColumn("node", F.col("doc_id")), roots
        )
        candidates = _filter_candidates(split_members, texts, hasher, threshold)
        roots = find_component_roots(
            roots.unionByName(
                find_edges(_assign_comparison_cells(candidates, cell_texts))
            )
        )
    return _with_class_id(exact_groups, roots).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each cluster, plus rows with a null id, with all columns.

    If several rows share the lowest id, keep the one whose text sorts first.
    """
    clusters = cluster_near_duplicates(documents, threshold).dropna()
    id_stats = clusters.groupBy("doc_id").agg(
        F.max(F.expr("class_id = doc_id")).alias("stays"), F.count("*").alias("rows")
    )
    duplicates, has_duplicate_roots = materialize_with_metrics(
        id_stats.filter("not stays or rows > 1"), F.max("stays")
    )
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = join_lookup(rows, duplicates.select("doc_id"), ["doc_id"], "text", "anti")
    if has_duplicate_roots:
        duplicate_roots = join_lookup(
            rows,
            duplicates.filter("stays").select("doc_id"),
            ["doc_id"],
            "text",
            "semi",
        )
        deduped = deduped.unionByName(
            first_row(duplicate_roots, ["doc_id"], ["text", F.to_json("row")])
        )
    return deduped.select("row.*")


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(df, roots, ["node"], "doc_id").withColumn(
        "class_id", F.coalesce("parent", "node")
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), F.col(num_partitions_col))


def _get_bucket_members(sketched: DataFrame, cell_texts: int) -> DataFrame:
    """Return the members of buckets with multiple texts, with the number of ``parts`` to split each bucket into."""
    weight = F.ceil(F.col("size") / _SHINGLES_PER_TEXT).alias("room")
    members = sketched.select(
        "doc_id", "size", "is_repeated", weight, F.explode("sketches").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("doc_id").alias("first"),
        F.min("size").alias("shortest"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        F.ceil(F.sum("room") / cell_texts).alias("parts"),
    )
    # Near-duplicates share many sketches, so deduplicate unsplit buckets that have identical members.
    split_key = F.when(F.col("parts") > 1, F.col("bucket"))
    grouped = buckets.filter("members > 1").groupBy(
        "first", "roster", "parts", "shortest", split_key
    )
    distinct_buckets = grouped.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "parts", "shortest"
    )
    return join_lookup(members, distinct_buckets, ["bucket"], "doc_id", "inner")


def _filter_candidates(
    members: DataFrame, texts: DataFrame, hasher: OrderMinHash, threshold: float
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to match at least their bucket's shortest text.

    The rest cannot gain an edge. This prunes buckets that are oversized only because of shared boilerplate, and
    variants of a large cluster's text that were edited too heavily to join it.
    """

    def hash_shingles(batch: pa.Array) -> Columns:
        return [
            [
                hash_occurrences(shingles).view(np.int64)
                for shingles in hasher.shingles(batch)
            ]
        ]

    member_docs = join_lookup(
        texts,
        members.select("doc_id", "class_id").distinct(),
        ["doc_id"],
        "text",
        "inner",
    )
    member_docs = materialize(
        add_derived_columns(
            member_docs, "text", hash_shingles, "shingles array<long>", keep_input=False
        )
    )
    shingles = member_docs.select(
        "doc_id", "class_id", F.explode("shingles").alias("shingle")
    )
    cross_cluster = shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("contested")
    )
    shared = join_lookup(
        shingles,
        cross_cluster.filter("contested").select("shingle"),
        ["shingle"],
        "doc_id",
        "semi",
    )
    overlap_counts = join_lookup(
        members, shared.groupBy("doc_id").count(), ["doc_id"], "bucket", "inner"
    )
    min_other_size = F.greatest("shortest", threshold * F.col("size"))
    min_overlap = (F.col("size") + min_other_size) * (threshold / (1 + threshold))
    return materialize(overlap_counts.filter(F.col("count") + _EPSILON >= min_overlap))


def _assign_comparison_cells(members: DataFrame, cell_texts: int) -> DataFrame:
    """Assign cells so that every pair in a bucket shares one, unless both are in its largest (``core``) cluster."""
    cluster_weights = members.groupBy("bucket", "class_id").agg(
        F.sum("room").alias("room")
    )
    buckets = cluster_weights.groupBy("bucket").agg(
        F.max(F.struct("room", "class_id"))["class_id"].alias("core"),
        F.ceil(F.max("room") / cell_texts).alias("inner"),
        F.ceil((F.sum("room") - F.max("room")) / cell_texts).alias("outer"),
    )
    in_core = F.col("class_id") == F.col("core")
    block = F.when(in_core, F.col("outer") + _hash_partition_id("inner")).otherwise(
        _hash_partition_id("outer")
    )
    other_blocks = F.sequence(
        F.lit(0), F.col("outer") + F.when(in_core, 0).otherwise(F.col("inner")) - 1
    )
    joined = join_lookup(
        members, buckets.filter(F.col("outer") > 0), ["bucket"], "doc_id", "inner"
    )
    cell = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return joined.withColumn("partner", F.explode(other_blocks)).select(
        "doc_id", "class_id", cell.alias("cell")
    )


def _link_cells(
    texts: DataFrame, hasher: OrderMinHash, threshold: float, cells: DataFrame
) -> DataFrame:
    """Repartition texts by cell and materialize a (node, parent) edge for each cluster merged into a lower id."""

    def iter_members(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in slice_batches(batches, "text"):
            yield from zip(
                batch["cell"].to_pylist(),
                batch["class_id"].to_pylist(),
                hasher.shingles(batch["text"]),
            )

    def iter_edges(batches: Batches) -> Iterator[tuple[int, int]]:
        for _, members in groupby(iter_members(batches), itemgetter(0)):
            _, class_ids, sequences = zip(*members)
            merged_ids = _merge_classes(
                np.array(class_ids), sequences, threshold
            ).tolist()
            yield from {
                (old, new) for old, new in zip(class_ids, merged_ids) if old != new
            }

    def iter_edge_batches(batches: Batches) -> Iterator[Columns]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield list(zip(*chunk))

    assignments = cells.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.collect_set("cell").alias("cells")
    )
    joined = join_lookup(texts, assignments, ["doc_id"], "text", "inner")
    exploded = joined.select(F.explode("cells").alias("cell"), "class_id", "text")
    partitioned = exploded.repartition("cell").sortWithinPartitions("cell", "class_id")
    return materialize(
        map_batches(partitioned, iter_edge_batches, "node long, parent long")
    )


def _merge_classes(
    class_ids: np.ndarray, sequences: tuple[np.ndarray, ...], threshold: float
) -> np.ndarray:
    """Merge the clusters of similar sequences, skipping alignment for already merged or low-overlap pairs."""
    sizes = np.array([len(sequence) for sequence in sequences])
    min_overlap = np.ceil(
        np.add.outer(sizes, sizes) * (threshold / (1 + threshold)) - _EPSILON
    )
    is_candidate = (
        _compute_overlaps([hash_occurrences(sequence) for sequence in sequences])
        >= min_overlap
    )
    for i in range(1, len(sequences)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while len(candidates := candidates[class_ids[candidates] != class_ids[i]]):
            j, candidates = candidates[0], candidates[1:]
            if has_common_subsequence(
                sequences[i].tolist(), sequences[j].tolist(), int(min_overlap[i, j])
            ):
                min_id, max_id = sorted(class_ids[[i, j]])
                class_ids[class_ids == max_id] = min_id
    return class_ids


def _compute_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    for col_offset in range(0, columns.max(initial=-1) + 1, _OVERLAP_COLUMNS):
        start, end = np.searchsorted(
            columns, [col_offset, col_offset + _OVERLAP_COLUMNS]
        )
        incidence = np.zeros((len(sets), columns[end - 1] - col_offset + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - col_offset] = 1
        overlaps += incidence @ incidence.T
    return overlaps
