"""Test that skew-resistant plans match reference implementations and produce balanced partitions."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.balance import (
    MAX_TASKS,
    ROWS_PER_TASK,
    find_large_groups,
    task_count,
)
from tallyhouse.plans.lookups import join_lookup
from tallyhouse.plans.quantiles import exact_quantiles
from tallyhouse.plans.ranking import top_n_per_group, with_ranks
from tallyhouse.plans.slices import SlicedGroups
from tallyhouse.plans.time_windows import MICROSECOND, with_range_window_sums
from tallyhouse.session import configured, get_default_parallelism
from tests.support.rows import collect_by_key, make_df, values

SCHEMA = "tx_id string, key string, tx_time timestamp, value int"
START = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return records sorted by time and ID, skewed toward one key, the null key and one timestamp."""
    rng = Random(3)
    rows = [
        {
            "tx_id": f'"{rng.random()}é',
            "key": rng.choice(["hot", None, f"cold{rng.randrange(30)}"]),
            "tx_time": START
            + rng.choice([0, 1, 1]) * timedelta(rng.randrange(20), 0, rng.randrange(2)),
            "value": rng.randrange(-5, 50),
        }
        for _ in range(600)
    ]
    return sorted(rows, key=lambda row: (row["tx_time"], row["tx_id"]))


@pytest.fixture
def rows(spark, records):
    return make_df(spark, SCHEMA, Random(4).sample(records, len(records)))


@pytest.fixture(params=[2, 100, 10**6], ids=["tiny tasks", "sampled cuts", "one task"])
def any_task_size(spark, request):
    with configured(spark, {ROWS_PER_TASK: str(request.param)}):
        yield


def group_records(records, keys):
    groups = {}
    for row in records:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups.values()


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have the same key and timestamp."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(num_rows).select(
        F.col("id").cast("string").alias("tx_id"),
        F.when(is_hot, -1).otherwise(F.col("id") % 5000).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 0).otherwise(F.col("id"))).alias("tx_time"),
    )


def get_max_partition_rows(df, required_col: str) -> int:
    """Return the final stage's largest partition row count. Selecting ``required_col`` keeps that stage in the plan."""
    arrow_table = df.select(
        F.spark_partition_id().alias("task"), required_col
    ).toArrow()
    return max(Counter(arrow_table["task"].to_pylist()).values())


@pytest.mark.usefixtures("any_task_size")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliding_windows_and_running_sums_are_correct_across_slice_boundaries(
    rows, records, keys
):
    slices = SlicedGroups(rows, keys, ["tx_time", "tx_id"], lookback=4)
    windowed_df = slices.sliding(
        {"recent": F.collect_list("value").over(slices.window().rowsBetween(-4, 0))}
    )
    result = collect_by_key(
        slices.running_sums({"so_far": F.col("value")}, onto=windowed_df), "tx_id"
    )

    assert len(result) == len(records)
    for group in group_records(records, keys):
        group_values = [row["value"] for row in group]
        assert [result[row["tx_id"]].so_far for row in group] == list(
            accumulate(group_values)
        )
        for i, row in enumerate(group):
            assert result[row["tx_id"]].recent == group_values[max(i - 4, 0) : i + 1]


@pytest.mark.usefixtures("any_task_size")
def test_running_sums_restart_within_and_across_slices(rows, records):
    ranked_df = SlicedGroups(rows, [], ["tx_time", "tx_id"]).running_sums(
        {"place": F.lit(1)}, restart_at=["tx_time"]
    )
    result = collect_by_key(ranked_df, "tx_id")
    for group in group_records(records, ["tx_time"]):
        assert [result[row["tx_id"]].place for row in group] == list(
            range(1, len(group) + 1)
        )


def test_restart_columns_must_be_prefix_of_sort_order(rows):
    with pytest.raises(ValueError, match="leading part"):
        SlicedGroups(rows, [], ["tx_time", "tx_id"]).window(restart_at=["tx_id"])


@pytest.mark.usefixtures("any_task_size")
@pytest.mark.parametrize(
    "before, after",
    [(timedelta(3), timedelta(3)), (timedelta(7) - MICROSECOND, timedelta())],
)
def test_range_window_sums_match_brute_force(rows, records, before, after):
    result = collect_by_key(
        with_range_window_sums(
            rows, ["key"], {"nearby": F.col("value")}, before, after
        ),
        "tx_id",
    )

    assert len(result) == len(records)
    for group in group_records(records, ["key"]):
        for row in group:
            window_values = [
                other["value"]
                for other in group
                if -before <= other["tx_time"] - row["tx_time"] <= after
            ]
            assert result[row["tx_id"]].asDict() == {
                **row,
                "nearby": sum(window_values),
            }


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_spread_hot_key_and_timestamp_across_partitions(spark, keys):
    with configured(spark, {ROWS_PER_TASK: "5000"}):
        slices = SlicedGroups(
            make_skewed_df(spark, 150_000), keys, ["tx_time", "tx_id"]
        )
        assert (
            get_max_partition_rows(slices.running_sums({"place": F.lit(1)}), "place")
            < 12_000
        )


def test_range_window_sums_spread_hot_timestamp_across_partitions(spark):
    settings = {
        ROWS_PER_TASK: "5000",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        span = timedelta(hours=1)
        counts_df = with_range_window_sums(
            make_skewed_df(spark, 90_000), ["key"], {"nearby": F.lit(1)}, span, span
        )
        # Slice sizes have a relative sampling error of 1/8; allow four times that error.
        assert get_max_partition_rows(counts_df, "nearby") < 5000 * 1.5
        assert values(
            counts_df.where("key = -1").select("nearby").distinct(), "nearby"
        ) == [30_000]


@pytest.mark.usefixtures("any_task_size")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_quantiles_are_exact(rows, records, keys):
    probabilities = {"lowest": 0.0, "median": 0.5, "p95": 0.95, "highest": 1.0}
    result = exact_quantiles(
        rows, keys, "value", probabilities, F.count("*").alias("size")
    ).collect()

    by_group = {tuple(row[key] for key in keys): row for row in result}
    for group in group_records(records, keys):
        row = by_group[tuple(group[0][key] for key in keys)]
        expected = np.quantile(
            [record["value"] for record in group], list(probabilities.values())
        )
        assert [row[name] for name in probabilities] == pytest.approx(expected)
        assert row.size == len(group)


@pytest.mark.parametrize(
    "value",
    ["exp(randn(1) * 5)", "if(id % 3 = 0, 0.5, rand(2))", "nullif(id, id % 7 * id)"],
)
def test_quantiles_are_exact_after_multiple_refinement_passes(spark, value):
    df = spark.range(60_000).selectExpr("id % 2 AS key", f"double({value}) AS value")
    with configured(spark, {ROWS_PER_TASK: "10"}):
        result = collect_by_key(
            exact_quantiles(df, ["key"], "value", {"median": 0.5, "tail": 0.9}), "key"
        )
    for key, group in df.toArrow().to_pandas().groupby("key"):
        assert [result[key].median, result[key].tail] == pytest.approx(
            list(group.value.quantile([0.5, 0.9])), 1e-12
        )


@pytest.mark.usefixtures("any_task_size")
def test_with_ranks_assigns_consecutive_ranks_for_each_sort_order(rows, records):
    result = collect_by_key(
        with_ranks(rows, oldest=["tx_time", "tx_id"], by_id=[F.desc("tx_id")]), "tx_id"
    )
    expected_ranks = list(range(1, len(records) + 1))
    assert [result[row["tx_id"]].oldest for row in records] == expected_ranks
    assert [
        result[tx_id].by_id for tx_id in sorted(result, reverse=True)
    ] == expected_ranks


def test_top_n_per_group_returns_first_rows_of_each_group(rows, records):
    expected = [
        (row["tx_id"], n)
        for group in group_records(records, ["key"])
        for n, row in enumerate(group[:3], 1)
    ]
    assert values(
        top_n_per_group(rows, ["key"], ["tx_time", "tx_id"], 3, "place"),
        "tx_id",
        "place",
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    entries = [
        {"key": key, "entry": f"of {key}"} for key in ("hot", "cold1", "unused", None)
    ]
    lookup_df = make_df(spark, "key string, entry string", entries)
    expected_df = rows.join(lookup_df, "key", how)
    assert collect_by_key(
        join_lookup(rows, lookup_df, ["key"], "tx_id", how), "tx_id"
    ) == collect_by_key(expected_df, "tx_id")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["key", "nullif(key, -1)"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    settings = {
        ROWS_PER_TASK: "500",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "id * 2 AS entry")
    with configured(spark, settings):
        joined_df = join_lookup(
            make_skewed_df(spark, 90_000).withColumn("key", F.expr(hot_key)),
            lookup_df,
            ["key"],
            "tx_id",
        )
        assert get_max_partition_rows(joined_df, "entry") < 10_000


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_salted_even_below_rows_per_task_limit(spark):
    settings = {
        ROWS_PER_TASK: "2000000",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "id * 2 AS entry")
    with configured(spark, settings):
        assert (
            get_max_partition_rows(
                join_lookup(
                    make_skewed_df(spark, 1_200_000), lookup_df, ["key"], "tx_id"
                ),
                "entry",
            )
            < 200_000
        )


def test_find_large_groups_estimates_size_from_sample(spark):
    (group,) = find_large_groups(make_skewed_df(spark, 90_000), ["key"], 2000).collect()
    assert group.key == -1
    assert group.estimated_rows == pytest.approx(30_000, rel=0.15)


def test_task_count_scales_with_row_count_up_to_max_tasks(spark):
    row_counts = (0, 100, 10**6, 10**8, 10**13)
    assert [task_count(spark, num_rows) for num_rows in row_counts] == [
        1,
        1,
        get_default_parallelism(spark),
        50,
        MAX_TASKS,
    ]
