"""Tests that table writes are atomic and idempotent, and never overwrite unmanaged files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import LocationInUseError, MissingInputError, VerificationError
from tallyhouse.jobs.checks import has_row_count, has_unique
from tallyhouse.sources import files
from tallyhouse.sources.inputs import read_if_present, read_location, stream_location
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.tables import Table
from tests.support.rows import make_df, values


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def test_appends_accumulate_and_replace_supersedes_earlier_commits(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(5, 6), "second")
    assert values(table.read(), "id") == [0, 1, 5]
    assert values(table.read_label("second"), "id") == [5]

    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 5]
    assert table.superseded() == [f"{table.path}/commit=1", f"{table.path}/commit=2"]


def test_append_with_same_label_is_idempotent(spark, table):
    assert table.append(spark.range(2), "run 1/a-b")
    assert not table.append(spark.range(2), "run 1/a-b")
    assert values(table.read(), "id") == [0, 1]


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "retried")
    assert values(table.read(), "id") == [0]

    table.append(spark.range(7, 8), "retried")
    assert values(table.read(), "id") == [0, 7]


@pytest.mark.parametrize("check", [has_row_count(3), has_unique("id")])
def test_write_that_fails_validation_is_not_published(spark, table, check):
    with pytest.raises(VerificationError):
        table.replace(spark.range(1).union(spark.range(1)), check=check)
    assert read_if_present(spark, table.path, "id long") is None


def test_partition_columns_preserve_types_and_nulls(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["code"])
    table.replace(
        make_df(spark, "code string, id int", [{"code": "007", "id": 1}, {"id": 2}])
    )
    assert table.read().columns == ["code", "id"]
    assert values(table.read(), "id", "code") == [(1, "007"), (2, None)]


def test_create_initializes_empty_table_with_schema(table):
    with pytest.raises(MissingInputError):
        table.read()
    table.create("id int")
    assert table.read().dtypes == [("id", "int")]
    assert not table.has_rows()


def test_unmanaged_files_are_readable_but_never_overwritten(spark, table):
    spark.range(3).write.parquet(table.path)
    with pytest.raises(LocationInUseError):
        table.replace(spark.range(1))
    assert values(read_location(spark, table.path, "id long"), "id") == [0, 1, 2]


def test_published_table_is_rejected_as_streaming_source(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(MissingInputError, match="published table"):
        stream_location(spark, table.path, "id long")


@pytest.mark.parametrize("merge_every", [2, 8])
def test_keyed_table_returns_latest_version_per_key(spark, tmp_path, merge_every):
    def make_owners_df(*pairs):
        return make_df(
            spark,
            "id int, owner string",
            [{"id": key, "owner": owner} for key, owner in pairs],
        )

    table = Table(spark, str(tmp_path), keys=["id"], cluster_by="id")
    table.add_batch(make_owners_df((1, "a"), (2, "a"), (3, "b")), "first", merge_every)
    table.add_batch(make_owners_df((2, "b"), (3, "a"), (4, "c")), "second", merge_every)
    table.add_batch(make_owners_df((1, "a"), (2, "a"), (3, "b")), "first", merge_every)

    assert values(Table(spark, table.path).read(), "id", "owner") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "c"),
    ]
    assert values(
        table.read_matching(make_owners_df((2, "")).select("id")), "owner"
    ) == ["b"]


def test_tiered_compaction_does_not_rewrite_older_tiers(spark, table):
    for batch_id in range(7):
        table.add_batch(spark.range(batch_id, batch_id + 1), batch_id, merge_every=2)
    assert values(table.read(), "id") == list(range(7))
    assert [
        size
        for _, size in values(
            table.versions().groupBy("commit").count(), "commit", "count"
        )
    ] == [4, 2, 1]


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_input_df(*pairs):
        return make_df(
            spark,
            "part int, id int",
            [{"part": partition, "id": key} for partition, key in pairs],
        )

    table = Table(spark, str(tmp_path), ["part"])
    table.replace(make_input_df((1, 1), (2, 2), (3, 3), (None, 4)))
    table.replace_partitions(make_input_df((2, 5)), [(2,), (3,)])
    table.replace_partitions(make_input_df((None, 6)), [(None,)])
    assert values(Table(spark, table.path).versions(), "id", "part", "commit") == [
        (1, 1, 1),
        (5, 2, 2),
        (6, None, 3),
    ]
    assert (
        len(table.superseded()) == 3
        and f"{table.path}/commit=1/part=3" in table.superseded()
    )


def test_purge_deletes_only_commits_from_current_run(spark, table):
    Table(spark, table.path).replace(spark.range(1))
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    assert table.purge() == [f"{table.path}/commit=1"]
    assert files.list_names(spark, table.path, "commit=*") == ["commit=1", "commit=3"]


def test_list_names_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a, {b}"
    names = [",", "a b", "x,y}", "é%20"]
    directory.mkdir()
    for name in [*names, ".hidden"]:
        (directory / name).touch()
    assert files.list_names(spark, str(directory)) == names
    assert (
        files.list_names(spark, str(directory), "z*")
        == files.list_names(spark, str(directory / "missing"))
        == []
    )


def test_jdbc_partition_count_matches_connection_limit():
    # The URL and password are dummy test values.
    table = JdbcTable(
        "jdbc:example://host/db", "transactions", {"password": "made-up"}, connections=4
    )
    options = table.read_options(
        "tx_time", "2025-01-01 00:00:00", "2025-02-01 00:00:00"
    )
    assert (options["partitionColumn"], options["numPartitions"]) == ("tx_time", "4")
    assert "partitionColumn" not in table.read_options("tx_time", None, None)
    assert table.write_options()["numPartitions"] == "4"
    assert "made-up" not in repr(table)
