"""Output tables with atomic, idempotent writes.

Each write goes to a new ``commit=N`` directory using Spark's standard file writer, and becomes visible
once its entry is added to ``_log``. A job that fails in between leaves the table unchanged, and a table
can be rebuilt from its own rows. Files are never overwritten, and data from earlier runs is never deleted:
``superseded`` lists the directories that a storage lifecycle rule may expire. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import LocationInUseError, MissingInputError
from tallyhouse.functions.dates import DAY_PARTITIONS, MONTH_PARTITIONS
from tallyhouse.functions.literals import literal
from tallyhouse.plans.lookups import join_lookup, prune_by_values
from tallyhouse.plans.ranking import first_row
from tallyhouse.session import use_utc
from tallyhouse.sources import files

COMMIT = "commit"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Writer options for clustered tables. Readers skip whole Parquet pages, so small pages improve data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

Check = Callable[[DataFrame], None]
CommitLabel = str | int


class _CommitLogEntry(NamedTuple):
    """A commit log file. Its name encodes these fields, and its contents describe the table layout."""

    number: int
    mode: str
    quoted_label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}@{self.mode}@{self.quoted_label}"

    @property
    def covers_from(self) -> int:
        """The first commit number in the range that this commit covers."""
        if self.mode == "merge":
            return int(unquote(self.quoted_label).removeprefix("from "))
        return 0 if self.mode == "replace" else self.number


@dataclass
class Table:
    """A table stored as a directory of published commits. Reading it requires only the ``path``.

    Each append takes a ``label``, such as a run date or batch ID, as its idempotency key. Appends with an
    already committed label are skipped, so retries are safe. An optional ``check`` callback validates the
    written rows and can raise to abort the commit.

    ``gather`` rebalances each partition into a few files on write; adaptive query execution splits large ones.
    ``keys`` turns appends into upserts: a new row replaces any earlier row with the same keys.
    ``cluster_by`` sorts files by that column, so selective lookups can skip most rows.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    gather: bool = False
    keys: Sequence[str] = ()
    file_format: str = "parquet"
    cluster_by: str | None = None
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def __post_init__(self) -> None:
        use_utc(self.spark)
        self.path = self.path.rstrip("/")

    def exists(self) -> bool:
        return bool(self._log())

    def was_started(self) -> bool:
        """Return whether any commit directory exists, published or not."""
        return bool(self._numbers())

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def has_label(self, label: CommitLabel) -> bool:
        return bool(self._log(label))

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            entry = _CommitLogEntry(self._next_number(), "create", "")
            files.make_folder(self.spark, self._folder(entry.number))
            self._publish(entry, self._layout(StructType.fromDDL(schema)))

    def append(
        self, df: DataFrame, label: CommitLabel, check: Check | None = None
    ) -> bool:
        """Append ``df`` unless ``label`` is already committed. Return whether it was written."""
        is_new = not self.has_label(label)
        if is_new:
            self._write(df, "append", label, check)
        return is_new

    def replace(self, df: DataFrame, check: Check | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "replace", "", check)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Sequence[int | None]]
    ) -> None:
        """Replace the given partitions with ``df``, leaving the files of other partitions untouched."""
        self._write(
            df,
            "patch",
            "",
            None,
            [self._partition_path(values) for values in partitions],
        )

    def add_batch(
        self, df: DataFrame, label: CommitLabel, merge_every: int = 8
    ) -> None:
        """:meth:`append` a streaming micro-batch, using tiered compaction to limit the number of directories.

        Every ``merge_every`` commits in a tier are compacted into one commit in the next. Both write
        amplification and the number of directories per read grow logarithmically with the number of batches.
        """
        self.append(df, label)
        entries, num_to_compact = self._log(), 1
        append_numbers = [entry.number for entry in entries if entry.mode == "append"]
        while len(append_numbers) % (num_to_compact * merge_every) == 0:
            num_to_compact *= merge_every
        if num_to_compact > 1 and entries[-1].mode == "append":
            compacted_df = self._current(
                [
                    entry
                    for entry in self._live()
                    if entry.number >= append_numbers[-num_to_compact]
                ]
            )
            if self.cluster_by:
                compacted_df = compacted_df.repartitionByRange(
                    *self.partition_by, self.cluster_by
                )
            self._write(
                compacted_df, "merge", f"from {append_numbers[-num_to_compact]}", None
            )

    def labels(self) -> list[str]:
        """Return the labels of all committed appends, oldest first."""
        return [
            unquote(entry.quoted_label)
            for entry in self._log()
            if entry.mode == "append"
        ]

    def is_laid_out(self) -> bool:
        """Return whether the table exists and its stored partitioning matches ``partition_by``."""
        return self.exists() and self._published_layout(self._live()).get(
            "partition_by"
        ) == list(self.partition_by)

    def read(self) -> DataFrame:
        return self._current(self._live())

    def versions(self) -> DataFrame:
        """Return all rows in active commits with their ``commit``, including older versions of upserted keys."""
        entries = self._live()
        return self._read(entries, self._published_layout(entries))

    def read_label(self, label: CommitLabel) -> DataFrame:
        """Read the rows written by the commit with this label."""
        entries = self._log(label)
        return self._read(entries, self._published_layout(entries)).drop(COMMIT)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``lookup_df``, using all of its columns as join keys.

        ``lookup_df`` must be distinct and materialized. If the table has ``keys``, its columns must be among them.
        For a small ``lookup_df``, only matching rows are shuffled, and a clustered table skips most other rows.
        """
        versions_df = self.versions()
        if self._live()[0].mode == "create":
            return versions_df.drop(COMMIT)
        if self.cluster_by:
            versions_df = prune_by_values(versions_df, lookup_df, self.cluster_by)
        salt_column = next(
            name for name in versions_df.columns if name not in lookup_df.columns
        )
        matched_df = join_lookup(
            versions_df, lookup_df, lookup_df.columns, salt_column, "semi"
        )
        return (
            _get_latest_records(matched_df, self.keys)
            if self.keys
            else matched_df.drop(COMMIT)
        )

    def superseded(self) -> list[str]:
        """List the directories the table no longer reads: replaced commits and partitions, and aborted writes."""
        entries = self._live()
        active_numbers = [entry.number for entry in entries]
        commit_dirs = [
            self._folder(number)
            for number in self._numbers()
            if number not in active_numbers and number < max(active_numbers, default=0)
        ]
        replacements = (
            self._published_layout(entries).get("replaced", {}) if entries else {}
        )
        partition_dirs = [
            f"{self._folder(number)}/{partition}"
            for partition, replaced_by in replacements.items()
            for number in active_numbers
            if number < replaced_by
        ]
        return commit_dirs + [
            path for path in partition_dirs if files.exists(self.spark, path)
        ]

    def purge(self) -> list[str]:
        """Delete superseded commits written by this instance and return the remaining superseded directories."""
        for commit_dir in self._own_folders.intersection(self.superseded()):
            files.remove_folder(self.spark, commit_dir)
        return self.superseded()

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: CommitLabel,
        check: Check | None,
        replaced_partitions: Sequence[str] = (),
    ) -> None:
        entry = _CommitLogEntry(self._next_number(), mode, _url_encode_label(label))
        layout = self._layout(df.schema)
        if mode != "replace" and self.partition_by and self.exists():
            previous_replacements = self._published_layout(self._live()).get(
                "replaced", {}
            )
            layout["replaced"] = previous_replacements | dict.fromkeys(
                replaced_partitions, entry.number
            )
        if self.gather:
            df = df.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, self.cluster_by)
        writer = df.write.format(self.file_format).options(
            **(_SMALL_PAGE_OPTIONS if self.cluster_by else {})
        )
        self._own_folders.add(self._folder(entry.number))
        writer.partitionBy(*self.partition_by).save(self._folder(entry.number))
        if check is not None:
            check(self._read([entry], layout).drop(COMMIT))
        self._publish(entry, layout)

    def _layout(self, schema: StructType) -> dict[str, Any]:
        columns = {"keys": list(self.keys), "partition_by": list(self.partition_by)}
        return {"format": self.file_format, **columns, "schema": schema.jsonValue()}

    def _partition_path(self, values: Sequence[int | None]) -> str:
        return "/".join(
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in zip(self.partition_by, values)
        )

    def _current(self, entries: list[_CommitLogEntry]) -> DataFrame:
        layout = self._published_layout(entries)
        versions_df = self._read(entries, layout)
        return (
            _get_latest_records(versions_df, layout["keys"])
            if layout["keys"] and len(entries) > 1
            else versions_df.drop(COMMIT)
        )

    def _publish(self, entry: _CommitLogEntry, layout: dict[str, Any]) -> None:
        files.write_text(
            self.spark, f"{self.path}/_log/{entry.name}", json.dumps(layout)
        )

    def _published_layout(self, entries: list[_CommitLogEntry]) -> dict[str, Any]:
        if not entries:
            raise MissingInputError(f"Nothing has been published at {self.path}")
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_log/{entries[-1].name}")
        )

    def _read(
        self, entries: list[_CommitLogEntry], layout: dict[str, Any]
    ) -> DataFrame:
        schema = StructType.fromJson(layout["schema"]).add(COMMIT, "long")
        reader = (
            self.spark.read.format(layout["format"])
            .schema(schema)
            .option("basePath", self.path)
        )
        df = reader.load([self._folder(entry.number) for entry in entries]).select(
            *schema.names
        )
        return df.filter(_is_not_replaced(layout)) if layout.get("replaced") else df

    def _log(self, label: CommitLabel | None = None) -> list[_CommitLogEntry]:
        pattern = "[0-9]*" if label is None else f"[0-9]*@{_url_encode_label(label)}"
        name_parts = [
            name.split("@")
            for name in files.list_names(self.spark, f"{self.path}/_log", pattern)
        ]
        return [
            _CommitLogEntry(int(number), mode, quoted_label)
            for number, mode, quoted_label in name_parts
        ]

    def _live(self) -> list[_CommitLogEntry]:
        active_entries: list[_CommitLogEntry] = []
        for entry in self._log():
            while active_entries and (
                active_entries[-1].number >= entry.covers_from
                or active_entries[-1].mode == "create"
            ):
                active_entries.pop()
            active_entries.append(entry)
        return active_entries

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.path, f"{COMMIT}=*")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _next_number(self) -> int:
        commit_numbers = self._numbers()
        if not commit_numbers and files.has_content(self.spark, self.path):
            raise LocationInUseError(
                f"{self.path} holds plain files; import them into a new table first"
            )
        return max(commit_numbers, default=0) + 1

    def _folder(self, commit_number: int) -> str:
        return f"{self.path}/{COMMIT}={commit_number}"


def daily_partitioned_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by day. Writes are rebalanced so late data avoids a small file per task and day."""
    return Table(spark, path, DAY_PARTITIONS, gather=True)


def monthly_partitioned_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by month. Writes are rebalanced to avoid a file per task and month."""
    return Table(spark, path, MONTH_PARTITIONS, gather=True)


def _is_not_replaced(layout: dict[str, Any]) -> Column:
    """Build a predicate that excludes replaced data. It uses only partition columns to allow partition pruning."""
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_VALUE))
        for name in layout["partition_by"]
    }
    partition_path = F.concat_ws(
        "/", *[F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
    )
    return F.col(COMMIT) >= F.coalesce(
        literal(layout["replaced"], "map<string, long>")[partition_path], F.lit(0)
    )


def _url_encode_label(label: CommitLabel) -> str:
    return quote(str(label), safe="")


def _get_latest_records(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_row(versions_df, keys, [F.desc(COMMIT)]).drop(COMMIT)
