"""Parquet tables with atomic commits.

A plain overwrite deletes a table before writing the new data, so a job that fails in between
leaves readers with no table. Instead, each change is written to a new folder, and a commit record
written last lists the folders that make up the table:

    <table>/write=<kind>-<id>/[<partition>=<period>/]part-*.parquet
    <table>/_commits/<number>.json

Concurrent writers are not supported. Replaced folders are retained for queries that still read them.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.files import Location, RecordLog
from cardsieve.operators.relational import KeySet, without
from cardsieve.session import ROWS_PER_TASK, scoped_settings
from cardsieve.sources.layout import Layout, Period

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write folder prefixes. Streaming jobs incrementally compact only the appended folders.
_APPENDED = "write=appended"
_SETTLED = "write=settled"

# During a delete, files below this size are compacted rather than rewritten individually.
_MIN_COPIED_BYTES = 512 * 2**10

# Folders written by this run, keyed by table path. No other folders are ever deleted.
_own_folders: defaultdict[str, set[str]] = defaultdict(set)


class FolderSize(NamedTuple):
    """The data file count and total `size` in bytes for one partition of one write."""

    name: str
    period: Period
    files: int
    size: int


class StoredTable:
    """A versioned table at `path`. Writes accept `tags`: progress markers committed atomically with the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = RecordLog(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._commits.latest() is not None

    @property
    def layout(self) -> Layout | None:
        return _get_commit_layout(self._current())

    @property
    def version(self) -> int:
        """The current commit number, which increases with every change."""
        return self._current()["number"]

    def tag(self, name: str, default: Any = None) -> Any:
        commit = self._commits.latest()
        return commit["tags"].get(name, default) if commit else default

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of the whole table. Later commits are not visible."""
        commit = self._current()
        return self._read(
            commit,
            [
                name
                for name in commit["folders"]
                if periods is None or _parse_period(name) in periods
            ],
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        commit = self._current()
        return self._read(commit, commit["written"])

    def last_written_periods(self) -> set[Period]:
        """Return the partitions written by the latest commit."""
        return set(map(_parse_period, self._current()["written"]))

    def periods_changed_since(self, version: int) -> set[Period]:
        """Return the partitions with files added or removed since `version`."""
        return set(
            map(
                _parse_period,
                set(self._commits.numbered(version)["folders"])
                ^ set(self._current()["folders"]),
            )
        )

    def files(self) -> DataFrame:
        """Return one row per data file, with its `path`, `length` in bytes and partition column."""
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        return reader.load(self._paths(self._current()["folders"])).drop(
            "content", "write"
        )

    def folder_sizes(self) -> list[FolderSize]:
        """Return the size of each folder in the current commit."""
        if not self._current()["folders"]:
            return []
        folder = F.regexp_extract("path", r".*/(write=.*)/[^/]*$", 1)
        sizes_df = self.files().groupBy(folder).agg(F.count("*"), F.sum("length"))
        return [
            FolderSize(name, _parse_period(name), num_files, size)
            for name, num_files, size in sorted(sizes_df.collect())
        ]

    def free_own_folders(self) -> None:
        """Delete unreferenced folders written by this run. DataFrames that still read from them will fail."""
        for name in _own_folders[self.path] - set(self._current()["folders"]):
            Location(self.spark, f"{self.path}/{name}").remove()
            _own_folders[self.path].remove(name)
            write_dir = name.partition("/")[0]
            if not any(
                other.startswith(write_dir) for other in _own_folders[self.path]
            ):
                Location(self.spark, f"{self.path}/{write_dir}").remove()

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders, for a retention job to delete between runs."""
        in_use = set(self._current()["folders"])
        partly_in_use = {name.split("/")[0] for name in in_use} - in_use
        root = Location(self.spark, self.path)
        write_dirs = [
            name
            for name in root.names()
            if name.startswith("write=") and name not in partly_in_use
        ]
        partition_dirs = [
            f"{parent}/{name}"
            for parent in partly_in_use
            for name in (root / parent).names()
            if "=" in name
        ]
        return self._paths(sorted({*write_dirs, *partition_dirs} - in_use))

    def create_if_missing(
        self, schema: StructType, layout: Layout | None = None
    ) -> Self:
        """Create an empty table if none exists."""
        if not self.exists():
            empty_df = self.spark.read.schema(schema).parquet()
            self._commit(
                None,
                (layout.arrange(empty_df) if layout else empty_df).schema,
                layout,
                [],
                [],
                {},
            )
        return self

    def replace(
        self,
        df: DataFrame,
        layout: Layout | None = None,
        distinct: bool = False,
        **tags: Any,
    ) -> Self:
        """Create or overwrite the table, including its schema, layout and tags. `distinct` drops duplicates."""
        base_commit = self._commits.latest()
        if layout:
            output_df = layout.arrange(df, distinct)
        else:
            output_df = df.distinct() if distinct else df
        self._commit(
            base_commit,
            output_df.schema,
            layout,
            [],
            self._write(output_df, layout, _SETTLED),
            tags,
        )
        return self

    def set_tags(self, **tags: Any) -> None:
        """Commit tags without changing any data."""
        base_commit = self._current()
        self._commits.add(
            base_commit | {"written": [], "tags": base_commit["tags"] | tags},
            after=base_commit,
        )

    def append(self, df: DataFrame, like: DataFrame | None = None, **tags: Any) -> None:
        """Append `df`, filling missing columns with null.

        `like` is a cheap DataFrame with a similar time distribution, used to detect skewed partitions.
        """
        self._change(df, like, _APPENDED, lambda _: False, tags)

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[Period],
        like: DataFrame | None = None,
        **tags: Any,
    ) -> None:
        """Drop the given partitions and add `df` as `append` does. Files in other partitions are unchanged."""
        self._change(
            df, like, _SETTLED, lambda folder: _parse_period(folder) in periods, tags
        )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Update or insert rows by key. A change that does not satisfy `keep` deletes its key instead.

        A key must always map to the same partition. Only affected partitions are rewritten.
        Materialize `changes_df` first, because it is read more than once.
        """
        layout = self.layout
        affected_periods = layout.periods(changes_df) if layout else {None}
        unchanged_df = self.read(affected_periods).join(
            changes_df.select(*keys), list(keys), "left_anti"
        )
        merged_df = unchanged_df.select(changes_df.columns).union(
            changes_df if keep is None else changes_df.where(keep)
        )
        self.replace_periods(
            merged_df if layout else merged_df.hint("rebalance"), affected_periods
        )

    def delete(
        self,
        delete_keys: Mapping[str, KeySet],
        periods: Collection[Period],
        inserts_df: DataFrame | None = None,
        **tags: Any,
    ) -> None:
        """Delete rows matching `delete_keys` from the given partitions and add `inserts_df`, in one commit.

        If the keys can be broadcast, each large file is rewritten by its own task, which preserves clustering
        without a shuffle. The remaining rows are clustered into separate files, as in an append.
        """
        base_commit = self._current()
        schema = StructType.fromJson(base_commit["schema"])
        layout = _get_commit_layout(base_commit)
        existing_df = self.read(periods)

        def apply_changes(df: DataFrame) -> DataFrame:
            remaining_df = without(df, delete_keys)
            return (
                remaining_df
                if inserts_df is None
                else remaining_df.unionByName(_conform_to_schema(inserts_df, schema))
            )

        if layout is None or not all(
            keys.fits_broadcast for keys in delete_keys.values()
        ):
            self.replace_periods(apply_changes(existing_df), periods, **tags)
            return
        is_large = F.col("_metadata.file_size") >= _MIN_COPIED_BYTES
        df = without(existing_df.where(is_large), delete_keys).unionByName(
            layout.arrange(apply_changes(existing_df.where(~is_large)))
        )
        sorted_df = df.sortWithinPartitions(
            layout.partition_column, *layout.cluster_by, layout.time_column
        )
        max_partition_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        with scoped_settings(
            self.spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        ):
            new_folders = self._write(sorted_df, layout, _SETTLED)
        retained_folders = [
            name
            for name in base_commit["folders"]
            if _parse_period(name) not in periods
        ]
        self._commit(
            base_commit,
            schema,
            layout,
            retained_folders,
            new_folders,
            base_commit["tags"] | tags,
        )

    def compact(self, max_appends: int = 1) -> set[Period]:
        """Compact appended files in partitions with more than `max_appends` appends, and return those partitions.

        Compacted files are not compacted again, so the cost scales with the appended data, not the table size.
        """
        commit = self._current()
        appended_folders = [
            name for name in commit["folders"] if name.startswith(_APPENDED)
        ]
        fragmented_periods = {
            period
            for period, count in Counter(map(_parse_period, appended_folders)).items()
            if count > max_appends
        }
        if to_compact := {
            name
            for name in appended_folders
            if _parse_period(name) in fragmented_periods
        }:
            self._change(
                self._read(commit, sorted(to_compact)),
                None,
                _SETTLED,
                lambda folder: folder in to_compact,
                {},
            )
        return fragmented_periods

    def rewrite(
        self, folders: list[str], repartition: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Rewrite the data in `folders` after applying `repartition`, and return the new folders."""
        base_commit = self._current()
        df = self._read(base_commit, folders)
        layout = _get_commit_layout(base_commit)
        new_folders = self._write(repartition(df), layout, _SETTLED)
        retained_folders = sorted(set(base_commit["folders"]) - set(folders))
        self._commits.add(
            base_commit
            | {"folders": retained_folders + new_folders, "written": new_folders},
            after=base_commit,
        )
        return new_folders

    def _change(
        self,
        df: DataFrame,
        like: DataFrame | None,
        prefix: str,
        should_drop: Callable[[str], bool],
        tags: dict,
    ) -> None:
        base_commit = self._current()
        schema = StructType.fromJson(base_commit["schema"])
        layout = _get_commit_layout(base_commit)
        conformed_df = _conform_to_schema(df, schema)
        if layout:
            conformed_df = (layout if like is None else layout.sized_for(like)).arrange(
                conformed_df
            )
        new_folders = self._write(conformed_df, layout, prefix)
        retained_folders = [
            name for name in base_commit["folders"] if not should_drop(name)
        ]
        self._commit(
            base_commit,
            schema,
            layout,
            retained_folders,
            new_folders,
            base_commit["tags"] | tags,
        )

    def _current(self) -> dict:
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return commit

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in folders]

    def _read(self, commit: dict, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"])).option(
            "basePath", self.path
        )
        return reader.parquet(*self._paths(folders)).drop("write")

    def _write(self, df: DataFrame, layout: Layout | None, prefix: str) -> list[str]:
        """Write `df` to new folders and return their names. Readers do not see them until they are committed."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        # A scan cannot split a row group, so cap row groups at the target row count per task.
        options = {
            "compression": "zstd",
            "parquet.block.row.count.limit": ROWS_PER_TASK,
        }
        path = f"{self.path}/{folder}"
        writer = df.write.options(**options)
        if layout is None:
            writer.parquet(path)
            new_folders = [folder]
        else:
            writer.partitionBy(layout.partition_column).parquet(path)
            names = Location(self.spark, path).names()
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(layout.partition_column)
            ]
        _own_folders[self.path].update(new_folders)
        return new_folders

    def _commit(
        self,
        base_commit: dict | None,
        schema: StructType,
        layout: Layout | None,
        retained_folders: list[str],
        new_folders: list[str],
        tags: dict,
    ) -> None:
        record = {
            "schema": schema.toNullable().jsonValue(),
            "layout": (
                {
                    name: value
                    for name, value in asdict(layout).items()
                    if name != "is_quiet"
                }
                if layout
                else None
            ),
            "folders": retained_folders + new_folders,
            "written": new_folders,
            "tags": tags,
        }
        self._commits.add(record, after=base_commit)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    filled_df = df.withColumns(
        {name: F.lit(None) for name in set(schema.names) - set(df.columns)}
    )
    return filled_df.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def _get_commit_layout(commit: dict) -> Layout | None:
    return Layout(**commit["layout"]) if commit["layout"] else None


def _parse_period(folder: str) -> Period:
    """Parse the partition value from a folder name. Return None for a null partition or an unpartitioned table."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value
