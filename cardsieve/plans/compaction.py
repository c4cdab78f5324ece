"""Compacting the small files of a partitioned table to an approximate target size."""

import math
from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.session import create_small_df
from cardsieve.sources.layout import Layout, Period, repartition_by_salted_range
from cardsieve.sources.stored_table import FolderSize, StoredTable

DEFAULT_TARGET_BYTES = 256 * 2**20


def compact_table(
    table: StoredTable, target_bytes: int = DEFAULT_TARGET_BYTES, free: bool = False
) -> DataFrame:
    """Compact small files and return each partition's `period`, `files_before` and `files_after`.

    A partition smaller than the target becomes one file. In larger partitions, only writes whose files average
    under half the target are compacted, so cost scales with the small files rather than the table. The rewrite is
    a single commit that preserves the table's tags: an interrupted run leaves the table unchanged, and a stream
    resumes where it left off.

    With `free`, replaced files written by this run are deleted; `unused_folders` lists all others.
    """
    folders_before = table.folder_sizes()
    already_compacted = table.tag("compacted", {}).get(str(target_bytes), [])
    folders_by_period = defaultdict(list)
    for folder in folders_before:
        folders_by_period[folder.period].append(folder)
    to_compact = [
        folder
        for folders in folders_by_period.values()
        for folder in _select_folders_to_compact(
            folders, target_bytes, already_compacted
        )
    ]
    if to_compact:
        repartition_fn = partial(
            _repartition_for_compaction,
            table.layout,
            _sum_by_period(to_compact, "size"),
            target_bytes,
        )
        new_folders = table.rewrite(
            [folder.name for folder in to_compact], repartition_fn
        )
        retained_folders = {
            folder.name for folder in set(folders_before) - set(to_compact)
        }
        table.set_tags(
            compacted={
                str(target_bytes): [
                    *retained_folders.intersection(already_compacted),
                    *new_folders,
                ]
            }
        )
    if free:
        table.free_own_folders()
    files_after = _sum_by_period(table.folder_sizes(), "files")
    file_counts = [
        (period, files_before, files_after[period])
        for period, files_before in _sum_by_period(folders_before, "files").items()
    ]
    return create_small_df(
        table.spark, file_counts, "period string, files_before long, files_after long"
    )


def _select_folders_to_compact(
    folders: list[FolderSize], target_bytes: int, already_compacted: list[str]
) -> list[FolderSize]:
    """Select the folders to compact in one partition, skipping a lone candidate already compacted to this size."""
    if sum(folder.size for folder in folders) >= target_bytes:
        folders = [
            folder
            for folder in folders
            if 2 * folder.size < target_bytes * folder.files
        ]
    is_compacted = len(folders) == 1 and folders[0].name in already_compacted
    return (
        folders
        if sum(folder.files for folder in folders) > 1 and not is_compacted
        else []
    )


def _sum_by_period(folders: list[FolderSize], attribute: str) -> Counter[Period]:
    totals: Counter[Period] = Counter()
    for folder in folders:
        totals[folder.period] += getattr(folder, attribute)
    return totals


def _repartition_for_compaction(
    layout: Layout | None, sizes: Counter[Period], target_bytes: int, rows: DataFrame
) -> DataFrame:
    """Assign each small partition to one write task, and split large ones into sorted ranges near the target size."""
    if layout is None:
        return rows.coalesce(math.ceil(sizes[None] / target_bytes))
    sort_cols = (layout.partition_column, *layout.cluster_by, layout.time_column)
    large_periods = {period for period, size in sizes.items() if size > target_bytes}
    period = F.col(layout.partition_column).cast("string")
    is_large = F.when(period.isNull(), None in large_periods).otherwise(
        period.isin(large_periods - {None})
    )
    repartitioned_df = rows.where(~is_large).repartition(layout.partition_column)
    if large_periods:
        num_partitions = math.ceil(
            sum(sizes[period] for period in large_periods) / target_bytes
        )
        repartitioned_df = repartitioned_df.union(
            repartition_by_salted_range(rows.where(is_large), sort_cols, num_partitions)
        )
    return repartitioned_df.sortWithinPartitions(*sort_cols)
