"""Table maintenance: compaction, clustering, cloning and retention."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.operators.layout import cluster_by_columns, estimate_sort_tasks
from wharfline.operators.skew import scan_position_salt
from wharfline.session import new_session_with_settings, create_small_dataframe
from wharfline.storage import Folder, FreshFolder
from wharfline.versioned.files import (
    ALL_FILES_MASK,
    FileSet,
    WriteFolder,
    file_id,
    has_bit,
    mask_bytes,
)
from wharfline.versioned.table import Version, VersionedTable

TARGET_FILE_BYTES = 2**30
RETENTION = timedelta(hours=168)

# A task opens files sequentially. Above this count, opening them takes longer than writing their rows.
_FILES_PER_TASK = 1000


@dataclass(frozen=True)
class VacuumResult:
    """Expired versions, the count and size of files only they reference, and the number of files deleted."""

    expired_versions: list[int]
    unneeded_files: int
    unneeded_bytes: int
    removed_files: int


class _FileVersionRange(NamedTuple):
    """Files referenced by a contiguous range of versions, and whether any of those versions must be retained."""

    folder: WriteFolder
    mask: int
    first_version: int
    last_version: int
    is_needed: bool


def target_file_count(
    size_bytes: int, target_bytes: int = TARGET_FILE_BYTES, min_files: int = 1
) -> int:
    """Return the number of target-sized files needed to store `size_bytes`, at least `min_files`."""
    return max(min_files, math.ceil(size_bytes / target_bytes))


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES, **commit_kwargs: Any
) -> Version:
    """Compact files under half the target size into larger files, preserving any clustering.

    Other files are not rewritten. Nothing is committed if the file count would not drop, or if the table is unchanged
    since it was compacted to at least that size. Replaced files are retained for older versions until `vacuum_table`
    expires those versions.

    Clustered files are sorted, so their target size is capped at what a single task can sort.
    """
    base = table.latest()
    if base.operation == "COMPACT" and base.compacted_to >= target_bytes:
        return base
    files = table.files(base)
    effective_target_bytes = (
        _sortable_target_bytes(table, base, files, target_bytes)
        if base.cluster_by
        else target_bytes
    )
    small_files, small_file_bytes = _find_small_files(
        table, files, effective_target_bytes / 2
    )
    num_files = target_file_count(small_file_bytes, effective_target_bytes)
    if num_files >= len(small_files):
        return base
    if base.cluster_by:
        compacted = table.write(
            cluster_by_columns(
                table.scan(base, small_files),
                base.cluster_by,
                num_files,
                scan_position_salt(),
            ),
            base,
        ).files
    else:
        compacted = _bin_pack_files(table, base, small_files, target_bytes)
    return table.commit(
        base,
        "COMPACT",
        {},
        files=(files - small_files) | compacted,
        compacted_to=target_bytes,
        **commit_kwargs,
    )


def cluster(
    table: VersionedTable,
    columns: Sequence[str],
    min_files: int = 1,
    target_bytes: int = TARGET_FILE_BYTES,
    **commit_kwargs: Any,
) -> Version:
    """Rewrite the table to enable data skipping on any of `columns`, and record them as its clustering columns.

    Files are smaller than the target if one task cannot sort that many rows in memory; see `cluster_by_columns`.
    """
    base = table.latest()
    num_files = target_file_count(table.size_bytes(base), target_bytes, min_files)
    staged = table.write(
        cluster_by_columns(table.scan(base), columns, num_files, scan_position_salt()),
        base,
    )
    return table.commit(
        base,
        "CLUSTER",
        {},
        files=staged.files,
        cluster_by=list(columns),
        **commit_kwargs,
    )


def clone(
    table: VersionedTable,
    target: VersionedTable,
    *,
    shallow: bool = False,
    refresh: bool = False,
    **commit_kwargs: Any,
) -> Version:
    """Clone the latest version of `table` to `target`, which has its own history.

    A deep clone copies the data. A shallow clone references the source files and marks the source version as cloned
    so that vacuuming the source retains them. An existing target is rejected unless `refresh` is set, in which case
    the clone is committed as its next version.
    """
    if target.exists() and not refresh:
        raise FileExistsError(f"{target.path} is a table already")
    source_version = table.latest()
    source_df = table.scan(source_version)
    base = target.succeeded_by(source_version)
    if shallow:
        table.mark_cloned(source_version.number, target.path)
    files = (
        table.files(source_version)
        if shallow
        else target.write(
            source_df, base, partition_by=source_version.partition_by
        ).files
    )
    operation = "SHALLOW CLONE" if shallow else "CLONE"
    return target.commit(
        base,
        operation,
        {"inserted": source_version.row_count},
        files=files,
        **commit_kwargs,
    )


def vacuum_table(
    table: VersionedTable,
    retention: timedelta = RETENTION,
    now: datetime | None = None,
    *,
    dry_run: bool = False,
) -> VacuumResult:
    """Expire versions superseded more than `retention` ago. A dry run only reports what is eligible for removal.

    Expired versions stay in the commit log but can no longer be read. Files that no retained version or shallow clone
    references are deleted only if they were written through this `table` instance. The library never deletes files
    from earlier runs; `file_usage` lists them for removal with external storage tools.
    """
    now = now or datetime.now(UTC)
    expired, file_ranges = _retention_plan(table, retention, now)
    expired_files = _to_file_set(file_ranges) - _to_file_set(
        [r for r in file_ranges if r.is_needed]
    )
    listing_df = expired_files.listing(table.spark)
    folder_stats = (
        listing_df.groupBy("file.folder")
        .agg(F.count("*"), F.sum("size_bytes"))
        .collect()
    )
    file_counts = {name: count for name, count, _ in folder_stats}
    total_bytes = sum(size for *_, size in folder_stats)
    if dry_run:
        return VacuumResult(expired, sum(file_counts.values()), total_bytes, 0)
    for number in expired:
        table.mark_expired(number, now)
    vacuumed_folders = (
        folder
        for owned in table.own_folders
        for folder in _delete_expired_files(owned, expired_files, listing_df)
    )
    return VacuumResult(
        expired,
        sum(file_counts.values()),
        total_bytes,
        sum(file_counts.get(folder.name, 0) for folder in vacuumed_folders),
    )


def file_usage(
    table: VersionedTable, retention: timedelta = RETENTION, now: datetime | None = None
) -> DataFrame:
    """Return one row per stored data file across all versions, without modifying the table.

    Columns are `file_path`, `size_bytes`, `row_count`, the `first_version` and `last_version` that reference the file,
    and `unneeded`, which is true if the file can be deleted once the versions past retention have expired.
    """
    spark, (_, file_ranges) = table.spark, _retention_plan(
        table, retention, now or datetime.now(UTC)
    )
    files = _to_file_set(file_ranges)
    ranges_df = create_small_dataframe(
        spark,
        ((r.folder.name, mask_bytes(r.mask), *r[2:]) for r in file_ranges),
        "folder string, mask binary, first_version int, last_version int, is_needed boolean",
    )
    joined_df = files.listing(spark).join(
        ranges_df, F.expr(f"file.folder = folder AND {has_bit('mask', 'file.number')}")
    )
    usage_df = joined_df.groupBy("file", "file_path", "size_bytes").agg(
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
        (~F.bool_or("is_needed")).alias("unneeded"),
    )
    # No data columns are read, so the row counts come from the Parquet footers.
    row_counts_df = (
        spark.read.load(files.paths, "parquet", "_absent int", recursiveFileLookup=True)
        .groupBy(file_id())
        .count()
    )
    return usage_df.join(row_counts_df, "file", "left").selectExpr(
        "file_path",
        "size_bytes",
        "zeroifnull(count) AS row_count",
        "first_version",
        "last_version",
        "unneeded",
    )


def _find_small_files(
    table: VersionedTable, files: FileSet, threshold_bytes: float
) -> tuple[FileSet, int]:
    """Return the files smaller than `threshold_bytes` and their total size in bytes."""
    size = F.col("size_bytes")
    return files.tally(
        files.listing(table.spark).filter(size < threshold_bytes), "file", size
    )


def _sortable_target_bytes(
    table: VersionedTable, base: Version, files: FileSet, target_bytes: int
) -> int:
    """Cap `target_bytes` at the on-disk size that one task can sort, estimated by reading only the largest file."""
    size = F.col("size_bytes")
    largest_file, file_bytes = files.tally(
        files.listing(table.spark).orderBy(size.desc()).limit(1), "file", size
    )
    sort_tasks = estimate_sort_tasks(table.scan(base, largest_file))
    return (
        min(target_bytes, math.ceil(file_bytes / sort_tasks))
        if sort_tasks
        else target_bytes
    )


def _bin_pack_files(
    table: VersionedTable, base: Version, files: FileSet, target_bytes: int
) -> FileSet:
    """Bin-pack files without a shuffle: each task streams up to `target_bytes` of input into one new file.

    Many tiny files would bottleneck on a single task, so they are first merged in parallel into intermediate files.
    """
    threshold_bytes = target_bytes // _FILES_PER_TASK
    tiny_files = (
        _find_small_files(table, files, threshold_bytes)[0]
        if len(files) > _FILES_PER_TASK
        else FileSet()
    )
    if len(tiny_files) <= _FILES_PER_TASK:
        return table.write(
            _bin_packed_scan(table, base, files, target_bytes), base
        ).files
    intermediate = table.write(
        _bin_packed_scan(
            table, base, tiny_files, target_bytes, open_cost=threshold_bytes
        ),
        base,
    )
    try:
        return _bin_pack_files(
            table, base, (files - tiny_files) | intermediate.files, target_bytes
        )
    finally:
        intermediate.folder.discard()


def _bin_packed_scan(
    table: VersionedTable,
    base: Version,
    files: FileSet,
    max_partition_bytes: int,
    open_cost: int = 0,
) -> DataFrame:
    """Read files into partitions of up to `max_partition_bytes`. Each file counts as its size plus `open_cost`."""
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": str(int(max_partition_bytes)),
        "spark.sql.files.openCostInBytes": str(int(open_cost)),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": str(max(len(files), 1)),
    }
    return VersionedTable(
        new_session_with_settings(table.spark, scan_settings), table.path
    ).scan(base, files)


def _retention_plan(
    table: VersionedTable, retention: timedelta, now: datetime
) -> tuple[list[int], list[_FileVersionRange]]:
    """Return the expired version numbers and the file version ranges of all write folders that still exist."""
    versions = [table.version(0), *table.versions(since=1)]
    expired = {
        version.number
        for version, next_version in pairwise(versions)
        if now - next_version.committed_at > retention
        or table.is_expired(version.number)
    }
    # Files shared with a shallow clone are always retained, by both the source table and the clone.
    retained = [
        version.number
        for version in versions
        if version.number not in expired
        or version.operation == "SHALLOW CLONE"
        or table.is_cloned(version.number)
    ]
    ranges = (
        r
        for r in _iter_version_ranges(versions)
        if Folder(table.spark, r[0].path).exists()
    )
    file_ranges = [
        _FileVersionRange(
            *folder_mask, first, last, retained[bisect_left(retained, first)] <= last
        )
        for *folder_mask, first, last in ranges
    ]
    return sorted(expired), file_ranges


def _iter_version_ranges(
    versions: list[Version],
) -> Iterator[tuple[WriteFolder, int, int, int]]:
    first_versions: dict[tuple[WriteFolder, int], int] = {}
    for version in [*versions, Version(number=len(versions))]:
        folder_masks = version.files.masks.items()
        for folder_mask in (
            () if version.extends else first_versions.keys() - folder_masks
        ):
            yield *folder_mask, first_versions.pop(folder_mask), version.number - 1
        for folder_mask in folder_masks:
            first_versions.setdefault(folder_mask, version.number)


def _to_file_set(file_ranges: list[_FileVersionRange]) -> FileSet:
    return FileSet.union((r.folder, r.mask) for r in file_ranges)


def _delete_expired_files(
    owned_folder: FreshFolder, expired_files: FileSet, listing_df: DataFrame
) -> Iterator[WriteFolder]:
    """Delete expired files under a folder created by this run, yielding each affected write folder."""
    for folder, mask in expired_files.masks.items():
        if not folder.path.startswith(owned_folder.path):
            continue
        relative_path = folder.path.removeprefix(owned_folder.path).lstrip("/") or "."
        if mask == ALL_FILES_MASK:
            owned_folder.discard_matching(relative_path)
        else:
            for (part_number,) in (
                listing_df.filter(listing_df.file.folder == folder.name)
                .select("file.number")
                .toLocalIterator()
            ):
                owned_folder.discard_matching(
                    f"{relative_path}/part-{part_number:05d}-*"
                )
        yield folder
