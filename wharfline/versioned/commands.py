"""CLI commands for versioned tables. Commands that commit a change return its history entry."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.operators.changes import MergeRule
from wharfline.versioned import changes, upkeep
from wharfline.versioned.table import Version, VersionedTable


def describe(table: VersionedTable) -> DataFrame:
    """Show the table's columns, clustering, constraints, rows, files and bytes."""
    return table.describe()


def history(table: VersionedTable) -> DataFrame:
    """List the table's commits, newest first."""
    return table.history().orderBy(F.desc("version"))


def read(
    table: VersionedTable, *, version: int | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Read the latest version of the table, or time travel to a version or timestamp."""
    return table.read(version, as_of)


def compare(table: VersionedTable, *, before: int, after: int) -> DataFrame:
    """List the rows added or removed between two versions."""
    return changes.diff_versions(table, table.version(before), table.version(after))


def append(table: VersionedTable, *, rows: str, add_columns: bool = False) -> DataFrame:
    """Append the rows of a Parquet file or folder, creating the table if it doesn't exist."""
    return _history_since(
        table, table.append(table.spark.read.parquet(rows), add_columns=add_columns)
    )


def merge(
    table: VersionedTable,
    *,
    rows: str,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    delete_missing: bool = False,
    add_columns: bool = False,
) -> DataFrame:
    """Upsert the rows of a Parquet file or folder, updating the given columns (all by default) in matched rows."""
    rule = MergeRule(keys, columns, delete_missing=delete_missing)
    return _history_since(
        table,
        changes.merge(
            table, table.spark.read.parquet(rows), rule, add_columns=add_columns
        ),
    )


def update(table: VersionedTable, *, where: str, assign: Sequence[str]) -> DataFrame:
    """Update the rows that match a SQL condition. Each assignment has the form `column=expression`."""
    assignments = {
        column.strip(): value
        for column, value in (assignment.split("=", 1) for assignment in assign)
    }
    return _history_since(table, changes.update(table, where, assignments))


def delete(table: VersionedTable, *, where: str) -> DataFrame:
    """Delete the rows that match a SQL condition."""
    return _history_since(table, changes.delete(table, where))


def constrain(table: VersionedTable, *, name: str, condition: str) -> DataFrame:
    """Add a SQL check constraint that all existing and future rows must satisfy."""
    return _history_since(table, table.add_constraint(name, condition))


def restore(table: VersionedTable, *, version: int) -> DataFrame:
    """Restore an earlier version as a new commit."""
    return _history_since(table, changes.restore(table, version))


def compact(
    table: VersionedTable, *, target_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files into larger ones."""
    return _history_since(table, upkeep.compact(table, target_bytes))


def cluster(
    table: VersionedTable,
    *,
    columns: Sequence[str],
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Cluster the table by the given columns so that filters on them can skip files."""
    return _history_since(
        table, upkeep.cluster(table, columns, target_bytes=target_bytes)
    )


def clone(table: VersionedTable, *, to: str, shallow: bool = False) -> DataFrame:
    """Clone the table. A deep clone copies the data files; a shallow clone references them."""
    target = VersionedTable(table.spark, to)
    return _history_since(target, upkeep.clone(table, target, shallow=shallow))


def expire(
    table: VersionedTable, *, retain_hours: int = 168, dry_run: bool = False
) -> DataFrame:
    """Expire versions past the retention period and list the files that can then be deleted, one per row."""
    retention = timedelta(hours=retain_hours)
    now = datetime.now(UTC)
    upkeep.vacuum_table(table, retention, now, dry_run=dry_run)
    return upkeep.file_usage(table, retention, now).filter("unneeded").drop("unneeded")


def _history_since(table: VersionedTable, version: Version) -> DataFrame:
    return table.history(since=version.number)


_INSPECTION_COMMANDS = (describe, history, read, compare)
_WRITE_COMMANDS = (append, merge, update, delete, constrain, restore)
_MAINTENANCE_COMMANDS = (compact, cluster, clone, expire)
COMMANDS = (*_INSPECTION_COMMANDS, *_WRITE_COMMANDS, *_MAINTENANCE_COMMANDS)
