"""Update, delete, merge and restore. Each is one commit and rewrites only the files that contain affected rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wharfline.functions.text import quoted
from wharfline.operators.changes import (
    ACTION,
    MergeRule,
    delete_rows,
    merge_prepared_source,
    prepare_merge_source,
    update_rows,
)
from wharfline.operators.joins import with_partner, without_partner
from wharfline.operators.sets import overlap
from wharfline.storage import staged
from wharfline.versioned.files import FileSet, file_id
from wharfline.versioned.table import Version, VersionedTable

Transform = Callable[[DataFrame], DataFrame]


class MergeConflictError(ValueError):
    """Raised when a merge source has multiple rows for the same key."""


def update(
    table: VersionedTable,
    condition: str | Column,
    assignments: Mapping[str, str | Column],
    **commit_kwargs: Any,
) -> Version:
    """Apply the assignments to the rows that match the condition."""
    base = table.latest()
    affected_files, updated_count = _find_affected_files(
        table, base, lambda df: df.filter(condition)
    )
    files = _rewrite_files(
        table, base, affected_files, lambda df: update_rows(df, condition, assignments)
    )
    return table.commit(
        base, "UPDATE", {"updated": updated_count}, files=files, **commit_kwargs
    )


def delete(
    table: VersionedTable, condition: str | Column, **commit_kwargs: Any
) -> Version:
    """Delete the rows that match the condition."""
    return _delete(
        table,
        lambda df: df.filter(condition),
        lambda df: delete_rows(df, condition),
        commit_kwargs,
    )


def delete_not_matched_by_source(
    table: VersionedTable, source: DataFrame, keys: Sequence[str], **commit_kwargs: Any
) -> Version:
    """Delete all rows whose key is missing from the source. The source is read once, so it may be a live table."""
    with staged(source.select(*keys)) as keys_df:
        anti_join, semi_join = (
            partial(join, other=keys_df, keys=keys)
            for join in (without_partner, with_partner)
        )
        return _delete(table, anti_join, semi_join, commit_kwargs)


def merge(
    table: VersionedTable,
    source: DataFrame,
    rule: MergeRule,
    *,
    add_columns: bool = False,
    **commit_kwargs: Any,
) -> Version:
    """Merge a source into the table, recording the number of rows inserted, updated and deleted.

    Source-only columns are rejected unless `add_columns` is set. Duplicate keys in the source raise
    `MergeConflictError`. In both cases the table is left unchanged.
    """
    base = table.fitted_to(source, add_columns)
    observation = Observation()
    files = table.files(base)
    actions = ("inserted", "updated", "deleted", "conflict")
    with staged(prepare_merge_source(source, base.schema.names, rule)) as staged_df:
        rewrite_all = rule.delete_missing or len(files) <= 1
        affected_files = (
            files
            if rewrite_all
            else _find_affected_files(
                table, base, lambda df: with_partner(df, staged_df, rule.keys)
            )[0]
        )
        merged_df = merge_prepared_source(
            table.scan(base, affected_files), staged_df, rule
        )
        observed_df = merged_df.observe(
            observation,
            *(F.count_if(F.col(ACTION) == action).alias(action) for action in actions),
        )
        written = table.write(
            observed_df.filter(~F.col(ACTION).isin("deleted", "conflict")), base
        )
    metrics = observation.get
    if conflict_count := metrics.pop("conflict"):
        written.folder.discard()
        raise MergeConflictError(
            f"the source has several values for {conflict_count} rows by {', '.join(rule.keys)}"
        )
    row_count = base.row_count + metrics["inserted"] - metrics["deleted"]
    return table.commit(
        base,
        "MERGE",
        metrics,
        files=(files - affected_files) | written.files,
        row_count=row_count,
        **commit_kwargs,
    )


def restore(table: VersionedTable, version_no: int, **commit_kwargs: Any) -> Version:
    """Restore an earlier version by committing a new version that references its files.

    The restored row count is computed from the files that differ between the two versions.
    """
    base = table.latest()
    target = table.version(version_no)
    restored_count = (
        diff_versions(table, base, target)
        .agg(F.sum(F.greatest("change", F.lit(0))))
        .first()[0]
    )
    metadata = {
        name: getattr(target, name)
        for name in ("row_count", "schema", "constraints", "partition_by", "cluster_by")
    }
    return table.commit(
        base,
        "RESTORE",
        {"restored": restored_count or 0},
        files=table.files(target),
        **metadata,
        **commit_kwargs,
    )


def diff_versions(table: VersionedTable, before: Version, after: Version) -> DataFrame:
    """Return the rows that differ between two versions; `change` is the number of copies added, negative if removed.

    Files shared by both versions are not read. Rows have the columns of `after`, with maps serialized as JSON strings.
    """

    def scan_exclusive_files(version: Version, other: Version) -> DataFrame:
        df = table.scan(version, table.files(version) - table.files(other)).to(
            after.schema.toNullable()
        )
        return df.withColumns(
            {
                name: F.to_json(quoted(name))
                for name, dtype in df.dtypes
                if "map<" in dtype
            }
        )

    columns = [quoted(name) for name in after.schema.names]
    counts = overlap(
        scan_exclusive_files(before, after),
        scan_exclusive_files(after, before),
        columns,
    )
    return counts.select(
        *columns, (F.col("right_rows") - F.col("left_rows")).alias("change")
    ).filter("change != 0")


def _delete(
    table: VersionedTable,
    select_deleted: Transform,
    select_retained: Transform,
    commit_kwargs: Mapping[str, Any],
) -> Version:
    base = table.latest()
    affected_files, deleted_count = _find_affected_files(table, base, select_deleted)
    files = _rewrite_files(table, base, affected_files, select_retained)
    return table.commit(
        base,
        "DELETE",
        {"deleted": deleted_count},
        files=files,
        row_count=base.row_count - deleted_count,
        **commit_kwargs,
    )


def _find_affected_files(
    table: VersionedTable, base: Version, select_affected: Transform
) -> tuple[FileSet, int]:
    """Return the files with affected rows and the count of those rows, scanning only the filter or join columns."""
    files = table.files(base)
    return files.tally(
        select_affected(table.scan(base, files).withColumn("_file", file_id())),
        "_file",
        F.lit(1),
    )


def _rewrite_files(
    table: VersionedTable, base: Version, files: FileSet, transform: Transform
) -> FileSet:
    unaffected_files = table.files(base) - files
    return (
        unaffected_files | table.write(transform(table.scan(base, files)), base).files
        if files
        else unaffected_files
    )
