"""Multi-commit operations: batched backfills and idempotent sequences of steps."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.operators.quality import ExpectationError, holds
from wharfline.versioned.files import BATCH_COLUMN
from wharfline.versioned.table import Version, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchResult:
    """The outcome of one batch: its input row count, violation counts per constraint and resulting table version."""

    batch_no: int
    offered_rows: int
    violations: Mapping[str, int]
    version: Version

    @property
    def accepted(self) -> bool:
        return not self.violations


def append_batches(
    table: VersionedTable, df: DataFrame, batch_no: Column
) -> list[BatchResult]:
    """Append batches in ascending order of `batch_no`, a non-null, low-cardinality integer such as a date's quarter.

    A batch with any constraint violation is rejected entirely, and later batches still run. Regardless of the number
    of batches, the input is scanned twice: once to validate it and once to write the valid batches. Row counts in the
    table history are computed from the written files.
    """
    version = table.latest()
    violation_exprs = (
        F.count_if(~holds(condition)) for condition in version.constraints.values()
    )
    stats = sorted(df.groupBy(batch_no).agg(F.count("*"), *violation_exprs).collect())
    valid_ids = [batch_id for batch_id, _, *counts in stats if not any(counts)]
    written = table.write(
        df if len(valid_ids) == len(stats) else df.filter(batch_no.isin(valid_ids)),
        version,
        batch_no,
    )
    written_df = table.spark.read.schema(
        df.withColumn(BATCH_COLUMN, batch_no).schema
    ).parquet(written.folder.path)
    written_counts = dict(written_df.groupBy(BATCH_COLUMN).count().collect())

    results = []
    for batch_id, row_count, *counts in stats:
        violations = {
            rule: count
            for rule, count in zip(version.constraints, counts, strict=True)
            if count
        }
        if violations:
            log.warning("batch %d refused: %s", batch_id, ExpectationError(violations))
        else:
            version = table.extend(
                version,
                written.files_of_batch(batch_id),
                {"inserted": written_counts.get(batch_id, 0)},
            )
        results.append(BatchResult(batch_id, row_count, violations, version))
    return results


def commit_pending_steps(table: VersionedTable, *steps: Callable[[], Version]) -> None:
    """Commit a table's initial versions, one per step, skipping steps already committed by an earlier run."""
    for step in steps[table.latest().number + 1 :]:
        step()
