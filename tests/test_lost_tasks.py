"""Tests that retrying a task after a mid-run failure does not change output rows or recorded counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wharfline.operators.changes import MergeRule
from wharfline.operators.skew import scan_position_salt
from wharfline.operators.windows import (
    RunningSum,
    add_global_row_number,
    with_window_functions,
)
from wharfline.versioned.changes import merge
from wharfline.versioned.table import VersionedTable

ROW_COUNT = 4000


@pytest.fixture
def unreliable_ids(spark, settings):
    """Return the IDs below `ROW_COUNT`. Every first task attempt on partition 1 fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
            raise RuntimeError("failing on purpose")

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    return spark.range(ROW_COUNT, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_commit_metrics_count_each_row_once(spark, unreliable_ids, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.overwrite(unreliable_ids).row_count == ROW_COUNT
    merge_commit = merge(
        table, unreliable_ids.selectExpr("id + 10 AS id"), MergeRule(["id"])
    )
    assert merge_commit.metrics == {
        "inserted": 10,
        "updated": ROW_COUNT - 10,
        "deleted": 0,
    }
    assert_rows_equal(table.read(), zip(range(ROW_COUNT + 10)))


def test_rows_are_numbered_without_gaps(unreliable_ids):
    assert_rows_equal(
        add_global_row_number(unreliable_ids, {"id": F.desc}, "number"),
        [(n, ROW_COUNT - n) for n in range(ROW_COUNT)],
    )


def test_salting_does_not_drop_or_duplicate_rows(unreliable_ids):
    tied_df = unreliable_ids.withColumn("priority", F.lit(1))
    numbered_df = add_global_row_number(
        tied_df, {"priority": F.asc}, "number", salt=scan_position_salt()
    )
    assert_rows_equal(numbered_df.select("id"), zip(range(ROW_COUNT)))
    assert_rows_equal(numbered_df.select("number"), zip(range(1, ROW_COUNT + 1)))


def test_running_totals_accumulate_across_partitions(unreliable_ids):
    totals_df = with_window_functions(
        unreliable_ids, [], {"id": F.asc}, {"total": RunningSum("id")}
    )
    assert_rows_equal(totals_df, [(n, n * (n + 1) // 2) for n in range(ROW_COUNT)])
