"""Tests for versioned tables: commits, DML operations, history, clones and retention."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    explain_plan,
    collect_rows,
)
from wharfline import Source
from wharfline.operators.changes import MergeRule, compute_merge_actions
from wharfline.operators.layout import SORT_BYTES_CONF_KEY
from wharfline.operators.quality import ExpectationError
from wharfline.session import build_session
from wharfline.sources.catalog import count_files_to_scan, register_table_or_view
from wharfline.sources.tables import read_source
from wharfline.storage import Folder, shared_folder
from wharfline.versioned.batches import append_batches
from wharfline.versioned.changes import (
    MergeConflictError,
    delete,
    delete_not_matched_by_source,
    merge,
    restore,
    diff_versions,
    update,
)
from wharfline.versioned.files import (
    ALL_FILES_MASK,
    FileSet,
    WriteFolder,
    has_bit,
    mask_bytes,
)
from wharfline.versioned.incremental import append_changes
from wharfline.versioned.table import VersionedTable, VersionError
from wharfline.versioned.upkeep import vacuum_table, clone, cluster, compact, file_usage

SCHEMA = "id int, name string, amount int"
FIRST_FILE_ROWS = [(1, "a", 10), (2, "b", None)]
SECOND_FILE_ROWS = [(3, "c", 30), (None, "d", 40)]


def day(day_of_month):
    return datetime(2026, 1, day_of_month, tzinfo=UTC)


def is_on_disk(path):
    return Path(urlparse(path).path).exists()


def paths(table, version):
    return {
        path
        for (path,) in collect_rows(
            table.files(version).listing(table.spark).select("file_path")
        )
    }


def unneeded(table, *retention):
    return {
        path
        for (path,) in collect_rows(
            file_usage(table, *retention).filter("unneeded").select("file_path")
        )
    }


@pytest.fixture
def rows(frame):
    """Return a factory for single-partition DataFrames, so each is written as one file."""
    return lambda values: frame(SCHEMA, values).coalesce(1)


@pytest.fixture
def writes(monkeypatch):
    """Record the task count of each versioned table write and whether its plan includes a shuffle."""
    recorded_writes = []
    original_write = VersionedTable.write

    def record_write(table, df, *args, **options):
        recorded_writes.append(
            (df.rdd.getNumPartitions(), "Exchange" in explain_plan(df))
        )
        return original_write(table, df, *args, **options)

    monkeypatch.setattr(VersionedTable, "write", record_write)
    return recorded_writes


@pytest.fixture
def table(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "my table"))
    table.overwrite(rows(FIRST_FILE_ROWS), at=day(1))
    table.append(rows(SECOND_FILE_ROWS), at=day(2))
    return table


def test_time_travel_by_version_or_timestamp(spark, table):
    reopened = VersionedTable(spark, table.path)
    assert_rows_equal(reopened.read(0), FIRST_FILE_ROWS)
    assert_rows_equal(
        reopened.read(as_of=day(2) - timedelta(microseconds=1)), FIRST_FILE_ROWS
    )
    assert_rows_equal(reopened.read(as_of=day(2)), FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    history_df = reopened.history().drop("metrics")
    assert_rows_equal(
        history_df,
        [(0, day(1), "WRITE", 2, 2, True), (1, day(2), "APPEND", 2, 4, True)],
    )


def test_read_rejects_unknown_versions(spark, table, tmp_path):
    for read_options in (
        {"version": 2},
        {"version": -1},
        {"as_of": day(1) - timedelta(seconds=1)},
    ):
        with pytest.raises(VersionError):
            table.read(**read_options)
    with pytest.raises(VersionError, match="not a table yet"):
        VersionedTable(spark, str(tmp_path / "nothing")).read()


def test_named_table_is_readable_by_path(spark, workspace, rows):
    VersionedTable.named(workspace, "sales/orders").overwrite(rows(FIRST_FILE_ROWS))
    assert_rows_equal(
        VersionedTable(spark, workspace.path("sales/orders")).read(), FIRST_FILE_ROWS
    )


def test_rejects_conflicting_and_backdated_commits(table):
    with pytest.raises(FileExistsError):
        table.commit(table.version(0), "STALE", {})
    with pytest.raises(ValueError, match="lies before"):
        table.commit(table.latest(), "EARLY", {}, at=day(1))


def test_failed_update_leaves_table_unchanged(table):
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        update(table, "id = 3", {"name": F.raise_error("failing on purpose")})
    assert table.latest().number == 1
    assert_rows_equal(table.read(), FIRST_FILE_ROWS + SECOND_FILE_ROWS)


def test_update_rewrites_only_affected_files(table):
    version = update(table, "amount < 20", {"amount": "amount + id", "id": "amount"})
    assert_rows_equal(table.read(), [(10, "a", 11), (2, "b", None), *SECOND_FILE_ROWS])
    assert version.metrics == {"updated": 1}
    assert len(paths(table, version) & paths(table, table.version(1))) == 1


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert delete(table, "amount > 100").files == table.files(table.version(1))
    assert delete(table, "amount > 0").metrics == {"deleted": 3}
    assert_rows_equal(table.read(), [(2, "b", None)])


def test_deletes_rows_not_matched_by_source(table, rows):
    assert delete_not_matched_by_source(
        table, rows([(1, "", 0), (1, "", 0), (None, "", 0)]), ["id"]
    ).metrics == {"deleted": 3}
    assert_rows_equal(table.read(), [(1, "a", 10)])


def test_upsert_updates_selected_columns_and_never_matches_null_keys(table, rows):
    version = merge(
        table,
        rows([(1, None, 0), (5, "e", 50), (None, "f", 60)]),
        MergeRule(["id"], update=["name"]),
    )
    assert_rows_equal(
        table.read(),
        [
            (1, None, 10),
            (2, "b", None),
            *SECOND_FILE_ROWS,
            (5, "e", 50),
            (None, "f", 60),
        ],
    )
    assert (version.metrics, version.row_count) == (
        {"inserted": 2, "updated": 1, "deleted": 0},
        6,
    )
    assert len(paths(table, version) & paths(table, table.version(1))) == 1


def test_merge_supports_deletes_and_conditional_updates(table, rows):
    rule = MergeRule(
        ["id"], update_when="source.amount > target.amount", delete_missing=True
    )
    version = merge(table, rows([(1, "lower", 5), (3, "higher", 35)]), rule)
    assert_rows_equal(table.read(), [(1, "a", 10), (3, "higher", 35)])
    assert version.metrics == {"inserted": 0, "updated": 1, "deleted": 2}
    assert merge(table, rows([]), rule).row_count == table.read().count() == 0


def test_merge_rejects_duplicate_source_keys(table, rows):
    with pytest.raises(MergeConflictError):
        merge(table, rows([(7, "x", 1), (7, "y", 2)]), MergeRule(["id"]))
    assert table.latest().number == 1


def test_constraint_violation_rejects_entire_batch(spark, table, rows):
    with pytest.raises(ExpectationError, match="positive"):
        table.add_constraint("positive", "amount > 0")
    table.add_constraint("short_name", "length(name) = 1")
    with pytest.raises(ExpectationError, match="2 rows break the rule short_name"):
        VersionedTable(spark, table.path).append(
            rows([(5, "e", 1), (6, "long", 1), (7, None, 1)])
        )
    with pytest.raises(ExpectationError):
        update(table, "id = 1", {"name": "'long'"})
    assert_rows_equal(table.read(), FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    assert len(list(Path(table.path, "data").iterdir())) == 2


def test_schema_evolution_is_opt_in(table, frame):
    extra_column_df = frame("city string, id int", [("Oslo", 9)])
    with pytest.raises(ValueError, match="no column city"):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    assert_rows_equal(
        table.read(),
        [
            *((*row, None) for row in FIRST_FILE_ROWS + SECOND_FILE_ROWS),
            (9, None, None, "Oslo"),
        ],
    )
    assert restore(table, 1).metrics == {"restored": 0}
    assert_rows_equal(table.read(), FIRST_FILE_ROWS + SECOND_FILE_ROWS)


def test_restore_creates_commit_without_new_data_files(table):
    after_delete = delete(table, "id < 3")
    restored = restore(table, 1)
    assert (restored.number, restored.metrics, restored.files) == (
        3,
        {"restored": 2},
        table.files(table.version(1)),
    )
    assert_rows_equal(
        diff_versions(table, restored, after_delete),
        [(*row, -1) for row in FIRST_FILE_ROWS],
    )
    assert_rows_equal(table.read(2), SECOND_FILE_ROWS)


def test_compaction_preserves_rows_and_old_files(table):
    assert compact(table, target_bytes=10).number == 1
    assert len(compact(table).files) == 1
    assert compact(table).number == 2
    assert_rows_equal(table.read(), table.read(1))


def test_compaction_respects_target_size_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(
        spark.range(1_200_000, numPartitions=12).selectExpr(
            "xxhash64(id) AS a", "xxhash64(-id) AS b"
        )
    )
    for target_bytes, version, file_count in [
        (5_000_000, 1, 4),
        (5_000_000, 1, 4),
        (2**30, 2, 1),
        (2**30, 2, 1),
    ]:
        compacted = compact(table, target_bytes)
        assert (compacted.number, len(compacted.files)) == (version, file_count)
    assert table.read().count() == 1_200_000


def test_compaction_balances_tasks_when_file_sizes_are_skewed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    hash_expr = "xxhash64(id) AS noise"
    table.overwrite(spark.range(400_000, numPartitions=16).selectExpr(hash_expr))
    table.append(spark.range(200, numPartitions=200).selectExpr(hash_expr))
    file_sizes = [
        file.size_bytes
        for file in compact(table, target_bytes=10**6).files.listing(spark).collect()
    ]
    assert len(file_sizes) == 4 and max(file_sizes) <= 10**6


def test_compaction_avoids_shuffle_and_respects_session_config(
    spark, tmp_path, settings, writes
):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(400, numPartitions=40))
    settings(
        {
            "spark.sql.parquet.compression.codec": "gzip",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    original_conf = spark.conf.getAll
    (compacted_path,) = paths(table, compact(table))
    assert writes[1:] == [(1, False)]
    assert compacted_path.endswith(".gz.parquet") and spark.conf.getAll == original_conf
    assert_rows_equal(table.read(), zip(range(400)))


def test_compaction_succeeds_when_startup_config_is_set_on_running_session(table):
    build_session("tests", {"spark.executor.memory": "3g"})
    assert len(compact(table).files) == 1


def test_compaction_merges_small_files_in_parallel_and_removes_intermediate_files(
    spark, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr("wharfline.versioned.upkeep._FILES_PER_TASK", 4)
    table = VersionedTable(spark, str(tmp_path))
    initial_version = table.overwrite(spark.range(400, numPartitions=40))
    compacted = compact(table)
    assert writes[1:] == [(10, False), (3, False), (1, False)]
    assert (compacted.number, len(compacted.files)) == (initial_version.number + 1, 1)
    assert len(list(tmp_path.rglob("part-*"))) == 41
    assert_rows_equal(table.read(), zip(range(400)))
    assert_rows_equal(table.read(initial_version.number), zip(range(400)))


def test_compaction_skips_clustered_files_at_sort_size_limit(spark, tmp_path, settings):
    settings({SORT_BYTES_CONF_KEY: "600000"})
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(0), cluster_by=["id"])
    assert compact(table).number == 0
    table.append(spark.range(40_000))
    clustered = cluster(table, ["id"])
    assert len(clustered.files) == 4 and compact(table).number == clustered.number
    table.append(spark.range(40_000, 40_030, numPartitions=3))
    compacted = compact(table)
    assert len(compacted.files) == 5 and paths(table, clustered) < paths(
        table, compacted
    )
    assert_rows_equal(table.read(), zip(range(40_030)))


def test_history_entries_stay_small_and_scans_skip_replaced_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(80, numPartitions=40))
    for _ in range(3):
        table.append(spark.range(100, 101, numPartitions=1))
    assert (
        len(delete(table, "id IN (0, 17, 18, 19, 79, 100)").files)
        == count_files_to_scan(table.read())
        < 40
    )
    entry_sizes = [
        entry.stat().st_size for entry in sorted(tmp_path.glob("_history/version_*"))
    ]
    assert max(entry_sizes[:4]) - min(entry_sizes[:4]) < 20 and max(entry_sizes) < 1000
    assert_rows_equal(table.read(), zip({*range(80)} - {0, 17, 18, 19, 79}))


def test_bitmasks_support_one_million_files(frame):
    file_indexes = [0, 7, 8, 32_767, 32_768, 999_999]
    folder = WriteFolder("t/data/f", 1_000_000)
    files = FileSet({folder: ALL_FILES_MASK})
    df = frame(
        "file struct<folder: string, number: int>",
        [({"folder": "f", "number": n},) for n in file_indexes * 2],
    )
    matched, count = files.tally(df, "file", F.lit(1))
    assert (matched.masks, count, len(files - matched)) == (
        {folder: sum(1 << n for n in file_indexes)},
        12,
        999_994,
    )
    assert FileSet.from_json((files - matched).to_json()) | matched == files
    mask_rows = [(mask_bytes(~(1 << 7 | 1 << 8)), n) for n in file_indexes]
    set_bits_df = (
        frame("mask binary, n int", mask_rows).filter(has_bit("mask", "n")).select("n")
    )
    assert_rows_equal(set_bits_df, [(n,) for n in file_indexes if n not in (7, 8)])


def test_merge_validates_columns_and_cleans_up_staged_source(spark, table, rows, frame):
    extra_column_df = frame(f"{SCHEMA}, city string", [(1, "z", 0, "Oslo")])
    staging_dir = Folder(spark, f"{shared_folder(spark)}/staged")
    with pytest.raises(ValueError, match="no column NAME"):
        merge(table, rows(FIRST_FILE_ROWS), MergeRule(["id"], update=["NAME"]))
    with pytest.raises(ValueError, match="no column city"):
        merge(table, extra_column_df, MergeRule(["id"]))
    initial_staged_count = staging_dir.count("*")
    merge(table, extra_column_df, MergeRule(["id"]), add_columns=True)
    assert_rows_equal(
        table.read(),
        [
            (1, "z", 0, "Oslo"),
            *((*row, None) for row in FIRST_FILE_ROWS[1:] + SECOND_FILE_ROWS),
        ],
    )
    assert staging_dir.count("*") == initial_staged_count


def test_merge_uses_skew_join_for_hot_target_key(spark, settings):
    conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **{f"spark.sql.adaptive.{k}": v for k, v in conf.items()},
        }
    )
    target_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id AS value"
    )
    merged_df = compute_merge_actions(
        target_df,
        spark.range(3).selectExpr("id AS key", "id AS value"),
        MergeRule(["key"]),
    )
    assert "skew=true" in get_executed_plan(merged_df)
    assert_rows_equal(
        merged_df.groupBy("_action").count(),
        [("updated", 18_001), ("kept", 1999), ("inserted", 1)],
    )


def test_registering_missing_paths_preserves_existing_table(spark, workspace, rows):
    published_df = workspace.publish(rows(FIRST_FILE_ROWS), "gold/t")
    name = workspace.table_name("gold/t")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        register_table_or_view(
            spark,
            name,
            published_df.schema,
            [workspace.path("absent"), workspace.path("also_absent")],
        )
    assert_rows_equal(spark.table(name), FIRST_FILE_ROWS)


def test_catalog_table_survives_failed_refresh_and_reflects_each_commit(
    spark, workspace, rows, frame
):
    name = workspace.table_name("gold/t")
    table = VersionedTable.named(workspace, "gold/t")
    workspace.publish(rows(FIRST_FILE_ROWS + SECOND_FILE_ROWS).repartition(4), "gold/t")
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        workspace.publish(
            spark.range(9).select(
                F.assert_true(F.col("id") < 8, "on purpose").cast("int")
            ),
            "gold/t",
        )
    assert_rows_equal(spark.table(name), FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    delete(table, "id = 1")
    table.append(frame("id int, city string", [(9, "Oslo")]), add_columns=True)
    assert_rows_equal(
        spark.table(name).select("id", "city"),
        [(2, None), (3, None), (None, None), (9, "Oslo")],
    )
    workspace.publish(rows([]), "gold/t")
    assert_rows_equal(spark.table(name), [])
    restore(table, 0)
    assert_rows_equal(spark.table(name), FIRST_FILE_ROWS + SECOND_FILE_ROWS)


def test_versioned_source_supports_latest_and_time_travel_reads(spark, table, tmp_path):
    for as_of in ({}, {"my table": 0}, {"my table": day(1)}):
        expected = FIRST_FILE_ROWS if as_of else FIRST_FILE_ROWS + SECOND_FILE_ROWS
        assert_rows_equal(
            read_source(
                spark, Source(str(tmp_path), "versioned", as_of=as_of), "my table"
            ),
            expected,
        )
    with pytest.raises(ValueError, match="only versioned tables"):
        Source(str(tmp_path), as_of={"shipments": 0})


def test_batches_are_committed_or_rejected_independently(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "my table"))
    table.create(SCHEMA, {"positive": "amount > 0", "named": "name IS NOT NULL"})
    input_rows = [(10, "a", 1), (1, "b", 2), (2, "c", 3), (2, None, None), (10, "d", 4)]
    attempts = append_batches(table, rows(input_rows), F.col("id"))
    results = [
        (attempt.batch_no, attempt.violations, attempt.version.row_count)
        for attempt in attempts
    ]
    assert results == [(1, {}, 1), (2, {"positive": 1, "named": 1}, 1), (10, {}, 3)]
    assert_rows_equal(table.read(1), [(1, "b", 2)])

    assert delete(table, "name = 'a'").metrics == {"deleted": 1}
    assert vacuum_table(table, timedelta(0)).removed_files == 1
    assert_rows_equal(table.read(), [(1, "b", 2), (10, "d", 4)])
    assert not append_batches(table, rows([(3, "e", 0)]), F.col("id"))[0].accepted


def test_refreshed_shallow_clone_keeps_history_and_excludes_source_files_from_vacuum(
    spark, table, rows, tmp_path
):
    shallow_clone = VersionedTable(spark, str(tmp_path / "copy"))
    initial_version = shallow_clone.overwrite(rows([(9, "z", 9)]))
    assert clone(table, shallow_clone, shallow=True, refresh=True).number == 1
    assert_rows_equal(shallow_clone.read(), FIRST_FILE_ROWS + SECOND_FILE_ROWS)
    delete(shallow_clone, "true")
    assert unneeded(shallow_clone, timedelta(0)) == paths(
        shallow_clone, initial_version
    )


def test_clones_are_isolated(spark, table, tmp_path):
    deep_clone, shallow_clone = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("full", "shallow")
    )
    assert not paths(deep_clone, clone(table, deep_clone)) & paths(
        table, table.latest()
    )
    assert clone(table, shallow_clone, shallow=True).files == table.files(
        table.latest()
    )
    with pytest.raises(FileExistsError):
        clone(table, deep_clone)

    delete(table, "true", at=day(3))
    assert vacuum_table(table, timedelta(0), day(9)).removed_files == 0
    assert_rows_equal(shallow_clone.read(), deep_clone.read())
    delete(shallow_clone, "true")
    assert vacuum_table(shallow_clone, timedelta(0)).unneeded_files == 0
    assert_rows_equal(deep_clone.read(), FIRST_FILE_ROWS + SECOND_FILE_ROWS)


def test_vacuum_removes_only_files_unreferenced_by_retained_versions(table):
    delete(table, "id = 1", at=day(3))
    assert vacuum_table(
        table, timedelta(days=7), day(10), dry_run=True
    ).expired_versions == [0]
    plan = vacuum_table(table, timedelta(days=7), day(11), dry_run=True)
    expired_paths = unneeded(table, timedelta(days=7), day(11))
    assert (plan.expired_versions, plan.unneeded_files, expired_paths) == (
        [0, 1],
        1,
        paths(table, table.version(0)),
    )
    assert_rows_equal(table.read(0), FIRST_FILE_ROWS)

    assert (
        vacuum_table(table, timedelta(days=7), day(11)).removed_files
        == plan.unneeded_files
    )
    assert not any(map(is_on_disk, expired_paths))
    with pytest.raises(VersionError, match="expired"):
        table.read(1)
    with pytest.raises(VersionError, match="expired"):
        restore(table, 0)
    assert_rows_equal(
        table.history().select("version", "readable"),
        [(0, False), (1, False), (2, True)],
    )
    assert_rows_equal(table.read(), [(2, "b", None), *SECOND_FILE_ROWS])


def test_vacuum_reports_but_does_not_remove_files_from_previous_runs(spark, table):
    delete(table, "id = 1", at=day(3))
    result = vacuum_table(VersionedTable(spark, table.path), timedelta(0), day(11))
    assert result.unneeded_files and not result.removed_files
    assert list(map(is_on_disk, unneeded(table, timedelta(0), day(11)))) == [True]


def test_vacuum_removes_individual_files_from_active_folder(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(8, numPartitions=4))
    update(table, "id = 5", {"id": "50"})
    assert [vacuum_table(table, timedelta(0)).removed_files for _ in range(2)] == [1, 0]
    assert len(list(tmp_path.glob("data/*/part-*"))) == 4
    assert_rows_equal(table.read(), zip([0, 1, 2, 3, 4, 50, 6, 7]))


def test_partitioned_table_supports_overwrite_clone_and_vacuum_but_not_delete(
    spark, rows, tmp_path
):
    table, deep_clone = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("table", "copy")
    )
    for values in (FIRST_FILE_ROWS, SECOND_FILE_ROWS):
        table.overwrite(rows(values), partition_by=["name"])
    with pytest.raises(ValueError, match="partitioned"):
        delete(table, "id = 3")
    clone(table, deep_clone)
    assert (
        vacuum_table(table, timedelta(0)).removed_files
        == 2
        == len(list(tmp_path.glob("table/data/*/*/part-*")))
    )
    assert_rows_equal(
        deep_clone.read().select("id", "name", "amount"), SECOND_FILE_ROWS
    )


def test_incremental_load_appends_only_rows_after_high_watermark(
    spark, frame, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    pre_epoch = datetime(1969, 1, 1, tzinfo=UTC)
    batches = [
        [(1, None)],
        [(1, pre_epoch), (2, day(2)), (3, None)],
        [(1, day(1)), (2, day(3)), (4, day(2))],
    ]
    for batch_id, batch_rows in [*enumerate(batches), (0, batches[0])]:
        append_changes(
            table,
            frame("id int, changed timestamp", batch_rows),
            "changed",
            "feed",
            batch_id,
        )
    assert_rows_equal(table.read(), [(1, None), (2, day(2)), (2, day(3))])
