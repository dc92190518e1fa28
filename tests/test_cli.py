"""Tests for the CLI and the default scratch workspace."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, append_source_file
from wharfline import Workspace
from wharfline.cli import build_parser, run
from wharfline.plans.registry import all_jobs
from wharfline.storage import shared_folder
from wharfline.versioned.table import VersionedTable


def test_every_job_is_documented_in_help_and_guide():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())
    guide = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == list(
        all_jobs()
    )


def test_options_are_parsed_using_job_parameter_types():
    command = (
        "fleet_medallion_run --source s --layers silver gold --run-date 2030-01-02"
    )
    args = build_parser().parse_args(command.split())
    assert (args.layers, args.run_date) == (["silver", "gold"], date(2030, 1, 2))
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "retail_top_customers --source s --limit many".split()
        )


def test_job_publishes_table_under_root_and_writes_output(
    spark, sample_tables, tmp_path
):
    path_args = [
        "--source",
        sample_tables,
        "--root",
        str(tmp_path / "it's here"),
        "--output",
        str(tmp_path / "out"),
    ]
    options = "--namespace command_line --output-format orc --profession Actor".split()
    run(
        spark,
        build_parser().parse_args(["customer_pilot_extract", *path_args, *options]),
    )
    published_df = spark.table("command_line.exports_profession")
    assert_rows_equal(published_df.select("profession").distinct(), [("Actor",)])
    assert_rows_equal(spark.read.orc(str(tmp_path / "out")), published_df)


def test_sql_command_resolves_sources_rules_and_versioned_tables(
    spark, frame, workspace, tmp_path
):
    append_source_file(
        tmp_path,
        "staff_legacy",
        [
            ("seven", "Rajesh", None, "Fifty-One", "Driver"),
            ("8", "Al", None, "20", None),
        ],
    )
    VersionedTable.named(workspace, "pay").overwrite(
        frame("id bigint, pay int", [(7, 200), (8, 100)])
    )
    view_sql = "CREATE OR REPLACE TEMP VIEW numbered AS SELECT number_from_text(shipment_id) AS id, * FROM staff_legacy"
    query = "SELECT masked_name(first_name), pay FROM numbered JOIN pay USING (id) WHERE role = :role"
    options = [
        "--source",
        str(tmp_path),
        "--versioned",
        f"pay={workspace.path('pay')}",
        "--parameter",
        "role=Driver",
    ]
    assert_rows_equal(
        run(spark, build_parser().parse_args(["sql", view_sql, query, *options])),
        [("Ra****h", 200)],
    )
    VersionedTable.named(workspace, "pay").overwrite(
        frame("id bigint, pay int", [(7, 300)])
    )
    for as_of, expected_pay in [("0", 200), ("2999-01-01T00:00", 300)]:
        command = ["sql", view_sql, query, *options, "--table-at", f"pay={as_of}"]
        assert_rows_equal(
            run(spark, build_parser().parse_args(command)), [("Ra****h", expected_pay)]
        )


def test_table_command_appends_and_merges_from_files(spark, frame, tmp_path):
    rows_by_command = {
        "append": [(1, "a", 1), (2, "b", 2)],
        "merge --keys id --columns n --delete-missing": [(2, "x", 20)],
    }
    for command, rows in rows_by_command.items():
        action, *options = command.split()
        frame("id int, name string, n int", rows).write.parquet(str(tmp_path / action))
        path_args = [str(tmp_path / "table"), "--rows", str(tmp_path / action)]
        run(spark, build_parser().parse_args(["table", action, *path_args, *options]))
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path / "table")).read(), [(2, "b", 20)]
    )


def test_table_command_supports_dml_time_travel_and_maintenance(spark, frame, tmp_path):
    path = str(tmp_path / "table")
    clone_path = str(tmp_path / "copy")
    VersionedTable(spark, path).overwrite(
        frame("id int, amount int", [(1, 10), (2, 20), (3, 30)])
    )

    def run_table_command(action, *options):
        return run(spark, build_parser().parse_args(["table", action, path, *options]))

    assert (
        run_table_command(
            "update", "--where", "id = 1", "--assign", "amount = if(id = 1, 11, 0)"
        )
        .first()
        .rows_affected
        == 1
    )
    assert_rows_equal(
        run_table_command("compare", "--before", "0", "--after", "1"),
        [(1, 10, -1), (1, 11, 1)],
    )
    assert run_table_command("delete", "--where", "id > 1").first().row_count == 1
    assert run_table_command("restore", "--version", "1").first().rows_affected == 2
    assert_rows_equal(run_table_command("read", "--version", "2"), [(1, 11)])
    run_table_command("constrain", "--name", "positive", "--condition", "amount > 0")
    run_table_command("compact")
    run_table_command("cluster", "--columns", "id", "amount")
    run_table_command("clone", "--to", clone_path, "--shallow")
    detail = run_table_command("describe").first()
    assert (detail.clustering_columns, detail.constraints) == (
        "id, amount",
        {"positive": "amount > 0"},
    )
    assert (detail.version, detail.row_count, detail.file_count) == (6, 3, 1)
    assert (
        max(
            file.last_version
            for file in run_table_command("expire", "--retain-hours", "0").collect()
        )
        == 5
    )
    assert_rows_equal(
        run_table_command("history").filter("readable").select("operation"),
        [("CLUSTER",)],
    )
    assert_rows_equal(
        VersionedTable(spark, clone_path).read(), run_table_command("read")
    )


def test_scratch_workspaces_have_unique_roots_under_shared_folder(spark):
    first = Workspace.scratch(spark)
    second = Workspace.scratch(spark)
    assert first.root != second.root and shared_folder(spark) in first.root


def test_local_mode_creates_temp_checkpoint_dir_once_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_folder(session) == shared_folder(session) == checkpoint_dirs[1]
    assert Path(checkpoint_dirs[1]).is_dir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
