"""Test the review jobs against hand-calculated results and history metrics for six synthetic reviews."""

from datetime import date

import pytest

from tests.worked.support import assert_result, get_history_metrics, create_source
from wharfline.versioned.table import VersionedTable

CUT_OFF = date(2012, 2, 28)
LATE = date(2012, 2, 29)
REVIEWS = [
    *[(1, "A", "x", 8, CUT_OFF, 5, 1)] * 2,
    *[(1, None, "y", 2, LATE, 0, 2)] * 2,
    (2, "A", "x", 9, CUT_OFF, 1, 1),
    (2, "a", "x", 1, CUT_OFF, 0, 2),
    (3, "B", "x", 4, None, None, 1),
    (4, "B", "x", None, CUT_OFF, 0, 1),
    (5, "B", "x", 7, LATE, 3, 2),
    (6, "C", "x", 5, CUT_OFF, 1, 1),
    (6, "C", "x", 5, CUT_OFF, 1, 2),
]
CORRECTED = (1, None, "y", 8, "2012-02-28", 0)
UNCHANGED = (6, "C", "x", 5, "2012-02-28", 1)
INSERTED = [(2, "a", "x", 1, "2012-02-28", 0), (5, "B", "x", 7, "2012-02-29", 3)]
LOADED = [(1, 2), (2, 1), (3, 4), (4, None), (5, 7), (6, 5)]
PENALISED = [(1, 1), (2, 0), (3, 4), (4, None), (5, 7), (6, 5)]
EDITED = [(2, 0), (3, 4), (4, None), (6, 5)]
EDIT_COUNTS = [{"inserted": 6}, {"updated": 3}, {"deleted": 2}]

# For each job: the columns to compare, the expected rows, and the target table with its expected history metrics.
CASES = {
    "reviews_merge_upsert": (
        "*",
        [CORRECTED, UNCHANGED, *INSERTED, (3, "B", "x", 4, None, None)],
        ("merged", [{"inserted": 3}, {"inserted": 2, "updated": 2, "deleted": 0}]),
    ),
    "reviews_merge_sync": (
        "*",
        [CORRECTED, UNCHANGED, *INSERTED],
        ("merged", [{"inserted": 3}, {"inserted": 2, "updated": 2, "deleted": 1}]),
    ),
    "reviews_merge_changes": (
        "uniqueid drugname change",
        [(1, "A", -1), (1, None, 1), (2, "a", 1), (3, "B", -1), (5, "B", 1)],
        ("merged", [{"inserted": 3}, {"inserted": 2, "updated": 2, "deleted": 1}]),
    ),
    "reviews_update_delete": ("uniqueid rating", EDITED, ("edited", EDIT_COUNTS)),
    "reviews_time_travel": (
        "*",
        [
            *(("version", 0, *row) for row in LOADED),
            *(("timestamp", 1, *row) for row in PENALISED),
            *(("latest", 2, *row) for row in EDITED),
        ],
        ("timeline", EDIT_COUNTS),
    ),
    "reviews_restore_history": (
        "*",
        [
            (0, "WRITE", 6, 6, 19),
            (1, "UPDATE", 3, 6, 17),
            (2, "DELETE", 2, 4, 9),
            (3, "RESTORE", 2, 6, 17),
        ],
        ("restored", [*EDIT_COUNTS, {"restored": 2}]),
    ),
    "reviews_retention_cleanup": (
        "*",
        [(0, False, None), (1, False, None), (2, True, 4), (3, True, 6)],
        ("retained", [*EDIT_COUNTS, {"restored": 2}]),
    ),
    "reviews_clone_isolation": (
        "table_name uniqueid rating",
        [
            *(("parent", *row) for row in LOADED if row[0] not in (1, 5)),
            *(("full", *row) for row in LOADED),
            *(("shallow", *row) for row in PENALISED),
        ],
        ("shallow", EDIT_COUNTS[:2]),
    ),
    "reviews_rating_shift": (
        "*",
        [
            ("A", 2, 0, 8.5, None, None),
            ("a", 0, 1, None, 1.0, None),
            (None, 0, 1, None, 2.0, None),
            ("B", 2, 1, 4.0, 7.0, 3.0),
            ("C", 1, 1, 5.0, 5.0, 0.0),
        ],
        ("exports", [{"inserted": 5}, {"inserted": 4}, {"deleted": 2}]),
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_source(tmp_path_factory, {"drug_reviews": REVIEWS})


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows_on_first_run_and_rerun(
    spark, source, workspace, name
):
    columns, expected_rows, (table, expected_metrics) = CASES[name]
    assert_result(spark, source, name, columns, expected_rows, workspace)
    assert (
        get_history_metrics(VersionedTable.named(workspace, f"reviews/{table}"))
        == expected_metrics
    )
    assert_result(spark, source, name, columns, expected_rows, workspace)
