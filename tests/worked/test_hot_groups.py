"""Test that jobs still match closed-form expected results when a single skewed group is split into slices."""

from datetime import date, timedelta

import pytest

from tests.awkward_rows import make_employee, make_purchase, make_shipment
from tests.support import append_source_file
from wharfline.operators import windows
from wharfline.plans.registry import all_jobs

ROW_COUNT = 75_000
DAYS = [date(2001, 1, 1) + timedelta(2 * (i // 25)) for i in range(ROW_COUNT)]

# For each job: a factory for its input tables, and a SQL predicate that every output row must satisfy.
CASES = {
    "employee_salary_ranks": (
        lambda: {
            "employees": [
                make_employee(eid, salary=-(eid // 3)) for eid in range(ROW_COUNT)
            ]
        },
        "position = eid + 1 AND salary_rank = eid DIV 3 * 3 + 1 AND salary_level = eid DIV 3 + 1",
    ),
    "purchases_customer_trail": (
        lambda: {
            "cust_master": [(1, None, None, None, None)],
            "purchases": [
                make_purchase(1, 2.0, f"{day:%m-%d-%Y}", txn_id)
                for txn_id, day in enumerate(DAYS)
            ],
        },
        f"""purchase_no = txnid + 1 AND running_total = (txnid DIV 25 + 1) * 50 AND last_amt = 2
            AND previous_amt <=> if(txnid = 0, NULL, 2) AND second_next_amt = if(txnid < {ROW_COUNT - 2}, 2, 0)""",
    ),
    "fleet_gold_driver_gaps": (
        lambda: {
            "staff_legacy": [],
            "staff_modern": [
                (i, "Ann", None, None, "driver", None, None) for i in range(ROW_COUNT)
            ],
            "shipments": [make_shipment(i, day=str(day)) for i, day in enumerate(DAYS)],
        },
        "days_since_previous <=> CASE WHEN shipment_id % 25 > 0 THEN 0 WHEN shipment_id > 0 THEN 2 END",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_handles_single_skewed_group(spark, tmp_path, monkeypatch, name):
    (build_tables, predicate), original_sliced_analytics, calls = (
        CASES[name],
        windows.sliced_analytics,
        [],
    )

    def sliced_analytics_spy(*args, **kwargs):
        calls.append(args)
        return original_sliced_analytics(*args, **kwargs)

    monkeypatch.setattr(windows, "sliced_analytics", sliced_analytics_spy)
    for table, rows in build_tables().items():
        append_source_file(tmp_path, table, rows)
    assert all_jobs()[name](spark, tmp_path).selectExpr(
        "count(*)", f"count_if({predicate})"
    ).first() == (ROW_COUNT, ROW_COUNT)
    assert calls
