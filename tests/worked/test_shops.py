"""Test the retail, customer, purchase and feed jobs against hand-calculated results for a small synthetic dataset."""

from math import nan

import pytest

from tests.awkward_rows import make_invoice, make_purchase
from tests.worked.support import assert_result, create_source

TABLES = {
    "retail_customers": [
        *[("A", "F", 19, "Cash")] * 2,
        ("B", "M", 20, "Card"),
        ("C", None, 51, "Card"),
        ("D", "F", 36, "Cash"),
        (None, "X", None, None),
    ],
    "retail_invoices": [
        make_invoice("A", 3, "5.00", "02-01-2022"),
        make_invoice("B", 4, "10.00", "01-01-2023", "clothing"),
        make_invoice("B", -1, "10.00", "31-12-2022"),
        make_invoice("C", None, "7.00", "31-02-2022"),
        make_invoice("a", 1, "100.00", "05-12-2022", "Clothing "),
        make_invoice(None, 2, "1.00", "05-12-2022"),
    ],
    "cust_master": [
        *[(1, "Ann", None, 17, "Actor")] * 2,
        (1, "", "B", 56, "pilot"),
        (10, "ann", "B", None, "Pilot"),
        (None,) * 5,
    ],
    "purchases": [
        make_purchase(1, None, "02-30-2025", 9, "credit"),
        make_purchase(1, 1.005, "03-31-2025", 2),
        make_purchase(1, 2.0, "03-31-2025", 1, "Cash"),
        make_purchase(1, 4.0, "04-01-2025", 3, "voucher"),
        make_purchase(10, nan, "07-01-2025", 4),
        make_purchase(7, 9.0, "07-02-2025", 5),
    ],
}
FILES = {
    "customers/1": "1,a,b,,c\r\n\n2,a,b,2147483648,c\n3,a,b,4\n1,a,b,,c",
    "regional/x/emp_north_20250101.v2.csv": "lname,cid,fname,age\nB,+1,A,x\n,2,C,3,surplus",
    "regional/emp.csv": "cid\n3",
    "staff/1": "\na,b,c\n1,2\n,,\n1,2,3,\n1,2",
    "staff/2": "",
    "addresses/1": "# made up\neid,ename\n1,a\n# note\n2,b",
    "api/1": '{"data": {"uid": "u", "user": {"location": "Old", "registered": "2025-01-01T10:00:00Z"}}}',
    "api/2": '{"data": {"uid": "u", "user": {"location": "Oslo", "registered": "2025-01-01T23:30:00-01:00"}}}',
    "api/3": '{"data": {"uid": "U", "user": {"location": "Oslo", "registered": "2025-01-02T23:59:59Z"}}}',
    "api/4": '{"data": {"uid": "v"}}',
    "api/5": '{"data": {"uid": ""}}',
    "api/6": "cut {",
}
CASES = {
    "retail_master_dataset": (
        "customer_id age_group quantity revenue month day_of_week",
        [
            *[("A", "Teenager", 3, 15, 1, 1)] * 2,
            *(
                ("B", "Young Adults", 4, 40, 1, 1),
                ("B", "Young Adults", -1, -10, 12, 7),
            ),
            ("C", "Senior", 0, 0, None, None),
        ],
    ),
    "retail_master_summary": (
        "*",
        [
            ("Teenager", 1, 1, 30),
            ("Young Adults", 1, 1, 40),
            ("Young Adults", 12, 7, -10),
            ("Senior", None, None, 0),
        ],
    ),
    "retail_clothing_monthly": (
        "*",
        [(1, 55, 7, 15), (12, -8, 1, 11), (None, None, None, 7)],
    ),
    "retail_spend_by_gender": (
        "*",
        [("F", 5.0, 15.0, 30, 2), ("M", 10.0, 15.0, 30, 2), (None, 7.0, None, None, 1)],
    ),
    "retail_payment_by_category": (
        "*",
        [
            ("CLOTHING", "Cash", 2, True),
            ("CLOTHING", "Card", 2, True),
            ("clothing", "Card", 1, True),
        ],
    ),
    "retail_age_segments": (
        "*",
        [("Teenager", 30, True), ("Young Adults", 30, True), ("Senior", None, False)],
    ),
    "retail_gender_by_category": (
        "*",
        [
            ("CLOTHING", "F", 2, 1),
            ("CLOTHING", None, 1, 2),
            ("CLOTHING", "M", 1, 3),
            ("clothing", "M", 1, 4),
        ],
    ),
    "retail_year_revenue": ("*", [(2022, 20)]),
    "customer_save_modes": (
        "*",
        [
            (1, "error", False, 5),
            (2, "error", True, 5),
            (3, "ignore", False, 5),
            (4, "append", False, 10),
            (5, "overwrite", False, 5),
        ],
    ),
    "customer_column_profile": (
        "*",
        [
            ("custid", "bigint", 4, 1, 2, "1", "10", 3.25, 4.5),
            ("fname", "string", 4, 1, 3, "", "ann", None, None),
            ("lname", "string", 2, 3, 1, "B", "B", None, None),
            ("age", "int", 3, 2, 2, "17", "56", 30.0, 507**0.5),
            ("profession", "string", 4, 1, 3, "Actor", "pilot", None, None),
        ],
    ),
    "customer_duplicate_profile": ("*", [(5, 4, 2, 1, 1)]),
    "customer_scrub": (
        "*",
        [
            *[(1, "Ann", "N/A", 17, "film actor")] * 2,
            *(
                (1, "", "B", 56, "pilot"),
                (10, "ann", "B", 0, "air pilot"),
                (None, "N/A", "N/A", 0, None),
            ),
        ],
    ),
    "customer_dedup_priority": ("*", TABLES["cust_master"][2:]),
    "customer_profession_ages": (
        "*",
        [
            *(
                ("actor", "minor", 2, 17, 17, 17.0),
                ("pilot", "senior", 1, 56, 56, 56.0),
            ),
            *(
                (profession, None, 1, None, None, None)
                for profession in ("pilot", "unknown")
            ),
        ],
    ),
    "purchases_checked_insert": (
        "*",
        [
            (0, 1, 1, False, 0),
            (1, 2, 0, True, 2),
            (2, 1, 0, True, 3),
            (3, 2, 1, False, 3),
        ],
    ),
    "purchases_customer_trail": (
        "*",
        [
            (1, 1, 9, None, None, None, 2, 0, 1.01, None, 4, None),
            (1, 2, 1, "2025-03-31", 2, None, 1.01, 0, 4, None, 4, 3.01),
            (1, 3, 2, "2025-03-31", 1.01, 2, 4, None, 0, None, 4, 3.01),
            (1, 4, 3, "2025-04-01", 4, 1.01, None, 2, 0, None, 4, 7.01),
            (10, 1, 4, "2025-07-01", None, None, None, 0, 0, None, None, None),
        ],
    ),
    "purchases_monthly_counts": (
        "*",
        [(None, None, 1), (2025, 3, 2), (2025, 4, 1), (2025, 7, 1)],
    ),
    "purchases_payment_pivot": ("*", [("North", None, 1.01, None, 4)]),
    "customer_csv_read_modes": (
        "*",
        [("keep", False, 4), ("drop", False, 2), ("fail", True, None)],
    ),
    "regional_feed_to_table": (
        "cid fullname age source data_dt load_dt",
        [
            (1, "A B", None, "north", "20250101", "2026-01-01"),
            (2, None, 3, "north", "20250101", "2026-01-01"),
            (3, None, None, None, None, "2026-01-01"),
        ],
    ),
    "staff_ragged_rows": ("*", [("staff/1", 3, 4, 2, 1), ("staff/2", None, 0, 0, 0)]),
    "landed_header_drift": (
        "feed header file_count record_count",
        [
            *(
                ("addresses", "eid,ename", 1, 2),
                ("regional", "lname,cid,fname,age", 1, 2),
                ("regional", "cid", 1, 1),
            ),
            *(("staff", "a,b,c", 1, 4), ("staff", None, 1, 0)),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_source(tmp_path_factory, TABLES, FILES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, source, name):
    assert_result(spark, source, name, *CASES[name])


def test_signups_count_distinct_drivers_by_utc_date_in_non_utc_session(
    spark, source, workspace, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = [("2025-01-02", "Oslo", 2, 3), (None, None, 1, 1)]
    assert_result(spark, source, "stream_api_signups", "*", expected, workspace)
    assert dict(workspace.table("quarantine/signups").collect()) == {
        path: FILES[path] for path in ("api/5", "api/6")
    }
