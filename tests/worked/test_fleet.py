"""Test the fleet, staff and crew jobs against hand-calculated results for a small synthetic dataset."""

from decimal import Decimal
from math import nan

import pytest

from tests.awkward_rows import make_contact
from tests.support import LANDED_AT
from tests.worked.support import assert_result, create_source

NY = "New York"
TABLES = {
    "staff_legacy": [
        (" one ", "Al", None, "Fifty-One", "DRIVER"),
        ("1.5", None, None, "50", None),
        ("6", "Ann", "Lee", "+7", "Driver"),
    ],
    "staff_modern": [
        *[(1, "Ann", "Lee", "51", "Driver", "new YORK", "truck")] * 2,
        (2, "Ann", "Lee", "30", "driver", NY, "truck"),
        (3, "Andre", None, "50", "driver", NY, "bike"),
        (4, "Bob", None, None, "Loader", NY, None),
        (5, "Ann", "Lee", "", "driver", NY, "truck"),
        (3, "Cy", None, "60", "driver ", "oslo ", "bike"),
        (None, "Di", None, "20", "driver", "oslo", "bike"),
    ],
    "city_master": [
        ("NEW york", "usa", Decimal(1), None),
        ("new york", "USA", Decimal(1), None),
        (NY, "usa", Decimal(95), Decimal(2)),
        ("oslo", None, None, None),
    ],
    "shipments": [
        (
            1,
            "ORD1",
            "évry",
            "B",
            "DELAYED",
            "c",
            "Van",
            "p",
            2.0,
            1234567.5,
            "24-03-02",
        ),
        *[
            (
                2,
                "ORD2",
                "évry",
                "B",
                "RETURNED",
                "c",
                "van",
                "p",
                3.0,
                100.005,
                "2024-03-04",
            )
        ]
        * 2,
        (3, "OR", "A", None, "delayed", "c", "Van ", "p", 1.0, 100.01, "25-03-03"),
        (4, "ORD4", "A", None, "DELIVERED", "c", None, "p", 4.0, 10.0, None),
        (5, "ORD5", "A", None, "DELAYED", "c", None, "p", 1.0, None, "25-04-01"),
        (6, "ORD6", "A", "B", "DELAYED", "c", "VAN", "p", -2.0, 5.0, "24-02-30"),
        (7, None, "A", "B", None, "c", "Bus", "p", nan, 50000.0, "24-01-01"),
        (None, "ORD8", "A", None, "BOOKED", "c", None, "p", 1.0, -1.0, None),
    ],
    "crew_extracts": [
        *(
            make_contact(1, 1),
            make_contact(1, 2, LANDED_AT),
            make_contact(1, 5, role="driver"),
        ),
        *(make_contact(2, 1), make_contact(2, 5)),
        *(
            make_contact(5, 2, role=None),
            make_contact(5, 5, role=None),
            make_contact(6, 2, role=None),
        ),
    ],
}
MAX_COST = 1234567.5
# Shipment ID, masked name, hub and cost for the nine rows from joining staff to shipments with a valid weight.
CORE_ROWS = [
    (1, "Al", None, MAX_COST),
    *[(1, "An****e", NY, MAX_COST)] * 2,
    *[(2, "An****e", NY, 100.01)] * 2,
    (3, "An****e", NY, 100.01),
    (4, "Bo****b", NY, 10),
    (5, "An****e", NY, None),
    (3, "Cy", "Oslo ", 100.01),
]
CORE_COLUMNS = "shipment_id masked_staff_name origin_hub_city shipment_cost"
SILVER_STAFF = (
    "shipment_id staff_full_name age role origin_hub_city",
    [
        (1, "Al", 51, "driver", None),
        (None, None, 50, None, None),
        (6, "Ann Lee", 7, "driver", None),
        *[(1, "Ann Lee", 51, "driver", NY)] * 2,
        (2, "Ann Lee", 30, "driver", NY),
        (3, "Andre", 50, "driver", NY),
        (4, "Bob", None, "loader", NY),
        (5, "Ann Lee", None, "driver", NY),
        (3, "Cy", 60, "driver ", "Oslo "),
        (None, "Di", 20, "driver", "Oslo"),
    ],
)
CASES = {
    "fleet_bronze_load": (
        "shipment_id data_source",
        [
            *((text, "system1") for text in (" one ", "1.5", "6")),
            *((text, "system2") for text in (*"1123453", None)),
        ],
    ),
    "fleet_silver_staff": SILVER_STAFF,
    "stream_fleet_silver_staff": SILVER_STAFF,
    "fleet_silver_geotag": (
        "*",
        [(NY, "Usa", 1, None), (NY, "Usa", 95, 2), ("Oslo", None, None, None)],
    ),
    "stream_fleet_silver_shipments": (
        "shipment_id cost_per_kg is_weekend is_expedited is_high_value",
        [
            (1, 617283.75, True, False, True),
            *[(2, 33.34, False, False, False)] * 2,
            (3, 100.01, False, False, False),
            (4, 2.5, False, True, False),
            *(
                (*id_and_cost, False, False, False)
                for id_and_cost in [(5, None), (6, -2.5), (7, None), (None, -1)]
            ),
        ],
    ),
    "fleet_gold_core": (CORE_COLUMNS, CORE_ROWS),
    "fleet_gold_wide": (
        f"{CORE_COLUMNS} latitude",
        [(*row, lat) for row in CORE_ROWS[1:-1] for lat in (1, 95)],
    ),
    "fleet_gold_top_three": (
        "origin_hub_city shipment_id cost_rank",
        [
            (None, 1, 1),
            (NY, 1, 1),
            (NY, 1, 1),
            (NY, 2, 2),
            (NY, 2, 2),
            (NY, 3, 2),
            (NY, 4, 3),
            ("Oslo ", 3, 1),
        ],
    ),
    "fleet_gold_driver_gaps": (
        "*",
        [
            ("Al", None, 1, "2024-03-02", None),
            ("An****e", NY, 1, "2024-03-02", None),
            ("An****e", NY, 2, "2024-03-04", 2),
            ("An****e", NY, 5, "2025-04-01", 393),
            ("An****e", NY, 3, "2025-03-03", None),
        ],
    ),
    "fleet_gold_hub_costs": (
        "*",
        [
            (None, False, MAX_COST),
            (NY, False, 2469445.03),
            ("Oslo ", False, 100.01),
            (None, True, 3704112.54),
        ],
    ),
    "fleet_gold_recovery": (
        "read_as shipment_id shipment_cost",
        [
            *(("restored", shipment_id, cost) for shipment_id, _, _, cost in CORE_ROWS),
            *(("damaged", shipment_id, 0) for shipment_id in (1, 1, 2, 2, 3, 5)),
            *(("damaged", 4, 10), ("damaged", 3, 100.01)),
            *(("qa", shipment_id, 1000) for shipment_id in (1, 1, 2, 2, 3, 4, 5)),
            *(("qa", 1, MAX_COST), ("qa", 3, 100.01)),
        ],
    ),
    "fleet_seasonal_growth": (
        "*",
        [
            (2024, 3, 3, 1234767.52, None, None, True),
            (2024, None, 3, 1234767.52, None, None, False),
            (2025, 3, 1, 100.01, -2 / 3, -1234667.51 / 1234767.52, True),
            (2025, 4, 1, None, None, None, True),
            (2025, None, 2, 100.01, -1 / 3, -1234667.51 / 1234767.52, False),
        ],
    ),
    "fleet_problem_shipments": (
        "shipment_id source_city formatted_cost is_high_value is_weekend",
        [
            (1, "ÉVRY", "₹1,234,567.50", True, True),
            *[(2, "ÉVRY", "₹100.01", False, False)] * 2,
            (5, "A", None, None, False),
        ],
    ),
    "fleet_dispatch_order": (
        "position shipment_id",
        enumerate([1, 2, 2, 3, 4, None, 5], 1),
    ),
    "fleet_hub_staffing": (
        "*",
        [(None, 3, 2, 1), (NY, 6, 3, 1), ("Oslo ", 1, 1, 1), ("Oslo", 1, 1, 0)],
    ),
    "fleet_vehicle_load": (
        "*",
        [("VAN", 4, 6.0), ("VAN ", 1, 1.0), (None, 3, 6.0), ("BUS", 1, None)],
    ),
    "fleet_lane_performance": (
        "*",
        [
            ("évry", "B", 2024, 3, 3, 1.0, 1, 1234767.52, 222258.15),
            ("A", None, 2025, 2, 2, 1.0, 0, 100.01, 18),
            ("A", None, None, 2, 0, 0.0, 0, 9, 1.62),
        ],
    ),
    "fleet_reconciliation": (
        "match_status shipment_id staff_full_name order_id",
        [
            *(
                ("assigned", shipment_id, "Ann Lee", f"ORD{shipment_id}")
                for shipment_id in (1, 1, 2, 2, 5)
            ),
            *(("assigned", 1, "Al", "ORD1"), ("assigned", 4, "Bob", "ORD4")),
            *(("assigned", 3, "Andre", "OR"), ("assigned", 3, "Cy", "OR")),
            *(
                ("idle_staff", None, None, None),
                ("idle_staff", 6, "Ann Lee", None),
                ("idle_staff", None, "Di", None),
            ),
            ("unassigned_shipment", None, None, "ORD8"),
        ],
    ),
    "fleet_driver_activity": (
        "*",
        [
            *(("Al", None, True), ("Ann Lee", NY, True), ("Andre", NY, True)),
            *(("Ann Lee", None, False), ("Di", "Oslo", False)),
        ],
    ),
    "fleet_top_drivers_by_total": (
        "*",
        [(NY, "Ann Lee", 1234767.52, 1), (NY, "Andre", 100.01, 2)],
    ),
    "fleet_cost_cube": (
        "*",
        [
            *(
                (0, NY, "truck", 2469335.02),
                (0, NY, "bike", 100.01),
                (0, NY, None, 10),
                (0, "Oslo ", "bike", 100.01),
            ),
            *((1, NY, None, 2469445.03), (1, "Oslo ", None, 100.01)),
            *(
                (2, None, "truck", 2469335.02),
                (2, None, "bike", 200.02),
                (2, None, None, 10),
            ),
            (3, None, None, 2469545.04),
        ],
    ),
    "shipments_quality_report": (
        "*",
        [
            *(
                ("has_id", 8, 1),
                ("has_route", 5, 4),
                ("whole_order_id", 7, 2),
                ("known_status", 7, 2),
            ),
            *(("real_weight", 7, 2), ("positive_cost", 7, 2), ("readable_date", 6, 3)),
        ],
    ),
    "staff_bad_values": (
        "data_source shipment_id bad_id bad_age",
        [
            *(
                ("system1", " one ", True, True),
                ("system1", "1.5", True, False),
                ("system1", "6", False, True),
            ),
            ("system2", "5", False, True),
        ],
    ),
    "staff_migration_match": (
        "*",
        [
            ("Al", None, "DRIVER", 1, 0),
            (None, None, None, 1, 0),
            ("Ann", "Lee", "Driver", 1, 2),
        ],
    ),
    "staff_insurance_audit": (
        "*",
        [
            ("Al", None, None, 51, True, 1),
            ("Ann", "Lee", NY, 51, True, 4),
            ("Cy", None, "Oslo ", 60, False, 1),
        ],
    ),
    "staff_hub_validation": (
        "*",
        [(NY, 6, True, 2), ("Oslo ", 1, False, 0), ("Oslo", 1, True, 1)],
    ),
    "crew_change_cycle": (
        "shipment_id role from_extract to_extract closed_by is_active",
        [
            *((1, "Driver", 1, 5, "update", False), (1, "driver", 5, None, None, True)),
            *((2, "Driver", 1, 2, "delete", False), (2, "Driver", 5, None, None, True)),
            *((5, None, 2, None, None, True), (6, None, 2, 5, "delete", False)),
        ],
    ),
    "crew_workload_refresh": (
        "*",
        [
            *((extract_no, "driver", 2, 0, 3, 1234767.52) for extract_no in (1, 5)),
            *(
                (2, "driver", 1, 0, 1, MAX_COST),
                (2, None, 2, 1, 1, None),
                (5, None, 1, 0, 1, None),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_source(tmp_path_factory, TABLES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, source, name):
    assert_result(spark, source, name, *CASES[name])
