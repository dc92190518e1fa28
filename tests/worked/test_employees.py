"""Test the employee jobs against hand-calculated results for seven synthetic employees."""

import pytest

from tests.worked.support import assert_result, create_source

LARGE_BIGINT = 2**62
HOME_ADDRESS = {"street": "Quay", "city": None, "pin": 7}
EMPLOYEES = [
    (
        1,
        "a",
        None,
        "IT",
        30,
        40,
        "02200029",
        ["x", "y", "z"],
        HOME_ADDRESS,
        [("maths", 9)],
    ),
    (2, "b", 1, "IT", 30, None, "02190029", ["x", None], None, [("Maths", 9)]),
    (3, "c", 2, "IT", 20, 40, "0319857", ["x"], None, []),
    (4, "d", 99, "IT", 0, 25, "03198507", None, None, None),
    (5, "e", 5, "IT", None, 25, None, [], None, None),
    (6, "f", 5, None, LARGE_BIGINT, 50, None, None, None, None),
    (7, "g", 4, None, LARGE_BIGINT + 1, 50, None, None, None, None),
]
CASES = {
    "employee_reporting_chain": (
        "*",
        [
            *(
                (1, 1, 0, False),
                (2, 1, 1, False),
                (3, 1, 2, False),
                (4, 4, 0, False),
                (7, 4, 1, False),
            ),
            *((5, None, None, True), (6, None, None, True)),
        ],
    ),
    "employee_age_ranks": (
        "eid age_rank age_level",
        [(6, 1, 1), (7, 1, 1), (1, 3, 2), (3, 3, 2), (4, 5, 3), (5, 5, 3), (2, 7, 4)],
    ),
    "employee_profile_flatten": (
        "eid fav_subjects street city pin maths_mark",
        [(1, "x y", "Quay", None, 7, 9), *((eid, *[None] * 5) for eid in range(2, 8))],
    ),
    "employee_dob_reformat": (
        "*",
        [
            *(
                (1, "2000-02-29", "Feb/29/2000", 20000229),
                (4, "1985-03-07", "Mar/07/1985", 19850307),
            ),
            *((eid, None, None, None) for eid in (2, 3, 5, 6, 7)),
        ],
    ),
    "employee_salary_ranks": (
        "eid salary_rank salary_level position",
        [
            (2, 1, 1, 1),
            (1, 1, 1, 2),
            (3, 3, 2, 3),
            (4, 4, 3, 4),
            (5, 5, 4, 5),
            (7, 1, 1, 1),
            (6, 2, 2, 2),
        ],
    ),
    "employee_nth_salary": (
        "side eid",
        [("highest", 3), ("lowest", 3), ("highest", 6), ("lowest", 7)],
    ),
    "employee_dept_comparison": (
        "eid min_salary max_salary sum_salary versus_avg",
        [
            *(
                (eid, 0, 30, 80, label)
                for eid, label in enumerate(
                    ["higher", "higher", "equal", "lower", None], 1
                )
            ),
            *(
                (6, LARGE_BIGINT, LARGE_BIGINT + 1, None, "lower"),
                (7, LARGE_BIGINT, LARGE_BIGINT + 1, None, "higher"),
            ),
        ],
    ),
    "employee_salary_rollup": (
        "*",
        [
            *(
                (0, "IT", 40, 2, 50),
                (0, "IT", None, 1, 30),
                (0, "IT", 25, 2, 0),
                (0, None, 50, 2, None),
            ),
            *(
                (1, "IT", None, 5, 80),
                (1, None, None, 2, None),
                (2, None, None, 7, None),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_source(tmp_path_factory, {"employees": EMPLOYEES})


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, source, name):
    assert_result(spark, source, name, *CASES[name])
