"""Edge-case source rows and files. All of the data is synthetic and deliberately malformed."""

from datetime import UTC, date, datetime
from decimal import Decimal
from math import inf, nan

MAX_BIGINT = 2**63 - 1


def make_shipment(
    shipment_id,
    weight=10.0,
    cost=100.0,
    day="24-03-02",
    status="DELAYED",
    order="ORD1",
    city="Oslo",
):
    return (
        shipment_id,
        order,
        city,
        None,
        status,
        "Glass",
        "Van",
        "Cash",
        weight,
        cost,
        day,
    )


def make_invoice(
    customer_id, quantity=1, price="1.00", day="01-06-2022", category="CLOTHING"
):
    return "I1", customer_id, category, quantity, price and Decimal(price), day, None


def make_purchase(customer_id, amount, day="05-06-2025", txnid=1, spendby="cash"):
    return txnid, day, customer_id, amount, None, None, None, "North", spendby


def make_employee(
    employee_id,
    manager_id=None,
    dept="Edge",
    salary=None,
    dob=None,
    subjects=None,
    marks=None,
):
    return employee_id, None, manager_id, dept, salary, None, dob, subjects, None, marks


def make_contact(shipment_id, extract_no, updated_at=None, role="Driver"):
    return shipment_id, "Ann", None, 30, role, updated_at, extract_no


EDGE_CASE_ROWS = {
    "shipments": [
        (None,) * 11,
        (*(None,) * 8, 1.0, None, None),
        *(
            make_shipment(1, weight=weight)
            for weight in (nan, inf, -inf, 0.0, -0.0, -8.0, 1e-15, 1e-9, 0.1, 1e19)
        ),
        *(
            make_shipment(2, 2.0, cost)
            for cost in (
                nan,
                inf,
                1e16,
                9e15,
                2.005,
                -2.005,
                0.05,
                -0.05,
                1e-9,
                50000.004,
            )
        ),
        *(
            make_shipment(3, day=day)
            for day in ("2024-02-30", "24-2-3", " 24-02-03", "24-02-03\n")
        ),
        *(make_shipment(3, day=day) for day in ("99-12-31", "1500-03-01")),
        *(
            make_shipment(4, order=order, city="éa b")
            for order in ("", "OR", "😀😀😀😀", "ORD123456789012345")
        ),
        *[make_shipment(5, cost=None, status="delivered")] * 40,
        make_shipment(MAX_BIGINT),
        make_shipment(20201, status=None),
    ],
    "staff_legacy": [
        (None,) * 5,
        ("twenty thousand two hundred and one", "Al", None, " Forty-Two ", "DRIVER"),
        ("+0001", None, "😀😀😀", "three billion", "driver"),
        (str(MAX_BIGINT), "", "", "zero", "Driver "),
        (str(MAX_BIGINT + 1), "", None, "2147483648", ""),
        ("1\n", "A", "B", "\t5", "driver"),
        ("and", "A", "B", "nineteen hundred", None),
        ("٣", "A", "B", "-", "driver"),
    ],
    "staff_modern": [
        (None,) * 7,
        *(
            (record_id, "Al", "Poe", "51", "Driver", "new YORK", "truck")
            for record_id in (1, 2, 3, 4, 5, 5, -7)
        ),
        *((5, f"P{i}", None, "29", "driver", "a/b=c%20 ü", "Truck") for i in range(12)),
        (2, "A", "B", "+30", None, "new  york ", "bike"),
        (3, "Jo", None, "", "driver", "", None),
    ],
    "city_master": [
        (None,) * 4,
        ("A/B=C%20 Ü", "x", Decimal("90"), None),
        ("a/b=c%20 ü", "y", Decimal("90"), None),
        ("NEW YORK", None, Decimal("-89.9999"), Decimal("1")),
    ],
    "crew_extracts": [
        make_contact(1, 1),
        make_contact(1, 3, datetime(2025, 12, 14, 23, 59, 59, 999999, UTC)),
        make_contact(1, 4),
        make_contact(2, 2, datetime(1960, 1, 1, tzinfo=UTC)),
        make_contact(MAX_BIGINT, 1, datetime(1800, 1, 1, tzinfo=UTC)),
        make_contact(MAX_BIGINT, 4, datetime(1800, 1, 1, tzinfo=UTC), role=None),
    ],
    "retail_customers": [
        (None,) * 4,
        *[("X", None, -1, None)] * 2,
        ("X", "F", 36, "Cash"),
        ("Y", "?", 50, ""),
    ],
    "retail_invoices": [
        (None,) * 7,
        make_invoice("X", 2**31 - 1, "99999999.99"),
        make_invoice("X", -3, day="31-02-2022"),
        make_invoice("X", day="1-6-2022", category=None),
        make_invoice("Y", None, day="01-01-1400"),
        make_invoice("Y", price=None, day=None, category="Clothing "),
        make_invoice("x"),
    ],
    "cust_master": [
        *[(None,) * 5] * 2,
        (1, " a|b ", '"q" \\ \\"', 18, "<b>&amp;</b> ]]>"),
        (1, "line\nbreak", "tab\there", None, "#first"),
        (2, "  ", "", 55, "Pilot"),
        (2, "carriage\r\nreturn", "a\rb", 56, "null"),
        (-MAX_BIGINT, "😀", "￨", -1, "Pilot "),
    ],
    "purchases": [
        (None,) * 9,
        *(make_purchase(1, amount, "02-30-2025") for amount in (nan, inf, 1e17, None)),
        *(make_purchase(1, amount) for amount in (1.005, 0.004, 1234567.9, 2.675)),
        *[make_purchase(2, 3.5, spendby="Cash")] * 400,
        make_purchase(2, 1.0, "05-07-2025", None),
    ],
    "drug_reviews": [
        *[(1, None, None, None, None, None, 1)] * 2,
        (1, "a", "b", 1, date(2012, 2, 28), 0, 2),
        (2, "a", "b", 8, date(2012, 2, 29), 5, 1),
        (2, None, None, None, None, 0, 2),
        (3, "c", "d", 3, date(2013, 1, 1), 0, 7),
    ],
    "employees": [
        make_employee(
            1,
            1,
            salary=-(2**63),
            dob="02200029",
            subjects=["a", None],
            marks=[("Maths", 1)],
        ),
        make_employee(
            2, 1, salary=2**62, dob="02190029", subjects=[], marks=[("maths", None)]
        ),
        make_employee(3, 4, salary=2**62 + 1, dob="0120000 1"),
        make_employee(4, 3, "Even", 2**60 + 1, "12099931"),
        make_employee(5, 99, "Even", 2**60),
        make_employee(6, 5, "Unpaid"),
    ],
}

EDGE_CASE_FILES = {
    "customers/odd.csv": '\n  \n+1,"a,b",-0,x\r\n 2,a,b,3,c\n9223372036854775808,a,b,2147483647,#c\n#,"\\\n,,,,\n,,,,,',
    "customers/empty.csv": "",
    "customersx/other.csv": "1,a,b,2,c",
    "regional/a.b/emp.data_x_1.csv": "\r\nprof,CID,cid,fname\r\np,1,2,f\r\n,,\r\n",
    "regional/d/_.csv": "cid,fname,lname\n1, ,b,surplus",
    "regional/d/e_.csv": "lname,fname,cid\nb, ,3,surplus",
    "daily/new.csv": "lname,Name,name,a.b `c`,file_path,\nl,N,n,x,y,z\n",
    "daily/header_only.csv": "custid,unused\n",
    "emp/odd.csv": "age,City,city,id,name\n1.0,X,y,+7,n,,extra\n,,,x\n",
    "emp/blank.csv": "\n \n",
    "staff/empty.txt": "",
    "staff/types.txt": "a,b,c,d,a\n2147483648,1e400,2024-02-29,2023-02-29,1\n-1,7,,\n,,,,,\n",
    "branches/sales/other.csv": "h\n1",
    "branches/a b/c+d/sales": "h\n1,2\n1,2,3,4,5,6",
    "addresses/odd.csv": "#c\n\neid\n #1,' a, ~'b~' ',\"q\"\n2,'',\n'3','#x','a,b',more\n,,\n",
    "api/trailing.json": '{"data": {"uid": "u"}} trailing',
    "api/cut.json": '{"data": {"uid": "u", "user": {"name": "n"}}',
    "api/quotes.json": "{'data': {'uid': 'u'}}",
    "api/list.json": '[{"data": {"uid": "u"}}]',
    "api/case.json": '{"Data": {"uid": "u"}, "data": {"UID": "v", "user": null}}',
    "api/scalar.json": '{"data": {"user": 5, "uid": 7}}',
    "api/user_list.json": '{"data": {"user": [{"name": "n"}], "uid": "u"}}',
    "api/bad_token.json": '{"data": {"uid": oops, "user": {"name": "n"}}}',
    "api/inner_cut.json": '{"data": "{\\"uid\\": \\"u\\", \\"user\\": {"}',
    "api/time.json": '{"data": {"user": {"name": "\\u00e9\\n", "registered": "2024-02-29T23:30:00.123456-02:30"}}}',
    "api/no_time.json": '{"data": {"uid": "", "user": {"registered": "2023-02-29T10:00:00Z"}}}',
    "api/empty.json": "",
}
