"""Tests for the JSON and XML feeds against standard library parsers. The malformed documents are synthetic."""

import ast
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from tests.support import assert_rows_equal, land_packed, collect_rows, run_duckdb_query
from wharfline.plans.feeds.document_feeds import books_xml_load, people_lenient_json
from wharfline.plans.ingestion.jobs import flatten_registrations


def read_landing_files(source, feed):
    return collect_rows(
        run_duckdb_query(
            source,
            f"SELECT file_path, body FROM landing_files WHERE file_path LIKE '{feed}/%'",
        )
    )


def parse_strict_date(text, pattern):
    try:
        parsed_date = datetime.strptime(text, pattern).date()
    except (TypeError, ValueError):
        return None
    return parsed_date if parsed_date.strftime(pattern) == text else None


def parse_people(path, body):
    """Yield person rows by parsing lenient JSON as a Python literal, converting unquoted names to constants."""

    class UnquotedNameTransformer(ast.NodeTransformer):
        def visit_Name(self, node):
            return ast.Constant(
                {"null": None, "true": True, "false": False}.get(node.id, node.id)
            )

    try:
        value = ast.literal_eval(
            UnquotedNameTransformer().visit(ast.parse(body.strip(), mode="eval"))
        )
    except SyntaxError:
        value = [{}] if body.strip() else []
    for person in value if isinstance(value, list) else [value]:
        person_id = (
            int(person["id"])
            if re.fullmatch(r"[+-]?\d{1,18}", str(person.get("id")))
            else None
        )
        yield path, person_id, person.get("name"), parse_strict_date(
            person.get("dob"), "%d/%m/%Y"
        )


def parse_books(path, body):
    for book in ElementTree.fromstring(body).iter("book") if body.strip() else ():
        tags = ("author", "title", "genre", "price", "publish_date")
        *text_fields, price, publish_date = (
            book.findtext(tag, "").strip() or None for tag in tags
        )
        is_valid_price = re.fullmatch(r"-?\d{1,8}(\.\d+)?", price or "")
        price = (
            Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_valid_price
            else None
        )
        yield path, book.get("id"), *text_fields, price, parse_strict_date(
            publish_date, "%Y-%m-%d"
        )


def test_people_feed_matches_reference_parser(spark, larger_tables):
    expected = [
        person
        for file in read_landing_files(larger_tables, "people")
        for person in parse_people(*file)
    ]
    assert_rows_equal(people_lenient_json(spark, larger_tables), expected)


def test_people_feed_handles_malformed_and_edge_case_json(spark, tmp_path):
    bodies = {
        "blank": " \n",
        "none": "[]",
        "cut": "[{id: 1}, {id: 2",
        "unclosed": "[{id: 1}, {id: 2}",
        "trailing": "{id: 1} x",
        "two": "{id: 1}\n{id: 2}",
        "bad_token": "[{id: 1}, {id: oops, name: 'x'}, {id: 3}]",
        "scalar": "5",
        "more_members": '{"id": 1, "name": "a"}, "x": 2',
        "more_values": "{id: 1}, {id: 2}",
        "closed_early": "[{id: 1}], 5]",
        "no_strings": "[{id: 8, name: {a: 1}}, {name: 5, id: 9}]",
        "values": "\n[{ID: 1, name: 'a\\'\\u00e9', dob: '29/02/2023', x: [{}]}, "
        "{id: '+7', dob: '01/02/2003'}, {id: 1.0}]",
    }
    land_packed(tmp_path, {f"people/{name}": body for name, body in bodies.items()})
    malformed_files = (
        "cut",
        "unclosed",
        "trailing",
        "two",
        "bad_token",
        "scalar",
        "values",
    )
    malformed_files += ("more_members", "more_values", "closed_early")
    expected = [
        *((f"people/{name}", None, None, None) for name in malformed_files),
        *(("people/no_strings", person_id, None, None) for person_id in (8, 9)),
        ("people/values", None, "a'é", None),
        ("people/values", 7, None, date(2003, 2, 1)),
    ]
    assert_rows_equal(people_lenient_json(spark, tmp_path), expected)


def test_response_with_trailing_content_parses_to_null(frame):
    valid_body = '{"data": {"uid": "u"}}'
    bodies = [
        f'{valid_body}, "x": 1',
        '{"data": "{\\"uid\\": \\"u\\"}, \\"x\\": 1"}',
        valid_body,
    ]
    responses = flatten_registrations(
        frame("file_path string, body string", zip("abc", bodies, strict=True))
    )
    assert_rows_equal(
        responses.select("file_path", "uid"), [("a", None), ("b", None), ("c", "u")]
    )


def test_books_feed_matches_reference_parser(spark, larger_tables):
    expected = [
        book
        for file in read_landing_files(larger_tables, "books")
        for book in parse_books(*file)
    ]
    assert_rows_equal(books_xml_load(spark, larger_tables), expected)


def test_books_feed_handles_malformed_and_edge_case_xml(spark, tmp_path):
    well_formed = {
        "books/root": "<book id='1'><title>\n a &amp; &#233; </title><price>-1.005</price></book>",
        "books/nested": '<a><books><book id="x>y"/><Book id="no"/><book\n></book ></books><booklet/></a>',
        "books/case": '<a><book ID="1" x="2"><title>t</title><Title>no</Title><GENRE/>'
        "<x><author>no</author></x></book></a>",
        "books/opaque": "<a><!-- <book/> --><book><title><![CDATA[</book> <Title>]]></title>"
        "<!-- </book> --></book></a>",
        "books/values": '<a><book><author> </author><price unit="x">1e2</price><title lang="en">t</title></book></a>',
        "books/inside": '<a><book id="1"><book id="2"><title>in</title></book><title>out</title></book></a>',
        "books/instruction": '<?xml version="1.0" encoding="latin-1"?>'
        '<a><?note <book id="ghost"/> ?><book id="é"/></a>',
        "books/declared": '<!DOCTYPE a [<!ENTITY e "Tea">]><a><book><title>&e;</title><price>2</price></book></a>',
        "books/long": f"<a><book><title>{'long ' * 50_000}</title>{'<x/>' * 20_000}</book></a>",
    }
    malformed = {
        "books/cut": "<a><book><title>t</ti",
        "books/entity": "<a><book><title>&nope;</title></book></a>",
    }
    land_packed(tmp_path, well_formed | malformed)
    books = books_xml_load(spark, tmp_path)
    assert len(collect_rows(books)) >= 7
    expected = [book for file in well_formed.items() for book in parse_books(*file)]
    assert_rows_equal(books.filter(books.file_path.isin(*well_formed)), expected)
    assert_rows_equal(
        books_xml_load(spark, tmp_path, row_tag="Book").select("book_id"), [("no",)]
    )
