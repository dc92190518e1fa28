"""Ingest landed JSON and XML feeds. Values are read as strings, then cast, so a bad value affects only its field."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.dates import parse_date
from wharfline.functions.numbers import parse_decimal, parse_integer
from wharfline.plans.registry import job
from wharfline.sources.documents import (
    LENIENT_JSON_OPTIONS,
    parse_json_objects,
    extract_json_string,
    parse_xml_elements,
)
from wharfline.sources.landing import open_feed
from wharfline.sources.tables import SourceLike


@job
def people_lenient_json(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Parse the hand-written people JSON files, which use unquoted field names, single quotes and day-first dates."""
    files = open_feed(spark, source, "people").files()
    people = parse_json_objects(
        files, "id string, name variant, dob string", LENIENT_JSON_OPTIONS
    )
    return people.withColumns(
        {
            "id": parse_integer("id"),
            "name": extract_json_string("name"),
            "dob": parse_date("dob", "dd/MM/yyyy"),
        }
    )


@job
def books_xml_load(
    spark: SparkSession, source: SourceLike, *, row_tag: str = "book"
) -> DataFrame:
    """Read the XML catalogues into a typed table with one row per book."""
    files = open_feed(spark, source, "books").files()
    books = parse_xml_elements(
        files, row_tag, ["id"], ["author", "title", "genre", "price", "publish_date"]
    )
    return books.withColumnRenamed("_id", "book_id").withColumns(
        {
            "price": parse_decimal("price", "decimal(10,2)"),
            "publish_date": parse_date("publish_date", "yyyy-MM-dd"),
        }
    )
