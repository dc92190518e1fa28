"""Parse whole JSON and XML documents into rows. A malformed document never fails the job."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.text import is_non_blank, quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
LENIENT_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}


def parse_json(
    text: Column | str, data_type: str, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> Column:
    """Parse a single JSON value as `data_type`, returning null if the text is truncated or has trailing content.

    Spark's parser returns a partial result in both cases. To detect them, the text is first parsed in an array with
    its own hash as a sentinel, which it cannot contain. The sentinel is the second element only if the text is
    exactly one value.
    """

    def validate_and_parse(value: Column) -> Column:
        sentinel = F.xxhash64(value).cast("string")
        array_json = F.concat(F.lit("["), value, F.lit("\n,"), sentinel, F.lit("]"))
        items = F.from_json(array_json, "array<string>", dict(options))
        wrapped = F.concat(F.lit('{"value":'), value, F.lit("}"))
        return F.when(
            F.get(items, 1) == sentinel,
            F.from_json(wrapped, f"value {data_type}", dict(options))["value"],
        )

    # Bind the text to a lambda argument so that it is evaluated once, however often it is referenced.
    return F.transform(F.array(text), validate_and_parse)[0]


def extract_json_string(variant: Column | str) -> Column:
    """Return a `variant` field's value if it is a JSON string, else null. A `string` column would accept any type."""
    return F.when(
        F.schema_of_variant(variant) == "STRING",
        F.try_variant_get(variant, "$", "string"),
    )


def parse_json_objects(
    df: DataFrame, schema: str, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> DataFrame:
    """Parse files that each hold a JSON object or array of objects, possibly multiline, into one row per object.

    A blank file yields no rows. A malformed file yields one row in which everything except `file_path` is null.
    """
    row_type = f"struct<{schema}>"
    from_array = F.array_compact(parse_json("body", f"array<{row_type}>", options))
    from_object = F.array(parse_json("body", row_type, options))
    null_fallback = F.array(F.lit(None).cast(row_type))
    objects = F.coalesce(
        F.when(F.col("body").rlike(r"\A\s*\["), from_array).otherwise(from_object),
        null_fallback,
    )
    return df.filter(is_non_blank("body")).select("file_path", F.inline(objects))


def parse_xml_elements(
    df: DataFrame, row_tag: str, attributes: Sequence[str], children: Sequence[str]
) -> DataFrame:
    """Return one row per `row_tag` element at any depth, with the trimmed text of the given attributes and children.

    Attribute columns start with an underscore. Names are case-sensitive, and missing or empty values are null. A
    malformed document yields the elements closed before the parse error. Spark's XML functions are case-insensitive
    and support neither nested rows nor declared entities, so tasks use Expat. It never fetches external entities.
    """
    schema = pa.schema(
        dict.fromkeys(
            ["file_path", *(f"_{name}" for name in attributes), *children], pa.string()
        )
    )

    def parse_rows(body: str) -> list[Element]:
        builder = TreeBuilder()
        parser = expat.ParserCreate()
        closed_elements = []
        parser.StartElementHandler, parser.CharacterDataHandler = (
            builder.start,
            builder.data,
        )
        parser.EndElementHandler = lambda tag: closed_elements.append(builder.end(tag))
        with suppress(expat.ExpatError):
            parser.Parse(body, True)
        return [element for element in closed_elements if element.tag == row_tag]

    def extract_values(element: Element) -> list[str | None]:
        first_by_tag = {child.tag: child for child in reversed(element)}
        texts = (
            "".join(first_by_tag[name].itertext()) if name in first_by_tag else ""
            for name in children
        )
        return [
            text.strip(" \t\r\n") or None
            for text in (*(element.get(name, "") for name in attributes), *texts)
        ]

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = zip(*batch.to_pydict().values(), strict=True)
            rows = (
                [path, *extract_values(element)]
                for path, body in documents
                for element in parse_rows(body or "")
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )

    schema_ddl = ", ".join(f"{quoted(name)} string" for name in schema.names)
    return df.select("file_path", F.make_valid_utf8("body").alias("body")).mapInArrow(
        parse_batches, schema_ddl
    )
