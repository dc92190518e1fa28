"""Schema inference, evolution and storage for landed CSV feeds."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wharfline.functions.dates import parse_date
from wharfline.functions.numbers import SCIENTIFIC_PATTERN, parse_integer
from wharfline.session import as_schema
from wharfline.sources.delimited import (
    OTHER_FIELDS_COLUMN,
    RESCUE_COLUMN,
    header_name,
    split_fields,
)
from wharfline.storage import Folder

# Maximum number of table columns derived from headers. Any further fields are stored together in one column.
MAX_COLUMNS = 1000
_RESERVED_NAMES = ("file_path", RESCUE_COLUMN, OTHER_FIELDS_COLUMN)


def infer_columns(lines_df: DataFrame, feed: Column, delimiter: str = ",") -> DataFrame:
    """Return one row per feed and header name, with the narrowest type that fits all of its values.

    Every value is checked, in a single pass that shuffles only a few flags and counts per column and task.
    """
    is_header = F.col("is_header")
    text = F.col("text")
    names = split_fields("header", delimiter)
    # Deduplicate header names so that a repeated name counts its file only once.
    names = F.when(is_header, F.array_distinct(names)).otherwise(names)
    pairs = F.arrays_zip(
        names.alias("name"), split_fields("line", delimiter).alias("text")
    )
    fields_df = lines_df.select(feed.alias("feed"), "is_header", F.inline(pairs))
    values_df = fields_df.filter(F.col("name") != "").withColumn(
        "text", F.when(~is_header & (text != ""), text)
    )
    values_df = values_df.withColumn("whole", parse_integer(text))
    int_value = F.col("whole")
    checks = {
        "int": int_value.between(-(2**31), 2**31 - 1),
        "bigint": int_value.isNotNull(),
        "double": int_value.isNotNull() | text.rlike(SCIENTIFIC_PATTERN),
        "date": int_value.isNull() & parse_date(text, "yyyy-MM-dd").isNotNull(),
    }
    value_count = F.count(text)
    candidate_types = [
        F.when((value_count > 0) & (F.count_if(check) == value_count), type_name)
        for type_name, check in checks.items()
    ]
    return values_df.groupBy("feed", F.col("name").alias("column_name")).agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.count_if(is_header).alias("file_count"),
        value_count.alias("value_count"),
    )


def build_inferred_schema(inferred_df: DataFrame, feed: str) -> StructType:
    """Build a feed's schema from `infer_columns` output, with columns sorted by header name.

    If the feed has more than `MAX_COLUMNS` names, those found in the most files become columns. Parse with `rescue`
    or `keep_others` to preserve the remaining values.
    """
    feed_df = inferred_df.filter(F.col("feed") == feed)
    ranked_df = feed_df.orderBy(
        F.desc("file_count"), F.desc("value_count"), "column_name"
    )
    top_columns = sorted(
        ranked_df.select("column_name", "inferred_type").take(MAX_COLUMNS)
    )
    types = {
        type_name: DataType.fromDDL(type_name)
        for type_name in {type_name for _, type_name in top_columns}
    }
    return StructType(
        [header_to_field(header, types[type_name]) for header, type_name in top_columns]
    )


def evolve_schema(
    lines_df: DataFrame, schema: StructType, delimiter: str = ","
) -> tuple[StructType, bool]:
    """Return the schema with a string column added for each new header name, and whether any name was skipped.

    Names are skipped once the schema reaches `MAX_COLUMNS`, or if they appear only in first lines wider than that,
    which are probably not headers. Such a line thus neither fails a load nor uses up slots for later columns.
    """
    headers_df = lines_df.filter("is_header").select(
        split_fields("header", delimiter).alias("names")
    )
    names_df = headers_df.select(
        F.explode("names").alias("name"),
        (F.size("names") > MAX_COLUMNS).alias("is_odd"),
    )
    new_by_name = names_df.filter(
        ~F.col("name").isin("", *map(header_name, schema))
    ).groupBy("name")
    free_slots = max(MAX_COLUMNS - len(schema), 0)
    candidates = (
        new_by_name.agg(F.bool_and("is_odd").alias("is_odd"))
        .orderBy("is_odd", "name")
        .take(free_slots + 1)
    )
    added_names = [
        name for name, is_oversized in candidates[:free_slots] if not is_oversized
    ]
    return add_missing_columns(schema, added_names), len(added_names) < len(candidates)


def header_to_field(header: str, data_type: DataType | None = None) -> StructField:
    """Convert a header name to a schema field.

    Column names are case-insensitive and cannot contain every character. A header that is reserved or not a plain
    lowercase identifier is therefore sanitized and given a hash suffix. The result depends only on the header, so it
    is stable regardless of file arrival order.
    """
    data_type = data_type or StringType()
    if re.fullmatch("[a-z][a-z0-9_]*", header) and header not in _RESERVED_NAMES:
        return StructField(header, data_type)
    name = f"{re.sub('[^a-z0-9]', '_', header.lower())}_{hashlib.sha256(header.encode()).hexdigest()[:8]}"
    return StructField(name, data_type, metadata={"header": header})


def add_missing_columns(schema: StructType | str, headers: Iterable[str]) -> StructType:
    """Return the schema with a string column appended for each header name that it lacks."""
    schema = as_schema(schema)
    known_headers = set(map(header_name, schema))
    return StructType(
        [
            *schema,
            *(
                header_to_field(header)
                for header in headers
                if header not in known_headers
            ),
        ]
    )


class SchemaStore:
    """Versioned schemas for each feed, persisted in a directory so that later runs can skip inference."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def get(self, feed: str) -> StructType | None:
        """Return the feed's latest schema, or None if it has none."""
        folder = self._folder(feed)
        version_count = folder.count("*.json")
        return (
            StructType.fromJson(folder.read_json(f"{version_count - 1:06d}.json"))
            if version_count
            else None
        )

    def put(self, feed: str, schema: StructType | str) -> StructType:
        """Save the schema as a new version if it changed, and return it. Earlier versions are kept as history."""
        schema = as_schema(schema)
        if schema != self.get(feed):
            folder = self._folder(feed)
            folder.create_json(f"{folder.count('*.json'):06d}.json", schema.jsonValue())
        return schema

    def _folder(self, feed: str) -> Folder:
        return Folder(self._spark, f"{self._path}/{feed}")
