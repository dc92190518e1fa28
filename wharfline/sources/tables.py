"""The source tables that the jobs read, with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wharfline.session import as_schema
from wharfline.sources.catalog import unregister_table_or_view
from wharfline.sources.files import check_format, read_files
from wharfline.storage import Folder
from wharfline.versioned.table import VersionedTable

SCHEMAS = {
    "shipments": (
        "shipment_id bigint, order_id string, source_city string, destination_city string, shipment_status string, "
        "cargo_type string, vehicle_type string, payment_mode string, shipment_weight_kg double, "
        "shipment_cost double, shipment_date string"
    ),
    "staff_legacy": "shipment_id string, first_name string, last_name string, age string, role string",
    "staff_modern": (
        "shipment_id bigint, first_name string, last_name string, age string, role string, hub_location string, "
        "vehicle_type string"
    ),
    "city_master": "city_name string, country string, latitude decimal(10,4), longitude decimal(10,4)",
    "crew_extracts": (
        "shipment_id bigint, first_name string, last_name string, age int, role string, updated_at timestamp, "
        "extract_no int"
    ),
    "retail_customers": "customer_id string, gender string, age int, payment_method string",
    "retail_invoices": (
        "invoice_no string, customer_id string, category string, quantity int, price decimal(10,2), "
        "invoice_date string, shopping_mall string"
    ),
    "cust_master": "custid bigint, fname string, lname string, age int, profession string",
    "purchases": (
        "txnid bigint, txndt string, custid bigint, amt float, cat string, prod string, city string, state string, "
        "spendby string"
    ),
    "drug_reviews": (
        "uniqueid bigint, drugname string, condition_name string, rating int, review_date date, usefulcount int, "
        "export_no int"
    ),
    "employees": (
        "eid bigint, ename string, mid bigint, dept string, salary bigint, age int, dob string, "
        "subjects array<string>, address struct<street: string, city: string, pin: int>, marks map<string, int>"
    ),
    "landing_files": "file_path string, modified_at timestamp, body string",
}

# Maps each file extension to its Spark format and reader options.
_READERS = {
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
    # Fail on a header/schema mismatch instead of loading values into the wrong columns.
    "csv": ("csv", {"header": True, "enforceSchema": False, "escape": '"'}),
    "json": ("json", {"multiLine": True}),
    "jsonl": ("json", {}),
}
SOURCE_FORMATS = (*_READERS, "table", "versioned")


@dataclass(frozen=True)
class Source:
    """The location and format of the source tables.

    With a file format, table `t` is the file or folder `<location>/t.<format>`. CSV has a header, `json` is one
    document per file, and `jsonl` is one object per line, which makes it splittable. `table_formats` overrides the
    format for individual tables. With format `table`, `location` is a database. Jobs treat a plain path as a Parquet
    source.

    With format `versioned`, table `t` is the versioned table `<location>/t`. Its latest version is read unless `as_of`
    specifies a version or timestamp for it.
    """

    location: str
    format: str = "parquet"
    table_formats: Mapping[str, str] = field(default_factory=dict)
    as_of: Mapping[str, int | datetime] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for source_format in (self.format, *self.table_formats.values()):
            check_format(source_format, SOURCE_FORMATS)
        if unversioned := [
            table for table in self.as_of if self.format_of(table) != "versioned"
        ]:
            raise ValueError(
                f"only versioned tables have a past, which {', '.join(unversioned)} is not"
            )

    @classmethod
    def of(cls, source: "Source | str") -> "Source":
        return source if isinstance(source, cls) else cls(str(source))

    def format_of(self, table: str) -> str:
        return self.table_formats.get(table, self.format)


SourceLike = Source | str


def has_table(spark: SparkSession, source: SourceLike, table: str) -> bool:
    source = Source.of(source)
    if (source_format := source.format_of(table)) == "table":
        return spark.catalog.tableExists(f"{source.location}.{table}")
    if source_format == "versioned":
        return VersionedTable(spark, f"{source.location}/{table}").exists()
    return Folder(spark, source.location).has(f"{table}.{source_format}")


def read_source(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference pass."""
    source = Source.of(source)
    if (source_format := source.format_of(table)) == "table":
        return spark.table(f"{source.location}.{table}")
    if source_format == "versioned":
        return VersionedTable(spark, f"{source.location}/{table}").read_at(
            source.as_of.get(table)
        )
    file_format, options = _READERS[source_format]
    return read_files(
        spark,
        f"{source.location}/{table}.{source_format}",
        file_format,
        SCHEMAS[table],
        **options,
    )


def stream_source(
    spark: SparkSession,
    source: SourceLike,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a stream that processes each file once."""
    source = Source.of(source)
    # Spark treats a missing table as one with no files yet, so a mistyped location would silently load nothing.
    if not has_table(spark, source, table):
        raise FileNotFoundError(f"{source.location} has no table {table}")
    reader = file_stream_reader(spark, files_per_batch)
    if (source_format := source.format_of(table)) == "table":
        return reader.table(f"{source.location}.{table}")
    if source_format == "versioned":
        raise ValueError(
            f"{table} is versioned, so its files are rewritten and cannot be streamed"
        )
    # The braces make the path a glob pattern, which Spark streams whether it matches a folder or a single file.
    pattern = f"{source.location}/{{{table}.{source_format}}}"
    file_format, options = _READERS[source_format]
    return reader.load(pattern, file_format, SCHEMAS[table], **options)


def ensure_source_registered(
    spark: SparkSession, source: SourceLike, table: str, name: str
) -> str:
    """Return a source table's catalog name, registering a path-based table as `name` without copying its data."""
    source = Source.of(source)
    if (source_format := source.format_of(table)) == "table":
        return f"{source.location}.{table}"
    if source_format == "versioned":
        versioned_table = VersionedTable(spark, f"{source.location}/{table}")
        versioned_table.serve(versioned_table.latest(), name)
    else:
        (file_format, options), path = (
            _READERS[source_format],
            f"{source.location}/{table}.{source_format}",
        )
        unregister_table_or_view(spark, name)
        str_options = {key: str(value) for key, value in options.items()}
        spark.catalog.createTable(
            name,
            Folder(spark, path).path,
            file_format,
            as_schema(SCHEMAS[table]),
            **str_options,
        )
    return name


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that accepts late files; by default Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def register_sources(spark: SparkSession, source: SourceLike, *tables: str) -> None:
    """Register the given source tables, or all available ones by default, as temp views of the same name."""
    for table in tables or [
        table for table in SCHEMAS if has_table(spark, source, table)
    ]:
        read_source(spark, source, table).createOrReplaceTempView(table)
