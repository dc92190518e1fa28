"""Feeds of raw files in a landing zone.

A landing zone is either a directory of files or a table with one row per file, the usual way to compact millions of
small files. A `Feed` abstracts over the two layouts, so every parser and job works on both.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.functions.text import file_name, is_non_blank
from wharfline.operators.joins import join_to_lookup, without_partner
from wharfline.session import create_small_dataframe
from wharfline.sources.tables import (
    SCHEMAS,
    Source,
    SourceLike,
    file_stream_reader,
    read_source,
    stream_source,
)
from wharfline.storage import Folder, materialize

log = logging.getLogger(__name__)

LANDING_TABLE = "landing_files"
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Paths with a component that Spark's readers treat as hidden.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"
# Hadoop checksum files and in-progress writes, which are not landed files.
_IGNORED_PATH_PATTERN = r"(\A|/)(\.[^/]*\.crc$|_temporary/)|\._COPYING_$"


def open_feed(
    spark: SparkSession,
    source: SourceLike,
    paths: str | Sequence[str] = "*",
    name_pattern: str = "*",
) -> "Feed":
    """Return a feed of the landed files under `paths`, at any depth, whose file name matches `name_pattern`.

    `paths` are directories, files or glob patterns (`*`, `?`) relative to the landing zone. A CSV or JSON source
    stores its landing zone in the directory `landing_files`; any other source uses the table of that name.
    """
    source = Source.of(source)
    feed_class = (
        _FolderFeed
        if source.format_of(LANDING_TABLE) in ("csv", "json", "jsonl")
        else _PackedFeed
    )
    return feed_class(
        spark,
        source,
        (paths,) if isinstance(paths, str) else tuple(paths),
        name_pattern,
    )


@dataclass(frozen=True)
class Feed(ABC):
    """A selection of landed files. Every DataFrame has a `file_path` column, relative to the landing zone."""

    spark: SparkSession
    source: Source
    paths: tuple[str, ...]
    name_pattern: str

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file, with `file_path`, `modified_at` and `body`."""

    @abstractmethod
    def stream(
        self, files_per_batch: int | None = None, *, spool: str | None = None
    ) -> DataFrame:
        """Stream the rows of `files`. In a table-backed landing zone, `files_per_batch` counts the table's data files.

        `spool` is a staging directory, dedicated to this stream, for copies of the files that Spark's file source
        skips. They are discovered each time the stream starts. Without a spool, each is logged and left out.
        """

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return one row per non-blank line, with `file_path` and `line`."""

    @abstractmethod
    def headed_lines(self, comment: str | None = None, **per_file: Column) -> DataFrame:
        """Return each line with its file's header; see `split_lines_with_header` for the columns."""

    def _is_selected(self) -> Column:
        matches_path = (
            F.lit(True)
            if "*" in self.paths
            else reduce(or_, map(_path_filter, self.paths))
        )
        if self.name_pattern == "*":
            return matches_path
        return matches_path & file_name("file_path").rlike(
            rf"\A{_glob_as_regex(self.name_pattern)}\z"
        )


def split_lines(body: str, comment: str | None = None) -> Column:
    """Split a file body into an array of lines, dropping blank lines and those that start with `comment`."""
    return F.filter(F.split(body, r"\r?\n"), lambda line: _is_record(line, comment))


def split_lines_with_header(
    files: DataFrame, comment: str | None = None, **per_file: Column
) -> DataFrame:
    """Split whole files, batch or streaming, into `file_path`, `header`, `line` and `is_header`, without a shuffle.

    Blank lines and lines that start with `comment` are skipped. A file with no other lines yields one row that is
    null except for its path. `per_file` adds columns derived from `header`, computed once per file.
    """
    split_df = files.select("file_path", split_lines("body", comment).alias("lines"))
    with_header_df = split_df.withColumn("header", F.get("lines", 0)).withColumns(
        per_file
    )
    df = with_header_df.select(
        "file_path",
        "header",
        *per_file,
        F.posexplode_outer("lines").alias("line_no", "line"),
    )
    return df.withColumn("is_header", F.col("line_no") == 0).drop("line_no")


class _PackedFeed(Feed):
    def files(self) -> DataFrame:
        return read_source(self.spark, self.source, LANDING_TABLE).filter(
            self._is_selected()
        )

    def stream(
        self, files_per_batch: int | None = None, *, spool: str | None = None
    ) -> DataFrame:
        return stream_source(
            self.spark, self.source, LANDING_TABLE, files_per_batch
        ).filter(self._is_selected())

    def lines(self) -> DataFrame:
        return self.files().select(
            "file_path", F.explode(split_lines("body")).alias("line")
        )

    def headed_lines(self, comment: str | None = None, **per_file: Column) -> DataFrame:
        return split_lines_with_header(self.files(), comment, **per_file)


class _FolderFeed(Feed):
    """A directory-backed feed. Line-based reads process large files in input splits.

    Spark's readers skip zero-byte files and names that start with `_` or `.`. Tasks list those separately and read
    them whole, so that a directory yields the same rows as a table of the same files.
    """

    def files(self) -> DataFrame:
        binary_df = self.spark.read.load(
            self._locations(), "binaryFile", **self._search()
        )
        return self._decoded(binary_df).union(self._passed_over)

    def stream(
        self, files_per_batch: int | None = None, *, spool: str | None = None
    ) -> DataFrame:
        if not Folder(self.spark, self.source.location).has(LANDING_TABLE):
            raise FileNotFoundError(
                f"{self.source.location} has no folder {LANDING_TABLE}"
            )
        reader = file_stream_reader(self.spark, files_per_batch)
        pattern = f"{self._root()}/{{{','.join(self.paths)}}}"
        stream_df = self._decoded(
            reader.load(pattern, "binaryFile", _BINARY_FILE_SCHEMA, **self._search())
        )
        if not spool:
            for (path,) in self._passed_over.select("file_path").toLocalIterator():
                log.warning(
                    "%s is empty or hidden, and a stream without a spool cannot take it",
                    path,
                )
            return stream_df
        Folder(self.spark, spool).create()
        spooled_df = self.spark.read.schema(SCHEMAS[LANDING_TABLE]).parquet(spool)
        if not (
            pending_df := without_partner(self._passed_over, spooled_df, ["file_path"])
        ).isEmpty():
            pending_df.write.parquet(spool, "append")
        return stream_df.union(
            file_stream_reader(self.spark, files_per_batch)
            .schema(spooled_df.schema)
            .parquet(spool)
        )

    def lines(self) -> DataFrame:
        skipped_df = self._passed_over.select(
            "file_path", F.explode(split_lines("body"))
        )
        return (
            self._placed_lines()
            .filter(_is_record(F.col("line"), None))
            .drop("place")
            .union(skipped_df)
        )

    def headed_lines(self, comment: str | None = None, **per_file: Column) -> DataFrame:
        lines_df = self._placed_lines()
        is_record = _is_record(F.col("line"), comment)
        first_record = F.min_by("line", F.when(is_record, F.col("place")))
        headers_df = materialize(
            lines_df.groupBy("file_path")
            .agg(first_record.alias("header"))
            .withColumns(per_file)
        )
        header_rows_df = headers_df.withColumn("line", F.col("header"))
        df = join_to_lookup(
            lines_df.filter(is_record), headers_df, ["file_path"]
        ).select(*header_rows_df.columns)
        # A later line that repeats the header is a data record, so remove exactly one occurrence per file.
        records_df = df.filter("line != header").union(
            df.filter("line = header").exceptAll(header_rows_df)
        )
        flagged_headers_df = header_rows_df.withColumn(
            "is_header", F.when(F.isnotnull("header"), True)
        )
        skipped_df = split_lines_with_header(self._passed_over, comment, **per_file)
        return flagged_headers_df.union(
            records_df.withColumn("is_header", F.lit(False))
        ).union(skipped_df)

    @cached_property
    def _passed_over(self) -> DataFrame:
        """The empty and hidden files that Spark's readers skip. Tasks list the directories and read only those."""
        root = self._root()
        is_local = root.startswith("file:")
        local_fs_and_path = (fs.LocalFileSystem(), re.sub(_SCHEME_AND_HOST, "", root))
        filesystem, base = (
            local_fs_and_path
            if is_local
            else fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
        )

        def list_skipped_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for prefix in (
                prefix for batch in batches for prefix in batch["start"].to_pylist()
            ):
                info = filesystem.get_file_info(f"{base}/{prefix}".rstrip("/"))
                selector = fs.FileSelector(
                    info.path, allow_not_found=True, recursive=True
                )
                files = (
                    f
                    for f in (
                        [info] if info.is_file else filesystem.get_file_info(selector)
                    )
                    if f.is_file
                )
                file_sizes = ((f.path[len(base) + 1 :], f.size) for f in files)
                paths = [
                    path
                    for path, size in file_sizes
                    if not size or re.search(_HIDDEN_PATH_PATTERN, path)
                ]
                yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

        @F.udf(returnType="modified_micros bigint, content binary", useArrow=True)
        def read_file(path: str) -> tuple[int, bytes]:
            with filesystem.open_input_stream(
                f"{base}/{path}", compression=None
            ) as file:
                return (
                    filesystem.get_file_info(f"{base}/{path}").mtime_ns // 10**6 * 1000,
                    file.read(),
                )

        prefixes_df = create_small_dataframe(
            self.spark, zip(_glob_base_folders(self.paths)), "start string"
        )
        skipped_df = prefixes_df.mapInArrow(list_skipped_files, "file_path string")
        selected_df = skipped_df.filter(
            self._is_selected() & ~skipped_df.file_path.rlike(_IGNORED_PATH_PATTERN)
        )
        contents_df = selected_df.withColumn("file", read_file("file_path"))
        columns = (
            "timestamp_micros(file.modified_micros)",
            "make_valid_utf8(string(file.content))",
        )
        return materialize(
            contents_df.selectExpr("file_path", *columns).toDF(
                "file_path", "modified_at", "body"
            )
        )

    def _placed_lines(self) -> DataFrame:
        """Return lines with a `place` sort key that orders them within each file. Its values may vary between scans."""
        text_df = self.spark.read.load(
            self._locations(), "text", lineSep="\n", **self._search()
        )
        sort_key = F.struct(
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
        )
        return self._plainly_named(text_df).select(
            self._relative_path(),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
            sort_key.alias("place"),
        )

    def _decoded(self, binary_df: DataFrame) -> DataFrame:
        body = F.make_valid_utf8(F.col("content").cast("string")).alias("body")
        modified_at = F.col("modificationTime").alias("modified_at")
        return self._plainly_named(binary_df).select(
            self._relative_path(), modified_at, body
        )

    def _plainly_named(self, df: DataFrame) -> DataFrame:
        """Filter out hidden paths to avoid duplicates: Spark does read a hidden directory given as an input path."""
        may_be_hidden = any(
            re.search(rf"[*?]|{_HIDDEN_PATH_PATTERN}", path) for path in self.paths
        )
        is_hidden = self._relative_path().rlike(_HIDDEN_PATH_PATTERN)
        # Spark also lists otherwise hidden names that contain an equals sign.
        return df.filter(
            ~is_hidden
            if may_be_hidden
            else ~(F.col("_metadata.file_path").contains("=") & is_hidden)
        )

    def _relative_path(self) -> Column:
        # The path is percent-encoded, but a plus sign in it is literal.
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        root = re.sub(_SCHEME_AND_HOST, "", self._root())
        return F.substr(
            F.regexp_replace(path, _SCHEME_AND_HOST, ""), F.lit(len(root) + 2)
        ).alias("file_path")

    def _root(self) -> str:
        return Folder(self.spark, f"{self.source.location}/{LANDING_TABLE}").path

    def _locations(self) -> list[str]:
        """Return the input paths, omitting those with no matches yet.

        A feed with no files is thus empty, like a table-backed one. A missing landing zone still fails on read.
        """
        zone = Folder(self.spark, self._root())
        empty_flags = (zone.exists() and not zone.count(path) for path in self.paths)
        return [
            f"{zone.path}/{path}"
            for path, is_empty in zip(self.paths, empty_flags, strict=True)
            if not is_empty
        ]

    def _search(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", "pathGlobFilter": self.name_pattern}


def _is_record(line: Column, comment: str | None) -> Column:
    return (
        is_non_blank(line) & ~line.startswith(comment)
        if comment
        else is_non_blank(line)
    )


def _glob_base_folders(patterns: Sequence[str]) -> list[str]:
    """Return each pattern's base path before any wildcard, excluding those nested under another base path."""
    prefixes = {
        re.sub(r"(?s)[^/]*[*?].*", "", pattern.rstrip("/") + "/")
        for pattern in patterns
    }
    return [
        prefix
        for prefix in prefixes
        if not any(prefix.startswith(other) for other in prefixes - {prefix})
    ]


def _path_filter(pattern: str) -> Column:
    """Match `file_path` against a glob. The prefix check is redundant, but unlike the regex it can be pushed down."""
    path = F.col("file_path")
    pattern = pattern.rstrip("/")
    literal_prefix = re.split(r"[*?]", pattern)[0]
    return path.startswith(literal_prefix) & path.rlike(
        rf"\A{_glob_as_regex(pattern)}(/|\z)"
    )


def _glob_as_regex(pattern: str) -> str:
    return re.escape(pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
