"""Change data capture (CDC) by watermark or snapshot comparison, and the SCD Type 2 dimensions built from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wharfline.operators.changes import MergeRule
from wharfline.operators.sets import union_by_name
from wharfline.versioned.changes import merge
from wharfline.versioned.table import Version, VersionedTable

_METRIC_BY_CHANGE_TYPE = {
    "insert": "inserted",
    "update": "updated",
    "delete": "deleted",
}


def filter_after_watermark(
    table: VersionedTable, source: DataFrame, modified_col: str
) -> DataFrame:
    """Return the source rows modified after the table's high watermark, or after the Unix epoch if it has none.

    The watermark is inlined as a literal so that the filter can be pushed down to a database source.
    """
    watermark = table.read().agg(F.unix_micros(F.max(modified_col))).first()[0]
    return source.filter(
        F.col(modified_col) > F.timestamp_micros(F.lit(watermark or 0))
    )


def append_changes(
    table: VersionedTable,
    source: DataFrame,
    modified_col: str,
    writer_id: str,
    load_no: int,
) -> Version:
    """Append the full source on a writer's first load, and only changed rows afterwards. Replaying a load is a no-op.

    Because rows are not compared, a change whose timestamp is null or not after the watermark is never captured.
    """
    latest = table.latest()
    if latest.has_loaded(writer_id, load_no):
        return latest
    changes_df = (
        filter_after_watermark(table, source, modified_col)
        if writer_id in latest.progress
        else source
    )
    return table.append(changes_df, progress={writer_id: load_no})


def with_scd2_columns(
    history: DataFrame, keys: Sequence[str], modified_col: str
) -> DataFrame:
    """Add `recency` (1 for a key's latest version), `is_current` and `valid_to` to a table from `append_changes`.

    A plain window is safe from skew here: each load adds at most one version per key, regardless of table size.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(modified_col))
    recency = F.row_number().over(newest_first)
    return history.withColumns(
        {
            "recency": recency,
            "is_current": recency == 1,
            "valid_to": F.lag(modified_col).over(newest_first),
        }
    )


class SnapshotCdcPipeline:
    """Derives a change feed from full extracts of a keyed table and maintains an SCD Type 2 dimension from the feed.

    The dimension has one row per range of extracts in which a key's values were unchanged, with `from_extract`,
    `to_extract`, `closed_by` and `is_active`. Each table records its last extract in the same commit as the rows, so
    the pipeline can be interrupted at any point and safely rerun.
    """

    def __init__(
        self,
        feed: VersionedTable,
        dimension: VersionedTable,
        keys: Sequence[str],
        schema_ddl: str,
    ):
        """`schema_ddl` declares the key columns, which must be unique and non-null, and the columns to compare."""
        self.feed = feed
        self.dimension = dimension
        self.keys = list(keys)
        if not feed.exists():
            feed.create(f"{schema_ddl}, extract_no int, change string, closes_from int")
        if not dimension.exists():
            dimension.create(
                f"{schema_ddl}, from_extract int, to_extract int, closed_by string, is_active boolean"
            )

    @property
    def last_captured(self) -> int | None:
        return self.feed.latest().progress.get("extract")

    def capture(self, extract: DataFrame, extract_no: int) -> None:
        """Append an extract's changes to the feed, recording counts by change type. Replaying an extract is a no-op."""
        self.apply()
        base = self.feed.latest()
        observation = Observation()
        if base.has_loaded("extract", extract_no):
            return
        values = F.struct(*(name for name in extract.columns if name not in self.keys))
        active_df = (
            self.dimension.read()
            .filter("is_active")
            .select(*self.keys, values.alias("old"), "from_extract")
        )
        joined_df = active_df.join(
            extract.select(*self.keys, values.alias("new")), self.keys, "full"
        )
        changes_df = joined_df.filter("old IS DISTINCT FROM new").select(
            *self.keys,
            "new.*",
            F.lit(extract_no).alias("extract_no"),
            F.when(F.isnull("old"), "insert")
            .when(F.isnull("new"), "delete")
            .otherwise("update")
            .alias("change"),
            F.col("from_extract").alias("closes_from"),
        )
        count_exprs = (
            F.count_if(F.col("change") == kind).alias(name)
            for kind, name in _METRIC_BY_CHANGE_TYPE.items()
        )
        written = self.feed.write(changes_df.observe(observation, *count_exprs), base)
        self.feed.extend(
            base, written.files, observation.get, progress={"extract": extract_no}
        )

    def apply(self) -> None:
        """Close and open dimension rows for the feed's latest extract in one commit, unless already applied."""
        feed_version = self.feed.latest()
        extract_no = self.last_captured
        if extract_no is None or self.dimension.latest().has_loaded(
            "extract", extract_no
        ):
            return
        appended_files = (
            feed_version.files if feed_version.operation == "APPEND" else None
        )
        changes_df = self.feed.scan(feed_version, appended_files).filter(
            F.col("extract_no") == extract_no
        )
        to_close_df = changes_df.filter("change != 'insert'").withColumnsRenamed(
            {
                "closes_from": "from_extract",
                "extract_no": "to_extract",
                "change": "closed_by",
            }
        )
        to_insert_df = changes_df.filter("change != 'delete'").drop(
            "change", "closes_from"
        )
        source_df = union_by_name(
            [to_close_df, to_insert_df.withColumnRenamed("extract_no", "from_extract")]
        )
        rule = MergeRule(
            [*self.keys, "from_extract"],
            update=["to_extract", "closed_by", "is_active"],
        )
        merge(
            self.dimension,
            source_df.withColumn("is_active", F.isnull("closed_by")),
            rule,
            progress={"extract": extract_no},
        )
