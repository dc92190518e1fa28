"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous one. Input columns outside the `documents` schema are dropped to
avoid name collisions, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wharfline.llm.jaccard import deduplicate_by_jaccard
from wharfline.llm.jobs import (
    TRAINING_MIXTURE,
    learn_corpus_profiles,
    pack_documents,
    read_table,
    with_token_counts,
)
from wharfline.llm.language import filter_by_language
from wharfline.llm.mixing import mix_sources
from wharfline.llm.quality import filter_by_quality
from wharfline.storage import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) and entire sources where most fail.

    A null source is scored like any other. Long texts are evaluated in full, and duplicate rows get the same result.
    """
    return filter_by_quality(docs.select(*COLUMNS))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose full text matches none of the corpus's labelled languages, is null or has no letters.

    A document's own label, null or not, is ignored when classifying it. Duplicate rows get the same result.
    """
    docs = docs.select(*COLUMNS)
    return filter_by_language(docs, learn_corpus_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Long texts are compared in full. Null and empty texts match nothing, but identical rows are still deduplicated.
    """
    return deduplicate_by_jaccard(docs.select(*COLUMNS))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and sort the result into training order.

    Null is treated as its own source, and a null or empty text counts as one token. Texts are never truncated, and
    duplicate rows are counted separately.
    """
    mixed = mix_sources(with_token_counts(docs.select(*COLUMNS)), TRAINING_MIXTURE)
    return mixed.orderBy("position", "source", "doc_id").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per segment, with its position and token ids.

    Every row is packed, and `example_id` distinguishes rows with duplicate or null ids. A null or empty text becomes
    a single EOS token, and a long text is split into as many segments as needed.
    """
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
