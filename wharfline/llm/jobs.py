"""Corpus processing jobs that run each operator with production settings on full Parquet tables in a folder."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.frames import WORD_PATTERN, is_held_out, sanitize_text
from wharfline.llm.grid_join import find_embedding_duplicates
from wharfline.llm.jaccard import jaccard_join
from wharfline.llm.language import LanguageProfiles, identify_languages, learn_profiles
from wharfline.llm.licenses import scan_licenses
from wharfline.llm.mixing import Mixture, mix_sources
from wharfline.llm.packing import (
    SequenceLimits,
    explode_segments,
    pack_assistant_turns,
    pack_sequences,
)
from wharfline.llm.quality import with_quality_verdict, with_quality_metrics
from wharfline.llm.scoring import score_documents
from wharfline.llm.token_files import read_token_files, write_token_files
from wharfline.llm.tokenizer import get_tokenizer_path
from wharfline.llm.urls import ALLOW, BLOCK, NON_CONTENT_RULES, UrlRule, apply_url_rules
from wharfline.storage import shared_folder, materialize

LANGUAGE_FOLDS, SCORING_FOLDS = 3, 5
# Balance the sources as evenly as possible without oversampling any of them by more than 25%.
TRAINING_MIXTURE = Mixture(target_entropy=0.999, max_epochs=1.25)
# Cap loss tokens at half the sequence length for each instruction tuning step.
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=32, loss_tokens=1024)
SITE_URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality metrics and per-source failure rates, and flag the documents to keep.

    `base_failed` flags documents that are too short or too repetitive, regardless of the other rules.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    quality_df = with_quality_verdict(
        materialize(with_quality_metrics(docs).drop("text"))
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["few_words", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9, keeping the smallest ID in each."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def learn_corpus_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language prototypes on the labelled documents, excluding the held-out fold."""
    return learn_profiles(docs.filter(~is_held_out("doc_id", LANGUAGE_FOLDS)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text. `held_out` flags the third reserved for measuring accuracy."""
    docs = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), learn_corpus_profiles(docs)
    )
    return predictions_df.select(
        "doc_id",
        is_held_out("doc_id", LANGUAGE_FOLDS).alias("held_out"),
        "lang_pred",
        "score",
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per segment with its token `ids` and their checksum."""
    segments_df = explode_segments(
        pack_sequences(
            docs, get_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
        "ids",
    )


def document_packing(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences with little padding and return each segment's position."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def instruction_packing(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all assistant turns with their prompts, subject to token, segment and loss token limits."""
    turns_df = read_table(spark, folder, "conversations")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizers)
    return (
        explode_segments(
            pack_assistant_turns(turns_df, tokenizer_path, 1, INSTRUCTION_LIMITS)
        )
        .select("doc_id.*", "*")
        .drop("doc_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.75 on five-word shingles."""
    members_df = jaccard_join(read_table(spark, folder, "documents")).members
    return members_df.select("doc_id", "n_shingles", "component_id", "kept")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licences detected in its text. The `base` columns cover the three pinned rules."""
    licenses_df = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size("pinned").cast("bigint").alias("n_base"),
        F.array_min("pinned.first_word").alias("first_word"),
        F.array_max("pinned.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("pinned.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_export(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Export all documents as flat files of byte-level token IDs, then read them back and checksum each document.

    `output` defaults to a new directory under the cluster's shared folder.
    """
    output = output or f"{shared_folder(spark)}/tokens_{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output, get_tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=2
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a context-tree model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, folder, "documents"), ~is_held_out("doc_id", SCORING_FOLDS)
    )


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Add `n_tokens`, the mixing weight: word count plus one end token, so empty documents have nonzero weight."""
    return docs.withColumn(
        "n_tokens",
        F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN)).cast("bigint") + 1,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a source-balanced training mixture the size of the corpus, with one row per document and epoch."""
    token_counts_df = with_token_counts(read_table(spark, folder, "documents"))
    return mix_sources(
        token_counts_df.select("doc_id", "source", "n_tokens"), TRAINING_MIXTURE
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL. Site rules take precedence over non-content patterns.

    `rule` is the site rule that determined the verdict, if any. `pattern` is the deciding rule of either type.
    """
    verdicts_df = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"),
        SITE_URL_RULES + NON_CONTENT_RULES,
    )
    site_rule = F.when(
        F.col("rule").isin([rule.name for rule in SITE_URL_RULES]), F.col("rule")
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        F.col("rule").alias("pattern"),
    )


JOBS = (
    document_quality,
    document_languages,
    document_licenses,
    document_scores,
    url_verdicts,
    near_duplicate_groups,
    embedding_groups,
    source_mix,
    document_packing,
    instruction_packing,
    token_export,
)


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return a job's independent DuckDB reference query, or None if it has no SQL equivalent. For small tables only."""
    sql_path = Path(__file__).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
