"""Likelihood scoring with a language model trained on the corpus, to detect garbled and foreign-language texts.

The model is a byte-level weighted context tree (see `context_tree`). Each text is normalised to its words, with A to Z
lowercased and single spaces between them, followed by an end marker. A smoothed word unigram model is the baseline.
The texts are scanned twice, once to count and once to score, and are never shuffled (see `lookups`).
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wharfline.llm.batches import from_binary, rebatch, ship_library, split_words
from wharfline.llm.context_tree import MAX_DEPTH, MIN_DEPTH, compute_gram_probabilities
from wharfline.llm.frames import stage_with_metrics, sanitize_text
from wharfline.llm.lookups import Head, KeyCountCombiner, finalize_partial_sums
from wharfline.storage import materialize

# Words never contain whitespace, so it is safe to use for the start and end markers.
START, END = "\t", "\n"
_STEP_BYTES, _STEP_ROWS = 1 << 20, 1 << 16
_COUNTS_SCHEMA = pa.schema(
    {
        "gram": pa.int64(),
        "token": pa.string(),
        "seen": pa.int64(),
        "learned": pa.int64(),
    }
)
_GRAM_VALUES = ["score"]
_TOKEN_VALUES = ["base_score", "n_known"]


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    depth: int = 4,
    broadcast_keys: int = 1 << 19,
) -> DataFrame:
    """Train on the rows where `train_filter` is true, then score every row with contexts of up to `depth` bytes.

    Returns `doc_id`, `held_out` (excluded from training), `n_tokens` (words plus the end marker), `n_known` (tokens
    seen in training), `train_tokens`, `base_score` and `score` (log10 probability under the unigram model and the
    context tree), `n_bytes` and `bits_per_byte` (code length). `broadcast_keys` only affects performance.

    A null text is treated as empty and has only the end marker. Long texts are not truncated. Every row is counted and
    scored separately, including duplicates and rows with a null id. Without training data, a byte costs 8 bits. Other
    columns are ignored, and empty input produces empty output.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    ship_library(docs.sparkSession)
    input_df = docs.select(
        F.col(doc_id).alias("doc_id"),
        (~train_filter.eqNullSafe(True)).alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    grams_df, tokens_df, train_tokens = _train_models(input_df, depth)
    heads = Head.of(grams_df, _GRAM_VALUES, broadcast_keys), Head.of(
        tokens_df, _TOKEN_VALUES, broadcast_keys
    )
    # Materialize so that the row ids stay stable if a downstream task is retried.
    partials_df = materialize(
        _score_with_broadcast_lookups(input_df, heads, depth).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    gram_scores_df = finalize_partial_sums(partials_df, "grams", grams_df, _GRAM_VALUES)
    token_scores_df = finalize_partial_sums(
        partials_df, "tokens", tokens_df, _TOKEN_VALUES
    )
    scored_df = partials_df.join(gram_scores_df, "row").join(token_scores_df, "row")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-F.col("score") / F.log10(F.lit(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _train_models(docs: DataFrame, depth: int) -> tuple[DataFrame, DataFrame, int]:
    """Return both models' lookup tables, with one row per `key` that was `seen`, and the training token count."""
    partial_counts_df = docs.select("held_out", "text").mapInArrow(
        partial(_count_grams_and_tokens, depth=depth), from_arrow_schema(_COUNTS_SCHEMA)
    )
    token_train_count = F.when(F.isnotnull("token"), F.col("learned"))
    counts_df, totals = stage_with_metrics(
        partial_counts_df.groupBy("gram", "token").agg(
            F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
        ),
        tokens=F.zeroifnull(F.sum(token_train_count)),
        distinct=F.count_if(token_train_count > 0),
        grams=F.count("gram"),
    )
    grams_df = compute_gram_probabilities(
        counts_df.filter(F.isnotnull("gram")).drop("token"), totals["grams"], depth
    )
    tokens_df = counts_df.filter(F.isnotnull("token")).select(
        F.col("token").alias("key"),
        "seen",
        F.log10(
            (F.col("learned") + 0.5)
            / (totals["tokens"] + 0.5 * (totals["distinct"] + 1))
        ).alias("base_score"),
        (F.col("learned") > 0).cast("double").alias("n_known"),
    )
    return (
        materialize(grams_df.selectExpr("gram AS key", "seen", "log10 AS score")),
        tokens_df,
        totals["tokens"],
    )


def _iter_bounded_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bounded batches of texts. Release unused memory after each, as Arrow's allocator would retain it."""
    for batch in rebatch(batches, ["text"], _STEP_BYTES, _STEP_ROWS):
        yield batch
        pa.default_memory_pool().release_unused()


def _count_grams_and_tokens(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    gram_combiner = KeyCountCombiner()
    token_combiner = KeyCountCombiner()
    for batch in _iter_bounded_batches(batches):
        for held_out in batch["held_out"].unique().to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["held_out"], held_out))
            )
            for keys, _ in _iter_gram_batches(
                _join_with_boundary_markers(words, depth), depth
            ):
                yield from _to_count_batches(
                    "gram",
                    gram_combiner.add(
                        *np.unique(keys.to_numpy(), return_counts=True), not held_out
                    ),
                )
            distinct_tokens, counts = _flatten_tokens(words)[0].value_counts().flatten()
            yield from _to_count_batches(
                "token",
                token_combiner.add(distinct_tokens, counts.to_numpy(), not held_out),
            )
    yield from _to_count_batches("gram", gram_combiner.drain())
    yield from _to_count_batches("token", token_combiner.drain())


def _to_count_batches(
    key_col: str, count_tables: Iterable[pa.Table]
) -> Iterator[pa.RecordBatch]:
    for table in count_tables:
        renamed = table.rename_columns({"key": key_col})
        yield from pa.concat_tables(
            [_COUNTS_SCHEMA.empty_table(), renamed], promote_options="default"
        ).to_batches(_STEP_ROWS)


def _score_with_broadcast_lookups(
    docs: DataFrame, heads: tuple[Head, Head], depth: int
) -> DataFrame:
    heads_broadcast = docs.sparkSession.sparkContext.broadcast(heads)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_bounded_batches(batches):
            (gram_head, token_head), words = heads_broadcast.value, split_words(
                batch["text"]
            )
            padded_texts = _join_with_boundary_markers(words, depth)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_tokens", pc.add(words.value_lengths().cast(pa.int64()), 1)
                )
                .append_column(
                    "n_bytes",
                    pc.subtract(pc.binary_length(padded_texts).cast(pa.int64()), depth),
                )
                .append_column(
                    "grams",
                    gram_head.add_up(
                        _iter_gram_batches(padded_texts, depth), len(batch)
                    ),
                )
                .append_column(
                    "tokens",
                    token_head.add_up(iter([_flatten_tokens(words)]), len(batch)),
                )
            )

    return docs.mapInArrow(
        score_partition,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_bytes bigint, "
        "grams struct<score: double, missing: array<bigint>>, "
        "tokens struct<base_score: double, n_known: double, missing: array<string>>",
    )


def _flatten_tokens(words: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of each text's words followed by an end marker, and the row index of each token."""
    offsets = words.offsets.to_numpy()
    token_indices = np.insert(np.arange(offsets[-1]), offsets[1:], offsets[-1])
    tokens = pa.concat_arrays([words.values, pa.array([END])]).take(token_indices)
    return tokens, np.repeat(np.arange(len(words)), np.diff(offsets) + 1)


def _join_with_boundary_markers(words: pa.ListArray, depth: int) -> pa.Array:
    return pc.binary_join_element_wise(
        START * depth, pc.binary_join(words, " "), END, ""
    )


def _iter_gram_batches(
    padded_texts: pa.Array, depth: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the n-gram ending at each byte except the start markers, with its row index, in bounded batches."""
    data, offsets = from_binary(padded_texts, np.uint8)
    windows = np.ndarray(
        len(data) - depth, "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    for start in range(0, len(windows), 2 * _STEP_BYTES):
        end = min(start + 2 * _STEP_BYTES, len(windows))
        is_text = data[start + depth : end + depth] != ord(START)
        grams_per_row = (offsets[1:] - depth).clip(start, end) - offsets[:-1].clip(
            start, end
        )
        grams = (windows[start:end] & 256 ** (depth + 1) - 1)[is_text]
        yield pa.array(grams), np.repeat(np.arange(len(padded_texts)), grams_per_row)
