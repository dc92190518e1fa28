"""Language identification with hyperdimensional vectors (based on Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by *binding* its letter vectors: rotating
each by its position and multiplying them element-wise. A text vector *bundles* (sums) its trigram vectors, and a
language prototype sums its labelled text vectors. The prediction is the prototype with the highest cosine similarity.

The model is one vector per language regardless of the corpus or its scripts, so texts are never shuffled. All vectors
are integer-valued, which makes predictions independent of partitioning.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import iter_batch_ranges, sizes_to_offsets, ship_library
from wharfline.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"
# Exceeds the number of real languages. Bounds the broadcast model size and catches an incorrect label column.
MAX_LANGUAGES = 10_000
_PASSAGE_CHARS = 1 << 19
_GROUP_TEXTS = 256
_TILE_TRIGRAMS = 1024
_CODE_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order and a matrix with one prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_profiles(
    docs: DataFrame, *, text: str = "text", label: str = "lang", dimensions: int = 2048
) -> LanguageProfiles:
    """Sum the text vectors into one prototype per label. Rows with no label or no letters are ignored."""
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        F.col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_sums_df = labelled_df.mapInArrow(
        partial(_sum_vectors_by_label, dimensions=dimensions),
        "lang string, sum array<bigint>",
    )
    dim_sums_df = (
        partial_sums_df.select("lang", F.posexplode("sum"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    prototypes_df = dim_sums_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sum")
    )
    prototype_table = prototypes_df.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(prototype_table) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {MAX_LANGUAGES} values, so they cannot be languages"
        )
    prototypes = (
        pc.list_flatten(prototype_table["sum"])
        .to_numpy()
        .reshape(len(prototype_table), dimensions)
    )
    return LanguageProfiles(tuple(prototype_table["lang"].to_pylist()), prototypes)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to the predicted language's prototype, clipped at 0.

    Predictions use only the text, without truncation. Null texts and texts with no letters get `und` with score 0, as
    do all texts if `profiles` is empty. Ties resolve to the first language. Rows are classified independently,
    including duplicates, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs, profiles, text))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    languages: Iterable[str] | None = None,
    min_score: float = 0.15,
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of `languages` (default: all trained) with score >= `min_score`.

    Unrelated vectors have a cosine similarity near 1 / sqrt(dimensions), so unseen scripts and noise score far below
    the default threshold. If `profiles` is empty and `languages` is None, all texts containing a letter are kept.
    """
    if not profiles.languages and languages is None:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    prediction = _predict_language(docs, profiles, text)
    allowed_languages = profiles.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def iter_text_vectors(texts: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Encode non-null texts and yield their vectors in input order, as one matrix per size-limited batch."""
    for start, end in iter_batch_ranges(
        pc.binary_length(texts).to_numpy() + 1, _PASSAGE_CHARS, _GROUP_TEXTS
    ):
        batch = texts[start:end].to_pylist()
        joined = f" {' '.join(batch)} "
        offsets = sizes_to_offsets([len(text) + 1 for text in batch])
        vectors = np.zeros((len(batch), dimensions))
        # Only a single-text batch can span multiple chunks.
        for chunk_start in range(0, len(joined) - 2, _PASSAGE_CHARS):
            chunk = joined[chunk_start : chunk_start + _PASSAGE_CHARS + 2]
            codes = _build_letter_lookup()[
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            ]
            letter_indices = np.flatnonzero(codes[1:-1])
            trigrams = (
                (codes[:-2] << _CODE_BITS | codes[1:-1]) << _CODE_BITS | codes[2:]
            )[letter_indices]
            row_indices = np.repeat(
                np.arange(len(batch)),
                np.diff(np.searchsorted(letter_indices, offsets - chunk_start)),
            )
            _accumulate_trigrams(vectors, row_indices, trigrams)
        yield vectors


def generate_letter_bits(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's fixed random vector as packed bits, where 1 encodes -1. Code point 0 is the word separator."""
    return np.frombuffer(
        hashlib.shake_128(code_point.to_bytes(4, "little")).digest(dimensions // 8),
        np.uint8,
    )


def _accumulate_trigrams(
    vectors: np.ndarray, row_indices: np.ndarray, trigrams: np.ndarray
) -> None:
    """Add each distinct trigram's vector to its rows in place, weighted by sqrt(count) to dampen repetition."""
    n_rows, dimensions = vectors.shape
    trigram_ids, unique_trigrams = pd.factorize(trigrams)
    flat_indices, counts = np.unique(
        (trigram_ids * n_rows + row_indices).astype(np.int32), return_counts=True
    )
    for tile_start in range(0, len(unique_trigrams), _TILE_TRIGRAMS):
        tile = unique_trigrams[tile_start : tile_start + _TILE_TRIGRAMS]
        low, high = np.searchsorted(
            flat_indices, [tile_start * n_rows, (tile_start + len(tile)) * n_rows]
        )
        weights = np.zeros((len(tile), n_rows), np.float32)
        weights.ravel()[flat_indices[low:high] - tile_start * n_rows] = np.rint(
            np.sqrt(counts[low:high])
        )
        negative_weights = weights.T @ np.unpackbits(
            _encode_trigrams(tile, dimensions), axis=1
        ).astype(np.float32)
        vectors += weights.sum(axis=0)[:, None] - 2 * negative_weights


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as packed bits, using XOR to multiply and a one-byte rotation per position to permute."""
    encoded = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for pos in range(3):
        code_indices, codes = pd.factorize(
            trigrams >> pos * _CODE_BITS & (1 << _CODE_BITS) - 1
        )
        encoded ^= np.roll(
            [generate_letter_bits(code, dimensions) for code in codes.tolist()],
            pos,
            axis=1,
        )[code_indices]
    return encoded


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters), np.int64
    )


def _sum_vectors_by_label(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(dimensions))
    for batch in batches:
        vectors = (
            vector
            for matrix in iter_text_vectors(batch["text"], dimensions)
            for vector in matrix
        )
        for label, vector in zip(batch["lang"].to_pylist(), vectors, strict=True):
            sums[label] += vector
    for label, total in sums.items():
        if total.any():
            yield pa.record_batch({"lang": [label], "sum": [total.astype(np.int64)]})


def _predict_language(docs: DataFrame, profiles: LanguageProfiles, text: str) -> Column:
    if not profiles.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    ship_library(docs.sparkSession)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(
        profiles.prototypes.astype(np.float64)
    )

    @F.arrow_udf("lang_pred string, score double")
    def find_nearest_prototype(texts: pa.Array) -> pa.Array:
        prototypes = broadcast_prototypes.value
        label_indices = []
        scores = []
        prototype_norms = np.linalg.norm(prototypes, axis=1)
        for vectors in iter_text_vectors(texts, prototypes.shape[1]):
            text_norms = np.linalg.norm(vectors, axis=1)
            similarities = (
                vectors
                @ prototypes.T
                / np.outer(np.maximum(text_norms, 1), prototype_norms)
            )
            label_indices.append(
                np.where(text_norms > 0, similarities.argmax(axis=1), len(prototypes))
            )
            scores.append(similarities.max(axis=1).clip(0, 1))
        fields = [labels.take(np.concatenate(label_indices)), np.concatenate(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return find_nearest_prototype(sanitize_text(text))
