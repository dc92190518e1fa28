"""Word shingles, their global ordering, and each document's overlap with the rest of the corpus.

Three stages over packed arrays determine which documents contain each shingle:

1. Each *block* of documents emits its distinct shingles once, each with the id of its block-local *posting list*
   (the `circle` column). Even a shingle that occurs in every document therefore costs one entry per block.
2. Shingles are grouped by hash range. Those found in only one document cannot be part of an overlap and are dropped.
   The rest get a *token* that identifies the set of documents containing them and sorts by document frequency.
   Shingles with the same document set, such as those of a copied passage, are adjacent in this order and share a token.
3. Tokens are shuffled back to their blocks, where each document's shingles are counted per token.

Shingles are identified by 64-bit hashes and document sets by 56-bit hashes. A collision affects an overlap only if it
occurs within the pair being compared, so its probability does not grow with the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wharfline.llm.batches import (
    from_binary,
    sizes_to_offsets,
    rebatch,
    release_memory,
    find_run_offsets,
    ship_library,
    split_words,
    iter_text_slices,
    to_binary,
)
from wharfline.session import as_schema, get_shuffle_partitions

BLOCK_BYTES = 8 << 20
_ROW_BITS, _BLOCK_BITS = 16, 23
_MESSAGE_SCHEMA = pa.schema(
    {
        "receiver": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "circles": pa.binary(),
        "counts": pa.binary(),
        "roster": pa.binary(),
    }
)
_PROFILE_SCHEMA = (
    "node bigint, n_shingles bigint, fingerprint binary, shared map<bigint, bigint>, "
    "prefix array<struct<token: bigint, reach: bigint>>"
)


def build_shingle_profiles(
    docs: DataFrame, width: int, min_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the non-null `text` column with a unique `node` id, `n_shingles` and the similarity join columns.

    The join columns are null for a document that shares less than `min_percent` of its shingles, since it cannot
    match. Otherwise, `fingerprint` hashes the shingle set, `shared` holds the shingle count per token, and `prefix`
    lists the tokens that can be the first in common with a match, each with the maximum size of that match (`reach`).
    """
    spark = docs.sparkSession
    ship_library(spark)
    passthrough_schema = docs.drop("text").schema
    num_partitions = get_shuffle_partitions(spark)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = num_partitions * (text_bytes // (num_partitions * block_bytes) + 1)
    # Sort deterministically so that a retried task builds the same blocks as the failed attempt.
    sorted_df = docs.sortWithinPartitions(*passthrough_schema.names, "text")
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    shingles_df = sorted_df.mapInArrow(
        partial(
            _emit_shingle_messages, width=width, ranges=ranges, block_bytes=block_bytes
        ),
        message_schema,
    )
    tokens_df = (
        shingles_df.repartition(num_partitions, "receiver")
        .groupBy("receiver")
        .applyInArrow(_assign_tokens, message_schema)
    )

    def profile_block(parcels: pa.Table) -> pa.Table:
        profiles = _profile_block(parcels, min_percent)
        release_memory()
        return profiles

    output_schema = StructType(
        [*passthrough_schema.toNullable(), *as_schema(_PROFILE_SCHEMA)]
    )
    return tokens_df.groupBy("block").applyInArrow(profile_block, output_schema)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct `width`-word shingles. A shorter text is a single shingle."""
    return [
        hashes
        for text_slice in iter_text_slices(texts)
        for hashes in _hash_shingle_sets(text_slice, width)
    ]


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.diff(words.offsets.to_numpy())
    pad_offsets = np.arange(len(texts)) * width
    padded = np.zeros(len(encoded) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(encoded)) + np.repeat(pad_offsets, word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingles = _splitmix64(shingles + padded[position : position - width])
    starts = words.offsets.to_numpy()[:-1] + pad_offsets
    lengths = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + length])
        for start, length in zip(starts, lengths, strict=True)
    )
    return [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def _emit_shingle_messages(
    batches: Iterable[pa.RecordBatch], width: int, ranges: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    for block_id, docs in enumerate(
        rebatch(batches, ["text"], block_bytes, 1 << _ROW_BITS), first_block_id
    ):
        yield from _emit_block_messages(docs, block_id, width, ranges)
        release_memory()


def _emit_block_messages(
    docs: pa.RecordBatch, block_id: int, width: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    doc_shingles = shingle_sets(docs["text"], width)
    release_memory()
    shingles, posting_ids, posting_lists = _build_posting_lists(doc_shingles)
    # Shuffle the block metadata with the shingles to avoid a second scan of the texts.
    metadata = {
        "receiver": hash((block_id,)) % ranges,
        "block": block_id,
        "roster": _serialize_block_metadata(docs, doc_shingles, posting_lists),
    }
    del doc_shingles
    receivers = ((shingles >> 32) * ranges >> 32).astype(np.int64)
    # Runs of equal posting list ids compress very well in the shuffle.
    order = np.argsort(receivers << 32 | posting_ids)
    shingles = shingles[order]
    posting_ids = posting_ids[order]
    yield _pack_messages(
        receivers[order],
        block_id,
        shingles,
        posting_ids,
        posting_lists.value_lengths().to_numpy()[posting_ids],
    )
    yield pa.RecordBatch.from_pylist([metadata], _MESSAGE_SCHEMA)


def _build_posting_lists(
    doc_shingles: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return a block's distinct shingles, their posting list ids, and the row indices in each distinct posting list."""
    shingles = np.concatenate(doc_shingles)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(
        np.arange(len(doc_shingles), dtype=np.int32),
        [len(hashes) for hashes in doc_shingles],
    )[order]
    del order
    offsets = find_run_offsets(shingles)
    row_hashes = _splitmix64(np.arange(1, len(doc_shingles) + 1, dtype=np.uint64))
    posting_ids, distinct_hashes = pd.factorize(
        np.add.reduceat(row_hashes[rows], offsets[:-1]), size_hint=len(doc_shingles)
    )
    posting_ids = posting_ids.astype(np.int32)
    representatives = np.zeros(len(distinct_hashes), np.int64)
    representatives[posting_ids] = np.arange(len(posting_ids))
    return (
        shingles[offsets[:-1]],
        posting_ids,
        pa.ListArray.from_arrays(offsets, rows).take(representatives),
    )


def _serialize_block_metadata(
    docs: pa.RecordBatch, doc_shingles: list[np.ndarray], posting_lists: pa.ListArray
) -> bytes:
    rows = posting_lists.flatten().to_numpy()
    posting_ids = pc.list_parent_indices(posting_lists).take(np.argsort(rows))
    metadata = (
        docs.drop_columns("text")
        .append_column(
            "n_shingles", pa.array([len(hashes) for hashes in doc_shingles], pa.int64())
        )
        .append_column(
            "fingerprint",
            pa.array([xxh3_128_digest(hashes) for hashes in doc_shingles]),
        )
        .append_column(
            "circles",
            pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(rows, minlength=len(doc_shingles))),
                posting_ids,
            ),
        )
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, metadata.schema) as stream:
        stream.write(metadata)
    return sink.getvalue().to_pybytes()


def _assign_tokens(parcels: pa.Table) -> pa.Table:
    release_memory()
    entries = _unpack_messages(parcels)
    entries = entries[entries.duplicated("key", keep=False) | (entries["count"] > 1)]
    block_ids, posting_ids = (
        entries[name].to_numpy(np.uint64) for name in ("block", "circle")
    )
    by_shingle = entries.assign(
        mark=_splitmix64(_splitmix64(block_ids + 1) + posting_ids)
    ).groupby("key", sort=False)
    frequency_bucket = (
        3 * np.log2(by_shingle["count"].transform("sum").to_numpy())
    ).astype(np.uint64)
    tokens = (
        frequency_bucket << 56 | by_shingle["mark"].transform("sum").to_numpy() >> 8
    )
    token_counts = (
        entries.assign(key=tokens)
        .groupby(["block", "circle", "key"], as_index=False)
        .size()
    )
    token_messages = _pack_messages(
        token_counts["block"].to_numpy(),
        None,
        token_counts["key"],
        token_counts["circle"],
        token_counts["size"],
    )
    metadata_messages = parcels.filter(parcels["roster"].is_valid()).cast(
        _MESSAGE_SCHEMA
    )
    return pa.concat_tables([pa.table(token_messages), metadata_messages])


def _profile_block(parcels: pa.Table, min_percent: int) -> pa.Table:
    metadata = pa.ipc.open_stream(
        parcels["roster"].drop_null()[0].as_py()
    ).read_next_batch()
    sizes = metadata["n_shingles"].to_numpy()
    postings = pd.DataFrame(
        {
            "row": pc.list_parent_indices(metadata["circles"]),
            "circle": metadata["circles"].flatten(),
        }
    )
    doc_tokens = postings.merge(
        _unpack_messages(parcels)
        .groupby(["circle", "key"], as_index=False)["count"]
        .sum(),
        on="circle",
    )
    doc_tokens = doc_tokens.groupby(["row", "key"], as_index=False)["count"].sum()
    is_candidate = (sizes > 0) & (
        100 * np.bincount(doc_tokens["row"], doc_tokens["count"], len(sizes))
        >= min_percent * sizes
    )
    doc_tokens = doc_tokens[is_candidate[doc_tokens["row"]]]

    rows, tokens, counts = (
        doc_tokens[name].to_numpy(np.int64) for name in ("row", "key", "count")
    )
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(sizes)))
    cumulative_counts = sizes_to_offsets(counts)
    remaining = cumulative_counts[offsets[rows + 1]] - cumulative_counts[:-1]
    in_prefix = 100 * remaining >= min_percent * sizes[rows]
    max_match_sizes = (100 + min_percent) * remaining // min_percent - sizes[rows]
    prefix = pa.StructArray.from_arrays(
        [tokens[in_prefix], max_match_sizes[in_prefix]], ["token", "reach"]
    )
    is_pruned = pa.array(~is_candidate)
    return pa.table(
        metadata.drop_columns(["n_shingles", "fingerprint", "circles"])
        .append_column(
            "node",
            pa.array(
                (parcels["block"][0].as_py() << _ROW_BITS) + np.arange(len(sizes))
            ),
        )
        .append_column("n_shingles", metadata["n_shingles"])
        .append_column(
            "fingerprint", pc.if_else(is_pruned, None, metadata["fingerprint"])
        )
        .append_column(
            "shared", pa.MapArray.from_arrays(offsets, tokens, counts, mask=is_pruned)
        )
        .append_column(
            "prefix",
            pa.ListArray.from_arrays(
                sizes_to_offsets(in_prefix)[offsets], prefix, mask=is_pruned
            ),
        )
    )


def _pack_messages(
    receivers: np.ndarray,
    block_id: int | None,
    keys: np.ndarray,
    posting_ids: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack each run of entries with the same receiver into one row. If `block_id` is None, receivers are block ids."""
    offsets = find_run_offsets(receivers)
    run_receivers = receivers[offsets[:-1]]
    arrays = (
        np.asarray(keys, np.uint64),
        np.asarray(posting_ids, np.int32),
        np.asarray(counts, np.int32),
    )
    block_ids = (
        run_receivers if block_id is None else np.full(len(run_receivers), block_id)
    )
    payloads = [to_binary(values, offsets) for values in arrays]
    return pa.record_batch(
        [run_receivers, block_ids, *payloads, pa.nulls(len(block_ids), pa.binary())],
        schema=_MESSAGE_SCHEMA,
    )


def _unpack_messages(parcels: pa.Table) -> pd.DataFrame:
    keys, offsets = from_binary(parcels["keys"], np.uint64)
    columns = {
        "block": np.repeat(parcels["block"].to_numpy(), np.diff(offsets)),
        "key": keys,
        "circle": from_binary(parcels["circles"], np.int32)[0],
        "count": from_binary(parcels["counts"], np.int32)[0].astype(np.int64),
    }
    return pd.DataFrame(columns, copy=False)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer that decorrelates similar inputs."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
