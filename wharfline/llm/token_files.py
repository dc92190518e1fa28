"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A corpus is a folder of *shards* and a Parquet `manifest`. Each shard is three files of little-endian integers:

- `<name>.tokens`: concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32;
- `<name>.offsets`: the start offset of each document and the end offset of the last one, as uint64;
- `<name>.docs`: document ids, as int64. Documents with a null id come last and have no entry.

The manifest lists the shards in order. Its `token_base` and `document_base` are prefix sums of the shard sizes that
convert shard-local offsets to global ones, so tasks can write independently. Each task attempt uses unique file names
and the manifest is written last, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.llm.batches import (
    iter_batch_ranges,
    from_binary,
    rebatch,
    ship_library,
    to_binary,
)
from wharfline.llm.frames import sanitize_text
from wharfline.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    id_bytes,
    broadcast_tokenizer,
    worker_encoder,
)
from wharfline.session import get_shuffle_partitions
from wharfline.storage import Folder

MANIFEST = "manifest"
OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")
_STEP_BYTES = 8 << 20
_STEP_TOKENS = 1 << 21
_STEP_ROWS = 1 << 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    `folder` must be shared by all executors and not already contain a corpus. A shard is closed once it reaches
    `shard_tokens` tokens. Null text is treated as empty, and long texts are not truncated. Every row is written:
    duplicate ids are ordered by text hash, and null ids come last. Other columns are ignored. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.path} holds a tokenised corpus already")
    target.create()
    root = target.path
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_batches = rebatch(
            batches, ["text"], min(_STEP_BYTES, shard_tokens), _STEP_ROWS
        )
        for shard_index, first_batch in enumerate(doc_batches):
            shard = _write_shard(
                chain([first_batch], doc_batches),
                root,
                tokenizer_broadcast.value,
                end_id,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "partition": TaskContext.get().partitionId(),
                        "number": shard_index,
                    }
                    | shard
                ]
            )

    input_df = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    # Salt with the input partition id so that heavily duplicated rows can span several range partitions.
    salted_df = input_df.withColumns(
        {"hash": F.xxhash64("text"), "salt": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "hash"]
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys, "salt")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shard_schema = "partition bigint, number bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
    _with_shard_offsets(
        sorted_df.mapInArrow(write_partition, shard_schema)
    ).write.parquet(f"{root}/{MANIFEST}")
    return spark.read.parquet(f"{root}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its global `start` offset, `n_tokens` and its 32-bit `ids` as binary."""
    ship_library(spark)
    root = Folder(spark, folder).path

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(root, shard)

    shards_df = spark.read.parquet(f"{root}/{MANIFEST}").repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    return shards_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _with_shard_offsets(shards_df: DataFrame) -> DataFrame:
    """Add shard numbers and global offsets. The unpartitioned window processes only one small row per shard."""
    window = Window.orderBy("partition", "number")
    return shards_df.select(
        (F.row_number().over(window) - 1).alias("shard"),
        "name",
        "id_bytes",
        "n_documents",
        "n_tokens",
        (F.sum("n_documents").over(window) - F.col("n_documents")).alias(
            "document_base"
        ),
        (F.sum("n_tokens").over(window) - F.col("n_tokens")).alias("token_base"),
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
) -> dict[str, Any]:
    """Tokenize and write document batches until the shard is full, and return its metadata."""
    encoder = worker_encoder(tokenizer_json)
    storage_dtype = (
        np.dtype("<u2")
        if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16
        else TOKEN_ID_DTYPE
    )
    (filesystem, path), name = (
        _resolve_filesystem(root),
        f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}",
    )
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for docs in batches:
            ids_with_eos = pc.binary_join_element_wise(
                encoder.encode(docs["text"]), id_bytes(end_id), b""
            )
            ids, offsets = from_binary(ids_with_eos, TOKEN_ID_DTYPE)
            token_file.write(ids.astype(storage_dtype))
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            doc_file.write(docs["doc_id"].drop_null().to_numpy().astype(DOC_ID_TYPE))
            n_documents, n_tokens = n_documents + len(docs), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
    return {
        "name": name,
        "id_bytes": storage_dtype.itemsize,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_shard(root: str, shard: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(root)
    stem = f"{path}/{shard['name']}"
    storage_dtype = np.dtype(f"<u{shard['id_bytes']}")
    with (
        filesystem.open_input_file(f"{stem}.tokens") as token_file,
        filesystem.open_input_file(f"{stem}.offsets") as offset_file,
        filesystem.open_input_file(f"{stem}.docs") as doc_file,
    ):
        expected_sizes = (
            shard["n_tokens"] * storage_dtype.itemsize,
            (shard["n_documents"] + 1) * OFFSET_TYPE.itemsize,
        )
        if (token_file.size(), offset_file.size()) != expected_sizes:
            raise OSError(
                f"the files of {stem} don't have the sizes that the manifest states"
            )
        for first_row in range(0, shard["n_documents"], _STEP_ROWS):
            offsets = _read_array_slice(
                offset_file, OFFSET_TYPE, first_row, first_row + _STEP_ROWS + 1
            ).astype(np.int64)
            non_null_ids = pa.array(
                _read_array_slice(
                    doc_file, DOC_ID_TYPE, first_row, first_row + _STEP_ROWS
                )
            )
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(offsets) - 1 - len(non_null_ids), non_null_ids.type),
                ]
            )
            for start, end in iter_batch_ranges(
                np.diff(offsets), _STEP_TOKENS, _STEP_ROWS
            ):
                bounds = offsets[start : end + 1]
                ids = _read_array_slice(
                    token_file, storage_dtype, bounds[0], bounds[-1]
                ).astype(TOKEN_ID_DTYPE)
                columns = {
                    "doc_id": doc_ids[start:end],
                    "start": shard["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary(ids, bounds - bounds[0]),
                }
                yield pa.record_batch(columns)


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    """Read elements `[start, end)`, stopping at end of file. For a memory-mapped file, this is a zero-copy view."""
    file.seek(min(start * dtype.itemsize, file.size()))
    return np.frombuffer(file.read_buffer((end - start) * dtype.itemsize), dtype)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a URI. Mounted files are memory-mapped; remote stores use range reads."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
