"""Packing of examples into training sequences using vector bin packing (after Panigrahy et al., 2011).

A sequence has three capacities: tokens, segments and loss tokens. The last balances the weight of training steps in
instruction tuning, where prompts are masked from the loss. The dot-product heuristic fills one sequence at a time,
always choosing the segment whose demand vector has the largest dot product with the remaining capacity.

Each task tokenises and packs its rows in bounded batches. This avoids shuffles and hot keys, and preserves the order
of a mixed corpus across batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import (
    from_binary,
    sizes_to_offsets,
    rebatch,
    release_memory,
    to_binary,
)
from wharfline.llm.frames import sanitize_text
from wharfline.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    id_bytes,
    broadcast_tokenizer,
    worker_encoder,
)
from wharfline.operators.windows import First, LagLead, with_window_functions
from wharfline.storage import materialize

POOL_BYTES, POOL_EXAMPLES = 8 << 20, 4096
_SEGMENT_NUMERIC_FIELDS = (
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "offset",
)
_COUNTER_BITS = 33


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


def pack_sequences(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Pack examples into sequences, returning one row each with a unique `sequence_id`, its `ids` and its `pieces`.

    An example consists of the token ids of its optional `prompt` (masked from the loss), those of its `text`, and
    `end_id`. It is split only if it exceeds a limit on its own, and is never truncated. `ids` holds little-endian
    32-bit integers without padding. Each segment in `pieces` has `doc_id`, `example_id`, its `start` in the example,
    its `length`, the number of trailing `loss_tokens`, the example's `doc_tokens` and its `offset` in the sequence.

    A null text or prompt is treated as empty. Every row gets a unique `example_id`, even if its `doc_id` is null or
    duplicated. Ties go to the earlier row. Other columns are ignored, and empty input produces empty output. Packing
    depends on row order, so `materialize` examples that come from an unsorted shuffle if it must be reproducible.
    """
    tokenizer_broadcast = broadcast_tokenizer(examples.sparkSession, tokenizer_path)
    input_df = examples.select(
        F.col(doc_id).alias("doc_id"),
        (sanitize_text(prompt) if prompt else F.lit("")).alias("prompt"),
        sanitize_text(text).alias("text"),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_example_id = next_sequence_id = (
            TaskContext.get().partitionId() << _COUNTER_BITS
        )
        for batch in rebatch(batches, ["prompt", "text"], POOL_BYTES, POOL_EXAMPLES):
            ids, segments = _pack_pool(
                batch,
                worker_encoder(tokenizer_broadcast.value),
                end_id,
                limits,
                next_example_id,
            )
            release_memory()
            yield pa.record_batch(
                {
                    "sequence_id": next_sequence_id + np.arange(len(ids)),
                    "ids": ids,
                    "pieces": segments,
                }
            )
            next_example_id = next_example_id + len(batch)
            next_sequence_id = next_sequence_id + len(ids)

    numeric_fields_ddl = ", ".join(
        f"{name}: bigint" for name in _SEGMENT_NUMERIC_FIELDS
    )
    segment_ddl = f"struct<doc_id: {input_df.schema['doc_id'].dataType.simpleString()}, {numeric_fields_ddl}>"
    return input_df.mapInArrow(
        pack_partition, f"sequence_id bigint, ids binary, pieces array<{segment_ddl}>"
    )


def pack_assistant_turns(
    turns: DataFrame, tokenizer_path: str, end_id: int, limits: SequenceLimits
) -> DataFrame:
    """Pack instruction data with `conv_id`, `turn`, `role` and `text` columns, one example per assistant turn.

    The prompt is the conversation's opening system turn and the user turn immediately before the reply, where present,
    joined by a newline. The output matches `pack_sequences`, with a struct of `conv_id` and `turn` as `doc_id`.

    Turns with a null `conv_id` form one conversation, and arbitrarily long conversations are split across tasks. Null
    turn numbers sort first, and ties are broken by descending role, then by text. A null text is treated as empty, and
    a turn with a null role is neither a prompt nor a reply. Duplicate replies are kept. Other columns are ignored, and
    empty input produces empty output.
    """
    role_text_cols = (
        F.when(F.col("role") == role, F.nullif("text", F.lit(""))).alias(role)
        for role in ("system", "user")
    )
    role_text_df = turns.select("conv_id", "turn", "role", "text", *role_text_cols)
    context = {"instructions": First("system"), "question": LagLead("user", -1)}
    context_df = with_window_functions(
        role_text_df,
        ["conv_id"],
        {"turn": F.asc},
        context,
        tiebreak={"role": F.desc, "text": F.asc},
    )
    replies_df = context_df.filter(F.col("role") == "assistant").select(
        F.struct("conv_id", "turn").alias("doc_id"),
        F.concat_ws("\n", *context).alias("prompt"),
        "text",
    )
    return pack_sequences(
        materialize(replies_df), tokenizer_path, end_id, limits, prompt="prompt"
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment of the packed sequences, with its `sequence_id` and its slice of `ids`."""
    segments_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    first_byte = F.col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    num_bytes = F.col("length") * TOKEN_ID_DTYPE.itemsize
    return segments_df.withColumn(
        "ids", F.substring("ids", first_byte.cast("int"), num_bytes.cast("int"))
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign the rows of `demands` to bins using the dot-product heuristic, weighting dimensions by mean demand."""
    relative_demands = demands / capacity
    # Items that cannot share a bin with even the smallest item skip the search.
    needs_own_bin = (demands + demands.min(axis=0) > capacity).any(axis=1)
    bins = [[item] for item in np.flatnonzero(needs_own_bin).tolist()]
    items = np.flatnonzero(~needs_own_bin)
    item_demands = demands[items].T.copy()
    weighted_demands = (relative_demands * relative_demands.mean(axis=0) / capacity)[
        items
    ].T.copy()
    is_unassigned = np.ones(len(items), bool)
    while is_unassigned.any():
        remaining_capacity = capacity.copy()
        fits = is_unassigned.copy()
        bin_items = []
        while fits.any():
            best = np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
            bin_items.append(int(items[best]))
            remaining_capacity -= item_demands[:, best]
            is_unassigned[best] = fits[best] = False
            fits &= (item_demands <= remaining_capacity[:, None]).all(axis=0)
        bins.append(bin_items)
    return bins


def _pack_pool(
    batch: pa.RecordBatch,
    encoder: CachingEncoder,
    end_id: int,
    limits: SequenceLimits,
    first_example_id: int,
) -> tuple[pa.BinaryArray, pa.ListArray]:
    encoded_prompts = encoder.encode(batch["prompt"])
    encoded_examples = pc.binary_join_element_wise(
        encoded_prompts, encoder.encode(batch["text"]), id_bytes(end_id), b""
    )
    ids, example_offsets = from_binary(encoded_examples, TOKEN_ID_DTYPE)
    example_lengths = np.diff(example_offsets)
    prompt_lengths = (
        pc.binary_length(encoded_prompts).to_numpy() // TOKEN_ID_DTYPE.itemsize
    )
    segments = np.array(
        list(
            _split_examples(example_lengths.tolist(), prompt_lengths.tolist(), limits)
        ),
        np.int64,
    )
    _, _, lengths, loss_tokens = segments.T
    bins = pack_bins(
        np.column_stack([lengths, np.ones_like(lengths), loss_tokens]),
        np.array(astuple(limits)),
    )

    order = np.concatenate(bins)
    bin_offsets = sizes_to_offsets([len(bin_items) for bin_items in bins])
    packed_ids, token_offsets = from_binary(
        to_binary(ids, sizes_to_offsets(lengths)).take(order), TOKEN_ID_DTYPE
    )
    rows, starts, lengths, loss_tokens = segments[order].T
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
    )
    fields = [
        batch["doc_id"].take(rows),
        first_example_id + rows,
        starts,
        lengths,
        loss_tokens,
        example_lengths[rows],
        offsets,
    ]
    segment_structs = pa.StructArray.from_arrays(
        fields, ["doc_id", *_SEGMENT_NUMERIC_FIELDS]
    )
    return to_binary(packed_ids, token_offsets[bin_offsets]), pa.ListArray.from_arrays(
        bin_offsets, segment_structs
    )


def _split_examples(
    example_lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, start, length, loss tokens) for the longest segments that fit in an empty sequence."""
    for row, (example_length, prompt_length) in enumerate(
        zip(example_lengths, prompt_lengths, strict=True)
    ):
        start = 0
        while start < example_length:
            masked_tokens = max(prompt_length - start, 0)
            length = min(
                example_length - start,
                limits.tokens,
                masked_tokens + limits.loss_tokens,
            )
            yield row, start, length, max(length - masked_tokens, 0)
            start += length
