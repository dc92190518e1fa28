"""Encode batches of text as token ids with a saved tokenizer from the `tokenizers` library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wharfline.llm.batches import (
    iter_batch_ranges,
    from_binary,
    sizes_to_offsets,
    release_memory,
    ship_library,
    iter_text_slices,
    to_binary,
)

# The dtype of token ids packed into binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_BYTES = 64 << 20
# Small batches keep the tokenizer's large result objects in the CPU cache.
_CALL_BYTES, _CALL_WORDS = 1 << 14, 256
# UTF-8 leading bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PROBE_TEXT = "It's  one of the 12 345 tests, isn't it?\n \n Yes:\n 'd \t(é ́a) ΟΔΟΣ 語 \u00a0 end. "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a saved tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes) so that executors don't need access to the file."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same ids as encoding whole texts.

    Byte-level and word-level BPE never merge across the space before a word, so texts are split there. If splitting
    changes the ids of a probe text, the encoder falls back to whole texts. Special token strings are encoded as
    ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.large_binary()}
        ).empty_table()
        self._cuts_words = True
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT])).to_pylist()
            == self._ask(pa.array([_PROBE_TEXT])).to_pylist()
        )

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each non-null text as one binary value of packed `TOKEN_ID_DTYPE` ids."""
        encoded = pa.chunked_array(
            self._encoded_slices(texts), pa.binary()
        ).combine_chunks()
        release_memory()
        return encoded

    def _encoded_slices(self, texts: pa.Array) -> Iterator[pa.BinaryArray]:
        """Yield token ids per text slice. All slices share one cache lookup, because each lookup scans the cache."""
        encoded_words, slice_offsets = self._coded_words(texts)
        release_memory()
        ids_by_word = self._recall(encoded_words.dictionary)
        start = 0
        for bounds in slice_offsets:
            ids, word_offsets = from_binary(
                ids_by_word.take(encoded_words.indices[start : start + bounds[-1]]),
                TOKEN_ID_DTYPE,
            )
            yield to_binary(ids, word_offsets[bounds])
            start += bounds[-1]

    def _coded_words(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
        """Return the dictionary-encoded words of all texts and, per slice, each text's offset into its words."""
        slices = [self._words(text_slice) for text_slice in iter_text_slices(texts)]
        encoded_words = pa.chunked_array(
            [words for words, _ in slices], pa.binary()
        ).dictionary_encode()
        return encoded_words.combine_chunks(), [bounds for _, bounds in slices]

    def _words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        data, offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up ids for distinct words, tokenizing cache misses. A full cache evicts older entries not in `words`."""
        indices = pc.index_in(self._remembered["word"], words)
        release_memory()
        hits = self._remembered.filter(indices.is_valid())
        is_miss = np.ones(len(words), bool)
        hit_indices = indices.drop_null().to_numpy()
        is_miss[hit_indices] = False
        new_entries = pa.table(
            {"word": words.filter(is_miss), "ids": self._ask(words.filter(is_miss))}
        )
        if self._remembered.nbytes + new_entries.nbytes > _REMEMBERED_BYTES:
            midpoint = len(indices) // 2
            # Cache chunks are never combined, so the older ones can be freed before the rest are copied.
            self._remembered = self._remembered[midpoint:]
            release_memory()
            self._remembered = pa.concat_tables(
                [self._remembered.filter(indices[midpoint:].is_null()), hits]
            )
        if len(new_entries):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_tables([hits, new_entries])["ids"].combine_chunks().take(order)

    def _ask(self, words: pa.Array) -> pa.Array:
        ids, lengths = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for start, end in iter_batch_ranges(
            pc.binary_length(words).to_numpy(), _CALL_BYTES, _CALL_WORDS
        ):
            texts = (
                words[start:end]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), TOKEN_ID_DTYPE))
            lengths += map(len, batch_ids)
        return to_binary(np.concatenate(ids), sizes_to_offsets(lengths)).cast(
            pa.large_binary()
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, which reuses its cache across tasks and is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def id_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()
