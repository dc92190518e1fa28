"""Key counting over a corpus, and per-document sums of values from a lookup table.

The lookup table grows with the corpus, so it cannot be broadcast, and joining every key to it would shuffle many times
the corpus size. Key frequencies are heavily skewed, so a bounded *head* of the most frequent keys is broadcast and
resolves nearly all lookups map-side. The remaining long-tail keys go through an exact join, which has no hot keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BUFFERED_KEYS = 1 << 18


class KeyCountCombiner:
    """Map-side combiner that pre-aggregates the `seen` and `learned` counts per key in bounded memory."""

    def __init__(self) -> None:
        self._parts: list[pa.Table] = []

    def add(
        self, keys: pa.Array | np.ndarray, counts: np.ndarray, is_training: bool
    ) -> Iterator[pa.Table]:
        """Buffer key counts, and flush the aggregated counts once the buffer holds too many keys."""
        self._parts.append(
            pa.table({"key": keys, "seen": counts, "learned": counts * is_training})
        )
        if sum(map(len, self._parts)) > 2 * _MAX_BUFFERED_KEYS:
            self._parts = list(self.drain())
            if len(self._parts[0]) > _MAX_BUFFERED_KEYS:
                yield self._parts.pop()

    def drain(self) -> Iterator[pa.Table]:
        if self._parts:
            grouped, self._parts = (
                pa.concat_tables(self._parts).group_by("key", use_threads=False),
                [],
            )
            yield grouped.aggregate(
                [("seen", "sum"), ("learned", "sum")]
            ).rename_columns(["key", "seen", "learned"])


@dataclass(frozen=True)
class Head:
    """A lookup table's most frequent keys, with one array per value column. Each array ends with a 0 for misses."""

    keys: pa.Array
    values: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, lookup_df: DataFrame, value_cols: Sequence[str], max_keys: int
    ) -> "Head":
        """Collect the rows with `seen` >= 2 ** n, for the lowest n that selects at most `max_keys` rows."""
        log2_bucket = F.floor(F.log2("seen"))
        min_bucket, remaining = 64, max_keys
        for bucket, key_count in sorted(
            lookup_df.groupBy(log2_bucket).count().collect(), reverse=True
        ):
            if key_count > remaining:
                break
            min_bucket = bucket
            remaining = remaining - key_count
        rows = (
            lookup_df.filter(log2_bucket >= min_bucket)
            .select("key", *value_cols)
            .toArrow()
        )
        return cls(
            rows["key"].combine_chunks(),
            {name: np.append(rows[name].to_numpy(), 0.0) for name in value_cols},
        )

    def add_up(
        self, key_batches: Iterator[tuple[pa.Array, np.ndarray]], num_rows: int
    ) -> pa.StructArray:
        """Return each row's partial sums and the keys that are `missing` from the head.

        `key_batches` yields keys with their row indices, which must be in ascending order.
        """
        sums = {name: np.zeros(num_rows) for name in self.values}
        missing_keys = []
        offsets = np.zeros(num_rows + 1, np.int64)
        for keys, row_indices in key_batches:
            value_indices = self._places(keys)
            for name, values in self.values.items():
                sums[name] += np.bincount(row_indices, values[value_indices], num_rows)
            missing_indices = np.flatnonzero(value_indices == len(self.keys))
            missing_keys.append(keys.take(missing_indices))
            offsets += np.searchsorted(
                row_indices[missing_indices], np.arange(num_rows + 1)
            )
        missing_per_row = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(missing_keys)
        )
        return pa.StructArray.from_arrays(
            [*sums.values(), missing_per_row], [*sums, "missing"]
        )

    def _places(self, keys: pa.Array) -> np.ndarray:
        """Return each key's index into the value arrays.

        The hash table is built on the distinct input keys, since there are fewer of them than keys in the head.
        """
        encoded = keys.dictionary_encode()
        head_codes = pc.index_in(self.keys, encoded.dictionary)
        value_indices = np.full(len(encoded.dictionary), len(self.keys))
        value_indices[head_codes.drop_null().to_numpy()] = np.flatnonzero(
            head_codes.is_valid()
        )
        return value_indices[encoded.indices.to_numpy()]


def finalize_partial_sums(
    docs: DataFrame, column: str, lookup_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add the missing keys' values to the partial sums from `Head.add_up` in `column`, per unique `row` of `docs`."""
    tail_df = (
        docs.select("row", F.explode(f"{column}.missing").alias("key"))
        .join(lookup_df, "key")
        .select("row", *value_cols)
    )
    partials_df = docs.select(
        "row", *(f"{column}.{name}" for name in value_cols)
    ).union(tail_df)
    return partials_df.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
