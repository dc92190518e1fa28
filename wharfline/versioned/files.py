"""Sets of data files, represented as bitmasks instead of path lists.

Each table write goes to its own folder, in which Spark numbers the files. A file set is therefore a few folders, each
with a bitmask of file numbers. A whole folder takes constant space, and a partial one takes one bit per file. Spark
applies the masks during file listing, so files outside the set are never opened.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_DIR = "data"
BATCH_COLUMN = "_batch"
# Python sign-extends negative integers infinitely, so this mask needs no file count and works with `&`, `|` and `~`.
ALL_FILES_MASK = -1

# SQL expressions for the write folder (relative to `data`) and the number of a row's file.
_RELATIVE_PATH_SQL = f"substring_index(_metadata.file_path, '/{DATA_DIR}/', -1)"
_WRITE_FOLDER_SQL = f"substring_index({_RELATIVE_PATH_SQL}, '/', if(contains({_RELATIVE_PATH_SQL}, '/{BATCH_COLUMN}='), 2, 1))"
_FILE_NUMBER_SQL = (
    "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BITMAP_BITS = 32_768


class WriteFolder(NamedTuple):
    """The output folder of a single write and the number of files written to it."""

    path: str
    file_count: int

    @property
    def name(self) -> str:
        return self.path.rpartition(f"/{DATA_DIR}/")[2]


@dataclass(frozen=True)
class FileSet:
    """A set of data files, stored as one bitmask per write folder. Bit n is set if file n is included."""

    masks: Mapping[WriteFolder, int] = field(default_factory=dict)

    @classmethod
    def union(cls, folder_masks: Iterable[tuple[WriteFolder, int]]) -> "FileSet":
        masks = defaultdict(int)
        for folder, mask in folder_masks:
            masks[folder] |= mask
        entries = (
            (folder, mask, _count_files(folder, mask)) for folder, mask in masks.items()
        )
        return cls(
            {
                folder: ALL_FILES_MASK if count == folder.file_count else mask
                for folder, mask, count in entries
                if count
            }
        )

    @classmethod
    def from_json(cls, entries: list) -> "FileSet":
        return cls(
            {
                WriteFolder(path, file_count): int(mask, 16)
                for path, file_count, mask in entries
            }
        )

    def to_json(self) -> list:
        return [[*folder, hex(mask)] for folder, mask in self.masks.items()]

    def __or__(self, other: "FileSet") -> "FileSet":
        return FileSet.union([*self.masks.items(), *other.masks.items()])

    def __sub__(self, other: "FileSet") -> "FileSet":
        return FileSet.union(
            (folder, mask & ~other.masks.get(folder, 0))
            for folder, mask in self.masks.items()
        )

    def __len__(self) -> int:
        return sum(_count_files(folder, mask) for folder, mask in self.masks.items())

    @property
    def paths(self) -> list[str]:
        return [folder.path for folder in self.masks]

    def condition(self) -> str:
        """Return a SQL predicate that restricts a scan of the set's folders to the files in the set."""
        partial_masks = {
            folder.name: mask
            for folder, mask in self.masks.items()
            if mask != ALL_FILES_MASK
        }
        literals = {
            name: f"X'{mask_bytes(mask).hex()}'" for name, mask in partial_masks.items()
        }
        cases = " ".join(
            f"WHEN '{name}' THEN {has_bit(literal, _FILE_NUMBER_SQL)}"
            for name, literal in literals.items()
        )
        return (
            f"CASE {_WRITE_FOLDER_SQL} {cases} ELSE true END"
            if partial_masks
            else "true"
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the files without opening them, one row each: `file_path`, `size_bytes` and `file` (see `file_id`)."""
        files_df = spark.read.load(
            self.paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ).filter(self.condition())
        return files_df.select(
            F.col("path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            file_id(),
        )

    def tally(
        self, df: DataFrame, id_col: str, amount: Column
    ) -> tuple["FileSet", int]:
        """Return the subset of files whose `file_id` appears in `id_col`, and the sum of `amount` over all rows."""
        bucket = F.expr(f"{id_col}.number DIV {_BITMAP_BITS}")
        position = F.col(f"{id_col}.number") % _BITMAP_BITS
        bitmaps = (
            df.groupBy(f"{id_col}.folder", bucket)
            .agg(F.bitmap_construct_agg(position), F.sum(amount))
            .collect()
        )
        folders = {folder.name: folder for folder in self.masks}
        masks = (
            (folders[name], int.from_bytes(bits, "little") << n * _BITMAP_BITS)
            for name, n, bits, _ in bitmaps
        )
        return FileSet.union(masks), sum(total for *_, total in bitmaps)


def file_id() -> Column:
    """Return a struct column that identifies a scanned row's file by its write `folder` and file `number`."""
    return F.expr(
        f"struct({_WRITE_FOLDER_SQL} AS folder, {_FILE_NUMBER_SQL} AS number)"
    ).alias("file")


def mask_bytes(mask: int) -> bytes:
    """Encode a mask as little-endian bytes for SQL. The last byte is the sign extension and covers all higher bits."""
    return mask.to_bytes(mask.bit_length() // 8 + 2, "little", signed=True)


def has_bit(mask_sql: str, index_sql: str) -> str:
    """Return a SQL predicate that tests a bit, given SQL expressions for the `mask_bytes` value and the bit index."""
    byte_sql = f"substring({mask_sql}, least(int({index_sql} DIV 8) + 1, length({mask_sql})), 1)"
    return f"getbit(int(conv(hex({byte_sql}), 16, 10)), {index_sql} % 8) = 1"


def _count_files(folder: WriteFolder, mask: int) -> int:
    return mask.bit_count() if mask >= 0 else folder.file_count - (~mask).bit_count()
