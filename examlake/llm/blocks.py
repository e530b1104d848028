"""Process text with NumPy inside Spark tasks, in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examlake.llm.ragged import from_strings

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Block:
    """A record batch with its `text` column exposed as a contiguous byte buffer and offsets."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the row that contains each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1


def make_block(texts: pa.Array) -> Block:
    """Build a block with `texts` as its only column."""
    return Block(pa.record_batch([texts], ["text"]), *from_strings(texts))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Yield blocks with up to `max_bytes` of text. An oversized text gets its own block."""
    for batch in batches:
        data, bounds = from_strings(batch["text"])
        start = 0
        while start < len(batch):
            max_end = np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
            end = min(max(max_end, start + 1), start + BLOCK_ROWS)
            offsets = bounds[start : end + 1]
            yield Block(
                batch[start:end], data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Columns]],
    ddl: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's blocks. It must yield columns in `ddl` schema order.

    Lowers the session's Arrow batch size unless it is already configured. Spark's default would
    leave every Python worker holding several copies of 64 MB of text.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_blocks(batches, max_bytes)):
            arrays = [
                _to_arrow_array(col, field.type)
                for col, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise retain the peak memory of earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[Block], Columns],
    ddl: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block. It must return columns in `ddl` schema order."""
    return map_partitions(df, lambda blocks: map(func, blocks), ddl, max_bytes)


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
