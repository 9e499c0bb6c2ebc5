"""Run numpy code on bounded slices of text in Spark tasks, and aggregate the results."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

SLICE_BYTES = 2**20
SLICE_ROWS = 2048

_BLOCK_VALUES = 2**14
_TASKS_PER_LANE = 512
_BLOCK_SCHEMA = "block int, lane int, sums binary"


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Yield slices bounded by total size and row count. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_by_size = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in iter_bounded_slices(sizes, max_bytes, max_rows)
        )
        release_freed_memory()


def release_freed_memory() -> None:
    """Release freed memory to the operating system.

    Spark keeps several Python workers per core, and each would retain its peak memory while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    text: Column | str = "text",
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` to slices of the text column and return a struct column with ``schema``.

    Only the text leaves the JVM, so the other columns of a row may have any name and type.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})], max_rows=max_rows)
        results = [
            pa.record_batch(func(batch["text"])).to_struct_array() for batch in slices
        ]
        return pa.concat_arrays(results)

    text_column = col(text) if isinstance(text, str) else text
    return arrow_udf(process_batch, schema)(text_column.cast("string"))


def sum_over_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
    kind: type = np.float64,
) -> np.ndarray:
    """Sum the arrays that ``func`` returns for each partition, or return zeros for empty input.

    The arrays are split into blocks and summed in a two-level tree aggregation. Each task receives
    at most one block from each of a bounded number of tasks, and only the total is collected.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        values = func(chain([first_batch], batches)).astype(kind, copy=False).ravel()
        for block, start in enumerate(range(0, len(values), _BLOCK_VALUES)):
            sums = values[start : start + _BLOCK_VALUES]
            yield pa.record_batch(
                {"block": pa.array([block], "int32"), "sums": [sums.tobytes()]}
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            for partial_sum in batch["sums"]:
                sums = sums + np.frombuffer(partial_sum.as_py(), kind)
        yield batch[:1].select(["block", "lane"]).append_column(
            "sums", [sums.tobytes()]
        )

    task_group = (spark_partition_id() / _TASKS_PER_LANE).cast("int")
    partial_sums = rows.mapInArrow(
        compute_partial_sums, "block int, sums binary"
    ).withColumn("lane", task_group)
    group_sums = partial_sums.groupBy("block", "lane").applyInArrow(
        merge_sums, _BLOCK_SCHEMA
    )
    total = np.zeros(shape, kind)
    for block, _, sums in (
        group_sums.groupBy("block").applyInArrow(merge_sums, _BLOCK_SCHEMA).collect()
    ):
        start = block * _BLOCK_VALUES
        total.ravel()[start : start + _BLOCK_VALUES] = np.frombuffer(sums, kind)
    return total
