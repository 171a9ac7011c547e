"""Helpers for ragged arrays (flat values plus offsets), Arrow serialization, model broadcasting and array sums."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

from heliofleet.workspace import estimate_bytes

BatchIterator = Iterator[pa.RecordBatch]

SUMMED_SLICE = 1 << 13
# Inputs larger than TWO_LEVEL_BYTES are pre-aggregated in groups of PARTITIONS_PER_RUN consecutive partitions.
TWO_LEVEL_BYTES = 8 << 30
PARTITIONS_PER_RUN = 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    return _expand_ranges(starts, lengths)[0]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices, offsets


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal runs of true values in each list, returning their list indices and flat start/stop offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, stops


def take_lists(
    values: np.ndarray, offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select lists by index and return their flat values and new offsets."""
    indices, offsets = _expand_ranges(
        offsets.take(list_indices), np.diff(offsets).take(list_indices)
    )
    return values.take(indices), offsets


def sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize to an Arrow binary array with one value per list, or per matrix row if ``offsets`` is omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret the bytes of an Arrow binary or string array as ``dtype``, returning flat values and offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = packed.buffers()
    offset_dtype = (
        np.int64 if packed.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    byte_offsets = np.frombuffer(
        byte_offsets, offset_dtype, packed.offset + len(packed) + 1
    )[packed.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class pickled by value, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[BatchIterator], np.ndarray], *shape: int
) -> np.ndarray:
    """Reduce each partition to a fixed-shape array with ``partition_fn`` and return the element-wise sum.

    Arrays are summed slice by slice on the executors, so only the total is collected. Empty arrays are ignored.
    """
    schema = "start long, numbers binary"

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialized = pa.array(
            [chunk.tobytes() for chunk in slices.values()], pa.binary()
        )
        return pa.record_batch(
            {"start": pa.array(slices, pa.int64()), "numbers": serialized}
        )

    def compute_slices(batches: BatchIterator) -> BatchIterator:
        flat = np.asarray(partition_fn(batches), np.float64).ravel()
        slices = {
            start: flat[start : start + SUMMED_SLICE]
            for start in range(0, flat.size, SUMMED_SLICE)
        }
        yield to_record_batch(
            {start: chunk for start, chunk in slices.items() if chunk.any()}
        )

    def sum_slices(batches: BatchIterator) -> BatchIterator:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, serialized in zip(batch["start"].to_pylist(), batch["numbers"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    serialized.as_buffer()
                )
        yield to_record_batch(totals)

    total = np.zeros(shape)
    slices_df = df.mapInArrow(compute_slices, schema)
    if estimate_bytes(df) > TWO_LEVEL_BYTES:
        grouped_df = slices_df.withColumn(
            "run", floor(spark_partition_id() / PARTITIONS_PER_RUN)
        )
        slices_df = grouped_df.repartition("start", "run").mapInArrow(
            sum_slices, schema
        )
    for start, serialized in (
        slices_df.repartition("start").mapInArrow(sum_slices, schema).collect()
    ):
        total.ravel()[start : start + SUMMED_SLICE] = np.frombuffer(serialized)
    return total
