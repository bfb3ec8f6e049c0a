"""Group index entries by hash key, for indexes with roughly one entry per word.

The overhead of a Spark row per entry would exceed the cost of computing the entry. Entries are
instead shuffled as packed records in hash buckets, with the bucket count scaled to the corpus.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    flatten_to_bytes,
    get_local_positions,
    get_run_lengths,
    find_run_starts,
)
from tallyhouse.sizing import get_shuffle_partitions

# A task holds several copies of a bucket or flush buffer in Python memory, outside the JVM heap.
ENTRIES_PER_BUCKET = 200_000
ENTRIES_PER_FLUSH = 200_000


def build_entry_dtype(**fields: str) -> np.dtype:
    """Build the structured dtype of an entry: ``key``, the given fields and a ``crowded`` flag."""
    return np.dtype([("key", "u8"), *fields.items(), ("crowded", "?")])


def process_key_collisions(
    rows: DataFrame,
    build_entries: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    dtype: np.dtype,
    process_bucket: Callable[[np.ndarray], pa.Table],
    schema: str,
    *,
    expected_entries: int,
    crowd: int,
    room: int = 0,
) -> DataFrame:
    """Build entries from ``rows``, bucket them by key and apply ``process_bucket`` to each bucket.

    ``process_bucket`` receives every entry exactly once, in arrays sorted by key. If a key has at
    most ``crowd`` entries, they are contiguous. Entries of a more frequent key are all flagged
    ``crowded`` and may be salted across buckets to avoid skew. If ``room`` is larger than ``crowd``,
    a key with up to ``room`` entries stays unflagged as long as none of them was salted.

    Salting depends on row order, so each task sorts its rows by the first column, which must be
    unique. This keeps the shuffle output deterministic when a task is retried after executor loss.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = max(4 * num_partitions, expected_entries // ENTRIES_PER_BUCKET)

    def pack_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_entries(build_entries(batches), dtype):
            yield _partition_into_buckets(entries, num_buckets, crowd)

    def unpack_and_process(bucket: pa.Table) -> pa.Table:
        buffers = [flatten_to_bytes(chunk)[0] for chunk in bucket["entries"].chunks]
        entries = np.concatenate(buffers).view(dtype)
        entries = entries.take(np.argsort(entries["key"]))
        run_starts = find_run_starts(entries["key"])
        key_counts = get_run_lengths(run_starts, len(entries))
        is_hot_key = key_counts > max(crowd, room)
        is_hot_key[
            np.searchsorted(run_starts, np.flatnonzero(entries["crowded"]), "right") - 1
        ] = True
        entries["crowded"] = np.repeat(is_hot_key, key_counts)
        return process_bucket(entries)

    sorted_df = rows.sortWithinPartitions(rows.columns[0])
    packed_df = sorted_df.mapInArrow(pack_entries, "bucket long, entries binary")
    return packed_df.groupBy("bucket").applyInArrow(unpack_and_process, schema)


def _buffer_entries(
    chunks: Iterable[np.ndarray], dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= ENTRIES_PER_FLUSH * dtype.itemsize:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)


def _partition_into_buckets(
    entries: np.ndarray, num_buckets: int, crowd: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, leaving just enough of a hot key unsalted to flag it."""
    keys = np.ascontiguousarray(entries["key"])
    # Packing the index into the low bits makes a plain sort stable, and much faster than a stable sort.
    index_bits = len(keys).bit_length()
    indexed_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    key_order = (indexed_keys & ((1 << index_bits) - 1)).view(np.int64)
    rank = np.empty(len(keys), np.int64)
    rank[key_order] = get_local_positions(
        get_run_lengths(find_run_starts(keys[key_order]), len(keys))
    )
    entries["crowded"] = rank >= crowd
    bucket_ids = ((keys >> 8).view(np.int64) + rank * (rank > crowd)) % num_buckets
    # A stable sort keeps each document's entries adjacent, which improves compression.
    bucket_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_ids = bucket_ids[bucket_order]
    bucket_starts = find_run_starts(bucket_ids)
    offsets = np.append(bucket_starts, len(entries)) * entries.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(bucket_order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(bucket_starts), buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[bucket_starts], "entries": packed.cast(pa.binary())}
    )
