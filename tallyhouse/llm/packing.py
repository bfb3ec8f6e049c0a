"""Packing documents into fixed-length training sequences, splitting only oversized documents.

Placement follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): count the
open sequences by remaining capacity (gap), and place each piece to minimize the sum of the squared
counts. This keeps many different gap sizes available, so most pieces find an exact fit. Since all
pieces are known in advance, they are placed longest first and a new sequence is opened only if none
has room; otherwise one sequence per gap size would remain partly filled.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed independently.
Shards have the same length distribution as the corpus, so sharding barely affects packing density.
"""

import os
import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    counts_to_bounds,
    get_parent_indices,
    get_local_positions,
    slice_batches,
)
from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.sources.files import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_PER_SHARD = 50_000
# Number of text slices that share a table of distinct words. Higher values trade memory for speed.
SLICES_PER_TABLE = 40


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into pieces.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 values.
    A document is split only if it exceeds ``capacity``, and only its first piece can be shorter
    than that. Null or empty text yields just ``end_id``, and duplicate rows each get their own
    pieces. The tokenizer is read once, from any path Spark can access; by default it is loaded from
    the ``TOKENIZER_DIR`` directory.
    """
    if tokenizer_file is None:
        tokenizer_file = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    folder, filename = posixpath.split(tokenizer_file)
    tokenizer_json = Folder(docs.sparkSession, folder or ".").read_text(filename)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        chunk_iter = slice_batches(batches)
        while chunks := list(islice(chunk_iter, SLICES_PER_TABLE)):
            for chunk, token_ids, bounds in encoder.encode(chunks):
                ids_with_eos = np.insert(token_ids, bounds[1:], end_id)
                yield _build_piece_batch(
                    chunk["doc_id"], ids_with_eos, np.diff(bounds) + 1, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` must be 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Only lengths are sent to the packing tasks;
    the other columns are joined back afterwards. Existing ``sequence_id`` and ``offset`` columns
    are replaced.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    staged = stage(
        unassigned.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        ),
        misfits=count_if(
            ~coalesce(col("piece.length").between(1, capacity), lit(False))
        ),
    )
    if staged.metrics["misfits"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    n_shards = staged.count // pieces_per_shard + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        local_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_numpy(), capacity
        )
        sequence_ids = local_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = pmod(xxhash64("row"), lit(n_shards)).alias("shard")
    piece_lengths = staged.rows.select("row", "piece.length", shard_id)
    assignments = piece_lengths.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return staged.rows.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces in offset order into ``sequence_id, ids, lengths, doc_ids``."""
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
        col("pieces.length").alias("lengths"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence ID and offset in input order, breaking ties by tightest fit."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    infeasible_cost = np.iinfo(np.int64).max
    for piece_index, length in enumerate(lengths.tolist()):
        # Net change in the sum of squares, indexed by the gap remaining after placement. Full
        # sequences are not counted, and a new sequence is opened only as a last resort.
        current_counts = gap_counts[length:]
        cost_delta = 2 * (gap_counts[: len(current_counts)] - current_counts + 1)
        cost_delta[0] -= 1
        cost_delta[current_counts == 0] = infeasible_cost
        cost_delta[-1] = infeasible_cost - 1
        remaining_gap = int(cost_delta.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            sequences_by_gap[remaining_gap].append(sequence_id)
            gap_counts[remaining_gap] += 1
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = get_parent_indices(counts_to_bounds(piece_counts))
    piece_indices = get_local_positions(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (counts_to_bounds(ends - starts) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )
