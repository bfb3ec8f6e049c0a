"""Shingle set signatures for the partition-based similarity join, computed on executors.

Sets are bucketed by size into bands wide enough that similar sets fall in the same or adjacent
bands. Each band partitions the shingle hash space into equal segments. A pair is compared in the
band of its smaller set, so each set is indexed in its own (``home``) band, and also in the band
below if it could have a match there.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    hash_shingles,
    mix_hashes,
    get_parent_indices,
    concat_ranges,
    build_records,
    get_run_lengths,
    find_run_starts,
    slice_batches,
)
from tallyhouse.llm.collisions import build_entry_dtype

# Segments per allowed difference in a band. The surplus lets a set skip its most expensive probes.
SEGMENT_SURPLUS = 1.25
SKETCH_WORDS = 16

SCREENING_DTYPE = build_entry_dtype(
    node="i8", size="i4", spare="i4", home="?", first="?"
)
INDEX_DTYPE = build_entry_dtype(
    node="i8", size="i4", spare="i4", home="?", splittable="?", level="i1", segment="i4"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold on sets of ``width``-word shingles, and the bounds derived from it."""

    threshold: Fraction
    width: int

    def reached(self, overlap, size, other_size):
        """Check whether the overlap meets the threshold. Accepts scalars, arrays and columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band, starting with 0 for empty sets."""
        ratio = max(2, ceil(1 / self.threshold))
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append((upper_bounds[-1] + 1) * ratio - 1)
        return np.array(upper_bounds)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each document in a batch."""

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray


class SegmentPartition(NamedTuple):
    """The non-empty segments and tokens of a batch of sets, each assigned to one band."""

    home: bool
    nodes: np.ndarray
    sizes: np.ndarray
    band_tops: np.ndarray
    tokens: np.ndarray
    # Per segment: parent set index, token count, and token sum salted by band.
    owner: np.ndarray
    filling: np.ndarray
    total: np.ndarray


def build_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[ShingleSets]:
    for batch in slice_batches(batches):
        tokens, bounds = hash_shingles(batch["text"], width)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            tokens[start:end].sort()
        distinct_indices = find_run_starts(tokens, get_parent_indices(bounds))
        sizes = np.diff(np.searchsorted(distinct_indices, bounds))
        yield ShingleSets(batch["node"].to_numpy(), sizes, tokens[distinct_indices])


def build_screening_entries(
    sets: ShingleSets, similarity: JaccardThreshold
) -> Iterator[np.ndarray]:
    """Build one entry per segment. A set can match only if it shares more than ``spare`` segments."""
    for partition in _partition_sets(sets, similarity):
        max_match_size = (
            similarity.largest_partner(partition.sizes)
            if partition.home
            else partition.band_tops
        )
        slack = (
            np.bincount(partition.owner)
            - similarity.max_difference(partition.sizes, max_match_size)
            - 1
        )
        entries = _build_entries(SCREENING_DTYPE, partition, slack)
        entries["first"][find_run_starts(partition.owner)] = True
        yield entries


def count_shared(entries: np.ndarray) -> pa.Table:
    """Return ``node, size, home, excess``, where ``excess`` sums to shared segments minus ``spare``."""
    contributing = entries[entries["crowded"] | entries["first"]]
    excess = (
        contributing["crowded"].astype(np.int64)
        - contributing["spare"] * contributing["first"]
    )
    table = pa.table(
        {name: contributing[name].copy() for name in ("node", "size", "home")}
        | {"n": excess}
    )
    sums = table.group_by(["node", "size", "home"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return sums.rename_columns({"n_sum": "excess"})


def build_index_entries(
    sets: ShingleSets, similarity: JaccardThreshold
) -> Iterator[np.ndarray]:
    """Build a level 1 entry per segment and a level 2 entry per single-token deletion from it.

    A segment probe that misses proves one difference; if its deletions also miss, that proves a
    second. A set can skip ``spare`` probes and still prove more differences than a match of equal or
    smaller size can have. Empty segments are never used because they would match nearly every set.
    """
    for partition in _partition_sets(sets, similarity):
        probe_counts = np.bincount(
            partition.owner, np.minimum(partition.filling, 2)
        ).astype(np.int64)
        max_diff = similarity.max_difference(
            partition.sizes, np.minimum(partition.sizes, partition.band_tops)
        )
        segment_entries = _build_entries(
            INDEX_DTYPE, partition, probe_counts - max_diff - 1
        )
        segment_entries["segment"] = (
            np.arange(len(segment_entries))
            - find_run_starts(partition.owner)[partition.owner]
        )
        segment_entries["splittable"], segment_entries["level"] = (
            partition.filling > 1,
            1,
        )
        yield segment_entries

        segment_indices = get_parent_indices(counts_to_bounds(partition.filling))
        is_deletable = partition.filling[segment_indices] > 1
        deletion_entries = segment_entries.take(segment_indices[is_deletable])
        deletion_entries["key"] = mix_hashes(
            partition.total[segment_indices] - partition.tokens
        )[is_deletable]
        deletion_entries["level"] = 2
        yield deletion_entries


def find_probe_hits(entries: np.ndarray, similarity: JaccardThreshold) -> pa.Table:
    """Return a row per probe and candidate ``partner``, or one null-partner row for a hot-key probe.

    Equal segments match at level 1, and segments one deletion apart match at level 2. Only the
    larger set of a pair probes for the other.
    """
    is_skipped = entries["crowded"] | (entries["spare"] < 0)
    postings = entries[~entries["crowded"]]
    starts = find_run_starts(postings["key"])
    lengths = get_run_lengths(starts, len(postings))
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]

    tables = [
        _build_hits_table(entries[is_skipped], pa.nulls(is_skipped.sum(), pa.int64()))
    ]
    for offset in range(lengths.max(initial=0)):
        starts = starts[lengths > offset]
        lengths = lengths[lengths > offset]
        probes = postings.take(concat_ranges(starts, lengths))
        hits = postings.take(np.repeat(starts + offset, lengths))
        probe_sizes = probes["size"].astype(np.int64)
        hit_sizes = hits["size"].astype(np.int64)
        is_smaller = (hit_sizes < probe_sizes) | (
            (hit_sizes == probe_sizes) & (hits["node"] < probes["node"])
        )
        probes["level"] += hits["level"] - 1
        is_eligible = (
            hits["home"]
            & is_smaller
            & similarity.reached(hit_sizes, probe_sizes, hit_sizes)
        )
        is_eligible &= probes["level"] <= 2
        tables.append(
            _build_hits_table(probes[is_eligible], pa.array(hits["node"][is_eligible]))
        )
    return pa.concat_tables(tables)


def compute_parity_sketches(sets: ShingleSets) -> np.ndarray:
    """Return a bitmap per set. Hamming distance is a lower bound on the symmetric difference size."""
    num_bits = 64 * SKETCH_WORDS
    bit_indices = get_parent_indices(counts_to_bounds(sets.sizes)) * num_bits + (
        sets.tokens % num_bits
    ).view(np.int64)
    parity = np.zeros(len(sets.nodes) * num_bits, np.uint8)
    np.bitwise_xor.at(parity, bit_indices, 1)
    return np.packbits(parity).view(np.int64).reshape(-1, SKETCH_WORDS)


def _partition_sets(
    sets: ShingleSets, similarity: JaccardThreshold
) -> Iterator[SegmentPartition]:
    upper_bounds = similarity.band_tops()
    home_band = np.searchsorted(upper_bounds, sets.sizes)
    for is_home, band_max in (
        (True, upper_bounds[home_band]),
        (False, upper_bounds[np.maximum(home_band - 1, 0)]),
    ):
        in_band = (band_max > 0) & (sets.sizes <= similarity.largest_partner(band_max))
        if not in_band.any():
            continue
        tokens = sets.tokens[np.repeat(in_band, sets.sizes)]
        sizes = sets.sizes[in_band]
        band_max = band_max[in_band]
        max_diff = similarity.max_difference(
            band_max, similarity.largest_partner(band_max)
        )
        segment_counts = np.ceil(SEGMENT_SURPLUS * (max_diff + 1)).astype(np.uint64)
        # Segments are hash ranges, so each is a contiguous run of tokens in a sorted set.
        set_indices = get_parent_indices(counts_to_bounds(sizes))
        starts = find_run_starts(
            (tokens >> 32) * segment_counts[set_indices] >> 32, set_indices
        )
        salted_sums = (
            np.add.reduceat(tokens, starts)
            + (band_max.view(np.uint64) * GOLDEN_RATIO_64)[set_indices[starts]]
        )
        token_counts = get_run_lengths(starts, len(tokens))
        nodes = sets.nodes[in_band]
        yield SegmentPartition(
            is_home,
            nodes,
            sizes,
            band_max,
            tokens,
            set_indices[starts],
            token_counts,
            salted_sums,
        )


def _build_entries(
    dtype: np.dtype, partition: SegmentPartition, slack: np.ndarray
) -> np.ndarray:
    placeholder_keys = np.zeros(len(partition.nodes), np.uint64)
    set_fields = {
        "node": partition.nodes,
        "size": partition.sizes,
        "spare": slack,
        "home": partition.home,
    }
    set_records = build_records(dtype, key=placeholder_keys, **set_fields)
    entries = set_records.take(partition.owner)
    entries["key"] = mix_hashes(partition.total)
    return entries


def _build_hits_table(probes: np.ndarray, partners: pa.Array) -> pa.Table:
    fields = "node", "home", "spare", "segment", "splittable", "level"
    return pa.table(
        {name: probes[name].copy() for name in fields} | {"partner": partners}
    )
