"""Compact windows, and the comparison of the passages that they point to, for use inside tasks.

Positions count a text's shingles. A stretch is a run of ``span`` shingles, named by its first.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np

from tallyhouse.llm.arrays import (
    counts_to_bounds,
    find_sorted,
    generate_hash_multipliers,
    get_parent_indices,
    get_local_positions,
    concat_ranges,
    build_records,
    get_run_lengths,
    find_run_starts,
)
from tallyhouse.llm.collisions import build_entry_dtype

# The stretches from ``centre - back`` on, ``count`` in all, have their min-hash at ``centre``.
WINDOW_DTYPE = build_entry_dtype(node="i8", centre="i4", back="u2", count="i4")
# So few alignments cost less to compare end to end than in a matrix.
SHIFT_COUNT_THRESHOLD = 8
SHIFTS_PER_SLICE = 64


def build_compact_windows(
    nodes: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, span: int, hashes: int
) -> np.ndarray:
    """The windows of some texts under each of ``hashes`` hash functions, keyed by min-hash.

    In the Cartesian tree of a text's hash values, a node is the minimum of every subsequence that
    holds it and stays within its subtree. Only nodes whose subtree spans a stretch matter, about
    two per ``span`` shingles. They are the lowest common ancestors of the stretches' two ends, so
    range minima find them without building the many levels below.

    In a text that repeats itself closely, a long chain of nodes has one value. All of a chain but
    its first node make a single window.
    """
    counts = np.maximum(np.diff(bounds) - span + 1, 0)
    stretches = concat_ranges(bounds[:-1], counts)
    if not len(stretches):
        return np.zeros(0, WINDOW_DTYPE)
    text = get_parent_indices(counts_to_bounds(counts))
    # The low bits carry the position: a minimum tells where it lies, and ties go to the leftmost.
    positions = np.arange(len(shingles), dtype=np.uint64)
    found = []
    for multiplier in generate_hash_multipliers(hashes):
        values = shingles * multiplier
        minima = _rolling_min(values >> 32 << 32 | positions, span)
        centres = minima.astype(np.uint32)[stretches]
        firsts = find_run_starts(centres)
        chains = find_run_starts(values[centres[firsts]], text[firsts])
        firsts = firsts[get_local_positions(get_run_lengths(chains, len(firsts))) < 2]
        centre, owner = centres[firsts], text[firsts]
        found.append(
            build_records(
                WINDOW_DTYPE,
                key=values[centre],
                node=nodes[owner],
                centre=centre - bounds[owner],
                back=centre - stretches[firsts],
                count=np.diff(firsts, append=len(stretches)),
            )
        )
    windows = np.concatenate(found)
    return windows.take(np.argsort(windows["node"], kind="stable"))


def compute_coverage(firsts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the half-open intervals hold each position below ``size``."""
    opened = np.bincount(firsts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(opened[:size])


def find_true_runs(marks: np.ndarray) -> np.ndarray:
    """A row of start and end for each run of true values."""
    return np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)


def find_similar_passages(
    ours: np.ndarray,
    theirs: np.ndarray,
    bounds: np.ndarray,
    span: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair, start, end and similarity of the passages that pairs of aligned runs of shingles share.

    A stretch counts if the Jaccard similarity of its shingles with those of the stretch beside it
    reaches the threshold. A passage joins overlapping ones, begins and ends with a shared shingle,
    and is at least a stretch long. The pairs lie end to end, and their shingles have 32 bits.
    """
    level = ours == theirs
    pair = get_parent_indices(bounds)
    rest = np.flatnonzero(~level)
    sides = [side[rest].astype(np.int64) << 32 | rest << 1 for side in (ours, theirs)]
    packed = np.sort(np.append(sides[0], sides[1] | 1))
    # Off the diagonal, a shingle's first place on one side is paired with its first on the other.
    at = (packed & 0xFFFFFFFF) >> 1
    heads = find_run_starts(packed >> 32, pair[at])
    turns = np.zeros(len(packed), bool)
    turns[1:] = (packed[1:] ^ packed[:-1]) & 1
    turns[heads] = False
    turns = np.flatnonzero(turns)
    heads = heads[np.searchsorted(heads, turns) - 1]
    firsts = find_run_starts(heads)
    firsts = firsts[at[turns[firsts]] - at[heads[firsts]] < span]

    # From here on, an empty place after each pair keeps the passages of neighbours apart.
    low, high = (
        place + pair[place] for place in (at[heads[firsts]], at[turns[firsts]])
    )
    shared, inside = (
        np.insert(marks, bounds[1:], False) for marks in (level, np.ones_like(level))
    )
    counts = _rolling_sum(shared, span)
    moved = compute_coverage(np.maximum(high - span + 1, 0), low + 1, len(shared))[
        : len(counts)
    ]
    similar = counts + moved >= compute_min_overlap(span, threshold)
    shared[np.where(packed[turns[firsts]] & 1, low, high)] = True
    starts, ends, sizes = _merge_spans(
        similar & (_rolling_sum(inside, span) == span), shared, span
    )
    origins = bounds + np.arange(len(bounds))
    pairs = np.searchsorted(origins, starts, "right") - 1
    similarities = sizes / (2 * (ends - starts) - sizes)
    return pairs, starts - origins[pairs], ends - origins[pairs], similarities


def compute_min_overlap(span: int, threshold: Fraction) -> int:
    """The fewest shingles that two similar stretches share."""
    return ceil(2 * span * threshold / (1 + threshold))


def mark_candidate_passages(held: np.ndarray, span: int, overlap: int) -> np.ndarray:
    """Mark where passages can lie if a source has no other shingles than the ``held`` ones."""
    starts, ends, _ = _merge_spans(_rolling_sum(held, span) >= overlap, held, span)
    edges = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 > 0, np.diff(edges, prepend=0, append=len(held))
    )


def find_uncovered_gaps(
    keys: np.ndarray, holders: np.ndarray, proven: np.ndarray, span: int, overlap: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of each piece that may be in a passage, with shingles that lead to its sources.

    ``holders`` counts the earlier texts with each shingle. A source must hold a shingle of each of
    these sets, so the set with the fewest holders is enough:

    - the ``span - overlap + 1`` rarest of each stretch over the piece;
    - those nearby but outside the most common run that is too short to be a passage;
    - those in or just after the piece, and those in or just before it.
    """

    def distinct(choice: np.ndarray) -> np.ndarray:
        choice = choice[holders[choice] > 0]
        return choice[np.unique(keys[choice], return_index=True)[1]]

    gaps = find_true_runs(mark_candidate_passages(holders > 0, span, overlap) & ~proven)
    if not len(gaps):
        return
    held = np.flatnonzero(holders)
    slack = span - overlap
    rarity = np.lib.stride_tricks.sliding_window_view(
        holders << 16 | keys & 0xFFFF, span
    )
    weights = np.lib.stride_tricks.sliding_window_view(holders, span - 1)
    for start, stop in gaps:
        for first in range(start, stop, span):
            end = min(first + span, stop)
            low = max(first - span + 1, 0)
            rarest = np.argpartition(rarity[low:end], slack)[:, : slack + 1]
            rarest = (low + np.arange(len(rarest))[:, None] + rarest).ravel()
            # A passage has at most ``2 * slack`` unshared shingles in a row, and none at its ends.
            near = held[
                (held >= first - span - 2 * slack) & (held < end + span + 2 * slack)
            ]
            common = low + np.argmax(weights[low:end].sum(axis=1))
            outside = near[(near < common) | (near >= common + span - 1)]
            after = near[(near >= first) & (near < end + 2 * slack)]
            before = near[(near >= first - 2 * slack) & (near < end)]
            choices = map(distinct, (rarest, outside, after, before))
            yield first, end, min(choices, key=lambda choice: holders[choice].sum())


def build_source_bitmasks(
    ours: np.ndarray, theirs: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of up to 64 sources hold each of our shingles, as bits, and which of theirs we hold.

    ``slots`` has the number of the source of each shingle in ``theirs``.
    """
    starts = find_run_starts(ours)
    distinct, numbers = np.unique(ours[starts], return_inverse=True)
    found = find_sorted(distinct, theirs)
    shared = found < len(distinct)
    bits = np.zeros(len(distinct), np.int64)
    np.bitwise_or.at(bits, found[shared], 1 << slots[shared])
    return np.repeat(bits[numbers], get_run_lengths(starts, len(ours))), shared


def build_range_bitmask(start: int, end: int) -> int:
    """A number with the bits from ``start`` up to ``end`` set."""
    return (1 << end) - (1 << start)


def find_covering_passages(
    ours: np.ndarray,
    theirs: np.ndarray,
    anchor: int,
    wanted: int,
    span: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int, float]]:
    """Shift, start, end and similarity of passages over our shingles whose bits are ``wanted``.

    The texts are aligned in every way that pairs the shingle ``anchor``, until all are covered.
    """
    # Two runs of the anchor are paired by a whole range of shifts.
    here = find_true_runs(ours == anchor)
    there = find_true_runs(theirs == anchor) + len(ours)
    lowest = there[:, :1] - here[:, 1] + 1
    beyond = there[:, 1:] - here[:, 0]
    paired = compute_coverage(lowest.ravel(), beyond.ravel(), len(ours) + len(theirs))
    shifts = np.flatnonzero(paired) - len(ours)
    shifts = shifts[
        np.minimum(len(ours), len(theirs) - shifts) - np.maximum(-shifts, 0) >= span
    ]
    if not len(shifts):
        return
    compare = (
        _match_shifts_concatenated
        if len(shifts) <= SHIFT_COUNT_THRESHOLD
        else _match_shifts_matrix
    )
    for shift, start, end, similarity in compare(ours, theirs, shifts, span, threshold):
        if wanted & build_range_bitmask(start, end):
            yield shift, start, end, similarity
            wanted &= ~build_range_bitmask(start, end)
            if not wanted:
                return


def _match_shifts_concatenated(
    ours: np.ndarray,
    theirs: np.ndarray,
    shifts: np.ndarray,
    span: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int, float]]:
    """Each shift with its ``similar_passages``, placed in ``ours``."""
    lows = np.maximum(-shifts, 0)
    lengths = np.minimum(len(ours), len(theirs) - shifts) - lows
    aligned = (
        ours[concat_ranges(lows, lengths)],
        theirs[concat_ranges(lows + shifts, lengths)],
    )
    row, starts, ends, similarity = find_similar_passages(
        *aligned, counts_to_bounds(lengths), span, threshold
    )
    columns = shifts[row], lows[row] + starts, lows[row] + ends, similarity
    return zip(*(column.tolist() for column in columns))


def _match_shifts_matrix(
    ours: np.ndarray,
    theirs: np.ndarray,
    shifts: np.ndarray,
    span: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int, float]]:
    """The same as ``_end_to_end``, from a matrix with a row for each shift."""
    overlap = compute_min_overlap(span, threshold)
    common = np.intersect1d(ours, theirs)
    # Common shingles are numbered from 0. Further numbers mark all others, and the lack of any.
    only_theirs, only_ours, nothing = range(len(common), len(common) + 3)
    ours = find_sorted(common, ours)
    theirs = find_sorted(common, theirs)
    if _rolling_sum(theirs != only_theirs, span).max() < overlap:
        return
    # One more column keeps the passages of neighbouring rows apart.
    width = len(ours) + 1
    narrow = np.min_scalar_type(nothing)
    ours = np.append(np.where(ours < len(common), ours, only_ours), only_ours).astype(
        narrow
    )
    padded = np.full(len(theirs) + 2 * width, nothing, narrow)
    padded[width:-width] = theirs
    alignments = np.lib.stride_tricks.sliding_window_view(padded, width)
    for first in range(0, len(shifts), SHIFTS_PER_SLICE):
        part = shifts[first : first + SHIFTS_PER_SLICE]
        beside = alignments[part + width]
        rows = np.arange(len(part))
        beside[:, -1] = nothing
        shared, inside = beside == ours, beside != nothing
        rest = inside & ~shared
        counts = _rolling_sum(shared.ravel(), span)
        for value in range(len(common)):
            in_ours = rest & (ours == value)
            in_theirs = rest & (beside == value)
            here = in_ours.argmax(axis=1)
            there = in_theirs.argmax(axis=1)
            moved = rows[
                in_ours[rows, here]
                & in_theirs[rows, there]
                & (abs(here - there) < span)
            ]
            if len(moved):
                here, there = here[moved], there[moved]
                low = np.maximum(np.maximum(here, there) - span + 1, 0)
                high = np.minimum(np.minimum(here, there) + 1, width - span)
                counts[concat_ranges(moved * width + low, high - low)] += 1
                shared[moved, here] = True
        similar = (counts >= overlap) & (_rolling_sum(inside.ravel(), span) == span)
        if similar.any():
            starts, ends, sizes = _merge_spans(similar, shared.ravel(), span)
            similarities = sizes / (2 * (ends - starts) - sizes)
            columns = part[starts // width], starts % width, ends % width, similarities
            yield from zip(*(column.tolist() for column in columns))


def _merge_spans(
    stretches: np.ndarray, shared: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of ``shared`` shingles of the passages that marked stretches make."""
    starts, ends = find_true_runs(stretches).T
    apart = np.flatnonzero(starts[1:] >= ends[:-1] + span)
    positions = np.flatnonzero(shared)
    low = np.searchsorted(positions, np.append(starts[:1], starts[apart + 1]))
    high = np.searchsorted(positions, np.append(ends[apart], ends[-1:]) + span - 1)
    starts = positions[low]
    ends = positions[high - 1] + 1
    long = ends - starts >= span
    return starts[long], ends[long], (high - low)[long]


def _rolling_sum(marks: np.ndarray, span: int) -> np.ndarray:
    """The number of true values in each run of ``span``, from runs whose length doubles."""
    runs = marks.astype(np.min_scalar_type(span))
    length = 1
    taken = 0
    sums = np.zeros(max(len(marks) - span + 1, 0), runs.dtype)
    while taken < span:
        if span & length:
            sums += runs[taken : taken + len(sums)]
            taken += length
        runs = runs[:-length] + runs[length:]
        length = 2 * length
    return sums


def _rolling_min(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each run of ``span`` values, by doubling the runs' length."""
    length = 1
    while length < span:
        step = min(length, span - length)
        values = np.minimum(values[:-step], values[step:])
        length = length + step
    return values
