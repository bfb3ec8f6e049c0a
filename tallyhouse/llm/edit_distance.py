"""Bounded, bit-parallel edit distance as a column expression.

Implements the automaton from Wu and Manber, "Fast Text Searching Allowing Errors" (1992), restricted
to the band of diagonals reachable within ``max_edits``. The state fits in one 64-bit word, with one
lane per edit count and one bit per diagonal in each lane. After ``i`` characters, the bit for ``e``
edits and diagonal ``d`` is set if ``e`` edits transform that prefix into the first ``i + d``
characters of the other text.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import bind

# A 64-bit word fits at most this band: five lanes of nine diagonals.
MAX_LIMIT = 4


def to_code_points(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit("(?s)."), 0), lambda char: F.ascii(char)
    )


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_LIMIT:
        raise ValueError(f"The limit must be between 0 and {MAX_LIMIT} edits.")
    lane_width = 2 * max_edits + 1
    lanes = range(max_edits + 1)
    lane_start_mask = sum(1 << edits * lane_width for edits in lanes)
    state_mask = (1 << len(lanes) * lane_width) - 1

    def bitwise_or_all(masks) -> Column:
        return reduce(Column.bitwiseOR, masks)

    def apply_insertions(state: Column) -> Column:
        return bitwise_or_all(
            shiftleft(state, count * (lane_width + 1)) for count in lanes
        )

    def compute_distance(code_points: Column) -> Column:
        source = code_points["ours"]
        target = code_points["theirs"]

        def build_match_mask(char: Column, position: Column) -> Column:
            return bitwise_or_all(
                when(
                    char == get(target, position + (bit - max_edits)),
                    lane_start_mask << bit,
                )
                .otherwise(0)
                .cast("long")
                for bit in range(lane_width)
            )

        def advance_state(state: Column, match_mask: Column) -> Column:
            matches = apply_insertions(state).bitwiseAND(match_mask)
            substitutions = shiftleft(state, lane_width)
            deletions = shiftleft(state, max(lane_width - 1, 1))
            # The last lane has no edits left, so mask out deletions that would shift back into it.
            deletions = deletions.bitwiseAND(state_mask >> 1)
            return bitwise_or_all([matches, substitutions, deletions]).bitwiseAND(
                state_mask
            )

        def get_min_edits(state: Column) -> Column:
            diagonal = size(target) - size(source)
            accept_bits = (
                bit_get(apply_insertions(state), n * lane_width + max_edits + diagonal)
                for n in lanes
            )
            distances = (when(bit == 1, edits) for edits, bit in enumerate(accept_bits))
            return when(F.abs(diagonal) <= max_edits, coalesce(*distances))

        initial_state = lit(1 << max_edits).cast("long")
        return aggregate(
            transform(source, build_match_mask),
            initial_state,
            advance_state,
            get_min_edits,
        )

    code_points = struct(
        to_code_points(left).alias("ours"), to_code_points(right).alias("theirs")
    )
    return bind(code_points, compute_distance)
