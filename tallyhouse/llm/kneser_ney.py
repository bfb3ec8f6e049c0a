"""An interpolated Kneser-Ney character model, stored as sorted arrays of n-gram hashes.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Each n-gram is a row of code points; the last is predicted from the others.
"""

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    factorize,
    find_sorted,
    wrap_texts,
    concat_ranges,
)

SPACE_CODE_POINT = ord(" ")
# The lowest order backs off to a uniform distribution over an alphabet of this size.
UNIFORM_PROBABILITY = 1 / 65_536


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts.

    ``numbers`` holds the index into ``distinct`` of the n-gram ending at each character, and
    ``bounds`` holds each text's offsets into ``numbers``.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


class HashLookupTable(NamedTuple):
    """Values keyed by sorted hashes. An extra trailing value is the default for unknown hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, hashes)]


class NGramStats(NamedTuple):
    """Counts for a subset of the n-grams of one order, with statistics over the full set.

    ``totals`` holds the total count of each n-gram's context. ``once`` and ``twice`` are the
    numbers of n-grams with a count of 1 and 2.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int


class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Estimate the model from distinct n-grams and their counts."""
        self.orders: list[tuple[HashLookupTable, HashLookupTable]] = []
        while ngrams.shape[1]:
            self.orders.insert(0, _apply_discounts(_build_ngram_stats(ngrams, counts)))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams = ngrams[:, 1:]
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices]

    @classmethod
    def pruned(cls, stats_by_order: Iterable[NGramStats]) -> "CharacterModel":
        """Build a pruned model from the statistics of the retained n-grams, lowest order first."""
        model = cls.__new__(cls)
        model.orders = [_apply_discounts(stats) for stats in stats_by_order]
        return model

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probability = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.orders, start=1
        ):
            suffixes = ngrams[:, -order:]
            probability *= backoff_weights.get(_hash_ngrams(suffixes[:, :-1]))
            probability += discounted_probs.get(_hash_ngrams(suffixes))
        return probability

    def cross_entropies(self, ngrams: NGrams) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, or NaN if it has no letters."""
        bits = -np.log2(self.probabilities(ngrams.distinct))[ngrams.numbers]
        lengths = np.diff(ngrams.bounds)
        entropies = np.full(len(lengths), np.nan)
        non_empty = lengths > 0
        entropies[non_empty] = (
            np.add.reduceat(bits, ngrams.bounds[:-1][non_empty]) / lengths[non_empty]
        )
        return entropies


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        np.char.isalpha(code_points.view("U1")),
        code_points,
        np.uint32(SPACE_CODE_POINT),
    )
    for uppercase_code in np.flatnonzero(np.char.isupper(table.view("U1"))):
        table[uppercase_code] = ord(chr(uppercase_code).lower()[0])
    return table


def extract_character_ngrams(
    texts: pa.Array, order: int, letter_table: np.ndarray
) -> NGrams:
    """Extract character n-grams from lowercased words, each word followed by a single space."""
    padded = wrap_texts(texts, " " * (order - 1), " ")
    starts = counts_to_bounds(pc.utf8_length(padded).to_numpy())
    symbols = letter_table[
        np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    ]
    keep_mask = symbols != SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(starts[:-1], np.full(len(texts), order - 1))] = True
    keep_indices = np.flatnonzero(keep_mask)
    starts = np.searchsorted(keep_indices, starts)
    lengths = np.diff(starts) - (order - 1)

    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols[keep_indices], (0, order)), order
    )
    window_indices = concat_ranges(starts[:-1], lengths)
    ngram_ids, unique_indices = factorize(_hash_ngrams(windows)[window_indices])
    return NGrams(
        windows[window_indices[unique_indices]], ngram_ids, counts_to_bounds(lengths)
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


def _build_ngram_stats(ngrams: np.ndarray, counts: np.ndarray) -> NGramStats:
    _, context_ids = np.unique(_hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    totals = np.bincount(context_ids, counts)[context_ids]
    return NGramStats(ngrams, counts, totals, np.sum(counts == 1), np.sum(counts == 2))


def _apply_discounts(stats: NGramStats) -> tuple[HashLookupTable, HashLookupTable]:
    """Return lookup tables of discounted n-gram probabilities and context backoff weights.

    A context's backoff mass is the sum of its discounts and the full counts of its pruned n-grams.
    """
    ngrams, counts, totals, n_singletons, n_doubletons = stats
    discount = np.clip(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9)
    context_hashes, first_indices, context_ids = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_index=True, return_inverse=True
    )
    backoff_mass = (
        totals[first_indices]
        - np.bincount(context_ids, counts)
        + discount * np.bincount(context_ids)
    )
    hashes = _hash_ngrams(ngrams)
    sort_indices = np.argsort(hashes)
    discounted_probs = (counts - discount) / totals
    return (
        HashLookupTable(
            hashes[sort_indices], np.append(discounted_probs[sort_indices], 0.0)
        ),
        HashLookupTable(
            context_hashes, np.append(backoff_mass / totals[first_indices], 1.0)
        ),
    )
