"""Words and shingles of a batch of texts as flat NumPy arrays, for use inside tasks.

Items of all texts lie end to end, and ``bounds[i]:bounds[i + 1]`` are those of text ``i``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# The mask that keeps the first n bytes of a little-endian 64-bit word, for n up to 8.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Each word's span in the UTF-8 bytes ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``text``. No text is cut."""
    _release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        cuts = [
            *find_run_starts(counts_to_bounds(lengths)[:-1] // size),
            batch.num_rows,
        ]
        for first, last in zip(cuts, cuts[1:]):
            yield batch.slice(first, last - first)
    _release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by ``key`` as they came, in batches that split no value of it."""
    held = []
    for batch in batches:
        if last := find_run_starts(batch[key].to_numpy())[-1]:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts that are not null, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text between two constant ones."""
    before, after, glue = (pa.scalar(each, texts.type) for each in (before, after, ""))
    return pc.binary_join_element_wise(before, texts, after, glue)


def find_words(texts: pa.Array, in_word: np.ndarray | None = None) -> WordSpans:
    """Runs of the bytes that the table ``in_word`` marks; by default, all but ASCII white space."""
    data, bounds = flatten_to_bytes(wrap_texts(texts, " ", " "))
    solid = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        if in_word is None
        else in_word[data]
    )
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def read_blocks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Up to eight bytes from each start, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return at_every_byte[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_words(words: WordSpans) -> np.ndarray:
    """A 64-bit hash of all bytes of each word."""
    lengths = words.ends - words.starts
    hashes = (
        mix_hashes(read_blocks(words.data, words.starts, lengths))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long = np.flatnonzero(lengths > 8)
    further_blocks = (lengths[long] - 1) // 8
    word = np.repeat(long, further_blocks)
    skipped = 8 * (get_local_positions(further_blocks) + 1)
    blocks = read_blocks(
        words.data, words.starts[word] + skipped, lengths[word] - skipped
    )
    placed = mix_hashes(mix_hashes(blocks) + skipped.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long] += np.add.reduceat(placed, counts_to_bounds(further_blocks)[:-1])
    return mix_hashes(hashes)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words, with A-Z lower-cased, and the texts' bounds.

    A text with fewer words has them all as one shingle, and a text without words has none.
    """
    words = find_words(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    # Zeros after each text keep its shingles from reaching into the next.
    firsts = counts_to_bounds(counts + width - 1)
    spaced = np.zeros(firsts[-1] + width, np.uint64)
    spaced[concat_ranges(firsts[:-1], counts)] = hash_words(words)
    rolled = np.zeros(firsts[-1], np.uint64)
    for place, weight in enumerate(generate_hash_multipliers(width)):
        rolled += spaced[place : place + len(rolled)] * weight
    shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return mix_hashes(rolled[concat_ranges(firsts[:-1], shingles)]), counts_to_bounds(
        shingles
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Fixed, unrelated odd 64-bit numbers, to multiply hashes by."""
    return mix_hashes(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each value, the same for equal values, and a position of each number."""
    encoded = pc.dictionary_encode(pa.array(values))
    numbers = encoded.indices.to_numpy()
    examples = np.empty(len(encoded.dictionary), np.int64)
    examples[numbers] = np.arange(len(numbers))
    return numbers, examples


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key among the sorted ``keys``, or ``len(keys)`` if absent."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    found = np.searchsorted(keys, wanted)
    return np.where(keys.take(found, mode="clip") == wanted, found, len(keys))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``firsts[i]``, end to end."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(firsts - bounds[:-1], counts)


def get_local_positions(counts: np.ndarray) -> np.ndarray:
    """Each item's position within its own text."""
    return concat_ranges(np.zeros(len(counts), np.int64), counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns takes a new value."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def get_run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def build_records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """A structured array with one record per ``key``. Fields that are not given are zero."""
    packed = np.zeros(len(fields["key"]), layout)
    for name, values in fields.items():
        packed[name] = values
    return packed


def _release_memory() -> None:
    """Give freed memory back. A worker is reused, and would keep the peaks of all its tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
