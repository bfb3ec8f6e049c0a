"""Blocked Bloom filters built and probed using only DataFrame operations.

A filter is a table of 64-bit words. Each key hashes to one word and to one bit in each of its four
16-bit lanes, so a membership test is a single lookup. Filters larger than ``MAX_WORDS`` are folded
by OR-ing words together to cap the broadcast size. Folding raises the false positive rate but
never introduces false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm.staging import stage

LANES = 4
KEYS_PER_WORD = 2
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words, with non-zero words stored as ``word, bits`` rows."""

    words: DataFrame
    size: int

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        words_df = broadcast(self.words.toDF("_word", "_bits"))
        joined_df = df.join(words_df, _word(key_col, self.size) == col("_word"), "left")
        might_contain = coalesce("_bits", lit(0)).bitwiseAND(_bits(key_col)) == _bits(
            key_col
        )
        return joined_df.filter(might_contain).select(df.columns), joined_df.filter(
            ~might_contain
        ).select(df.columns)


def build_key_filter(
    df: DataFrame, key_col: str, expected_rows: int, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every key in ``df``, sized for ``expected_rows``."""
    num_words = min(_get_filter_size(expected_rows), max_words)
    return _merge_filter_words(
        df.select(
            _word(key_col, num_words).alias("word"), _bits(key_col).alias("bits")
        ),
        num_words,
    )


def build_duplicate_filter(
    df: DataFrame, key_col: str, expected_rows: int, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing every duplicate key in ``df``, sized for ``expected_rows``.

    A duplicate key sets each of its bits at least twice. Three order-independent aggregates
    identify those bits: bitwise OR, bitwise XOR and the key count. If they show that any bit was
    set three or more times, all set bits in that word are retained.
    """
    num_words = _get_filter_size(expected_rows)
    word_stats_df = df.groupBy(_word(key_col, num_words).alias("word")).agg(
        bit_or(_bits(key_col)).alias("seen"),
        bit_xor(_bits(key_col)).alias("odd"),
        count("*").alias("keys"),
    )
    even_bits = col("seen").bitwiseXOR(col("odd"))
    set_at_most_twice = bit_count("seen") + bit_count(even_bits) == LANES * col("keys")
    duplicate_bits = when(set_at_most_twice, even_bits).otherwise(col("seen"))
    words_df = word_stats_df.select("word", duplicate_bits.alias("bits")).filter(
        bit_count("bits") >= LANES
    )
    return _merge_filter_words(words_df, min(num_words, max_words))


def _merge_filter_words(words_df: DataFrame, num_words: int) -> BloomFilter:
    if num_words & (num_words - 1):
        raise ValueError("The size of a Bloom filter must be a power of two.")
    merged_df = words_df.groupBy((col("word") % num_words).alias("word")).agg(
        bit_or("bits").alias("bits")
    )
    return BloomFilter(stage(merged_df).rows, num_words)


def _get_filter_size(num_keys: int) -> int:
    return 1 << (num_keys // KEYS_PER_WORD).bit_length()


def _word(key_col: str, num_words: int) -> Column:
    return shiftrightunsigned(xxhash64(key_col), 4 * LANES) % num_words


def _bits(key_col: str) -> Column:
    nibbles = (
        shiftright(xxhash64(key_col), 4 * lane).bitwiseAND(15) for lane in range(LANES)
    )
    lane_masks = (
        call_function("shiftleft", lit(1 << 16 * lane).cast("long"), nibble.cast("int"))
        for lane, nibble in enumerate(nibbles)
    )
    return reduce(Column.bitwiseOR, lane_masks)
