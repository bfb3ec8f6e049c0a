"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of potentially duplicated hashes. In the second, rows that miss the
filter are known to be unique and skip the shuffle. The remaining candidates are shuffled and
compared by full SHA-256, so false positives cost time but never change the result.

Texts are duplicates if they are identical after ASCII lowercasing; null and empty texts are equal.
The row with the largest ``doc_id`` in each group is kept. Null IDs rank lowest, and exactly one
row is kept in a tie.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    translate,
    unhex,
)

from tallyhouse.llm import bloom
from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.operators.joins import lookup


def mark_exact_duplicates(
    docs_df: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per row, without shuffling text."""
    hashed = stage(
        docs_df.select("doc_id", _digest(), monotonically_increasing_id().alias("row"))
    )
    duplicate_filter = bloom.build_duplicate_filter(
        hashed.rows, "digest", hashed.count, max_filter_words
    )
    candidates_df, unique_df = duplicate_filter.split(hashed.rows, "digest")

    row_key = struct("doc_id", "row")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), count("*").alias("group_size")
    )
    resolved_df = lookup(
        candidates_df, stage(groups_df).rows, "digest", keys_like=hashed.rows
    )
    singletons_df = unique_df.withColumns(
        {"keeper": row_key, "group_size": lit(1).cast("long")}
    )
    return resolved_df.unionByName(singletons_df).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row") == col("row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Deduplicate by text. Each task shuffles at most one row per group, regardless of group size."""
    hashed_df = docs_df.select(struct("*").alias("doc"), _digest())
    duplicate_filter = bloom.build_duplicate_filter(
        hashed_df, "digest", docs_df.count(), max_filter_words
    )
    candidates_df, unique_df = duplicate_filter.split(hashed_df, "digest")
    deduplicated_df = candidates_df.groupBy("digest").agg(
        max_by("doc", struct("doc.doc_id")).alias("doc")
    )
    return unique_df.unionByName(deduplicated_df).select("doc.*")


def _digest() -> Column:
    """Return the SHA-256 as ``digest``, wrapped in a generator so that filters do not recompute it."""
    lowercased = translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    return explode_outer(array(unhex(sha2(lowercased, 256)))).alias("digest")
