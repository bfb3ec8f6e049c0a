"""Exact and near-duplicate line removal across a corpus.

The edit-distance join follows Li et al., "Pass-Join" (2011). Each line is split into
``max_edits + 1`` segments, so any near duplicate contains one of them unchanged, at one of a few
positions determined by the two line lengths. Segments are indexed by line length and segment
number, and each line probes the index with its substrings at those positions.

Templated lines share segments without being near duplicates. Three steps avoid quadratic work in
those buckets without losing matches: buckets are split by a second pigeonhole filter over the
alphabet; lines that match the earliest line in a bucket skip further comparisons; and the remaining
pairs must pass a compact sketch filter before their edit distance is computed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import Corpus, bloom_join
from tallyhouse.llm.edit_distance import banded_edit_distance, to_code_points
from tallyhouse.llm.expressions import WORD_PATTERN, bind, sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.operators.joins import lookup


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines and return ``doc_id, text, n_lines, n_exact_removed, n_near_removed``.

    Lines are split on ``\\n``. A line is removed if it equals an earlier line in the same or an
    earlier document, or if both have at least ``min_length`` characters and are within
    ``max_edits`` edits. This applies even if the earlier line is itself removed. Lines without
    words are always kept and are not counted.

    Every input row produces an output row. Null text becomes an empty string, and only one copy of
    a duplicate row keeps its lines.
    """
    if min_length <= max_edits:
        raise ValueError("min_length must be above max_edits.")
    corpus = Corpus(docs)
    lines = stage(_get_distinct_lines(corpus)).rows
    near_duplicates = find_near_duplicate_lines(lines, max_edits, min_length)

    first_occurrences = lines.select("place", lit(False).alias("near"))
    line_flags = first_occurrences.unionByName(
        near_duplicates.select("place", lit(True).alias("near"))
    )
    line_numbers_by_doc = line_flags.groupBy("place.node").agg(
        collect_list(when(~col("near"), col("place.line_no"))).alias("firsts"),
        collect_set(when(col("near"), col("place.line_no"))).alias("near"),
    )
    texts = corpus.rows.select(
        "node", "doc.doc_id", sanitize_text("doc.text").alias("text")
    )
    deduplicated = bind(split("text", "\n"), _rebuild_deduplicated_text)
    return texts.join(line_numbers_by_doc, "node", "left").select(
        "doc_id", inline_outer(deduplicated)
    )


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return at least one ``place, earlier, distance`` row per near duplicate of an earlier line.

    ``lines`` must contain distinct ``line`` values, each with a ``line_id`` and a ``place`` that
    defines its order in the corpus.
    """
    hits = stage(_find_segment_hits(lines, max_edits, min_length))
    signatures = bind(
        to_code_points(col("line")),
        lambda code_points: _build_line_signatures(code_points, max_edits),
    )
    candidate_lines = stage(
        bloom_join(lines, hits.rows, "line_id", hits.count).select(
            "place", "line", "keys", inline_outer(signatures)
        )
    ).rows
    bucket_entries = (
        candidate_lines.select(
            "place", "sketch", "projections", explode("keys").alias("key")
        )
        .select("place", "sketch", "key", posexplode("projections"))
        .select(xxhash64("key", "pos", "col").alias("bucket"), "place", "sketch")
    )
    other_entries = bucket_entries.select(
        "bucket", struct("place", "sketch").alias("other")
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        sketch_filter = _may_be_within_distance(
            col("sketch"), col("other.sketch"), max_edits
        )
        filtered_pairs = pairs.filter(
            (col("other.place") < col("place")) & sketch_filter
        )
        candidates = stage(
            filtered_pairs.select(
                "place", col("other.place").alias("earlier")
            ).distinct()
        )
        return stage(_within_edits(candidates.rows, candidate_lines, max_edits)).rows

    earliest_per_bucket = other_entries.groupBy("bucket").agg(
        F.min("other").alias("other")
    )
    initial_matches = verify_pairs(
        lookup(bucket_entries, earliest_per_bucket, "bucket", "inner")
    )
    unmatched = bucket_entries.join(initial_matches, "place", "left_anti")
    return initial_matches.unionByName(
        verify_pairs(unmatched.join(other_entries, "bucket"))
    )


def _get_distinct_lines(corpus: Corpus) -> DataFrame:
    """Return distinct lines that contain a word, with their first occurrence as ``place``."""
    exploded_lines = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    lines = corpus.texts.select("node", exploded_lines).filter(
        col("line").rlike(WORD_PATTERN)
    )
    distinct_lines = lines.groupBy("line").agg(
        F.min(struct("node", "line_no")).alias("place")
    )
    return distinct_lines.withColumn("line_id", monotonically_increasing_id())


def _find_segment_hits(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return ``line_id, keys``: the segment keys on which each line matches another line.

    Both the probe side and the index side of each match are included.
    """
    segments = range(max_edits + 1)
    # Each UTF-8 substring scans the whole line; with fixed-width UTF-32 it is just a copy.
    utf32_line = explode_outer(array(encode("line", "UTF-32"))).alias("wide")
    indexed_length = expr("octet_length(wide) div 4 - shorter_by")
    segment_start, segment_end = (
        floor(indexed_length * (col("segment") + n) / len(segments)) for n in (0, 1)
    )
    byte_start = 4 * (segment_start + col("shift")) + 1
    byte_length = 4 * (segment_end - segment_start)
    key = xxhash64(
        indexed_length,
        "segment",
        substring("wide", byte_start.cast("int"), byte_length.cast("int")),
    )

    def build_segment_keys(segment_specs: list[tuple[int, int, int]]) -> DataFrame:
        exploded_specs = inline_outer(
            array(*(struct(*map(lit, spec)) for spec in segment_specs))
        )
        return (
            lines.select("line_id", utf32_line)
            .select(
                "line_id",
                "wide",
                exploded_specs.alias("shorter_by", "segment", "shift"),
            )
            .filter(indexed_length >= min_length)
            .select("line_id", key.alias("key"))
        )

    # At least one matching segment has no more edits than segments before it, and likewise after
    # it. This bounds its shift from both ends.
    probes = build_segment_keys(
        [
            (shorter_by, segment, shift)
            for shorter_by in range(max_edits + 1)
            for segment in segments
            for shift in range(-segment, segment + 1)
            if abs(shift - shorter_by) <= max_edits - segment
        ]
    )
    index = build_segment_keys([(0, segment, 0) for segment in segments])
    index_keys = index.groupBy("key").agg(
        when(count("*") == 1, F.min("line_id")).alias("sole")
    )
    hits = lookup(probes, index_keys, "key", "inner", keys_like=index)
    non_self_hits = hits.filter(~col("sole").eqNullSafe(col("line_id")))
    matched_lines = non_self_hits.select(
        "key", explode(array("line_id", "sole")).alias("line_id")
    ).dropna()
    return matched_lines.groupBy("line_id").agg(collect_set("key").alias("keys"))


def _build_line_signatures(code_points: Column, max_edits: int) -> Column:
    """Build a line's ``sketch`` and its ``projections`` onto disjoint subsets of the alphabet.

    An edit affects at most two subsets, so near duplicates share at least one projection. The
    sketch holds the line length and parity bitmaps of the hashed character and bigram counts.
    """
    n_subsets = 2 * max_edits + 1
    zero, one = (lit(value).cast("long") for value in (0, 1))

    def hash_projection(subset: int) -> Column:
        return xxhash64(F.filter(code_points, lambda code: code % n_subsets == subset))

    def toggle_bit(bitmap: Column, bit: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", one, bit))

    bigram_hashes = transform(
        code_points, lambda code, i: F.hash(code, get(code_points, i + 1))
    )
    sketch = struct(
        size(code_points).alias("length"),
        aggregate(code_points, zero, toggle_bit).alias("singles"),
        aggregate(bigram_hashes, zero, toggle_bit).alias("pairs"),
    )
    projections = array(*map(hash_projection, range(n_subsets)))
    return array(struct(projections.alias("projections"), sketch.alias("sketch")))


def _may_be_within_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check from their sketches whether two lines could be within ``max_edits`` edits.

    A substitution changes up to two character counts and four bigram counts; an insertion or
    deletion changes one fewer of each.
    """
    length_diff = F.abs(left["length"] - right["length"])
    char_diff, bigram_diff = (
        bit_count(left[name].bitwiseXOR(right[name])) for name in ("singles", "pairs")
    )
    return (char_diff + length_diff <= 2 * max_edits) & (
        bigram_diff + length_diff <= 4 * max_edits
    )


def _within_edits(candidates: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    texts = lines.select("place", "line")
    candidates_with_text = candidates.join(texts, "place")
    line_pairs = lookup(
        candidates_with_text,
        texts.toDF("earlier", "earlier_line"),
        "earlier",
        keys_like=candidates,
    )
    distance = banded_edit_distance(col("line"), col("earlier_line"), max_edits)
    pair_distances = line_pairs.select(
        "place", "earlier", explode_outer(array(distance)).alias("distance")
    )
    return pair_distances.filter(isnotnull("distance"))


def _rebuild_deduplicated_text(lines: Column) -> Column:
    """Rebuild a document's text and counts from the line numbers in ``firsts`` and ``near``."""
    first_occurrences, near_duplicates = (
        coalesce(name, array()) for name in ("firsts", "near")
    )
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )

    def build_result(blank_indices: Column) -> Column:
        keep_indices = sort_array(
            concat(array_except(first_occurrences, near_duplicates), blank_indices)
        )
        n_lines = size(lines) - size(blank_indices)
        return struct(
            array_join(transform(keep_indices, lambda i: lines[i]), "\n").alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - size(first_occurrences)).cast("long").alias("n_exact_removed"),
            size(near_duplicates).cast("long").alias("n_near_removed"),
        )

    return array(bind(blank_indices, build_result))
