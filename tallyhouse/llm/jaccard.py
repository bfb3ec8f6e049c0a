"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Based on Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Similar sets differ in only a few shingles. If the shingle universe is partitioned into more
segments than there are differences, at least one segment matches exactly. With half as many
segments, at least one matches within a single deletion.

1. Screening counts the segments each set shares with any other set. Sets that share too few
   cannot have a match, which prunes most of the corpus.
2. The remaining sets are indexed by their segments and those segments' one-deletion neighborhoods.
   Each set probes the cheapest posting lists, and candidate pairs are verified against the texts.
3. In a large near-duplicate cluster, even the cheapest posting lists are long. These sets fall back
   to prefix filtering (one shingle per segment) and skip sets already in the same component.

The connected components are exact, without enumerating every edge within a large cluster.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from tallyhouse.llm import bloom
from tallyhouse.llm.arrays import counts_to_bounds
from tallyhouse.llm.collisions import process_key_collisions
from tallyhouse.llm.corpus import Corpus, bloom_join
from tallyhouse.llm.segments import (
    INDEX_DTYPE,
    SCREENING_DTYPE,
    SKETCH_WORDS,
    JaccardThreshold,
    count_shared,
    build_index_entries,
    compute_parity_sketches,
    find_probe_hits,
    build_screening_entries,
    build_shingle_sets,
)
from tallyhouse.llm.staging import stage
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import WriteResult

# Posting lists longer than this are not scanned; sets that need them fall back to step 3.
MAX_LIST = 16
CROWDED_COST = 1 << 32
# Conservative estimate of text bytes per shingle, used only to size shuffles.
BYTES_PER_SHINGLE = 6
HITS = "node long, home boolean, spare int, segment int, splittable boolean, level byte, partner long"


def find_near_duplicate_components(
    docs_df: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    max_list: int = MAX_LIST,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size, kept`` for every row.

    Each document is represented by its set of ASCII-lowercased ``width``-word shingles; a shorter
    document has a single shingle. Two documents share an edge if their Jaccard similarity is at
    least ``threshold``. ``component_id`` is the smallest ID in the connected component, and the
    earliest row of each component is marked ``kept``. A text that is null or has no words has no
    shingles and matches nothing, not even other such texts. Other duplicate rows match each other.
    """
    corpus = Corpus(docs_df)
    sizes_df, components_df = _find_components(
        corpus, _build_similarity(threshold, width), max_list
    )
    labeled_df = corpus.ids.join(sizes_df, "node", "left").join(
        components_df, "node", "left"
    )
    labeled_df = labeled_df.withColumn("component", coalesce("component", "node"))
    return corpus.with_doc_id(labeled_df, "component", "component_id").select(
        "doc_id",
        coalesce("size", lit(0)).cast("long").alias("n_shingles"),
        "component_id",
        coalesce("component_size", lit(1)).alias("component_size"),
        (col("component") == col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return the input rows that ``find_near_duplicate_components`` marks as ``kept``."""
    corpus = Corpus(docs_df)
    _, components_df = _find_components(
        corpus, _build_similarity(threshold, width), MAX_LIST
    )
    return corpus.without(
        stage(components_df.filter("node != component").select("node"))
    )


def _build_similarity(threshold: float, width: int) -> JaccardThreshold:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    return JaccardThreshold(Fraction(threshold).limit_denominator(10_000), width)


def _find_components(
    corpus: Corpus, similarity: JaccardThreshold, max_list: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``node, size`` for non-empty sets, and the connected components of nodes with an edge."""
    screened = stage(
        _screen_candidates(corpus, similarity), suspects=count_if("suspect")
    )
    candidate_nodes_df = screened.rows.filter("suspect").select("node")
    candidates_df = bloom_join(
        corpus.texts, candidate_nodes_df, "node", screened.metrics["suspects"]
    )
    distinct_texts, duplicate_edges_df = _deduplicate_texts(candidates_df)

    probes = stage(
        _allocate_probes(distinct_texts, similarity, max_list),
        crowded=count_if("crowded"),
    )
    pairs_df = probes.rows.filter("NOT crowded").select(
        "node", explode("partners").alias("partner")
    )
    edges_df = _verified(pairs_df, distinct_texts.rows, similarity)
    if probes.metrics["crowded"]:
        fallback_df = distinct_texts.rows.join(
            probes.rows.filter("crowded"), "node", "left_semi"
        )
        prefixes_df = _build_prefix_tokens(fallback_df, distinct_texts.rows, similarity)
        edges_df = edges_df.union(
            _link_similar_sets(prefixes_df, distinct_texts.rows, similarity)
        )
    return screened.rows.select("node", "size"), connected_components(
        edges_df.union(duplicate_edges_df)
    )


def _screen_candidates(corpus: Corpus, similarity: JaccardThreshold) -> DataFrame:
    """Return ``node, size, suspect``, flagging sets that share enough segments to be candidates."""

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for sets in build_shingle_sets(batches, similarity.width):
            yield from build_screening_entries(sets, similarity)

    shared_counts_df = process_key_collisions(
        corpus.texts,
        build_entries,
        SCREENING_DTYPE,
        count_shared,
        "node long, size int, home boolean, excess long",
        expected_entries=corpus.text_bytes // BYTES_PER_SHINGLE,
        crowd=1,
    )
    home_excess, non_home_excess = (
        F.sum(when(col("home") == is_home, col("excess")).otherwise(0))
        for is_home in (True, False)
    )
    return shared_counts_df.groupBy("node", "size").agg(
        (greatest(home_excess, non_home_excess) > 0).alias("suspect")
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[WriteResult, DataFrame]:
    """Return the earliest row per distinct text, and edges linking its duplicates to it."""
    hashed_df = stage(texts.withColumn("digest", unhex(sha2("text", 256)))).rows
    canonical_df = stage(
        hashed_df.groupBy("digest").agg(F.min("node").alias("partner"))
    ).rows
    distinct_df = hashed_df.join(
        canonical_df.select(col("partner").alias("node")), "node", "left_semi"
    )
    edges_df = lookup(
        hashed_df.select("node", "digest"), canonical_df, "digest"
    ).select("node", "partner")
    return (
        stage(distinct_df.drop("digest"), bytes=F.sum(octet_length("text"))),
        edges_df,
    )


def _allocate_probes(
    texts: WriteResult, similarity: JaccardThreshold, max_list: int
) -> DataFrame:
    """Select the cheapest sufficient probes for each set and return ``node, partners, crowded``."""

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for sets in build_shingle_sets(batches, similarity.width):
            yield from build_index_entries(sets, similarity)

    hits_df = process_key_collisions(
        texts.rows,
        build_entries,
        INDEX_DTYPE,
        lambda bucket: find_probe_hits(bucket, similarity),
        HITS,
        expected_entries=2 * (texts.metrics["bytes"] or 0) // BYTES_PER_SHINGLE,
        crowd=max_list,
    )

    def get_cost(level: int) -> Column:
        hit_cost = when(isnull("partner"), CROWDED_COST).otherwise(1)
        return F.sum(when(col("level") == level, hit_cost).otherwise(0))

    def build_probe(level: int, cost: Column) -> Column:
        candidates = collect_list(when(col("level") == level, col("partner")))
        return struct(
            lit(level).alias("level"), cost.alias("cost"), candidates.alias("partners")
        )

    # A segment's level 2 probe requires its level 1 probe, so it must never rank as cheaper.
    segment_probes = array(
        build_probe(1, get_cost(1)), build_probe(2, greatest(get_cost(1), get_cost(2)))
    )
    probes_df = (
        hits_df.repartition("node")
        .groupBy("node", "home", "spare", "segment", "splittable")
        .agg(segment_probes.alias("steps"))
        .select("node", "home", "spare", "segment", "splittable", inline("steps"))
        .filter("level = 1 OR splittable")
    )
    # Probes with no hits have no row here. They cost nothing, so only probes with hits are skipped.
    cost_desc_window = Window.partitionBy("node", "home").orderBy(
        desc("cost"), "segment", desc("level")
    )
    selected_df = probes_df.withColumn(
        "rank", row_number().over(cost_desc_window)
    ).filter("rank > spare")
    return selected_df.groupBy("node").agg(
        array_distinct(flatten(collect_set("partners"))).alias("partners"),
        (F.max("cost") >= CROWDED_COST).alias("crowded"),
    )


def _build_prefix_tokens(
    crowded: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``node, size, sketch, token, remaining`` for each shingle in a set's prefix.

    The prefix holds the shingles that could be the first one shared by a matching pair. Shingles
    are ordered by ascending document frequency in ``crowded``, starting at zero. ``remaining`` is
    the suffix length including this shingle, an upper bound on the overlap with any set that
    shares no earlier shingle.
    """

    def build_set_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sets in build_shingle_sets(batches, similarity.width):
            tokens = pa.ListArray.from_arrays(
                counts_to_bounds(sets.sizes), sets.tokens.view(np.int64)
            )
            sketches = pa.array(list(compute_parity_sketches(sets)))
            columns = {
                "node": sets.nodes,
                "size": sets.sizes,
                "sketch": sketches,
                "tokens": tokens,
            }
            yield pa.record_batch(columns)

    def build_postings(df: DataFrame) -> DataFrame:
        schema = "node long, size long, sketch array<long>, tokens array<long>"
        sets_df = df.mapInArrow(build_set_batches, schema)
        return sets_df.select(
            "node", "size", "sketch", explode("tokens").alias("token")
        )

    doc_freqs = stage(build_postings(crowded).groupBy("token").count())
    candidates_df, _ = bloom.build_key_filter(
        doc_freqs.rows, "token", doc_freqs.count
    ).split(build_postings(texts), "token")
    grouped_by_set = candidates_df.groupBy("node", "size", "sketch")
    candidate_sets = stage(grouped_by_set.agg(collect_list("token").alias("tokens")))
    tokens_df = candidate_sets.rows.select("node", explode("tokens").alias("token"))
    freq_desc_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    ranked_df = lookup(tokens_df, doc_freqs.rows, "token", "inner").select(
        "node",
        "token",
        row_number().over(freq_desc_window).cast("long").alias("remaining"),
    )
    is_in_prefix = similarity.reached(col("remaining"), col("size"), col("remaining"))
    return stage(
        ranked_df.join(candidate_sets.rows.drop("tokens"), "node").filter(is_in_prefix)
    ).rows


def _link_similar_sets(
    prefixes_df: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return enough edges to put each set in the same component as all of its matches.

    Each set is first compared with the most representative set of each posting list it probes,
    which connects most of a cluster. It is then compared only with list members in other components.
    """
    remaining = col("remaining")
    size = col("size")
    index_df = prefixes_df.filter(similarity.reached(remaining, size, size))
    member = struct(
        (size - remaining).alias("rarities"), "node", "size", "remaining", "sketch"
    )

    def filter_and_verify(pairs: DataFrame) -> DataFrame:
        other = col("member")
        hamming_distance = sum(
            bit_count(col("sketch")[word_idx].bitwiseXOR(other["sketch"][word_idx]))
            for word_idx in range(SKETCH_WORDS)
        )
        max_overlap = least(
            remaining, other["remaining"], (size + other["size"] - hamming_distance) / 2
        )
        filtered_df = pairs.filter(similarity.reached(max_overlap, size, other["size"]))
        candidates_df = filtered_df.select(
            "node", other["node"].alias("partner")
        ).filter("node != partner")
        return _verified(stage(candidates_df.distinct()).rows, texts, similarity)

    representatives_df = index_df.groupBy("token").agg(F.min(member).alias("member"))
    components_df = connected_components(
        filter_and_verify(lookup(prefixes_df, representatives_df, "token", "inner"))
    )
    components_df = stage(components_df.select("node", "component")).rows

    def add_component(df: DataFrame) -> DataFrame:
        component_id = coalesce("component", "node")
        return df.join(components_df, "node", "left").withColumn(
            "component", component_id
        )

    members_df = (
        add_component(index_df)
        .select("token", "component", member)
        .toDF("token", "apart", "member")
    )
    groups_df = members_df.groupBy("token", "apart").agg(
        F.min("member.size").alias("smallest")
    )
    cross_component_df = lookup(
        add_component(prefixes_df), groups_df, "token", "inner", keys_like=prefixes_df
    ).filter(
        (col("apart") != col("component"))
        & (col("smallest") <= size)
        & similarity.reached(remaining, size, col("smallest"))
    )
    pairs = cross_component_df.join(members_df, ["token", "apart"]).filter(
        col("member.size") <= size
    )
    return components_df.union(filter_and_verify(pairs))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the ``node, partner`` pairs that meet the threshold, comparing words rather than hashes."""

    def extract_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        # On bytes, lower() and split() only handle ASCII letters and whitespace.
        words = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[offset:] for offset in range(similarity.width)))) or {
            tuple(words)
        }

    def is_similar(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
        left_set = extract_shingles(left_text)
        right_set = extract_shingles(right_text)
        return similarity.reached(
            len(left_set & right_set), len(left_set), len(right_set)
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = pa.array(
                map(is_similar, batch["text"], batch["partner_text"]), pa.bool_()
            )
            yield batch.select(["node", "partner"]).filter(match_mask)

    left_texts_df = pairs.join(texts, "node")
    text_pairs_df = lookup(
        left_texts_df, texts.toDF("partner", "partner_text"), "partner", keys_like=pairs
    )
    return stage(
        text_pairs_df.mapInArrow(verify_batches, "node long, partner long")
    ).rows
