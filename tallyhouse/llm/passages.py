"""Detect and remove passages that are exact or near duplicates of passages in earlier documents.

The index follows Peng et al., "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). For a given hash function, a compact window represents all the
subsequences of a text that share a min-hash.

1. Link each window to the earliest window in the corpus with the same min-hash, so a passage that
   occurs in a million documents produces only a million links.
2. Use an interval join to find the ranges covered by linked windows under enough hash functions.
3. Verify these candidates, shingle by shingle, against every document they link to.
4. This resolves most duplicates, but misses those that collide under too few hash functions or link
   only to older fragments of the passage. To find them, index every shingle and verify each
   remaining candidate against the earlier documents that contain its rarest shingles, until it is
   confirmed or no documents remain.

Min-hashing is therefore only an optimization and does not affect recall.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import bloom
from tallyhouse.llm.arrays import (
    counts_to_bounds,
    flatten_to_bytes,
    hash_shingles,
    get_parent_indices,
    get_local_positions,
    concat_ranges,
    build_records,
    get_run_lengths,
    find_run_starts,
    slice_batches,
    rebatch_by_key,
)
from tallyhouse.llm.collisions import build_entry_dtype, process_key_collisions
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    sanitize_text,
)
from tallyhouse.llm.staging import StageFunction, interim_tables, stage
from tallyhouse.llm.windows import (
    WINDOW_DTYPE,
    build_range_bitmask,
    build_compact_windows,
    compute_coverage,
    find_covering_passages,
    build_source_bitmasks,
    compute_min_overlap,
    find_uncovered_gaps,
    mark_candidate_passages,
    find_similar_passages,
)
from tallyhouse.operators.columns import stack
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.sizing import fits_broadcast, get_shuffle_partitions
from tallyhouse.sources.scratch import WriteResult

# Conservative estimate of the text size per shingle, used only to size shuffles.
BYTES_PER_SHINGLE = 6
# Bytes of text per slice, small enough for the hashes to fit in the CPU cache.
TEXT_PER_SLICE = 1 << 18
# Hot key threshold: a min-hash with more windows than this is spread across tasks.
CROWD = 64
# Maximum entries per shingle to rank locally, provided they all land in the same bucket.
RANKED_AT_ONCE = 10_000
SHARED = "key long, node long, centre long, back long, count long, source long, source_centre long"
MATCHES = "node long, source long, shift long, first long, end long, similarity double"
PROBES = "node long, key long, earlier long, first long, end long, ours binary"
PAIRS = (
    "node long, first long, key long, ours binary, "
    "source long, low long, theirs binary, wanted binary"
)
SHINGLES = build_entry_dtype(node="i8", at="i4")
# The full shingle index is built in this many sequential passes to reduce peak disk usage.
INDEX_PARTS = 2
# Number of sources tried per shingle in the first round, and its growth factor per round.
FIRST_REACH, REACH_GROWTH = 4, 32
# Up to this many pairs are cheaper to compare in one round than in several.
FEW_PAIRS = 60_000
PAIRS_PER_SLICE = 256
# A key's probes and sources are joined in tiles. Each source in a tile gets a bit of a 64-bit mask.
PROBES_PER_TILE, SOURCES_PER_TILE = 128, 64
TILE_ROWS_PER_SLICE = 1024
# Number of adjacent gaps sent to the same task, and the size of each task's comparison cache.
GAPS_IN_A_ROW, REMEMBERED = 16, 256


@dataclass(frozen=True)
class PassageMatchConfig:
    """A duplicate is ``min_words`` words whose ``width``-word shingles meet the ``threshold``."""

    min_words: int = 50
    width: int = 5
    threshold: float = 0.75
    hashes: int = 8

    def __post_init__(self):
        if not (0 < self.width <= self.min_words < 1 << 16 and 0 < self.threshold <= 1):
            raise ValueError(
                "Needs 0 < width <= min_words < 65536 and 0 < threshold <= 1."
            )

    @property
    def span(self) -> int:
        """Number of shingles in the shortest duplicate passage."""
        return self.min_words - self.width + 1

    @property
    def ratio(self) -> Fraction:
        """Similarity threshold as a fraction, to avoid floating-point error."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def overlap(self) -> int:
        return compute_min_overlap(self.span, self.ratio)

    @property
    def margin(self) -> int:
        """Shingles of context needed on each side of a shingle to tell if it is in a duplicate."""
        return self.span + max(self.span, 2 * (self.span - self.overlap))


def remove_duplicate_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id, text, n_removed_words, passages, source_doc_ids, times_copied`` for every row.
    The earliest document keeps the passage, and its ``times_copied`` counts the passages attributed
    to it. Each passage has ``start, end`` (zero-based word offsets, end exclusive),
    ``source_doc_id, source_start`` and ``similarity``; passages may overlap.

    Duplicates within a document are not removed. Null text becomes an empty string, and text
    shorter than ``min_words`` is unchanged. Among longer duplicate rows, one keeps its text.
    """
    corpus = Corpus(docs)
    matches = _find_matches(corpus, config)
    passage = struct(
        col("first").alias("start"),
        (col("end") + config.width - 1).alias("end"),
        "source_doc_id",
        (col("first") + col("shift")).alias("source_start"),
        "similarity",
    )
    matches_by_node = corpus.with_doc_id(matches, "source", "source_doc_id").groupBy(
        "node"
    )
    copy_counts = matches.groupBy(col("source").alias("node")).agg(
        F.count("*").alias("times_copied")
    )
    annotated_docs = (
        corpus.rows.select(
            "node", "doc.doc_id", sanitize_text("doc.text").alias("text")
        )
        .join(
            matches_by_node.agg(sort_array(collect_set(passage)).alias("passages")),
            "node",
            "left",
        )
        .join(copy_counts, "node", "left")
        .withColumn("passages", coalesce("passages", array()))
    )
    return annotated_docs.select(
        "doc_id",
        inline_outer(array(_remove_passages(col("text"), col("passages")))),
        "passages",
        sort_array(array_distinct("passages.source_doc_id")).alias("source_doc_ids"),
        coalesce("times_copied", lit(0)).alias("times_copied"),
    )


def _find_matches(corpus: Corpus, config: PassageMatchConfig) -> DataFrame:
    """Return ``MATCHES``: shingles ``first`` to ``end`` occur in ``source`` offset by ``shift``."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in slice_batches(batches, TEXT_PER_SLICE):
            shingles = hash_shingles(chunk["text"], config.width)
            yield build_compact_windows(
                chunk["node"].to_numpy(), *shingles, config.span, config.hashes
            )

    expected_entries = (
        corpus.text_bytes // BYTES_PER_SHINGLE * 2 * config.hashes // (config.span + 1)
    )
    with interim_tables() as stage_interim:
        links = _link_to_earliest_windows(
            corpus.texts, generate_windows, expected_entries, stage_interim
        )
        candidates = stage_interim(_find_candidate_intervals(links, config))
        fingerprints = stage_interim(
            _compute_fingerprints(corpus, candidates, ["node", "source"], config)
        )
        verified_matches = stage(
            _verified(candidates.rows, fingerprints.rows, config)
        ).rows
    with interim_tables() as stage_interim:
        postings = _build_shingle_postings(
            corpus.texts, corpus.text_bytes, config, stage_interim
        )
        return _complete_matches(
            corpus, verified_matches, postings, config, stage_interim
        )


def _link_to_earliest_windows(
    rows: DataFrame,
    windows: Callable,
    expected_entries: int,
    stage_interim: StageFunction,
) -> DataFrame:
    """Return ``node, first, count, source, shift`` for each window whose key occurred earlier."""
    collisions = process_key_collisions(
        rows,
        windows,
        WINDOW_DTYPE,
        _match_earliest_in_bucket,
        SHARED,
        expected_entries=expected_entries,
        crowd=CROWD,
    )
    colliding_windows = stage_interim(collisions).rows
    position = struct("node", "centre")
    is_later = expr("source != node OR source_centre != centre")
    # Hot keys were spread across buckets, so reduce the per-bucket earliest windows to one per key.
    hot_windows = colliding_windows.filter("key IS NOT NULL")
    earliest = stage_interim(
        hot_windows.filter(~is_later)
        .groupBy("key")
        .agg(F.min(position).alias("earliest"))
    )
    relinked = lookup(hot_windows, earliest.rows, "key").withColumns(
        {"source": col("earliest.node"), "source_centre": col("earliest.centre")}
    )
    return (
        stack([colliding_windows.filter("key IS NULL"), relinked])
        .filter(is_later)
        .selectExpr(
            "node",
            "centre - back AS first",
            "count",
            "source",
            "source_centre - centre AS shift",
        )
    )


def _filter_colliding_entries(bucket: np.ndarray, position_field: str) -> np.ndarray:
    """Return entries with a duplicate or hot key, sorted by key, node and ``position_field``."""
    keys = bucket["key"]
    is_colliding = bucket["crowded"].copy()
    same_key = keys[1:] == keys[:-1]
    is_colliding[1:] |= same_key
    is_colliding[:-1] |= same_key
    entries = bucket.compress(is_colliding)
    # Two sorts on packed pairs of small integers are much faster than one three-column sort.
    node_ranks = np.unique(entries["node"], return_inverse=True)[1]
    position_order = np.argsort(node_ranks << 32 | entries[position_field])
    keys = get_parent_indices(np.append(find_run_starts(entries["key"]), len(entries)))
    key_order = (
        np.sort(keys[position_order] << 32 | np.arange(len(entries))) & 0xFFFFFFFF
    )
    return entries.take(position_order[key_order])


def _match_earliest_in_bucket(bucket: np.ndarray) -> pa.Table:
    """Pair each colliding window with the bucket's earliest window for the same key.

    The output ``key`` is null except for hot keys.
    """
    entries = _filter_colliding_entries(bucket, "centre")
    key_starts = find_run_starts(entries["key"])
    earliest = entries.take(
        np.repeat(key_starts, get_run_lengths(key_starts, len(entries)))
    )
    columns = {name: entries[name] for name in ("node", "centre", "back", "count")}
    columns |= {"source": earliest["node"], "source_centre": earliest["centre"]}
    keys = pa.array(entries["key"].astype(np.int64), mask=~entries["crowded"])
    return pa.table(
        {"key": keys}
        | {name: values.astype(np.int64) for name, values in columns.items()}
    )


def _find_candidate_intervals(
    links: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return ``node, first, end, source, shift``: the shingle ranges to verify against a source.

    Windows from one hash function do not overlap, so the number of linked windows covering a range
    equals the number of hash functions under which its min-hash occurred earlier.
    """
    min_collisions = ceil(config.threshold * config.hashes)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            yield _merge_intervals(batch, min_collisions, config.span)

    links_by_node = links.repartition("node").sortWithinPartitions("node")
    schema = "node long, first long, end long, source long, shift long"
    return links_by_node.mapInArrow(merge_partition, schema).filter("source != node")


def _merge_intervals(
    links: pa.RecordBatch, min_collisions: int, span: int
) -> pa.RecordBatch:
    """Keep links covering a position with ``min_collisions`` or more, and merge adjacent ones.

    Links are merged only if they have the same document, source and shift.
    """
    node, first, count, source, shift = (column.to_numpy() for column in links.columns)
    bounds = np.append(find_run_starts(node), len(node))
    doc_idx = get_parent_indices(bounds)
    # Concatenate the documents into one coordinate space.
    doc_offsets = counts_to_bounds(np.maximum.reduceat(first + count, bounds[:-1]))
    global_start = doc_offsets[doc_idx] + first
    hit_prefix_sums = counts_to_bounds(
        compute_coverage(global_start, global_start + count, doc_offsets[-1])
        >= min_collisions
    )
    link_idx = np.flatnonzero(
        hit_prefix_sums[global_start + count] > hit_prefix_sums[global_start]
    )
    link_idx = link_idx[
        np.lexsort(
            [column[link_idx] for column in (count, first, shift, source, doc_idx)]
        )
    ]

    first, end = first[link_idx], (first + count + span - 1)[link_idx]
    cumulative_gaps = np.cumsum(first > np.roll(end, 1))
    run_starts = find_run_starts(
        doc_idx[link_idx], source[link_idx], shift[link_idx], cumulative_gaps
    )
    # Pad both ends, since a near duplicate may extend beyond its last matching min-hash.
    return pa.record_batch(
        {
            "node": node[link_idx[run_starts]],
            "first": np.maximum(first[run_starts] - span, 0),
            "end": np.maximum.reduceat(end, run_starts) + span,
            "source": source[link_idx[run_starts]],
            "shift": shift[link_idx[run_starts]],
        }
    )


def _compute_fingerprints(
    corpus: Corpus, links: WriteResult, node_cols: list[str], config: PassageMatchConfig
) -> DataFrame:
    """Return ``node, prints``: a four-byte fingerprint for each shingle of a text, in order.

    Includes the texts referenced by the ``node_cols`` of ``links``. They are selected with a Bloom
    filter to avoid shuffling text, so the result may contain a few false positives.
    """
    nodes = links.rows.select(explode(array(*node_cols)).alias("node"))
    texts, _ = bloom.build_key_filter(
        nodes, "node", links.count * len(node_cols)
    ).split(corpus.texts, "node")

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, TEXT_PER_SLICE):
            shingles, bounds = hash_shingles(chunk["text"], config.width)
            hashes_per_doc = np.split(shingles.astype(np.uint32), bounds[1:-1])
            fingerprints = pa.array(
                [hashes.tobytes() for hashes in hashes_per_doc], pa.binary()
            )
            yield pa.record_batch({"node": chunk["node"], "prints": fingerprints})

    return texts.mapInArrow(fingerprint_partition, "node long, prints binary")


def _verified(
    suspects: DataFrame, prints: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    threshold = config.ratio

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = [flatten_to_bytes(batch[name]) for name in ("ours", "theirs")]
            lengths = np.minimum(*(np.diff(bounds) // 4 for _, bounds in buffers))
            chunk_starts = find_run_starts(
                counts_to_bounds(lengths)[:-1] // (TEXT_PER_SLICE // BYTES_PER_SHINGLE)
            )
            for chunk in np.split(np.arange(batch.num_rows), chunk_starts[1:]):
                sizes = lengths[chunk]
                sequences = (
                    data.view(np.uint32)[concat_ranges(offsets[chunk] // 4, sizes)]
                    for data, offsets in buffers
                )
                pair_idx, starts, ends, similarities = find_similar_passages(
                    *sequences, counts_to_bounds(sizes), config.span, threshold
                )
                row_idx = chunk[pair_idx]
                first = batch["first"].to_numpy()[row_idx]
                match_columns = {
                    "first": first + starts,
                    "end": first + ends,
                    "similarity": similarities,
                }
                link_columns = {
                    name: batch[name].take(row_idx)
                    for name in ("node", "source", "shift")
                }
                yield pa.record_batch(link_columns | match_columns)

    first = col("first")
    end = col("end")
    shift = col("shift")

    def slice_fingerprints(start):
        return substring(
            "prints", (4 * start + 1).cast("int"), (4 * (end - first)).cast("int")
        )

    clamped = suspects.withColumn("first", greatest(first, -shift))
    with_query = (
        clamped.join(prints, "node")
        .withColumn("ours", slice_fingerprints(first))
        .drop("prints")
    )
    with_source = lookup(
        with_query, prints.toDF("source", "prints"), "source", keys_like=suspects
    )
    excerpts = with_source.withColumn("theirs", slice_fingerprints(first + shift)).drop(
        "prints"
    )
    return excerpts.mapInArrow(verify_partition, MATCHES)


def _build_shingle_postings(
    texts: DataFrame,
    text_bytes: int,
    config: PassageMatchConfig,
    stage_interim: StageFunction,
) -> DataFrame:
    """Build an inverted index of shared shingles with columns ``key, node, at, earlier, last``.

    ``at`` is the shingle's position and ``earlier`` is the number of earlier texts containing it.
    If a later text may contain the shingle, its first occurrence in a text also records the
    position of the ``last`` one.
    """

    def build_shard(shard_id: int) -> DataFrame:
        def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for chunk in slice_batches(batches, TEXT_PER_SLICE):
                keys, bounds = hash_shingles(chunk["text"], config.width)
                doc_idx = get_parent_indices(bounds)
                meets_min_length = np.diff(bounds) >= config.span
                selected = np.flatnonzero(
                    (keys % INDEX_PARTS == shard_id) & meets_min_length[doc_idx]
                )
                nodes = chunk["node"].to_numpy()[doc_idx[selected]]
                yield build_records(
                    SHINGLES,
                    key=keys[selected],
                    node=nodes,
                    at=selected - bounds[doc_idx[selected]],
                )

        expected_entries = text_bytes // BYTES_PER_SHINGLE // INDEX_PARTS
        schema = "key long, node long, at int, earlier long, last int"
        sizing_options = {
            "expected_entries": expected_entries,
            "crowd": CROWD,
            "room": RANKED_AT_ONCE,
        }
        return stage_interim(
            process_key_collisions(
                texts,
                generate_entries,
                SHINGLES,
                _rank_postings,
                schema,
                **sizing_options,
            )
        ).rows

    postings = stack([build_shard(shard_id) for shard_id in range(INDEX_PARTS)])
    hot_postings = postings.filter("earlier IS NULL").groupBy("key", "node")
    hot_postings = stage_interim(
        hot_postings.agg(sort_array(collect_list("at")).alias("positions"))
    )
    if not hot_postings.count:
        return postings
    ranked = (
        add_running_totals(hot_postings.rows, ["node"], {"place": lit(1)}, ["key"])
        .selectExpr(
            "*", "element_at(positions, -1) AS last", "posexplode(positions) AS (n, at)"
        )
        .selectExpr(
            "key", "node", "at", "place - 1 AS earlier", "if(n = 0, last, NULL) AS last"
        )
    )
    return stack([postings.filter("earlier IS NOT NULL"), stage_interim(ranked).rows])


def _rank_postings(bucket: np.ndarray) -> pa.Table:
    """Rank the postings of shingles that occur in multiple texts.

    ``earlier`` is null for hot keys, whose postings are not all in this bucket.
    """
    entries = _filter_colliding_entries(bucket, "at")
    doc_starts = find_run_starts(entries["key"], entries["node"])
    docs_per_key = get_run_lengths(
        find_run_starts(entries["key"][doc_starts]), len(doc_starts)
    )
    entries_per_doc = get_run_lengths(doc_starts, len(entries))
    is_hot_key = entries["crowded"].copy()
    last_positions = np.repeat(
        entries["at"][doc_starts + entries_per_doc - 1], entries_per_doc
    )
    earlier_count = np.repeat(get_local_positions(docs_per_key), entries_per_doc)
    has_later = earlier_count + 1 < np.repeat(
        np.repeat(docs_per_key, docs_per_key), entries_per_doc
    )
    is_source = (is_hot_key | has_later) & (get_local_positions(entries_per_doc) == 0)
    columns = {
        "key": entries["key"].astype(np.int64),
        "node": entries["node"].copy(),
        "at": entries["at"].copy(),
        "earlier": pa.array(earlier_count, mask=is_hot_key),
        "last": pa.array(last_positions, mask=~is_source),
    }
    return pa.table(columns).filter(is_hot_key | is_source | (earlier_count > 0))


def _complete_matches(
    corpus: Corpus,
    known_matches: DataFrame,
    postings: DataFrame,
    config: PassageMatchConfig,
    stage_interim: StageFunction,
) -> DataFrame:
    """Extend ``known_matches`` with matches for all duplicates they do not yet cover.

    The earliest documents containing a shingle are tried first, and the limit grows each round.
    Copies of a frequent passage match its first occurrence and drop out of the search before they
    would be compared with each other.
    """
    sources = postings.filter("last IS NOT NULL").toDF(
        "key", "source", "low", "place", "high"
    )
    pending_postings = postings.filter("earlier > 0")
    max_sources = FIRST_REACH
    while True:
        probes = stage_interim(
            _build_probes(pending_postings, known_matches, config),
            pairs=F.sum("earlier"),
            longest=F.max("earlier"),
        )
        if not probes.count:
            return known_matches
        if probes.metrics["pairs"] <= FEW_PAIRS:
            max_sources = probes.metrics["longest"]
        with interim_tables() as stage_for_round:
            tiles = _build_tiles(
                corpus, probes.rows, sources, max_sources, config, stage_for_round
            )
            new_matches = _verify_pairs(_screen_tiles(tiles, config), config)
            known_matches = known_matches.unionByName(
                stage(_filter_redundant_matches(known_matches, new_matches)).rows
            )
        if max_sources >= probes.metrics["longest"]:
            return known_matches
        pending_nodes = stage_interim(
            probes.rows.filter(col("earlier") > max_sources).select("node").distinct()
        )
        pending_postings = stage_interim(
            lookup(pending_postings, pending_nodes.rows, "node", "left_semi")
        ).rows
        max_sources *= REACH_GROWTH


def _build_probes(
    postings: DataFrame, known_matches: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return ``PROBES``: lookup keys that find every source for each gap in ``known_matches``.

    A gap runs from ``first`` to ``end``. ``ours`` holds the fingerprints of the span starting at
    ``first`` plus its margins, with 0 for shingles that no earlier document contains.
    """
    span = config.span
    overlap = config.overlap
    margin = config.margin

    def iter_doc_probes(node, position, key, earlier_count, end) -> Iterator[tuple]:
        is_match = earlier_count == 0
        keys, source_counts = np.zeros(
            (2, max(position.max(), end.max()) + span + margin), np.int64
        )
        keys[position[~is_match]], source_counts[position[~is_match]] = (
            key[~is_match],
            earlier_count[~is_match],
        )
        is_covered = compute_coverage(position[is_match], end[is_match], len(keys)) > 0
        fingerprints = np.append(np.zeros(margin, np.uint32), keys.astype(np.uint32))
        for first, stop, probe_positions in find_uncovered_gaps(
            keys, source_counts, is_covered, span, overlap
        ):
            query_bytes = fingerprints[first : first + span + 2 * margin].tobytes()
            yield from (
                (node[0], keys[i], source_counts[i], first, int(stop), query_bytes)
                for i in probe_positions
            )

    def find_docs_with_gaps(
        bounds, node, position, key, earlier_count, end
    ) -> np.ndarray:
        # Concatenate the documents with enough padding that no passage can span two of them.
        doc_offsets = counts_to_bounds(
            np.maximum.reduceat(np.maximum(position, end), bounds[:-1]) + 2 * span + 1
        )
        offset = np.repeat(doc_offsets[:-1], np.diff(bounds))
        is_match = earlier_count == 0
        is_shared = np.zeros(doc_offsets[-1], bool)
        is_shared[(offset + position)[~is_match]] = True
        is_covered = (
            compute_coverage(
                (offset + position)[is_match], (offset + end)[is_match], len(is_shared)
            )
            > 0
        )
        gaps = np.flatnonzero(
            mark_candidate_passages(is_shared, span, overlap) & ~is_covered
        )
        return np.flatnonzero(np.diff(np.searchsorted(gaps, doc_offsets)))

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            columns = [column.to_numpy() for column in batch.columns]
            bounds, probes = np.append(find_run_starts(columns[0]), batch.num_rows), []
            for doc_idx in find_docs_with_gaps(bounds, *columns):
                probes += iter_doc_probes(
                    *(
                        column[bounds[doc_idx] : bounds[doc_idx + 1]]
                        for column in columns
                    )
                )
            if probes:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*probes)],
                    _parse_field_names(PROBES),
                )

    combined = postings.selectExpr(
        "node", "bigint(at) AS at", "key", "earlier", "0L AS end"
    ).union(
        known_matches.selectExpr("node", "first", "0L AS key", "0L AS earlier", "end")
    )
    return (
        combined.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(generate_probes, PROBES)
    )


def _build_tiles(
    corpus: Corpus,
    probes: DataFrame,
    sources: DataFrame,
    max_sources: int,
    config: PassageMatchConfig,
    stage_interim: StageFunction,
) -> DataFrame:
    """Assign probes and source excerpts to tiles: ``tile, key, node, first, end, prints, slot``.

    A probe shares exactly one tile with each earlier document containing its key, up to
    ``max_sources``. This avoids shuffling the pairs and keeps a hot key from overloading one task.
    Probes have a ``slot`` of -1.
    """
    key_stats = probes.groupBy("key").agg(
        F.max("earlier").alias("needed"),
        F.ceil(F.count("*") / PROBES_PER_TILE).alias("shares"),
    )
    keys = stage_interim(key_stats)
    eligible_sources = sources.filter(col("place") < max_sources)
    if not fits_broadcast(keys.rows):
        prefiltered, _ = bloom.build_key_filter(keys.rows, "key", keys.count).split(
            eligible_sources, "key"
        )
        eligible_sources = stage_interim(prefiltered).rows
    selected_sources = stage_interim(
        lookup(eligible_sources, keys.rows, "key", "inner").filter("place < needed")
    )

    fingerprints = _compute_fingerprints(
        corpus, selected_sources, ["source"], config
    ).toDF("source", "prints")
    first = greatest(col("low") - config.margin, lit(0))
    end = col("high") + config.margin
    source_rows = selected_sources.rows.join(fingerprints, "source").select(
        "key",
        col("source").alias("node"),
        first.alias("first"),
        (end + 1).alias("end"),
        substring("prints", 4 * first + 1, 4 * (end + 1 - first)).alias("prints"),
        expr(f"place % {SOURCES_PER_TILE} AS slot"),
        expr(f"place DIV {SOURCES_PER_TILE} AS block"),
        expr("explode(sequence(0, shares - 1)) AS share"),
    )
    probe_rows = lookup(probes, keys.rows, "key").selectExpr(
        *("key", "node", "first", "end", "ours AS prints", "-1L AS slot"),
        f"explode(sequence(0, (least(earlier, {max_sources}) - 1) DIV {SOURCES_PER_TILE})) AS block",
        "pmod(xxhash64(node, first), shares) AS share",
    )
    tiled = source_rows.unionByName(probe_rows).withColumn(
        "tile", xxhash64("key", "block", "share")
    )
    return tiled.drop("block", "share")


def _screen_tiles(tiles: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return probe-source ``PAIRS``; the ``wanted`` bitmask marks shingles the source may cover."""

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = TILE_ROWS_PER_SLICE
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, batch.num_rows, chunk_size)
        )
        for chunk in rebatch_by_key(chunks, "tile"):
            yield from _iter_candidate_pairs(chunk, config)

    by_tile = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
    return by_tile.sortWithinPartitions("tile").mapInArrow(screen_partition, PAIRS)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, config: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from complete tiles, skipping those that overlap too little in all alignments."""
    span = config.span
    overlap = config.overlap
    margin = config.margin
    node, first, end, slot = (
        tiles[name].to_numpy() for name in ("node", "first", "end", "slot")
    )
    tile_idx = get_parent_indices(
        np.append(find_run_starts(tiles["tile"].to_numpy()), tiles.num_rows)
    )
    fingerprints, bounds = flatten_to_bytes(tiles["prints"])
    row_idx = get_parent_indices(bounds // 4)
    shingles = tile_idx[row_idx] << 32 | fingerprints.view(np.uint32)
    is_source = (slot >= 0)[row_idx]
    bitmasks, shared = build_source_bitmasks(
        shingles[~is_source], shingles[is_source], slot[row_idx[is_source]]
    )

    probes = np.flatnonzero(slot < 0)
    sources = np.flatnonzero(np.bincount(row_idx[is_source][shared]) >= overlap)
    low, high = (
        np.searchsorted(tile_idx[sources], tile_idx[probes], side)
        for side in ("left", "right")
    )
    pairs = np.stack(
        [
            get_parent_indices(counts_to_bounds(high - low)),
            sources[concat_ranges(low, high - low)],
        ]
    )
    pairs = pairs[:, node[pairs[1]] < node[probes[pairs[0]]]]
    bitmasks = bitmasks.reshape(-1, span + 2 * margin)
    offsets = np.arange(-margin, span + margin)
    in_gap = (offsets >= 0) & (offsets < (end - first)[probes, None])
    for start in range(0, pairs.shape[1], PAIRS_PER_SLICE):
        probe_idx, source_idx = pairs[:, start : start + PAIRS_PER_SLICE]
        in_source = (bitmasks[probe_idx] & 1 << slot[source_idx, None]) != 0
        is_candidate = (
            mark_candidate_passages(in_source.ravel(), span, overlap).reshape(
                in_source.shape
            )
            & in_gap[probe_idx]
        )
        selected = np.flatnonzero(is_candidate.any(axis=1))
        if len(selected):
            probe_rows = tiles.select(["node", "first", "key", "prints"]).take(
                probes[probe_idx[selected]]
            )
            source_rows = tiles.select(["node", "first", "prints"]).take(
                source_idx[selected]
            )
            masks = map(
                bytes, np.packbits(is_candidate[selected], axis=1, bitorder="little")
            )
            yield pa.record_batch(
                [*probe_rows.columns, *source_rows.columns, pa.array(masks)],
                _parse_field_names(PAIRS),
            )


def _verify_pairs(pairs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Verify the candidate ``pairs`` and return the ``MATCHES`` that cover their gaps."""
    span = config.span
    margin = config.margin
    threshold = config.ratio

    def compare_excerpts(
        query_bytes: bytes, source_bytes: bytes, key: int, target_mask: int
    ) -> list[tuple]:
        sequences = np.frombuffer(query_bytes, np.uint32), np.frombuffer(
            source_bytes, np.uint32
        )
        return list(
            find_covering_passages(
                *sequences, key & 0xFFFFFFFF, target_mask, span, threshold
            )
        )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache results, since repetitive text triggers the same comparison many times.
        cached_compare = lru_cache(REMEMBERED)(compare_excerpts)
        current_gap = None
        covered_mask = 0
        for batch in batches:
            rows, matches = zip(*(column.to_pylist() for column in batch.columns)), []
            for (
                node,
                first,
                key,
                query_bytes,
                source,
                source_start,
                source_bytes,
                target_mask,
            ) in rows:
                # Rows are sorted by gap, so each source only checks what earlier ones left uncovered.
                if current_gap != (node, first):
                    current_gap, covered_mask = (node, first), 0
                if (
                    uncovered_mask := int.from_bytes(target_mask, "little")
                    & ~covered_mask
                ):
                    query_start = first - margin
                    for shift, start, end, similarity in cached_compare(
                        query_bytes, source_bytes, key, uncovered_mask
                    ):
                        covered_mask |= build_range_bitmask(start, end)
                        alignment = (
                            source_start + shift - query_start,
                            query_start + start,
                            query_start + end,
                        )
                        matches.append((node, source, *alignment, similarity))
            if matches:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*matches)],
                    _parse_field_names(MATCHES),
                )

    gap_group = expr(f"first DIV {GAPS_IN_A_ROW * span}")
    by_gap = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "node", gap_group
    )
    return by_gap.sortWithinPartitions("node", "first", "source", "key").mapInArrow(
        verify_partition, MATCHES
    )


def _parse_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _filter_redundant_matches(
    known_matches: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Keep ``new_matches`` that add coverage beyond ``known_matches`` and earlier sources."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            node, first, end = (
                batch[name].to_numpy() for name in ("node", "first", "end")
            )
            bounds = np.append(find_run_starts(node), len(node))
            doc_offsets = counts_to_bounds(np.maximum.reduceat(end, bounds[:-1]))
            offset = doc_offsets[get_parent_indices(bounds)]
            is_covered = np.zeros(doc_offsets[-1], bool)
            adds_coverage = []
            for low, high, is_new in zip(
                offset + first, offset + end, batch["is_new"].to_pylist()
            ):
                adds_coverage.append(is_new and not is_covered[low:high].all())
                is_covered[low:high] = True
            yield batch.filter(adds_coverage).drop_columns("is_new")

    combined = known_matches.withColumn("is_new", lit(False)).union(
        new_matches.withColumn("is_new", lit(True))
    )
    sorted_matches = combined.repartition("node").sortWithinPartitions(
        "node", "is_new", "source", "first", desc("end"), desc("similarity"), "shift"
    )
    return sorted_matches.mapInArrow(filter_partition, MATCHES)


def _remove_passages(text: Column, passages: Column) -> Column:
    """Remove the sorted ``passages`` and their trailing whitespace from ``text``.

    Returns a struct of ``text, n_removed_words``.
    """

    def build_result(cleaned_text: Column, removed_count: Column) -> Column:
        return struct(
            cleaned_text.alias("text"),
            removed_count.cast("long").alias("n_removed_words"),
        )

    def build_interval(start: Column, end: Column) -> Column:
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def subtract_passage(intervals: Column, passage: Column) -> Column:
        """Subtract ``passage`` from the retained intervals. Only the last one can overlap it."""
        last = element_at(intervals, -1)
        preceding = F.slice(intervals, 1, size(intervals) - 1)
        with_prefix = array_append(
            preceding, build_interval(last["start"], passage["start"])
        )
        finalized = when(passage["start"] > last["start"], with_prefix).otherwise(
            preceding
        )
        return array_append(
            finalized,
            build_interval(greatest(last["start"], passage["end"]), last["end"]),
        )

    def rebuild_text(words: Column) -> Column:
        def join_words(retained_words: Column) -> Column:
            leading_whitespace = regexp_extract(text, f"^{WHITESPACE_PATTERN}", 0)
            body = array_join(retained_words, "")
            return build_result(
                concat(leading_whitespace, body), size(words) - size(retained_words)
            )

        full_range = array(build_interval(lit(0), size(words))).cast(
            "array<struct<start:int,end:int>>"
        )
        intervals = aggregate(passages, full_range, subtract_passage)
        word_slices = transform(
            intervals, lambda x: F.slice(words, x["start"] + 1, x["end"] - x["start"])
        )
        return bind(flatten(word_slices), join_words)

    words_with_whitespace = regexp_extract_all(
        text, lit(WORD_PATTERN + WHITESPACE_PATTERN), 0
    )
    return when(
        size(passages) > 0, bind(words_with_whitespace, rebuild_text)
    ).otherwise(build_result(text, lit(0)))
