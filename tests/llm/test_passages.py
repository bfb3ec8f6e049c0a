import itertools
import random
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import passages, queries
from tallyhouse.llm.arrays import (
    counts_to_bounds,
    mix_hashes,
    generate_hash_multipliers,
)
from tallyhouse.llm.passages import remove_duplicate_passages
from tallyhouse.llm.windows import (
    build_compact_windows,
    find_covering_passages,
    find_similar_passages,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_words,
    generate_text,
)
from tests.support import read_rows, collect_sorted_rows


def compute_cartesian_tree_windows(values, low, high, span):
    """Return ``(centre, first, count)`` for each node whose subtree has at least ``span`` values."""
    if high - low < span:
        return []
    centre = low + int(np.argmin(values[low:high]))
    first = max(low, centre - span + 1)
    last = min(centre, high - span)
    left = compute_cartesian_tree_windows(values, low, centre, span)
    right = compute_cartesian_tree_windows(values, centre + 1, high, span)
    return [*left, (centre, first, last - first + 1), *right]


def get_removed_word_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def find_exact_repeats(texts, length=50):
    """Return each text's word positions covered by a ``length``-gram from an earlier text."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        ngrams = [
            b" ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        ]
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        repeated[doc_id] = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(ngrams)
    return repeated


def find_aligned_passages(probe, source, span, threshold):
    """Yield ``(start, end, similarity)`` for sliding-window matches of two equal-length lists."""
    mismatches = [
        pos for pos in reversed(range(len(probe))) if probe[pos] != source[pos]
    ]
    probe_pos, source_pos = (
        {side[pos]: pos for pos in mismatches} for side in (probe, source)
    )
    pairs = [(pos, pos) for pos in range(len(probe)) if probe[pos] == source[pos]]
    pairs += [
        (pos, source_pos[s])
        for s, pos in probe_pos.items()
        if s in source_pos and abs(pos - source_pos[s]) < span
    ]
    covered = set()
    for start in range(len(probe) - span + 1):
        overlap = sum(start <= min(pair) and max(pair) < start + span for pair in pairs)
        if Fraction(overlap, 2 * span - overlap) >= threshold:
            covered.update(range(start, start + span))
    for is_covered, run in itertools.groupby(range(len(probe)), covered.__contains__):
        shared = set(run) & {pos for pos, _ in pairs}
        if is_covered and (length := max(shared) + 1 - min(shared)) >= span:
            yield min(shared), max(shared) + 1, len(shared) / (2 * length - len(shared))


def generate_repetitive_shingles(rng, length):
    """Generate low-cardinality shingles with runs of repeated values."""
    run_lengths = rng.integers(1, rng.integers(2, 15), length)
    return np.repeat(rng.integers(1, 5, length) * 10**9, run_lengths)[:length].astype(
        np.uint32
    )


def test_batched_comparison_matches_pairwise_reference():
    rng = np.random.default_rng(7)
    match_params = (8, Fraction(1, 2))
    lengths = rng.integers(0, 40, 400)
    probes, sources = (
        [generate_repetitive_shingles(rng, length) for length in lengths]
        for _ in range(2)
    )
    sources[:20] = probes[:20]
    actual = find_similar_passages(
        *map(np.concatenate, (probes, sources)),
        counts_to_bounds(lengths),
        *match_params,
    )
    pairs = enumerate(zip(probes, sources))
    expected = [
        (n, *match)
        for n, pair in pairs
        for match in find_aligned_passages(*pair, *match_params)
    ]
    assert list(zip(*actual)) == expected


def test_tries_all_alignments_of_repeated_anchor_in_order():
    rng = np.random.default_rng(8)
    match_params = (8, Fraction(1, 2))
    for length in rng.integers(1, 40, 150):
        probe = generate_repetitive_shingles(rng, 30)
        source = generate_repetitive_shingles(rng, length)
        probe_pos = np.flatnonzero(probe == probe[15])
        source_pos = np.flatnonzero(source == probe[15])
        uncovered, expected = set(range(30)), []
        for shift in np.unique(source_pos[:, None] - probe_pos):
            low = max(-shift, 0)
            high = min(30, length - shift)
            aligned = probe[low:high], source[low + shift : high + shift]
            for start, end, similarity in find_aligned_passages(
                *aligned, *match_params
            ):
                if newly_covered := uncovered & set(range(low + start, low + end)):
                    uncovered -= newly_covered
                    expected.append((shift, low + start, low + end, similarity))
        assert (
            list(
                find_covering_passages(
                    probe, source, probe[15], 2**30 - 1, *match_params
                )
            )
            == expected
        )


def test_deletes_staged_index_before_rewriting_texts(spark):
    rng = random.Random(9)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = [generate_text(rng, 2_000) for _ in range(20)] * 2
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result = remove_duplicate_passages(documents(spark, dict(enumerate(texts))))
    remaining_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert remaining_bytes < sum(map(len, texts)) / 10
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(texts[:20] + [""] * 20)
    )


def test_result_is_independent_of_tile_size(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(passages, "PROBES_PER_TILE", 1)
    monkeypatch.setattr(passages, "SOURCES_PER_TILE", 2)
    rng = random.Random(10)
    passage = generate_words(rng, 60)
    inserts = [passage[pos : pos + 20] for pos in range(0, 50, 10)] * 5 + [passage] * 4
    texts = {
        n: " ".join([generate_text(rng, 60), f"<{n}", *words])
        for n, words in enumerate(inserts)
    }
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert {
        n: get_removed_word_positions(row) for n, row in actual.items()
    } == find_exact_repeats(texts)
    assert all(actual[n].source_doc_ids == [25] for n in (26, 27, 28))


@pytest.mark.parametrize("distinct", [3, 1_000])
def test_compact_windows_match_cartesian_tree_reference(distinct):
    shingles = mix_hashes(
        np.random.default_rng(1).integers(1, distinct + 1, 300).astype(np.uint64)
    )
    bounds = np.array([0, 120, 125, 125, 132, 300])
    windows = build_compact_windows(np.arange(5), shingles, bounds, span=7, hashes=1)
    for node, values in enumerate(
        np.split(shingles * generate_hash_multipliers(1), bounds[1:-1])
    ):
        expected = []
        tree_windows = compute_cartesian_tree_windows(values, 0, len(values), 7)
        for _, (head, *ties) in itertools.groupby(
            tree_windows, lambda window: values[window[0]]
        ):
            merged = (
                [(*ties[0][:2], sum(count for _, _, count in ties))] if ties else []
            )
            expected += [head, *merged]
        actual = windows[windows["node"] == node]
        assert (
            sorted(
                zip(
                    actual["centre"], actual["centre"] - actual["back"], actual["count"]
                )
            )
            == expected
        )


def test_removes_exact_and_near_duplicates_but_keeps_short_matches(spark, as_if_large):
    rng = random.Random(1)
    passage = generate_words(rng, 200)
    near_duplicate = [
        *passage[:60],
        "new",
        *passage[61:130],
        "inserted",
        *passage[130:],
    ]
    inserts = [
        passage,
        passage[20:70],
        near_duplicate,
        passage[20:69],
        [],
        passage + passage,
    ]
    padding = [
        (generate_text(rng, 30 + n), generate_text(rng, 40))
        for n in range(len(inserts))
    ]
    texts = {
        n: " ".join([padding[n][0], *words, padding[n][1]])
        for n, words in enumerate(inserts)
    }
    texts[9] = " ".join(generate_words(rng, 80) * 3)
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))

    assert {n: row.n_removed_words for n, row in actual.items() if row.passages} == {
        1: 50,
        2: 201,
        5: 400,
    }
    for n, row in actual.items():
        assert row.text == (" ".join(padding[n]) if row.passages else texts[n])
    assert [tuple(match) for match in actual[1].passages] == [(31, 81, 0, 50, 1.0)]
    assert all(match.similarity >= 0.75 for match in actual[2].passages)
    assert all(0 in actual[n].source_doc_ids for n in (1, 2, 5))
    assert [n for n in (0, 3, 4, 5, 9) if actual[n].times_copied] == [0]


def test_detects_duplicate_passages_composed_of_earlier_fragments(spark):
    rng, texts = random.Random(2), []
    for _ in range(10):
        passage = generate_words(rng, 60)
        fragments = [passage[pos : pos + 20] for pos in range(0, 50, 10)]
        for words in [*fragments, passage, passage]:
            texts.append(
                " ".join([generate_text(rng, 60), *words, generate_text(rng, 60)])
            )
    texts = dict(enumerate([*texts, "spam " * 60, "and " + "spam " * 300]))
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert {
        n: get_removed_word_positions(row) for n, row in actual.items()
    } == find_exact_repeats(texts)


def test_removed_passage_still_serves_as_source(spark):
    rng, texts = random.Random(4), {}
    for _ in range(10):
        passage = generate_words(rng, 110)
        for words in (passage[:60], passage[50:], passage, passage[25:85]):
            texts[len(texts)] = " ".join(
                [generate_text(rng, 60), *words, generate_text(rng, 60)]
            )
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert {
        n: get_removed_word_positions(row) for n, row in actual.items()
    } == find_exact_repeats(texts)
    assert all(actual[n].source_doc_ids == [n - 1] for n in range(3, 40, 4))


@pytest.mark.parametrize(
    "fragment_copies", [1, 70], ids=["short lists", "crowded lists"]
)
def test_near_duplicates_match_source_despite_earlier_fragments(
    spark, monkeypatch, fragment_copies
):
    monkeypatch.setattr(passages, "FEW_PAIRS", 0, raising=False)
    rng, texts, source_ids = random.Random(5), {}, []
    for _ in range(5):
        passage = generate_words(rng, 60)
        fragments = [
            passage[pos : pos + 20] for pos in range(0, 50, 10)
        ] * fragment_copies
        near_duplicates = [
            [*passage[:30], word, *passage[31:]] for word in ("new", "newer")
        ]
        source_ids.append(len(texts) + len(fragments))
        for words in [*fragments, passage, *near_duplicates]:
            n = len(texts)
            texts[n] = " ".join([generate_text(rng, 60), f"<{n}", *words, f"{n}>"])
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    removed = {
        n: get_removed_word_positions(row) for n, row in actual.items() if row.passages
    }
    assert removed == {
        n + offset: set(range(61, 121)) for n in source_ids for offset in (1, 2)
    }
    for n in source_ids:
        assert actual[n + 1].source_doc_ids == [n]
        assert set(actual[n + 2].source_doc_ids) <= {n, n + 1}


def test_detects_all_short_passages_just_above_similarity_threshold(spark):
    rng, texts, expected = random.Random(6), {}, {}
    for n in range(0, 1_240, 2):
        passage = generate_words(rng, 50 + n // 4 % 31)
        # Window similarity is 41/51 with one word replaced and 40/52 with two adjacent words.
        middle = len(passage) // 2
        replacement = ["new"] * (1 + n // 2 % 2)
        texts[n] = " ".join(passage)
        texts[n + 1] = " ".join(
            [*passage[:middle], *replacement, *passage[middle + len(replacement) :]]
        )
        expected |= {n: 0, n + 1: len(passage)}
    actual = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert (
        sum(
            actual[n].n_removed_words != word_count
            for n, word_count in expected.items()
        )
        == 0
    )


def test_handles_nulls_and_duplicate_rows(spark):
    long_text = generate_text(random.Random(3), 70)
    rows = [
        (None, long_text),
        (1, None),
        (2, long_text),
        (2, long_text),
        (3, "short"),
        (3, "short"),
    ]
    result = remove_duplicate_passages(documents(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_words", "source_doc_ids"
    ) == [
        (None, "", 70, [2]),
        (1, "", 0, []),
        (2, "", 70, [2]),
        (2, long_text, 0, []),
        (3, "short", 0, []),
        (3, "short", 0, []),
    ]


def test_query_removes_all_exact_duplicates_in_samples_with_few_false_positives(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir("0.01"), "documents")
    }
    required = find_exact_repeats(texts)
    candidates = find_exact_repeats(texts, length=20)
    assert any(required.values())
    for doc_id, row in collect_by_doc_id(
        queries.deduplicated_passages(spark, sample_dir("0.01"))
    ).items():
        removed = get_removed_word_positions(row)
        assert required[doc_id] <= removed
        assert len(removed & candidates[doc_id]) >= len(removed) / 2
