import itertools
import random
from fractions import Fraction

import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import drop_near_duplicates, find_near_duplicate_components
from tests.llm.support import documents, apply_random_edits, generate_words
from tests.support import read_rows, collect_sorted_rows


def brute_force_components(texts, threshold=Fraction(3, 4), width=5):
    """Compute ``doc_id, n_shingles, component_id`` rows using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {words[start : start + width] for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    )


def generate_near_duplicates(seed, sizes, copies):
    """Generate one text per size, plus truncated or edited copies of it or of earlier copies."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [generate_words(rng, size)]
        for _ in range(copies):
            parent = rng.choice([variants[0], rng.choice(variants)])
            if rng.random() < 0.3:
                variants.append(parent[: round(len(parent) * rng.uniform(0.7, 1))])
            else:
                num_edits = rng.randint(0, 1 + size // 25)
                variants.append(
                    apply_random_edits(
                        rng, parent, num_edits, ["A", "a", "é", f"w{len(variants)}"]
                    )
                )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def compute_components(spark, texts, **options):
    result_df = find_near_duplicate_components(documents(spark, texts), **options)
    return collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("max_list", [1, jaccard.MAX_LIST, 1_000])
def test_matches_brute_force_regardless_of_hot_key_threshold(spark, max_list):
    texts = generate_near_duplicates(
        max_list, [*range(1, 90), 131, 132, 140, 260, 300], copies=6
    )
    assert compute_components(
        spark, texts, max_list=max_list
    ) == brute_force_components(texts)


@pytest.mark.parametrize(("threshold", "width"), [(0.4, 2), (0.9, 1)])
def test_matches_brute_force_with_custom_threshold_and_shingle_width(
    spark, threshold, width
):
    texts = generate_near_duplicates(width, range(3, 70, 3), copies=8)
    expected = brute_force_components(texts, Fraction(str(threshold)), width)
    assert (
        compute_components(spark, texts, threshold=threshold, width=width) == expected
    )


def test_large_cluster_is_exact_without_quadratic_comparisons(
    spark, monkeypatch, as_if_large
):
    original_verified = jaccard._verified
    pair_counts = []

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    texts = generate_near_duplicates(7, [120], copies=800)
    assert compute_components(spark, texts) == brute_force_components(texts)
    assert sum(pair_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tb  c d e f G h"),
        (3, "a b c d e f g x y"),
        (4, None),
        (5, " "),
        (5, " "),
        (6, "É b"),
        (7, "é b"),
        (7, "é b"),
        (None, "é B"),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(find_near_duplicate_components(docs_df)) == [
        (None, 1, 7, 3, False),
        (1, 3, 1, 2, True),
        (2, 4, 1, 2, False),
        (3, 5, 3, 1, True),
        (4, 0, 4, 1, True),
        (5, 0, 5, 1, True),
        (5, 0, 5, 1, True),
        (6, 1, 6, 1, True),
        (7, 1, 7, 3, False),
        (7, 1, 7, 3, True),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [
        (n,) for n in (1, 3, 4, 5, 5, 6, 7)
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(sample_dir("0.001"), "documents")
    }
    result_df = queries.near_duplicates(spark, sample_dir("0.001"))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts)
