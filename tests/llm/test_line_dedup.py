import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import line_dedup
from tallyhouse.llm.edit_distance import MAX_LIMIT, banded_edit_distance
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_length):
    def is_near_duplicate(line, other):
        shorter, longer = sorted(map(len, (line, other)))
        in_range = shorter >= min_length and longer - shorter <= max_edits
        return in_range and levenshtein(line, other) <= max_edits

    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines, num_exact, num_near = [], 0, 0
        for line in text.split("\n"):
            if not line.strip():
                retained_lines.append(line)
                continue
            if line in seen:
                num_exact += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                num_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        result[doc_id] = ("\n".join(retained_lines), num_exact, num_near)
    return result


def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("", "ab"), ("a\nb", "a\rb")]
    for _ in range(1_500):
        original = rng.choices("abé😀", k=rng.randint(0, 14))
        edited = apply_random_edits(rng, original, rng.randint(0, 6), "ab😁")
        pairs.append(("".join(original), "".join(edited)))
    limits = range(MAX_LIMIT + 1)
    distance_cols = [
        banded_edit_distance(col("a"), col("b"), limit) for limit in limits
    ]
    for a, b, *actual in (
        make_df(spark, pairs, "a string, b string")
        .select("*", *distance_cols)
        .collect()
    ):
        distance = levenshtein(a, b)
        assert actual == [
            distance if distance <= limit else None for limit in limits
        ], (a, b)


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 20), (3, 6)])
def test_matches_brute_force(spark, as_if_large, max_edits, min_length):
    rng = random.Random(max_edits)
    templates = [rng.choices("abcdé😀 ", k=rng.randint(4, 32)) for _ in range(25)]

    def make_line():
        template = rng.choice(templates)
        return "".join(apply_random_edits(rng, template, rng.randint(0, 4), "abx"))

    texts = {
        doc_id: "\n".join([make_line(), make_line(), "", make_line(), " "])
        for doc_id in range(-5, 110)
    }
    result = collect_by_doc_id(
        remove_duplicate_lines(documents(spark, texts), max_edits, min_length)
    )
    actual = {
        n: (row.text, row.n_exact_removed, row.n_near_removed)
        for n, row in result.items()
    }
    assert actual == brute_force_line_dedup(texts, max_edits, min_length)
    assert sum(num_near for _, _, num_near in actual.values()) > 20


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "one\ntwo"),
        (1, None),
        (2, "one\n\none"),
        (3, "three"),
        (3, "three"),
    ]
    assert collect_sorted_rows(remove_duplicate_lines(documents(spark, rows))) == [
        (None, "two", 2, 1, 0),
        (1, "", 0, 0, 0),
        (2, "one\n", 2, 1, 0),
        (3, "", 1, 1, 0),
        (3, "three", 1, 0, 0),
    ]


def test_templated_lines_avoid_quadratic_comparisons(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    prefix = generate_text(rng, 12)
    suffix = generate_text(rng, 12)
    slot_values = [" ".join(generate_words(rng, 3)) for _ in range(500)]
    slot_values += [f"number {chr(0x4E00 + n)}" for n in range(500)]
    original_within_edits = line_dedup._within_edits

    def within_edits_spy(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_within_edits(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_within_edits", within_edits_spy)
    texts = dict(enumerate(f"{prefix} {value} {suffix}" for value in slot_values))
    result = collect_by_doc_id(remove_duplicate_lines(documents(spark, texts)))
    assert {key for key, row in result.items() if row.n_near_removed} == set(
        range(501, 1_000)
    )
    assert sum(pair_counts) < 2_000
