import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    Margin,
    Mixture,
    plan_mixture,
    sample_mixture,
    assign_vocabulary_topic,
)
from tests.llm.support import collect_by_doc_id, documents, generate_text


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus with one dominant source and a language distribution that varies by source."""
    rng, rows = random.Random(1), []
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["aa", "bb"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, generate_text(rng, rng.randint(1, 12), lang), lang, source)
        )
    return documents(spark, rows)


def expected_tokens(plan, margin):
    totals = Counter()
    for row in plan:
        totals[row[margin]] += row.probability * row.n_tokens
    return totals


def shares(totals):
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def make_three_margin_mixture():
    margins = [
        Margin(
            "topic",
            assign_vocabulary_topic(col("text"), topics=2, min_letters=1),
            temperature=0,
        ),
        Margin("lang", col("lang"), {"aa": 3, "bb": 2}),
        Margin("source", col("source"), {"web": 0.4, "books": 0.35, None: 0.25}),
    ]
    return Mixture(margins, token_share=0.3)


def test_plan_meets_all_target_margins_and_sample_matches_plan(skewed):
    plan = plan_mixture(skewed, make_three_margin_mixture()).collect()
    source_shares = {"web": 0.4, "books": 0.35, None: 0.25}
    assert shares(expected_tokens(plan, "source")) == pytest.approx(
        source_shares, abs=1e-3
    )
    assert shares(expected_tokens(plan, "lang")) == pytest.approx(
        {"aa": 0.6, "bb": 0.4}, abs=1e-3
    )
    assert shares(expected_tokens(plan, "topic")) == pytest.approx(
        {0: 0.5, 1: 0.5}, abs=1e-3
    )

    sampled_tokens = Counter()
    for row in plan:
        sampled_tokens[row.source] += row.n_tokens * row.sampled
    assert shares(sampled_tokens) == pytest.approx(source_shares, abs=0.03)
    assert sampled_tokens.total() == pytest.approx(
        0.3 * sum(row.n_tokens for row in plan), rel=0.05
    )

    sample_df = sample_mixture(skewed.repartition(5), make_three_margin_mixture())
    assert set(collect_by_doc_id(sample_df)) == {
        row.doc_id for row in plan if row.sampled
    }


def test_underrepresented_class_is_fully_sampled_and_unlisted_class_is_excluded(skewed):
    mixture = Mixture([Margin("source", col("source"), {"web": 1, "books": 9})])
    probabilities = {
        row.source: row.probability for row in plan_mixture(skewed, mixture).collect()
    }
    assert probabilities["books"] == 1
    assert probabilities[None] == 0
    assert 0 < probabilities["web"] < 0.1


def test_join_based_fit_matches_single_task_fit(skewed, monkeypatch):
    margins = [Margin(name, col(name), temperature=0.5) for name in ("lang", "source")]
    mixture = Mixture(margins, tolerance=1)
    monkeypatch.setattr(mixing, "SWEEPS_PER_CHECK", 1)
    single_task_plan = collect_by_doc_id(plan_mixture(skewed, mixture))
    monkeypatch.setattr(mixing, "MAX_CELLS_PER_TASK", 0)
    assert collect_by_doc_id(plan_mixture(skewed, mixture)) == single_task_plan


def test_rows_without_tokens_are_excluded_and_duplicates_are_sampled_together(spark):
    rows = [(1, None), (2, " "), (3, "a b"), (3, "a b"), (None, "c")]
    mixture = Mixture([Margin("source", col("source"))], token_share=1)
    plan = plan_mixture(documents(spark, rows), mixture).collect()
    assert Counter((row.doc_id, row.probability, row.sampled) for row in plan) == {
        (1, 0, False): 1,
        (2, 0, False): 1,
        (3, 1, True): 2,
        (None, 1, True): 1,
    }
