import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.kneser_ney import (
    UNIFORM_PROBABILITY,
    CharacterModel,
    extract_character_ngrams,
    build_letter_table,
)
from tallyhouse.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_models,
)
from tests.llm.support import collect_by_doc_id, documents, generate_text, write_corpus
from tests.support import read_rows, collect_sorted_rows


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of ``ngram`` from same-order counts."""
    if not ngram:
        return UNIFORM_PROBABILITY
    backoff_prob = reference_kneser_ney_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    context_counts = [count for key, count in counts.items() if key[:-1] == ngram[:-1]]
    if not context_counts:
        return backoff_prob
    count_freqs = Counter(counts.values())
    discount = min(
        max(count_freqs[1] / max(count_freqs[1] + 2 * count_freqs[2], 1), 0.1), 0.9
    )
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def extract_trigrams(text):
    return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    langs = ["aa", "bb"] * 150
    return documents(
        spark, [(n, generate_text(rng, 40, lang), lang) for n, lang in enumerate(langs)]
    )


@pytest.fixture(scope="module")
def models(training):
    return train_language_models(training)


def test_cross_entropy_matches_reference_kneser_ney():
    train_text = generate_text(random.Random(1), 60)
    test_text = "kalo mixa ratiö"
    ngrams = extract_character_ngrams(pa.array([train_text]), 3, build_letter_table())
    model = CharacterModel(ngrams.distinct, np.bincount(ngrams.numbers))
    bits = [
        -math.log2(
            reference_kneser_ney_probability(Counter(extract_trigrams(train_text)), g)
        )
        for g in extract_trigrams(test_text)
    ]
    texts = pa.array([test_text, "12", " KALO, mixa: ratiÖ!"])
    actual = model.cross_entropies(
        extract_character_ngrams(texts, 3, build_letter_table())
    )
    assert actual == pytest.approx([np.mean(bits), np.nan, np.mean(bits)], nan_ok=True)


def test_identifies_known_languages_and_rejects_others(spark, models):
    rng = random.Random(2)
    texts = {
        1: generate_text(rng, 5, "aa"),
        2: generate_text(rng, 30, "bb").upper(),
        3: generate_text(rng, 500, "aa") + " " + generate_text(rng, 300_000, "bb"),
        4: generate_text(rng, 30, "cc"),
        5: "the quick brown fox jumps over the lazy dog",
        6: None,
        7: "12 + 34 = 46",
    }
    actual = collect_by_doc_id(identify_languages(documents(spark, texts), models))
    assert [actual[key].lang_pred for key in (1, 2, 3, 6, 7)] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
    ]
    assert {key for key, row in actual.items() if row.rejected} == {4, 5, 6, 7}
    assert {actual[key].lang_pred for key in (4, 5)} <= {"aa", "bb"}
    assert all(
        0 <= row.score <= 1 and (row.score < 0.5) == row.rejected
        for row in actual.values()
    )


def test_drop_rejected_preserves_existing_labels_and_fills_nulls(spark, models):
    rows = [(1, "kalomi nupe", "zz"), (2, "kalomi nupe", None), (3, "???", "aa")]
    filtered_df = drop_rejected(documents(spark, rows), models)
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [(1, "zz"), (2, "aa")]


def test_models_respect_ngram_limit(training):
    pruned = train_language_models(training, max_grams=400)
    assert [
        len(model.orders[-1][0].hashes) <= 200 for model in pruned.models.values()
    ] == [True] * 2


def test_pruning_preserves_discounted_probabilities_and_total_mass(training):
    pruned = train_language_models(training, max_grams=400)
    assert set(pruned.models) == {"aa", "bb"}
    for lang, model in pruned.models.items():
        texts = pa.array([row.text for row in training.collect() if row.lang == lang])
        ngrams = extract_character_ngrams(texts, pruned.order, build_letter_table())
        full_model = CharacterModel(ngrams.distinct, np.bincount(ngrams.numbers))
        for (pruned_probs, _), (full_probs, _) in zip(
            model.orders, full_model.orders, strict=True
        ):
            assert pruned_probs.values[:-1] == pytest.approx(
                full_probs.get(pruned_probs.hashes)
            )
        for ngram in ngrams.distinct[ngrams.numbers[:20]]:
            continuations = np.tile(ngram, (int(1 / UNIFORM_PROBABILITY), 1))
            continuations[:, -1] = np.arange(len(continuations))
            assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_without_labels_only_letterless_texts_are_rejected(spark):
    docs_df = documents(spark, [(1, "kalo"), (2, "", "aa")])
    predictions_df = identify_languages(docs_df, train_language_models(docs_df))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id):
        return "leak" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "aa"

    data_dir = write_corpus(
        tmp_path, [(n, f"kalo {get_label(n)}", get_label(n)) for n in range(30)]
    )
    for row in queries.document_languages(spark, data_dir).collect():
        assert (row.lang_pred, row.held_out) == ("aa", get_label(row.doc_id) == "leak")


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir("0.01"), "documents")
    }
    rows = (
        queries.document_languages(spark, sample_dir("0.01"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.03
