"""Tests for the toxicity classifier. All insults are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.recurrent import backward, forward, initialize_weights
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    LABELS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_words,
    generate_text,
    write_corpus,
)
from tests.support import make_df, read_rows

INSULTS = ["grixol", "grixum", "grixat", "zbyfth"]


def generate_toxic_text(rng, length, insult):
    words = generate_words(rng, length)
    words.insert(rng.randint(0, length), insult)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: weight.astype(float)
        for name, weight in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    grad_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    gradients, grad_inputs = backward(
        weights, forward(weights, inputs, mask), grad_logits
    )
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for idx in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[idx] += step
                losses.append(forward(weights, inputs, mask).logits @ grad_logits)
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_insults_at_any_position_and_with_unseen_spelling(spark):
    rng = random.Random(1)
    clean_train = [generate_text(rng, rng.randint(5, 150)) for _ in range(300)]
    toxic_train = [
        generate_toxic_text(rng, rng.randint(5, 150), insult) for insult in INSULTS * 25
    ]
    labels = [(n, int(n >= 300)) for n in range(400)] + [(None, 1), (0, None), (399, 1)]
    docs = documents(spark, dict(enumerate(clean_train + toxic_train)))
    model = train_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))

    words = generate_words(rng, 70)
    long_text = generate_text(rng, 200_000)
    toxic_test = [
        " ".join([*words[:pos], "Zbyfth!", *words[pos:]]) for pos in range(71)
    ]
    toxic_test += [
        "grixol",
        f"{long_text} grixum",
        generate_toxic_text(rng, 40, "grixolu"),
    ]
    clean_test = [None, "", "?!", long_text, "kalo", " ".join(words)]
    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, dict(enumerate(clean_test + toxic_test))), model
        )
    )
    assert [n for n in sorted(scores) if scores[n].score < 0.7] == list(
        range(len(clean_test))
    )
    assert [scores[n].score for n in range(3)] == [0, 0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)]
    docs = [
        (n, f"grixol {n}" if is_held_out else f"kalo {n}")
        for n, is_held_out in enumerate(held_out)
    ]
    data_dir = write_corpus(tmp_path, docs, list(enumerate(map(int, held_out))))
    for row in queries.toxicity_scores(spark, data_dir).collect():
        assert (row.held_out, row.score, row.predicted) == (held_out[row.doc_id], 0, 0)


def test_held_out_precision_and_recall_on_samples(spark, sample_dir):
    scores = collect_by_doc_id(
        queries.toxicity_scores(spark, sample_dir("0.1")).filter("held_out")
    )
    labels = [
        row for row in read_rows(sample_dir("0.1"), "labels") if row["doc_id"] in scores
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))
