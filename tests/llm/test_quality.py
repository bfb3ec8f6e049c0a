import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.quality import QualityRule, assess_quality
from tests.llm.support import collect_by_doc_id, documents, generate_words, write_corpus
from tests.support import get_final_plan, read_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_metrics_match_brute_force_without_shuffle_or_python_udfs(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "#😀 ",
        "\t",
        "\x0b",
        "\xa0",
        "\r\n",
        "<B> ",
        "\n",
    ]
    texts = [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        " ".join(generate_words(rng, 30_000) * 2),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(400)]
    result = queries.quality_verdicts(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    for doc_id, row in collect_by_doc_id(result).items():
        assert (
            brute_force_quality_metrics(texts[doc_id] or "").items()
            <= row.asDict().items()
        )
        assert not (row.kept and row.base_failed)
    assert not re.search("Exchange|Python|Arrow", get_final_plan(result))


def test_reports_failed_rule_for_each_quality_issue(spark):
    words = generate_words(random.Random(1), 60)
    valid_phrases = [f"{word} the" for word in words]
    failing_texts = {
        "too_short": "the kalo",
        "word_length": " ".join(f"{word * 5} the" for word in words),
        "symbols": "# ".join(valid_phrases).replace(" the#", "# the"),
        "few_letters": " ".join(
            f"{pair} {n}" for n, pair in enumerate(valid_phrases, start=1_000)
        ),
        "shouting": " ".join(words[:30]).upper(),
        "no_stop_words": " ".join(words),
        "repeated_lines": "\nmenu\n".join(valid_phrases),
        "bullet_lines": "\n".join(f"-{pair}" for pair in valid_phrases),
        "cut_off_lines": "\n".join(f"the {word}..." for word in words),
    }
    texts = dict(enumerate([*failing_texts.values(), " ".join(valid_phrases)]))
    actual = collect_by_doc_id(assess_quality(documents(spark, texts)))
    assert [actual[n].failed_rules for n in sorted(actual)] == [
        [name] for name in failing_texts
    ] + [[]]
    assert [row.doc_id for row in actual.values() if row.kept] == [len(failing_texts)]


def test_boundary_values_and_zero_denominator_pass(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=25, at_most=50)
    ]
    texts = {1: "a# b", 2: "a## b", 3: "a# b c d", 4: "a# b c d e", 5: ""}
    actual = collect_by_doc_id(assess_quality(documents(spark, texts), rules))
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {1, 3, 5}


def test_verdicts_match_sample_labels(spark, sample_dir):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, sample_dir("0.01")))
    labels = read_rows(sample_dir("0.01"), "labels")
    low_quality, high_quality = (
        [verdicts[row["doc_id"]] for row in labels if row["quality"] == n]
        for n in (0, 1)
    )
    assert np.mean([row.kept for row in high_quality if not row.base_failed]) > 0.98
    assert np.mean([row.kept for row in low_quality]) < 0.1
