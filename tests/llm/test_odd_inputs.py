"""Tests for invariants shared by all operators and pipeline stages."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallyhouse.llm import (
    language,
    passages,
    toxicity,
)
from tests.llm.support import documents, generate_text

CONFLICTING_COLUMNS = """
    node doc row key count kept digest cell draw probability sampled n_tokens verdict score size
    component content origin line lot piece length offset spans topic _word _bits _salt
""".split()


def train_and_identify_languages(docs_df):
    return language.identify_languages(docs_df, language.train_language_models(docs_df))


def train_and_score_toxicity(docs_df):
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, labels_df)
    )


@pytest.fixture(scope="module")
def odd(spark):
    text = generate_text(random.Random(1), 60)
    rows = [
        (None, None, None, None, None),
        (None, text, "aa", "web", 1),
        (-(2**63), "", "aa", "web", 0),
        (2**63 - 1, text, None, None, None),
        (1, "\x00 \n\r\n😀", "", "", -1),
        (2, generate_text(random.Random(2), 40_000), "aa", "web", 1),
        (3, "x" * 300_000, "aa", "web", 1),
        *[(4, text.upper(), "aa", "books", 1)] * 3,
    ]
    return documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_input_schema_and_values(spark, odd, name, stage):
    filtered_df = stage(spark, odd, "")
    assert filtered_df.dtypes == odd.dtypes
    assert Counter(filtered_df.drop("lang").collect()) < Counter(
        odd.drop("lang").collect()
    )
    assert stage(spark, odd.limit(0), "").collect() == []
