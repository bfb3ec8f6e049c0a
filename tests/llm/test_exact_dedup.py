import hashlib

import duckdb
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tallyhouse.llm import bloom, queries, queries_sql
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import documents
from tests.support import assert_same_rows, collect_sorted_rows

ROWS = [
    (1, "Same Text"),
    (2, "sAME tEXT"),
    (3, "same text "),
    (4, "Ärger"),
    (5, "ärger"),
    (6, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
    (None, "twice"),
    (None, "nameless"),
]


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, 1])
def test_marks_duplicates_regardless_of_bloom_filter_size(spark, filter_words):
    marked_df = mark_exact_duplicates(documents(spark, ROWS), filter_words)
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 8, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 3, False),
        (8, 8, 3, True),
    ]
    digest = hashlib.sha256("Ärger".encode()).hexdigest()
    assert marked_df.filter("doc_id = 4").first().text_sha256 == digest


def test_drop_exact_duplicates_keeps_one_complete_row_per_group(spark):
    assert collect_sorted_rows(
        drop_exact_duplicates(documents(spark, ROWS)), "doc_id", "text"
    ) == [
        (None, "nameless"),
        (2, "sAME tEXT"),
        (3, "same text "),
        (4, "Ärger"),
        (5, "ärger"),
        (7, ""),
        (8, "twice"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    duplicates_df = spark.range(300).select(
        "id", explode(sequence(lit(0), col("id") % 4))
    )
    keys_df = spark.range(20_000).union(duplicates_df.select("id"))
    candidates_df, unique_df = bloom.build_duplicate_filter(
        keys_df, "id", 20_750
    ).split(keys_df, "id")
    assert unique_df.filter("id < 300").isEmpty()
    assert candidates_df.filter("id >= 300").count() < 2_000


def test_query_matches_reference_sql(spark, sample_dir, as_if_large):
    data_dir = sample_dir("0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, data_dir).collect(), expected)
