"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source``) and, for toxicity,
``labels.parquet`` (``doc_id, toxic``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, lit

from tallyhouse.llm import (
    exact_dedup,
    jaccard,
    language,
    line_dedup,
    mixing,
    packing,
    passages,
    quality,
    toxicity,
)
from tallyhouse.llm.expressions import sanitize_text

SEQUENCE_TOKENS = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """Return a predicate for the third of documents held out for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_training_mixture() -> mixing.Mixture:
    """Target half of all words, downweighting large topics, languages and especially sources."""
    return mixing.Mixture(
        [
            mixing.Margin(
                "topic",
                mixing.assign_vocabulary_topic(sanitize_text()),
                temperature=0.5,
            ),
            mixing.Margin("lang", col("lang"), temperature=0.7),
            mixing.Margin("source", col("source"), temperature=0.5),
        ],
        token_share=0.5,
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of up to 1,024 token ids, each with a checksum of its ids."""
    pieces = packing.tokenize_into_pieces(docs, SEQUENCE_TOKENS, end_id=2)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability in the training mixture and whether it is sampled."""
    return mixing.plan_mixture(
        read_documents(spark, data_dir), build_training_mixture()
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return line_dedup.remove_duplicate_lines(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out split."""
    docs = read_documents(spark, data_dir)
    models = language.train_language_models(docs.filter(~held_out()))
    return language.identify_languages(docs, models).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts."""
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    base_failed = arrays_overlap("failed_rules", base_rules)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = assessed.drop(*leading_cols, "kept").columns
    return assessed.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard.find_near_duplicate_components(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in packed 1,024-token training sequences."""
    pieces = build_training_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train_toxicity_model(
        docs.filter(~held_out()), labels.filter(~held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and mark the one to keep in each group."""
    return exact_dedup.mark_exact_duplicates(read_documents(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    return passages.remove_duplicate_passages(read_documents(spark, data_dir))
