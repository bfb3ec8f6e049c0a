"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written to Parquet and read back, so the next stage sees exactly those rows
and a lost executor recomputes at most part of one stage. All stages except the last preserve the
input schema. See each stage's underlying operator for how it handles nulls, empty texts, duplicate
rows and empty tables.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, jaccard, language, mixing, packing, queries
from tallyhouse.llm.staging import stage
from tallyhouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages."""
    models = language.train_language_models(docs.filter(~queries.held_out()))
    return language.drop_rejected(docs, models)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for the training mixture, without replacement."""
    return mixing.sample_mixture(docs, queries.build_training_mixture())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, with their token ids, into 1,024-token sequences."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_documents(spark, sf_dir)
    previous = None
    for _, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir))
        if previous:
            previous.folder.discard()
        docs, previous = staged.rows, staged
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
