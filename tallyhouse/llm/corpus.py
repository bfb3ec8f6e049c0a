"""A corpus with unique row IDs, for operators that compare documents with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm import bloom
from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import WriteResult


class Corpus:
    """Documents keyed by ``node``, a unique ID that increases in document order.

    ``doc_id`` is used directly if it is unique and non-null. Otherwise, a copy with surrogate keys
    is staged. ``rows`` contains ``node`` and the full input row as the struct ``doc``.
    """

    def __init__(self, docs_df: DataFrame):
        id_stats_df = docs_df.groupBy("doc_id").agg(
            count("*").alias("rows"),
            F.sum(octet_length(sanitize_text())).alias("bytes"),
        )
        is_invalid_id = col("doc_id").isNull() | (col("rows") > 1)
        num_invalid_ids, text_bytes = id_stats_df.agg(
            count_if(is_invalid_id), F.sum("bytes")
        ).first()
        packed_df = docs_df.select(struct("*").alias("doc"))
        self.text_bytes: int = text_bytes or 0
        self._renumbered = num_invalid_ids > 0
        if self._renumbered:
            self.rows = _assign_node_ids(packed_df)
        else:
            self.rows = packed_df.select(
                col("doc.doc_id").cast("long").alias("node"), "doc"
            )

    @property
    def ids(self) -> DataFrame:
        return self.rows.select("node", "doc.doc_id")

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("node", sanitize_text("doc.text").alias("text"))

    def without(self, nodes: WriteResult) -> DataFrame:
        """Anti-join the input rows with ``nodes``. A Bloom filter lets most retained rows skip the shuffle."""
        candidates_df, unmatched_df = bloom.build_key_filter(
            nodes.rows, "node", nodes.count
        ).split(self.rows, "node")
        return unmatched_df.unionByName(
            candidates_df.join(nodes.rows, "node", "left_anti")
        ).select("doc.*")

    def with_doc_id(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the ``doc_id`` of the document referenced by ``node_col``."""
        if self._renumbered:
            return lookup(df, self.ids.toDF(node_col, output_col), node_col)
        return df.withColumn(output_col, col(node_col))


def bloom_join(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, expected_build_rows: int
) -> DataFrame:
    """Inner-join to ``build_df``, prefiltering the wide ``probe_df`` so few unmatched rows are shuffled."""
    candidates_df, _ = bloom.build_key_filter(
        build_df, join_key, expected_build_rows
    ).split(probe_df, join_key)
    return candidates_df.join(build_df, join_key)


def _assign_node_ids(packed_df: DataFrame) -> DataFrame:
    sort_keys = [col("doc.doc_id").asc_nulls_last(), col("content")]
    # The input partition ID is the last range key, so even identical rows spread across partitions.
    keyed_df = packed_df.withColumns(
        {"content": xxhash64(col("doc").cast("string")), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return stage(
        sorted_df.select(monotonically_increasing_id().alias("node"), "doc")
    ).rows
