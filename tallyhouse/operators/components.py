"""Connected components of a graph represented as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a
component's size rather than with its diameter, and the edge count never increases.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import write_scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for each node connected to another node.

    ``edges_df`` has two columns, one per endpoint. A component's ID is its smallest node.
    """
    endpoint_cols = edges_df.columns
    normalized_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    graph = write_scratch(normalized_df.filter(col("high") != col("low")).distinct())

    stable_iterations = 0
    star_operations = cycle([_large_star, _small_star])
    while stable_iterations < 2 and graph.count:
        updated_df = next(star_operations)(graph.rows)
        deduplicated_df = updated_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        previous_graph = graph
        graph = write_scratch(deduplicated_df, moved=count_if("moved"))
        previous_graph.folder.discard()
        stable_iterations = 0 if graph.metrics["moved"] else stable_iterations + 1

    # After convergence, each non-root node has a single edge to its component's smallest node.
    members_df = graph.rows.select(
        col("high").alias("node"), col("low").alias("component")
    )
    sizes_df = members_df.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    roots_df = sizes_df.select(col("component").alias("node"), "*")
    return roots_df.unionByName(lookup(members_df, sizes_df, "component"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors_df = (
        graph.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup(graph, min_neighbors_df, "low").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to the smallest of them."""
    min_neighbors_df = graph.groupBy("high").agg(F.min("low").alias("least"))
    is_moved = col("low") != col("least")
    return lookup(graph, min_neighbors_df, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )
