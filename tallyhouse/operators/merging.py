"""Copy-on-write merges that rewrite only the affected partitions of a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.changes import upsert
from tallyhouse.sources.scratch import partition_of
from tallyhouse.sources.tables import VersionedTable

# Partition by ranges of the first key, since IDs increase over time and changes affect recent IDs.
# Partition numbers wrap around, which bounds the directory count even when IDs are sparse.
IDS_PER_PARTITION = 1 << 28
MAX_PARTITIONS = 1024


@dataclass(frozen=True)
class MergeResult:
    """A merged table. Each of its ``rows`` has a ``merge_action``: INSERTED, UPDATED or KEPT."""

    rows: DataFrame
    inserted: int
    updated: int


def merge_into(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    update_condition: Callable[[Column, Column], Column],
    *,
    keys_like: DataFrame | None = None,
    **commit_metadata: Any,
) -> MergeResult:
    """Atomically insert rows with new keys and update matches that satisfy ``update_condition``.

    Keys in ``rows`` must be unique and non-null. ``update_condition`` receives the non-key columns
    of the source and stored rows as two structs, in the column order of ``rows``. Only the source's
    range of the first key is scanned; pass ``keys_like`` to get that range from a cheaper input.

    Insert-only changes are appended. Otherwise the affected partitions are rewritten, and any data
    appended since the last rewrite is partitioned along with them.
    """
    value_struct = struct(*(name for name in rows.columns if name not in keys))
    target_df = table.read_range(keys[0], rows if keys_like is None else keys_like)
    is_new = isnull("_stored")
    changes_df = (
        rows.join(
            target_df.select(*keys, value_struct.alias("_stored")), list(keys), "left"
        )
        .filter(is_new | update_condition(value_struct, col("_stored")))
        .withColumn("merge_action", when(is_new, "INSERTED").otherwise("UPDATED"))
        .select(*table.schema.names, "merge_action")
    )
    partition_expr = expr(f"pmod({keys[0]} div {IDS_PER_PARTITION}, {MAX_PARTITIONS})")
    insert_count_expr = count_if(col("merge_action") == "INSERTED")

    def read_existing_rows(paths: list[str]) -> DataFrame:
        return table.read(paths).withColumn("merge_action", lit("KEPT"))

    with table.stage(
        changes_df, inserted=insert_count_expr, partitions=collect_set(partition_expr)
    ) as delta:
        num_inserted = delta.metrics["inserted"]
        stored_paths = table.current.paths
        if not delta.count:
            return MergeResult(read_existing_rows(stored_paths), inserted=0, updated=0)
        if num_inserted == delta.count:
            table.append(delta, **commit_metadata)
            return MergeResult(
                read_existing_rows(stored_paths).unionByName(delta.rows),
                num_inserted,
                updated=0,
            )

        affected_partitions = {None, *map(str, delta.metrics["partitions"])}
        affected_paths = [
            path for path in stored_paths if partition_of(path) in affected_partitions
        ]
        unaffected_paths = [
            path
            for path in stored_paths
            if partition_of(path) not in affected_partitions
        ]
        with table.stage(
            upsert(read_existing_rows(affected_paths), delta.rows, keys), partition_expr
        ) as rewritten:
            table.replace_all_but(
                unaffected_paths, rewritten, num_inserted, **commit_metadata
            )
        return MergeResult(
            read_existing_rows(unaffected_paths).unionByName(rewritten.rows),
            num_inserted,
            delta.count - num_inserted,
        )
