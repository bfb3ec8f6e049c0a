"""The backlog of pending deliveries, stored as one table of bronze rows per entity."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallyhouse.operators.columns import stack
from tallyhouse.schemas import BRONZE
from tallyhouse.sources.tables import Span

# The minimum row count that justifies a task, and the approximate capacity of a Parquet split.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_SPLIT = 5_000_000
# Batches up to this size are repartitioned, since a shuffle is faster to plan than several scans.
MAX_ROWS_TO_SHUFFLE = 1_000_000


@dataclass(frozen=True)
class BronzeBatch:
    """The bronze rows and row count for one entity in one delivery.

    When known, ``version`` is the bronze table version, ``span`` is the ID range, and ``splits`` is
    the effective scan parallelism: the total row count divided by that of the largest split.
    """

    rows: DataFrame
    count: int
    version: int | None = None
    span: Span | None = None
    splits: int = 1

    def spread(self) -> DataFrame:
        """Distribute the rows across as many cores as the batch size justifies.

        A medium-sized delivery has fewer splits than cores, and repartitioning it costs a tenth as
        much as cleansing and hashing it. Large deliveries avoid the shuffle: if cores would be
        idle, several tasks scan each split and each keeps its own hash bucket of IDs.
        """
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(self.count // MIN_ROWS_PER_TASK, num_cores)
        num_splits = max(self.splits, 1 + self.count // MAX_ROWS_PER_SPLIT)
        if num_tasks <= num_splits:
            return self.rows
        if self.count > MAX_ROWS_TO_SHUFFLE:
            num_buckets = num_tasks // num_splits
            bucket = pmod(xxhash64(self.rows.columns[0]), lit(num_buckets))
            return stack(
                self.rows.filter(bucket == bucket_id)
                for bucket_id in range(num_buckets)
            )
        # Scan order is stable across retries, so it is safe to partition by blocks of adjacent rows.
        return self.rows.repartition(
            num_tasks, expr("monotonically_increasing_id() div 256")
        )


def split_backlog_by_delivery(
    backlog: Mapping[str, DataFrame],
) -> Iterator[tuple[int, dict[str, BronzeBatch]]]:
    """Yield the number and per-entity batches of each non-empty delivery, oldest first."""
    split_cols = ["delivery_no", "spark_partition_id() AS split"]
    tagged_df = stack(
        df.selectExpr(
            f"'{entity}' AS entity", *split_cols, f"{BRONZE[entity].names[0]} AS id"
        )
        for entity, df in backlog.items()
    )
    batch_key = ["entity", "delivery_no"]
    stats_rows = (
        tagged_df.groupBy(*batch_key, "split")
        .agg(*(column.alias(name) for column, name in zip(Span.of("id"), Span._fields)))
        .groupBy(*batch_key)
        .agg(F.max("rows"), F.min("lowest"), F.max("highest"), F.sum("rows"))
        .collect()
    )
    batch_stats = {
        (entity, delivery_no): (Span(*span), max_split_rows)
        for entity, delivery_no, max_split_rows, *span in stats_rows
    }

    def build_batch(entity: str, delivery_no: int) -> BronzeBatch:
        span, max_split_rows = batch_stats.get((entity, delivery_no), (Span(), 1))
        batch_df = backlog[entity].filter(f"delivery_no = {delivery_no}")
        return BronzeBatch(
            batch_df, span.rows, span=span, splits=span.rows // max_split_rows
        )

    for delivery_no in sorted({delivery_no for _, delivery_no in batch_stats}):
        yield delivery_no, {
            entity: build_batch(entity, delivery_no) for entity in backlog
        }
