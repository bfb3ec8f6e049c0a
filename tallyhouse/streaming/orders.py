"""Streaming jobs that deduplicate order lines and buffer them for late-arriving customers."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.logic import any_null
from tallyhouse.functions.text import row_hash
from tallyhouse.operators.changes import absent_from
from tallyhouse.operators.columns import merge_on, stack
from tallyhouse.operators.joins import apply_join_hint, lookup
from tallyhouse.operators.merging import merge_into
from tallyhouse.schemas import (
    LINE_VERSION_KEY,
    ORDER_IDS,
    ORDERS,
    ROW_HASH,
    required,
    schema_of,
)
from tallyhouse.sources.scratch import WriteResult, write_scratch
from tallyhouse.streaming.job import MicroBatch, StreamJob

ORDER_LINE_VERSIONS = schema_of(
    *(schemas.SILVER["orders"][name] for name in (*LINE_VERSION_KEY, ROW_HASH))
)
ORDER_LINES = schema_of(
    *(ORDERS[name] for name in ORDER_IDS), required("first_delivery", schemas.INT)
)
CUSTOMER_ARRIVALS = schema_of(
    ORDERS["customer_id"], required("listed_delivery", schemas.INT)
)


class OrderLineVersions(StreamJob):
    """Appends each order line version to ``versions`` once, no matter how late duplicates arrive.

    Rows with a null id go to ``quarantine`` unchanged.
    """

    SCHEMAS = {
        "versions": ORDER_LINE_VERSIONS,
        "quarantine": schemas.BACKLOG["raw_orders"],
    }

    def stream(self) -> DataFrame:
        return self._arrivals("raw_orders").withColumn(
            "lacks_id", expr(any_null(ORDER_IDS))
        )

    def store(self, batch: MicroBatch) -> None:
        incoming_df = batch.rows.filter(~col("lacks_id")).select(*LINE_VERSION_KEY)
        existing_df = self.tables["versions"].read_range("order_id", incoming_df)
        new_df = absent_from(
            incoming_df.distinct(), existing_df, LINE_VERSION_KEY, nulls_match=True
        )
        batch.append(
            self.tables["versions"],
            new_df.withColumn(ROW_HASH, row_hash(LINE_VERSION_KEY)),
        )
        batch.append(self.tables["quarantine"], batch.rows.filter("lacks_id"))

    def result(self) -> DataFrame:
        return self.tables["versions"].read()


class OrdersAwaitingCustomers(StreamJob):
    """Buffers order lines in ``held`` and moves them to ``released`` once their customer is known.

    A customer is known once it is in ``dim_customers`` or has arrived on the customer stream. Both
    streams may be out of order: a late-arriving earlier delivery lowers the stored delivery number.

    Each batch looks up its customers once, and rewrites ``held`` only if held lines are released.
    """

    SCHEMAS = {
        "released": ORDER_LINES,
        "held": ORDER_LINES,
        "listings": CUSTOMER_ARRIVALS,
    }

    def stream(self) -> DataFrame:
        orders_df = self._arrivals("raw_orders")
        customers_df = self._arrivals("raw_customers")
        delivery_no = col("delivery_no")
        lines_df = orders_df.select(*ORDER_IDS, delivery_no.alias("first_delivery"))
        customer_arrivals_df = customers_df.select(
            "customer_id", delivery_no.alias("listed_delivery")
        )
        return stack([lines_df.dropna(), customer_arrivals_df.dropna()])

    def store(self, batch: MicroBatch) -> None:
        released, held, listings = operator.itemgetter("released", "held", "listings")(
            self.tables
        )
        if batch.is_in(held):
            return
        customers_df = batch.rows.filter(isnotnull("listed_delivery"))
        min_delivery = customers_df.groupBy("customer_id").agg(
            F.min("listed_delivery").alias("listed_delivery")
        )
        batch.merge(
            listings, min_delivery, ["customer_id"], operator.lt, keys_like=customers_df
        )

        incoming_df = batch.rows.filter(isnotnull("first_delivery")).select(
            *ORDER_LINES.names
        )
        unknown_customers = self._unknown_customers(stack([incoming_df, held.read()]))
        pending_df = stack([incoming_df.withColumn("is_new", lit(True)), held.read()])
        # Filter out held lines whose customer is still unknown before any shuffle.
        changes_df = lookup(pending_df, unknown_customers.rows, "customer_id").filter(
            "is_new OR is_unknown IS NULL"
        )
        is_ready = isnull("is_unknown")
        staged_lines = write_scratch(
            changes_df.groupBy(*ORDER_IDS, "is_unknown").agg(
                F.min("first_delivery").alias("first_delivery"),
                bool_or(isnull("is_new")).alias("was_held"),
            ),
            ready=count_if(is_ready),
            freed=count_if("was_held"),
        )
        to_release_df = staged_lines.rows.filter(is_ready).select(ORDER_LINES.names)
        to_hold_df = staged_lines.rows.filter(~is_ready).select(ORDER_LINES.names)

        # Write released lines first, so that a failure between the two writes cannot lose a line.
        # This also runs on replay, since a replayed batch may find more customers in the dimension.
        if staged_lines.metrics["ready"]:
            merge_into(
                released, to_release_df, ORDER_IDS, operator.lt, batch_id=batch.id
            )
        if staged_lines.metrics["freed"]:
            still_held_df = lookup(
                held.read(), unknown_customers.rows, "customer_id", "left_semi"
            )
            min_delivery = F.min("first_delivery").alias("first_delivery")
            batch.replace(
                held,
                stack([still_held_df, to_hold_df])
                .groupBy(*ORDER_IDS)
                .agg(min_delivery),
            )
        elif staged_lines.count > staged_lines.metrics["ready"]:
            batch.merge(held, to_hold_df, ORDER_IDS, operator.lt, keys_like=to_hold_df)
        unknown_customers.folder.discard()
        staged_lines.folder.discard()

    def result(self) -> DataFrame:
        """Return each line with its status: READY, WAITED (customer arrived later) or HELD."""
        first_delivery = col("first_delivery")
        released_delivery = when(col("is_stored"), first_delivery).otherwise(
            greatest(first_delivery, "listed_delivery")
        )
        released_df = self.tables["released"].read()
        held_df = self.tables["held"].read()
        released_status_df = lookup(
            released_df, self._known_customers(), "customer_id"
        ).select(
            *ORDER_IDS,
            first_delivery,
            when(released_delivery > first_delivery, "WAITED")
            .otherwise("READY")
            .alias("status"),
            released_delivery.alias("released_delivery"),
        )
        return stack([released_status_df, held_df.withColumn("status", lit("HELD"))])

    def _unknown_customers(self, lines_df: DataFrame) -> WriteResult:
        """Find customer ids in neither the dimension nor ``listings``, flagged ``is_unknown``."""
        customer_ids = write_scratch(lines_df.select("customer_id").distinct())
        known_df = stack(
            [self._current_star().customers, self.tables["listings"].read()]
        )
        matched_df = known_df.join(
            apply_join_hint(customer_ids.rows), "customer_id", "left_semi"
        )
        unmatched_df = customer_ids.rows.join(matched_df, "customer_id", "left_anti")
        unknown_customers = write_scratch(
            unmatched_df.withColumn("is_unknown", lit(True))
        )
        customer_ids.folder.discard()
        return unknown_customers

    def _known_customers(self) -> DataFrame:
        dim_customers_df = self._current_star().customers
        existing_ids_df = dim_customers_df.select(
            "customer_id", lit(True).alias("is_stored")
        )
        return merge_on(
            ["customer_id"], [existing_ids_df, self.tables["listings"].read()]
        )


def stream_order_lines_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping deliveries and return each order line version with its row hash."""
    return OrderLineVersions(spark, data_dir).catch_up()


def stream_orders_await_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed order line and the delivery that resolved its customer, if any."""
    return OrdersAwaitingCustomers(spark, data_dir).catch_up()
