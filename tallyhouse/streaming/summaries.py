"""Summary tables incrementally updated from streams. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tallyhouse.functions.arithmetic import percent
from tallyhouse.functions.measures import SUMS, build_scaled_sums
from tallyhouse.operators.changes import absent_from
from tallyhouse.operators.columns import stack
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import (
    DATE,
    DOUBLE,
    FAILED,
    LONG,
    TEXT,
    TOTAL,
    optional,
    required,
    schema_of,
)
from tallyhouse.streaming.job import MicroBatch, StreamJob

_DAY_AND_COUNTRY = schema_of(required("order_date", DATE), optional("country", TEXT))
COUNTED_ORDERS = schema_of(*_DAY_AND_COUNTRY, required("order_id", LONG))
DAILY_SALES = schema_of(
    *_DAY_AND_COUNTRY,
    *(
        required(name, LONG)
        for name in ("total_lines", "total_orders", "total_quantity")
    ),
    *(
        required(name, TOTAL)
        for name in ("total_gross_sales", "total_net_sales", "total_profit")
    ),
)
WEEKLY_FAILURES = schema_of(
    required("window_start", DATE),
    required("ingest_layer", TEXT),
    required("ingest_table", TEXT),
    *(required(name, LONG) for name in ("step_runs", "failed_runs", "rows_loaded")),
    required("failed_pct", DOUBLE),
)


class DailyCountrySales(StreamJob):
    """Aggregates incoming fact rows into ``summary``, which has one row per day and country.

    An order's lines may span batches, so ``counted_orders`` tracks the orders already counted for
    each day and country. Each batch re-reads ``dim_customers`` to look up countries.
    """

    SCHEMAS = {"summary": DAILY_SALES, "counted_orders": COUNTED_ORDERS}

    def stream(self) -> DataFrame:
        unused_cols = ["product_key", "shipping_date", "discount", "unit_price"]
        return self._arrivals("fact_orders").drop(*unused_cols)

    def store(self, batch: MicroBatch) -> None:
        summary = self.tables["summary"]
        counted_orders = self.tables["counted_orders"]
        countries_df = self._current_star().customers.select("customer_key", "country")
        lines_df = lookup(batch.rows, countries_df, "customer_key")
        counted_df = counted_orders.read_range("order_id", batch.rows)
        orders_df = lines_df.select(*COUNTED_ORDERS.names).distinct()
        new_orders_df = absent_from(
            orders_df, counted_df, orders_df.columns, nulls_match=True
        )

        group_cols = _DAY_AND_COUNTRY.names
        measure_cols = [name for name in DAILY_SALES.names if name not in group_cols]
        with counted_orders.stage(new_orders_df) as staged:
            partial_aggs = [
                lines_df.groupBy(*group_cols).agg(
                    *build_scaled_sums(*(name for name in measure_cols if name in SUMS))
                ),
                staged.rows.groupBy(*group_cols).agg(count("*").alias("total_orders")),
                summary.read(),
            ]
            sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
            # Write the summary first, so a batch replayed after a failure sees its orders as new.
            batch.replace(
                summary, stack(partial_aggs).groupBy(*group_cols).agg(*sum_exprs)
            )
            if staged.count:
                counted_orders.append(staged, batch_id=batch.id)

    def result(self) -> DataFrame:
        return self.tables["summary"].read()


class StepFailureWindows(StreamJob):
    """Maintains ``windows``: loads and failures per table in 7-day windows starting each midnight.

    State holds one row per day and table regardless of step count, so no watermark is needed.
    """

    SCHEMAS = {"windows": WEEKLY_FAILURES}
    OUTPUT_MODE = "complete"

    def stream(self) -> DataFrame:
        steps_df = self._arrivals("etl_step_run")
        return (
            steps_df.groupBy(
                window("start_time", "7 days", "1 day"), "ingest_layer", "ingest_table"
            )
            .agg(
                count("*").alias("step_runs"),
                count_if(col("step_status") == FAILED).alias("failed_runs"),
                F.sum("rows_loaded").alias("rows_loaded"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
            .withColumn("failed_pct", percent("failed_runs", "step_runs"))
            .select(*WEEKLY_FAILURES.names)
        )

    def store(self, batch: MicroBatch) -> None:
        """Write even on replay: the batch is the full result, and consuming it commits state."""
        with self.tables["windows"].stage(batch.rows) as staged:
            self.tables["windows"].replace(staged, batch_id=batch.id)

    def result(self) -> DataFrame:
        return self.tables["windows"].read()


def stream_daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed facts into lines, orders, units, sales and profit per day and country."""
    return DailyCountrySales(spark, data_dir).catch_up()


def stream_step_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the step log and count loads and failures per table over a 7-day sliding window."""
    return StepFailureWindows(spark, data_dir).catch_up()
