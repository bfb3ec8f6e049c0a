"""Streaming upsert of the latest record per customer. Deliveries may arrive out of order."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tallyhouse.operators.changes import greatest_per_key
from tallyhouse.operators.cleansing import cleanse_customers
from tallyhouse.schemas import BACKLOG, CUSTOMERS
from tallyhouse.streaming.job import MicroBatch, StreamJob


class LatestCustomers(StreamJob):
    """Upserts cleansed rows into ``customers``; rows with a null id go to ``quarantine``.

    Keeps the row from the latest delivery, breaking ties by the greatest attribute values. This
    ordering is independent of arrival order, so a stale row never overwrites a newer one.
    """

    SCHEMAS = {
        "customers": BACKLOG["raw_customers"],
        "quarantine": BACKLOG["raw_customers"],
    }

    def stream(self) -> DataFrame:
        return cleanse_customers(self._arrivals("raw_customers"))

    def store(self, batch: MicroBatch) -> None:
        key, *attributes = CUSTOMERS.names
        valid_df = batch.rows.filter(isnotnull(key))
        latest_df = greatest_per_key(valid_df, [key], ["delivery_no", *attributes])
        batch.merge(
            self.tables["customers"], latest_df, [key], operator.gt, keys_like=valid_df
        )
        batch.append(self.tables["quarantine"], batch.rows.filter(isnull(key)))

    def result(self) -> DataFrame:
        return self.tables["customers"].read()


def stream_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of deliveries and return the latest cleansed row for each customer."""
    return LatestCustomers(spark, data_dir).catch_up()
