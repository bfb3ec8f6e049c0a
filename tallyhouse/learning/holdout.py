"""Helpers for time-based train/holdout splits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_YEAR = timedelta(days=180)


def get_latest_order_date(fact: DataFrame) -> date:
    """Collect the latest order date to the driver, so filters using it are pushed down to the scan.

    Defaults to today for an empty fact table, where any cutoff gives two empty splits.
    """
    return fact.agg(F.max("order_date")).first()[0] or date.today()
