"""Forecast monthly gross sales per sub-category over a six-month horizon.

A single sub-category is too noisy to estimate seasonality. The model therefore fits a trend and a
level per calendar month to total sales, then allocates the forecast by recent share of sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    months_between,
    posexplode,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tallyhouse.learning.holdout import get_latest_order_date
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.reports.summary import SUB_CATEGORY, summarize
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize

HORIZON_MONTHS = 6
# Half-life of the exponential decay applied to past sales when computing sub-category shares.
SHARE_HALF_LIFE_MONTHS = 9

_GRAIN = [*SUB_CATEGORY, "month_start"]


def learn_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last six months, returning actual and forecast sales per sub-category."""
    star = Star(spark, data_dir)
    monthly = materialize(summarize(star, _GRAIN, ["total_gross_sales"]))
    first_month = _add_months(get_latest_order_date(star.fact), 1 - HORIZON_MONTHS)
    actual = monthly.withColumnRenamed("total_gross_sales", "actual_gross_sales")
    return (
        join_null_safe(forecast_sales(monthly, first_month), actual, _GRAIN, "left")
        .fillna(0, ["actual_gross_sales"])
        .select(*_GRAIN, "actual_gross_sales", "forecast_gross_sales")
    )


def forecast_sales(monthly: DataFrame, first_month: date) -> DataFrame:
    """Return ``forecast_gross_sales`` for six months from ``first_month``, using only earlier data.

    ``monthly`` contains ``total_gross_sales`` per sub-category and ``month_start``.
    """
    history = monthly.filter(col("month_start") < first_month).select(
        *_GRAIN,
        months_between("month_start", lit(first_month)).alias("time"),
        col("total_gross_sales").cast("double").alias("sales"),
    )
    recent_sales = F.sum(
        col("sales") * F.pow(2.0, col("time") / SHARE_HALF_LIFE_MONTHS)
    )
    weights = history.groupBy(*SUB_CATEGORY).agg(
        greatest(recent_sales, lit(0)).alias("weight")
    )
    share = try_divide("weight", weights.agg(F.sum("weight")).scalar())
    return (
        weights.withColumns(
            {"share": share, "totals": _forecast_total_sales(history, first_month)}
        )
        .select("*", posexplode("totals").alias("ahead", "total"))
        .select(
            *SUB_CATEGORY,
            add_months(lit(first_month), "ahead").alias("month_start"),
            coalesce(col("share") * col("total"), lit(0.0)).alias(
                "forecast_gross_sales"
            ),
        )
    )


def _forecast_total_sales(history: DataFrame, first_month: date) -> Column:
    """Forecast total sales for each month of the horizon, as an array.

    Fits least squares on log sales, with a common slope and an intercept per calendar month. The
    slope compares only the same month across years, so the year-end peak is not mistaken for trend.
    """
    seasonal_stats = (
        history.groupBy("month_start", "time")
        .agg(log(F.sum("sales")).alias("level"))
        .dropna()
        .groupBy(F.month("month_start").alias("month"))
        .agg(
            avg("level").alias("mean_level"),
            avg("time").alias("mean_time"),
            regr_sxy("level", "time").alias("covariation"),
            regr_sxx("level", "time").alias("variation"),
        )
    )
    slope = coalesce(try_divide(F.sum("covariation"), F.sum("variation")), lit(0.0))

    def forecast_month(months_ahead: int) -> Column:
        is_target_month = col("month") == _add_months(first_month, months_ahead).month
        mean_level, mean_time = (
            coalesce(F.max(when(is_target_month, col(name))), avg(name))
            for name in ("mean_level", "mean_time")
        )
        return exp(mean_level + slope * (months_ahead - mean_time))

    return seasonal_stats.agg(
        array(*map(forecast_month, range(HORIZON_MONTHS)))
    ).scalar()


def _add_months(start_date: date, months: int) -> date:
    """Add ``months`` to ``start_date`` and truncate to the first day of the month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
