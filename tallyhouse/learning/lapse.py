"""Customer churn (lapse) prediction.

A customer has lapsed after six months without an order. A logistic regression is trained on
customer features from six months ago and the outcomes since, then applied to current features.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    every,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from tallyhouse.learning.holdout import HALF_YEAR, get_latest_order_date
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize, write_scratch

# Lookback windows for activity counts: a quarter, half a year and a year.
RECENT_DAYS = (90, 180, 365)


def learn_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for a 180-day holdout."""
    fact = Star(spark, data_dir).fact
    return predict_lapse_scores(fact, get_latest_order_date(fact) - HALF_YEAR)


def predict_lapse_scores(fact: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``lapse_score`` for customers who ordered by ``cutoff``, using no later data.

    ``lapsed`` is the actual outcome: true if the customer has no order lines after the cutoff.
    """
    daily = materialize(
        fact.groupBy("customer_key", "order_date").agg(
            count("*").alias("lines"),
            F.sum(col("net_sales").cast("double")).alias("spent"),
        )
    )
    history = daily.filter(col("order_date") <= cutoff)
    training = write_scratch(
        _build_customer_features(history, cutoff - HALF_YEAR), lapsed=count_if("lapsed")
    )
    if 0 < training.metrics["lapsed"] < training.count:
        score = _fit_score_expression(training.rows)
    else:
        # With fewer than two classes in the training data, fall back to a smoothed base rate.
        score = lit((training.metrics["lapsed"] + 1) / (training.count + 2))
    return _build_customer_features(daily, cutoff).select(
        "customer_key", "lapsed", score.alias("lapse_score")
    )


def _build_customer_features(daily: DataFrame, as_of: date) -> DataFrame:
    """Build customer features (``traits``) at ``as_of``, with ``lapsed`` if no order follows."""
    age_days = when(col("order_date") <= as_of, datediff(lit(as_of), "order_date"))
    is_past = age_days.isNotNull()
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = count(age_days)
    # Order days missed at the customer's usual rate. Adding 90 days smooths it for new customers.
    missed_order_days = recency * frequency / (tenure - recency + RECENT_DAYS[0])
    features = [
        recency,
        tenure,
        frequency,
        missed_order_days,
        *(count_if(age_days < lookback) for lookback in RECENT_DAYS),
        F.sum(when(is_past, col("lines"))),
        greatest(F.sum(when(is_past, col("spent"))), lit(0)),
    ]
    return (
        daily.groupBy("customer_key")
        .agg(
            frequency.alias("visits"),
            array(*map(log1p, features)).alias("traits"),
            every(is_past).alias("lapsed"),
        )
        .filter(col("visits") > 0)
    )


def _fit_score_expression(training: DataFrame) -> Column:
    """Fit the logistic regression and return it as a column expression over ``traits``."""
    examples = training.select(
        array_to_vector(col("traits")).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = sum(
        (col("traits")[index] * weight for index, weight in weights), model.intercept
    )
    return 1 / (1 + exp(-log_odds))
