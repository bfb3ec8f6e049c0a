"""RFM (recency, frequency, monetary) segmentation of customers into five clusters."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.functions.measures import build_scaled_sums
from tallyhouse.learning.holdout import get_latest_order_date
from tallyhouse.operators.distinct import count_distinct_ids
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import write_scratch

NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3
RFM_FEATURES = ("recency_days", "total_orders", "total_net_sales")


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, order count, net sales and segment (0 to 4) for each customer with orders."""
    fact_df = Star(spark, data_dir).fact
    recency = datediff(lit(get_latest_order_date(fact_df)), F.max("order_date")).alias(
        "recency_days"
    )
    order_counts_df = count_distinct_ids(
        fact_df, ["customer_key"], {"total_orders": "order_id"}
    )
    sales_df = fact_df.groupBy("customer_key").agg(
        recency, *build_scaled_sums("total_net_sales")
    )
    return segment_customers(
        sales_df.join(order_counts_df, "customer_key").select(
            "customer_key", *RFM_FEATURES
        )
    )


def segment_customers(rfm_df: DataFrame) -> DataFrame:
    """Add a ``segment`` column using k-means on log-transformed, standardized RFM features.

    The log transform prevents a single very large account from forming its own cluster.
    """
    log_features = {
        name: log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in RFM_FEATURES
    }
    customers = write_scratch(
        rfm_df, **{name: _spread(feature) for name, feature in log_features.items()}
    )
    if not customers.count:
        return customers.rows.withColumn("segment", lit(0))

    scaled_features = [
        _standardize(feature, customers.metrics[name])
        for name, feature in log_features.items()
    ]
    features_df = customers.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=NUM_SEGMENTS,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        rfm_df.sparkSession, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _spread(feature: Column) -> Column:
    stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature))
    return struct(avg(feature).alias("mean"), stddev.alias("deviation"))


def _standardize(feature: Column, stats: Row) -> Column:
    return (feature - stats.mean) / stats.deviation if stats.deviation else lit(0.0)
