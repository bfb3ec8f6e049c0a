"""Predict the expected profit of an order line, to detect pricing or booking errors.

Profit is proportional to gross sales, so the model learns the margin: a linear function of the
discount, the category and the sub-category within it.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, signum, to_json

from tallyhouse.learning.holdout import get_latest_order_date
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import materialize, write_scratch

# Just enough regularization to split a margin between a category and its sub-categories, so that
# an unseen sub-category falls back to its category's margin.
RIDGE_PENALTY = 1e-6

_FEATURES = ["category", "sub_category", "discount"]
_HIERARCHY_LABEL_COLUMNS = ["category_kind", "sub_category_kind"]


def learn_line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted profit for the latest year's lines, training on prior years."""
    star = Star(spark, data_dir)
    is_test = col("order_date") >= get_latest_order_date(star.fact).replace(
        month=1, day=1
    )
    products = star.products.select("product_key", "category", "sub_category")
    training, test = (
        lookup(star.fact.filter(split), products, "product_key")
        for split in (~is_test, is_test)
    )
    scored = predict_profit(training, test)
    return scored.select("order_id", "product_key", "profit", "predicted_profit")


def predict_profit(training: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``predicted_profit`` to ``lines``, defaulting to 0 if there is no usable training data.

    Both inputs are fact rows with their category and sub-category. Training rows with identical
    features are pre-aggregated, giving the same weighted least squares fit from a few hundred rows.
    The model is likewise applied once per distinct feature combination.
    """
    gross = col("gross_sales").cast("double")
    weight = F.sum(F.abs(gross))
    aggregated = write_scratch(
        training.filter(gross != 0)
        .groupBy(*_FEATURES)
        .agg(
            weight.alias("weight"),
            (F.sum(signum(gross) * col("profit")) / weight).alias("y"),
        )
    )
    if not aggregated.count:
        return lines.withColumn("predicted_profit", lit(0.0))

    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _HIERARCHY_LABEL_COLUMNS]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=_HIERARCHY_LABEL_COLUMNS,
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=["discount", *vector_cols], outputCol="features"),
        LinearRegression(
            labelCol="y",
            weightCol="weight",
            predictionCol="margin",
            regParam=RIDGE_PENALTY,
        ),
    ]
    model = Pipeline(stages=stages).fit(_add_hierarchy_labels(aggregated.rows))
    margins = model.transform(
        _add_hierarchy_labels(lines.select(*_FEATURES).distinct())
    )
    margins = materialize(margins.select(*_FEATURES, "margin"))
    scored = lookup(lines, margins, _FEATURES, nulls_match=True)
    return scored.select(
        *lines.columns, (gross * col("margin")).alias("predicted_profit")
    )


def _add_hierarchy_labels(df: DataFrame) -> DataFrame:
    """Add a label column per product hierarchy level. Missing products get their own labels."""
    levels = array("category"), array("category", "sub_category")
    return df.withColumns(
        {name: to_json(level) for name, level in zip(_HIERARCHY_LABEL_COLUMNS, levels)}
    )
