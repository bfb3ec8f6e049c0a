"""Predict a product's category from its name, to fill in missing labels and detect wrong ones.

The model is naive Bayes over the words in the name. It consists only of counts, so subtracting a
product's own contribution gives a leave-one-out prediction without retraining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
    trim,
    upper,
)

from tallyhouse.functions.text import standardize_spelling
from tallyhouse.operators.joins import lookup
from tallyhouse.quality.rules import CATEGORIES
from tallyhouse.sources.datasets import Star
from tallyhouse.sources.scratch import write_scratch

# Smoothing count added to every word, split across categories in proportion to their priors.
PRIOR_PSEUDOCOUNT = 2.0


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category, if valid, and the category predicted from its name."""
    return predict_categories(Star(spark, data_dir).products)


def predict_categories(products: DataFrame) -> DataFrame:
    """Return ``product_key, valid_category, predicted_category``. The prediction is never null."""
    label = standardize_spelling(trim("category"), {name: name for name in CATEGORIES})
    words = array_distinct(regexp_extract_all(upper("product_name"), lit(r"\p{L}+"), 0))
    has_label = [col("valid_category").eqNullSafe(name) for name in CATEGORIES]
    label_counts = array(*map(count_if, has_label))
    tokenized = write_scratch(
        products.select(
            "product_key", label.alias("valid_category"), words.alias("words")
        ),
        labelled=label_counts,
    )
    product_words = tokenized.rows.select(
        "*", explode_outer("words").alias("word")
    ).drop("words")
    counts_by_word = product_words.groupBy("word").agg(label_counts.alias("sightings"))

    def leave_one_out(counts: list[Column]) -> list[Column]:
        return [
            count - is_own_label.cast("int")
            for count, is_own_label in zip(counts, has_label)
        ]

    class_counts = leave_one_out(
        [lit(count) for count in tokenized.metrics["labelled"]]
    )
    priors = [
        (count + 1) / (sum(class_counts) + len(CATEGORIES)) for count in class_counts
    ]
    word_counts = leave_one_out(
        [col("sightings")[index] for index in range(len(CATEGORIES))]
    )
    # Each word scales a category's odds by how much more likely the category is given that word.
    log_likelihoods = [
        coalesce(F.sum(log1p(count / (PRIOR_PSEUDOCOUNT * prior))), lit(0.0))
        for count, prior in zip(word_counts, priors)
    ]
    prediction = greatest(
        *(
            struct(
                (log(prior) + log_likelihood).alias("score"),
                lit(name).alias("category"),
            )
            for name, prior, log_likelihood in zip(CATEGORIES, priors, log_likelihoods)
        )
    )
    return (
        lookup(product_words, counts_by_word, "word")
        .groupBy("product_key", "valid_category")
        .agg(prediction["category"].alias("predicted_category"))
    )
