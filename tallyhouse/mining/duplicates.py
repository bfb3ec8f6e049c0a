"""Entity resolution: find people registered under multiple customer ids.

All historical names and addresses of an id are considered. Two ids match, regardless of address,
if their names are identical or if the first or last name differs by a single typo. No record is
excluded for having a common or short name.

A common name lowers the match confidence instead. Confidence weighs the prior probability of
re-registration against the expected number of chance name matches within a block: the ids that
share a postal code, city, score, handover (the delivery in which one id replaced the other), or
just a country.

There are no pairwise comparisons. Each record emits keys that it shares with exactly the records
it matches, and links to the smallest id with the same key. Only confident links are clustered into
groups; low-confidence links are returned as candidates for manual review.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.changes import greatest_per_key
from tallyhouse.operators.cleansing import cleanse_customers
from tallyhouse.operators.columns import stack
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.scratch import materialize, write_scratch

# Prior per evidence type: the assumed fraction of customers with a second id that shares it.
EVIDENCE = {
    "POSTAL_CODE": 0.01,
    "CITY": 0.01,
    "SCORE": 0.001,
    "HANDOVER": 0.001,
    "COUNTRY": 0.003,
    "NAME_ONLY": 0.003,
}
MIN_CONFIDENCE = 0.7
# Smoothing: assume this many unseen names, since every name looks common in a small dataset.
PRIOR_NAMES = 1000

_NAME_COLUMNS = ["given", "family"]
_BLOCKING_KEY = ["evidence", "circle"]
_DISPLAY_COLUMNS = ["first_name", "last_name", "postal_code", "city", "country"]


def customer_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential duplicate customer ids from the dimension table and raw deliveries.

    A CONFIDENT id gets its group's smallest id and size; a CANDIDATE forms its own group. Each row
    includes the best match with its rule, evidence and confidence, all linked ids, and the latest
    name and address. Any two matching ids either list each other or both list a common third id.
    """
    source_dfs = (
        read_table(spark, data_dir, name) for name in ("dim_customers", "raw_customers")
    )
    return find_duplicates(stack(source_dfs))


def find_duplicates(customers_df: DataFrame) -> DataFrame:
    """Find duplicate customers. An id may have many rows, ordered by ``delivery_no``, nulls first."""
    customers_df = cleanse_customers(customers_df.filter(isnotnull("customer_id")))
    links_df = materialize(_build_match_links(materialize(_versions(customers_df))))

    confident_links_df = links_df.filter(col("confidence") >= MIN_CONFIDENCE)
    components_df = connected_components(
        confident_links_df.select("customer_id", "matched_customer_id")
    )
    best_match = F.max(
        struct("confidence", "match_rule", "evidence", "matched_customer_id")
    )
    matches_df = materialize(
        links_df.groupBy("customer_id").agg(
            best_match.alias("best"),
            sort_array(collect_set("matched_customer_id")).alias("linked_customer_ids"),
        )
    )
    matched_customers_df = lookup(
        customers_df, matches_df.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        matches_df.join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .join(
            greatest_per_key(
                matched_customers_df,
                ["customer_id"],
                ["delivery_no", *_DISPLAY_COLUMNS],
            ),
            "customer_id",
        )
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("master_customer_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
            when(isnull("component"), "CANDIDATE")
            .otherwise("CONFIDENT")
            .alias("status"),
            "best.*",
            "linked_customer_ids",
            *_DISPLAY_COLUMNS,
        )
    )


def _versions(customers_df: DataFrame) -> DataFrame:
    """Return each id's names, normalized to lowercase alphanumerics, with all its blocking keys.

    ``circle`` holds the blocking value for an evidence type, such as a city within a country.
    """

    def normalize(column: str) -> Column:
        return nullif(regexp_replace(lower(column), r"[^\p{L}\p{N}]", ""), lit(""))

    def null_if_negative(column: str) -> Column:
        """Replace negative values with null, since sources use -1 for an unknown number."""
        return when(col(column) >= 0, col(column))

    country = coalesce(normalize("country"), lit(""))
    blocking_keys = [
        ("POSTAL_CODE", concat(country, lit("/"), null_if_negative("postal_code"))),
        ("CITY", concat(country, lit("/"), normalize("city"))),
        ("SCORE", null_if_negative("score")),
        ("HANDOVER", col("first_listed")),
        ("HANDOVER", col("last_listed") + 1),
        ("COUNTRY", normalize("country")),
        ("NAME_ONLY", lit("")),
    ]
    key_structs = (
        struct(lit(evidence).alias("evidence"), value.cast("string").alias("circle"))
        for evidence, value in blocking_keys
    )
    delivery_no = coalesce("delivery_no", lit(0)).cast("long")
    delivery_ranges_df = customers_df.groupBy("customer_id").agg(
        F.min(delivery_no).alias("first_listed"),
        F.max(delivery_no).alias("last_listed"),
    )
    versions_df = customers_df.select(
        "customer_id", *_DISPLAY_COLUMNS, "score"
    ).distinct()
    normalized_names = normalize("first_name").alias("given"), normalize(
        "last_name"
    ).alias("family")
    return (
        lookup(versions_df, delivery_ranges_df, "customer_id", keys_like=customers_df)
        .select("customer_id", *normalized_names, inline(array(*key_structs)))
        .dropna()
        .distinct()
    )


def _build_match_links(versions_df: DataFrame) -> DataFrame:
    """Return ``customer_id, matched_customer_id, match_rule, evidence, confidence`` per match."""
    names_scratch = write_scratch(versions_df.filter("evidence = 'NAME_ONLY'"))
    block_sizes_df = versions_df.groupBy(*_BLOCKING_KEY).agg(
        count("*").alias("members")
    )
    enriched_df = lookup(versions_df, materialize(block_sizes_df), _BLOCKING_KEY)
    frequency_dfs = {}
    for name_col in _NAME_COLUMNS:
        frequency = (count("*") / (names_scratch.count + PRIOR_NAMES)).alias(
            f"{name_col}_share"
        )
        frequency_dfs[name_col] = materialize(
            names_scratch.rows.groupBy(name_col).agg(frequency)
        )
        enriched_df = lookup(
            enriched_df, frequency_dfs[name_col], name_col, keys_like=versions_df
        )
    enriched_df = materialize(enriched_df)

    exact_df = enriched_df.withColumns(
        {"spelling": col("customer_id"), "likeness": lit(1.0)}
    )
    typo_dfs = (
        _expand_name_typos(
            enriched_df, names_scratch.rows, name_col, frequency_dfs[name_col]
        )
        for name_col in _NAME_COLUMNS
    )
    return stack(
        [
            _link_to_anchor_ids(exact_df, "SAME_NAME"),
            _link_to_anchor_ids(stack(typo_dfs), "MISSPELT_NAME"),
        ]
    )


def _expand_name_typos(
    enriched_df: DataFrame,
    customers_df: DataFrame,
    name_col: str,
    frequency_df: DataFrame,
) -> DataFrame:
    """Replace ``name_col`` with each typo pattern under which the row matches another full name."""
    frequency_col = f"{name_col}_share"
    patterns_df = materialize(
        _generate_typo_patterns(frequency_df.toDF("spelling", frequency_col))
    )
    pattern_stats_df = patterns_df.groupBy("pattern").agg(
        F.sum(frequency_col).alias(frequency_col), count("*").alias("n")
    )
    shared_patterns_df = lookup(
        patterns_df.drop(frequency_col),
        pattern_stats_df.filter("n > 1").drop("n"),
        "pattern",
        "inner",
    )
    names_df = customers_df.select(*_NAME_COLUMNS).withColumnRenamed(
        name_col, "spelling"
    )
    variants_df = materialize(
        lookup(
            names_df, materialize(shared_patterns_df), "spelling", "inner"
        ).withColumnRenamed("pattern", name_col)
    )
    shared_variants_df = materialize(
        _filter_multi_spelling_keys(variants_df, _NAME_COLUMNS).distinct()
    )
    spellings_df = enriched_df.drop(frequency_col).withColumnRenamed(
        name_col, "spelling"
    )
    return materialize(
        lookup(spellings_df, shared_variants_df, names_df.columns, "inner")
    )


def _generate_typo_patterns(spellings_df: DataFrame) -> DataFrame:
    """Generate patterns shared by spellings one substitution, deletion or transposition apart.

    Shorter patterns get a lower ``likeness`` score, because their spellings are more likely to be
    different names than typos.
    """
    adjacent_chars_sql = "substr(spelling, spot, 1), substr(spelling, spot + 1, 1)"
    suffixes_sql = f"""array('?' || substr(spelling, spot + 1),
                        '?' || substr(spelling, spot),
                        '~' || least({adjacent_chars_sql}) || greatest({adjacent_chars_sql}) || substr(spelling, spot + 2))"""
    return (
        spellings_df.selectExpr(
            "*", "explode(sequence(1, length(spelling) + 1)) AS spot"
        )
        .selectExpr("*", f"explode({suffixes_sql}) AS ending")
        .selectExpr(
            *spellings_df.columns, "left(spelling, spot - 1) || ending AS pattern"
        )
        .distinct()
        .withColumn("likeness", 1 - F.pow(0.5, length("pattern") - 1))
    )


def _link_to_anchor_ids(keyed_df: DataFrame, match_rule: str) -> DataFrame:
    """Link each id to the smallest id with the same name and block, and that id to the largest."""
    id_bounds = F.min("customer_id").alias("smallest"), F.max("customer_id").alias(
        "largest"
    )
    priors = map_from_arrays(lit(list(EVIDENCE)), lit(list(EVIDENCE.values())))
    prior = priors[col("evidence")]
    expected_collisions = (
        (col("members") - 1) * col("given_share") * col("family_share")
    )
    return (
        _filter_multi_spelling_keys(
            keyed_df, [*_NAME_COLUMNS, *_BLOCKING_KEY], *id_bounds
        )
        .filter("smallest < largest")
        .select(
            "customer_id",
            expr(
                "if(customer_id = smallest, largest, smallest) AS matched_customer_id"
            ),
            lit(match_rule).alias("match_rule"),
            "evidence",
            F.round(col("likeness") * prior / (prior + expected_collisions), 4).alias(
                "confidence"
            ),
        )
    )


def _filter_multi_spelling_keys(
    df: DataFrame, key_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Keep rows whose key has more than one distinct ``spelling`` and add per-key aggregates."""
    has_multiple_spellings = (
        F.min(xxhash64("spelling")) < F.max(xxhash64("spelling"))
    ).alias("varies")
    groups_df = (
        df.groupBy(*key_cols)
        .agg(has_multiple_spellings, *aggregates)
        .filter("varies")
        .drop("varies")
    )
    return lookup(df, groups_df, key_cols, "inner")
