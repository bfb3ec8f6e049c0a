"""Corpus sampling to match target token shares by source, language and topic.

Tokens are summed per cell, a combination of one category from each margin. Iterative proportional
fitting (raking) then scales the cells' sampling rates to each margin in turn until they converge,
and each document is sampled with its cell's probability.

Sampling is without replacement, so probabilities are capped at 1. A category with fewer tokens than
its target is included in full, and the other categories keep their proportions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import WORD_PATTERN, sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import WriteResult

log = logging.getLogger(__name__)

# Up to this many cells are fitted in a single task, with several sweeps per job and no shuffle.
MAX_CELLS_PER_TASK = 100_000
SWEEPS_PER_CHECK = 4
DRAW_BITS = 53


@dataclass(frozen=True)
class Margin:
    """A dimension to stratify documents by, with a target share of the sample for each category.

    ``weights`` gives the categories' relative shares; omitted categories get zero, and the key None
    matches null. Without it, a category is weighted by its token count raised to ``temperature``:
    1 preserves the corpus distribution and 0 makes it uniform. Null is treated as its own category.
    """

    name: str
    value: Column
    weights: Mapping[object, float] | None = None
    temperature: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return when(tokens > 0, F.pow(tokens, self.temperature)).otherwise(0.0)
        weight = when(tokens == 0, 0.0)
        for category, share in self.weights.items():
            weight = weight.when(value.eqNullSafe(category), float(share))
        return weight.otherwise(0.0)


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling ``token_share`` of all tokens to match the given margins.

    The last margin takes priority. ``tokens`` is a document's token count and defaults to its word
    count. Fitting stops when the change is within ``tolerance`` as a fraction of the sample, or
    with a logged warning after ``max_sweeps``.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    tokens: Column | None = None
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60


def assign_vocabulary_topic(
    text: Column, topics: int = 8, min_letters: int = 6
) -> Column:
    """Assign a topic ID from the MinHash of a text's long words, for corpora without topic labels.

    The more content words two texts share, the more likely they are to get the same ID. A text
    without long words gets a null topic.
    """
    terms = regexp_extract_all(text, lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    return pmod(array_min(transform(terms, lambda term: xxhash64(term))), lit(topics))


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, the margin values and ``n_tokens, probability, sampled`` for every row.

    The random draw depends only on the seed, ID and text, so duplicate rows get the same draw and
    task retries are deterministic. Rows without tokens have probability 0.
    """
    profiles = stage(docs.select("doc_id", *_build_profile_columns(mixture))).rows
    plan = _mark_sampled(profiles, mixture)
    return plan.select("doc_id", "cell.*", "n_tokens", "probability", "sampled")


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows that ``plan_mixture`` marks as sampled."""
    profile = inline_outer(array(struct(*_build_profile_columns(mixture))))
    profiles = docs.select(struct("*").alias("doc"), profile)
    return _mark_sampled(profiles, mixture).filter("sampled").select("doc.*")


def rake(cells: WriteResult, mixture: Mixture) -> DataFrame:
    """Compute each cell's sampling probability by iterative proportional fitting.

    Takes ``cell, tokens`` and returns ``cell, probability``; ``cell`` is a struct of margin values.
    """
    single_task = cells.count <= MAX_CELLS_PER_TASK
    rates = cells.rows.withColumn("rate", lit(float(mixture.token_share)))
    for index, margin in enumerate(mixture.margins):
        rates = _add_target_tokens(
            rates, margin, mixture.token_share, f"target_{index}", single_task
        )

    probability = least("rate", lit(1.0))
    expected_tokens = probability * col("tokens")
    for _ in range(0, mixture.max_sweeps, SWEEPS_PER_CHECK):
        rates = rates.withColumn("before", expected_tokens)
        for index, margin in SWEEPS_PER_CHECK * list(enumerate(mixture.margins)):
            rates = _add_group_sums(
                rates, col("cell")[margin.name], single_task, taken=expected_tokens
            )
            factor = coalesce(try_divide(f"target_{index}", "taken"), lit(0.0))
            rates = rates.withColumn("rate", col("rate") * factor).drop("taken")
        staged = stage(
            rates,
            moved=F.sum(F.abs(expected_tokens - col("before"))),
            sample=F.sum(expected_tokens),
        )
        rates = staged.rows
        if (
            not staged.count
            or staged.metrics["moved"] <= mixture.tolerance * staged.metrics["sample"]
        ):
            break
    else:
        log.warning("The mixture has not settled after %d sweeps.", mixture.max_sweeps)
    # Round to hide floating-point differences caused by summation order.
    return rates.select("cell", F.round(probability, 9).alias("probability"))


def _build_profile_columns(mixture: Mixture) -> list[Column]:
    tokens = mixture.tokens
    if tokens is None:
        tokens = regexp_count(sanitize_text(), lit(WORD_PATTERN))
    sampling_hash = xxhash64(lit(mixture.seed), "doc_id", sanitize_text())
    return [
        struct(*(margin.value.alias(margin.name) for margin in mixture.margins)).alias(
            "cell"
        ),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
        (
            shiftrightunsigned(sampling_hash, 64 - DRAW_BITS) / float(1 << DRAW_BITS)
        ).alias("draw"),
    ]


def _mark_sampled(profiles: DataFrame, mixture: Mixture) -> DataFrame:
    cells = stage(profiles.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")))
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    return lookup(profiles, rake(cells, mixture), "cell").withColumns(
        {"probability": probability, "sampled": col("draw") < probability}
    )


def _add_target_tokens(
    cells: DataFrame, margin: Margin, token_share: float, name: str, single_task: bool
) -> DataFrame:
    """Add column ``name`` with the target token count of each cell's category in ``margin``."""
    category = col("cell")[margin.name]
    category_totals = _add_group_sums(
        cells, category, single_task, supply=col("tokens"), members=lit(1)
    )
    weight = margin.weight(category, col("supply"))
    totals = _add_group_sums(
        category_totals,
        lit(True),
        single_task,
        corpus=col("tokens"),
        weights=weight / col("members"),
    )
    target_tokens = (
        token_share * col("corpus") * coalesce(try_divide(weight, "weights"), lit(0.0))
    )
    return totals.select(*cells.columns, least(target_tokens, "supply").alias(name))


def _add_group_sums(
    cells: DataFrame, group_key: Column, single_task: bool, **values: Column
) -> DataFrame:
    """Add a column for each of ``values``, summed over the cells with the same ``group_key``."""
    keyed = cells.withColumn("class", group_key)
    if single_task:
        window = Window.partitionBy("class")
        sums = {name: F.sum(value).over(window) for name, value in values.items()}
        return keyed.coalesce(1).withColumns(sums).drop("class")
    keyed = stage(keyed).rows
    totals = keyed.groupBy("class").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return lookup(keyed, totals, "class", nulls_match=True).drop("class")
