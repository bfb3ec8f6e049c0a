"""Language identification with a character model per language.

Spark counts the n-grams of all labelled documents. Each text is assigned the language whose model
gives the lowest cross-entropy, and is rejected if that exceeds a threshold. Thresholds are
calibrated by scoring held-out documents and their reversals with a trial model. Reversed text
simulates an unknown language: it has the same letters but not the same words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    isnotnull,
    left,
    lit,
    log2,
    map_from_arrays,
    stddev_pop,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.kneser_ney import (
    UNIFORM_PROBABILITY,
    CharacterModel,
    NGramStats,
    extract_character_ngrams,
    build_letter_table,
)
from tallyhouse.llm.staging import stage
from tallyhouse.operators.columns import stack

UNDETERMINED = "und"
# One of this many folds is held out from the trial model for calibration.
CALIBRATION_FOLDS = 16
# The threshold is at least this many standard deviations above a language's mean cross-entropy,
# even when reversed texts score close to the originals.
MIN_DEVIATIONS = 4
SLICE_BYTES = 2 << 20
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


class RejectionThreshold(NamedTuple):
    """The maximum cross-entropy in bits per character, and the width of the score falloff there."""

    bits: float
    width: float


# Without calibration data, a language only rejects texts it predicts no better than chance.
DEFAULT_REJECTION_THRESHOLD = RejectionThreshold(-np.log2(UNIFORM_PROBABILITY), 2.0)


@dataclass(frozen=True)
class LanguageModels:
    order: int
    models: Mapping[str, CharacterModel]
    limits: Mapping[str, RejectionThreshold] = field(default_factory=dict)

    def judge(self, texts: pa.Array, letter_table: np.ndarray) -> pa.StructArray:
        """Predict each text's language, returning structs that match ``PREDICTION_SCHEMA``."""
        ngrams = extract_character_ngrams(texts, self.order, letter_table)
        lengths = np.diff(ngrams.bounds)
        scorable = (lengths > 0) & bool(self.models)
        languages = sorted(self.models)
        best_index = np.full(len(texts), len(languages))
        rejected = lengths == 0
        score, min_entropy = np.zeros((2, len(texts)))
        if scorable.any():
            entropies = np.array(
                [
                    self.models[lang].cross_entropies(ngrams)[scorable]
                    for lang in languages
                ]
            )
            best_index[scorable], min_entropy[scorable] = entropies.argmin(
                axis=0
            ), entropies.min(axis=0)
            thresholds = np.array(
                [
                    self.limits.get(lang, DEFAULT_REJECTION_THRESHOLD)
                    for lang in languages
                ]
            )
            threshold, width = thresholds[best_index[scorable]].T
            # Adjacent characters are not independent, so scale by the square root of the length.
            normalizer = np.exp2(
                (min_entropy[scorable] - entropies) * np.sqrt(lengths[scorable])
            ).sum(axis=0)
            score[scorable] = (
                (1 + np.tanh((threshold - min_entropy[scorable]) / width))
                / 2
                / normalizer
            )
            rejected[scorable] = min_entropy[scorable] > threshold
        columns = {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_index),
            "score": pa.array(score),
            "cross_entropy": pa.array(min_entropy, mask=~scorable),
            "rejected": pa.array(rejected),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())


def train_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train a model per language on the full ``text`` of every row with a non-null ``lang``.

    The models are estimated from all n-grams. ``max_grams`` caps the size of the final tables,
    which are sent to every task: each language keeps its most frequent n-grams, up to an equal
    quota, and backs off for the rest. No models are trained if the labelled texts have no letters.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        (xxhash64(sanitize_text()) % CALIBRATION_FOLDS == 0).alias("calibrates"),
    )

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        for batch in batches:
            yield from _count_ngrams(batch, order, letter_table).to_batches()

    partial_counts = labelled.mapInArrow(
        count_partition_ngrams,
        "lang string, gram string, calibrates boolean, n_sum long",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n_sum").alias("all"),
        F.sum(when(col("calibrates"), 0).otherwise(col("n_sum"))).alias("trial"),
    )
    retained_ngrams, count_of_counts = _compute_ngram_stats(
        stage(counts).rows, order, max_grams
    )
    trial_models = LanguageModels(
        order, _estimate_models(retained_ngrams, count_of_counts, "trial", order)
    )
    thresholds = _calibrate_thresholds(labelled.filter("calibrates"), trial_models)
    return LanguageModels(
        order,
        _estimate_models(retained_ngrams, count_of_counts, "all", order),
        thresholds,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id, lang_pred, score, cross_entropy, rejected`` per row, using only its text.

    ``score`` ranges from 0 to 1 and is low if the prediction is ambiguous or no language fits. Ties
    are broken by language name. Rejected texts still report the closest language. Null texts and
    texts without letters are labelled ``und`` and rejected. If there are no models, every text is
    labelled ``und`` and only those without letters are rejected.
    """
    predictions = docs.select(
        "doc_id", _predict_language(models, sanitize_text()).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop rejected rows and fill null ``lang`` values with the predicted language."""
    prediction = explode_outer(array(_predict_language(models, sanitize_text()))).alias(
        "verdict"
    )
    accepted = docs.select(struct("*").alias("doc"), prediction).filter(
        ~col("verdict.rejected")
    )
    doc_with_lang = col("doc").withField(
        "lang", coalesce("doc.lang", "verdict.lang_pred")
    )
    return accepted.select(doc_with_lang.alias("doc")).select("doc.*")


def _predict_language(models: LanguageModels, text: Column) -> Column:
    @arrow_udf(PREDICTION_SCHEMA)
    def predict_language_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = build_letter_table()
        for texts in text_batches:
            chunks = slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
            yield pa.concat_arrays(
                [models.judge(chunk["text"], letter_table) for chunk in chunks]
            )

    return predict_language_udf(text)


def _count_ngrams(
    batch: pa.RecordBatch, order: int, letter_table: np.ndarray
) -> pa.Table:
    tables = []
    for group in (
        pa.table(batch).group_by(["lang", "calibrates"]).aggregate([]).to_pylist()
    ):
        group_mask = pc.and_(
            *(pc.equal(batch[name], value) for name, value in group.items())
        )
        for chunk in slice_batches([batch.filter(group_mask)], SLICE_BYTES):
            ngrams = extract_character_ngrams(chunk["text"], order, letter_table)
            ngram_strings = pa.array(
                ngrams.distinct.ravel().view(f"U{order}"), pa.string()
            )
            labels = {
                name: pa.repeat(value, len(ngram_strings))
                for name, value in group.items()
            }
            tables.append(
                pa.table(
                    {"gram": ngram_strings, "n": np.bincount(ngrams.numbers), **labels}
                )
            )
    grouped = pa.concat_tables(tables).group_by(
        ["lang", "gram", "calibrates"], use_threads=False
    )
    return grouped.aggregate([("n", "sum")])


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Drop each language's rarest n-grams, by log2 frequency bucket, until it fits its quota."""
    frequency_bucket = floor(log2("all"))
    histogram = counts.groupBy("lang", frequency_bucket).count().collect()
    quota = max_grams // max(len({row["lang"] for row in histogram}), 1)
    cumulative_counts, cutoffs = Counter(), {}
    for lang, bucket, ngram_count in sorted(histogram, key=lambda row: -row[1]):
        cumulative_counts[lang] += ngram_count
        if cumulative_counts[lang] > quota:
            cutoffs.setdefault(lang, bucket)
    if not cutoffs:
        return counts
    cutoff_map = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))
    return counts.filter(
        frequency_bucket > coalesce(try_element_at(cutoff_map, "lang"), lit(-1))
    )


def _compute_ngram_stats(
    counts: DataFrame, order: int, max_grams: int
) -> tuple[pa.Table, dict]:
    """Return the retained n-grams of every order, with counts and context totals before pruning.

    Also return the number of n-grams with a count of 1 and 2, keyed by language and order.
    """
    columns = ("all", "trial")
    counts_by_order = [counts]
    # Lower orders use continuation counts: the number of distinct preceding characters.
    continuation_counts = [count_if(col(name) > 0).alias(name) for name in columns]
    for _ in range(order - 1):
        by_suffix = counts_by_order[-1].groupBy(
            "lang", substring("gram", 2, order).alias("gram")
        )
        counts_by_order.append(by_suffix.agg(*continuation_counts))
    ngrams = stage(stack(counts_by_order)).rows.withColumns(
        {"length": F.length("gram"), "context": left("gram", F.length("gram") - 1)}
    )
    context_totals = ngrams.groupBy("lang", "context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in columns)
    )
    count_of_counts = ngrams.groupBy("lang", "length").agg(
        *(
            array(*(count_if(col(name) == n) for n in (1, 2))).alias(name)
            for name in columns
        )
    )
    suffixes = array(*(substring("gram", start + 1, order) for start in range(order)))
    retained_keys = _prune_rare_ngrams(counts, max_grams).select(
        "lang", explode(suffixes).alias("gram")
    )
    retained_ngrams = ngrams.join(retained_keys.distinct(), ["lang", "gram"]).join(
        context_totals, ["lang", "context"]
    )
    return retained_ngrams.drop("context").toArrow(), {
        row[:2]: row for row in count_of_counts.collect()
    }


def _estimate_models(
    retained_ngrams: pa.Table, count_of_counts: dict, count_col: str, order: int
) -> dict[str, CharacterModel]:
    observed = retained_ngrams.filter(pc.field(count_col) > 0)

    def iter_ngram_stats(lang: str) -> Iterator[NGramStats]:
        lang_rows = observed.filter(pc.field("lang") == lang)
        for length in range(1, order + 1):
            order_rows = lang_rows.filter(pc.field("length") == length)
            ngrams = np.array(order_rows["gram"].to_pylist(), f"U{length}").view(
                np.uint32
            )
            counts = order_rows[count_col].to_numpy()
            totals = order_rows[f"{count_col}_total"].to_numpy()
            yield NGramStats(
                ngrams.reshape(-1, length),
                counts,
                totals,
                *count_of_counts[lang, length][count_col],
            )

    languages = observed["lang"].unique().to_pylist()
    return {lang: CharacterModel.pruned(iter_ngram_stats(lang)) for lang in languages}


def _calibrate_thresholds(
    holdout_docs: DataFrame, trial_models: LanguageModels
) -> dict[str, RejectionThreshold]:
    """Calibrate a rejection threshold for each language on held-out documents.

    The threshold is midway between the mean cross-entropies of the original and reversed texts,
    subject to a minimum margin.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        for chunk in slice_batches(batches, SLICE_BYTES):
            for lang in trial_models.models.keys() & chunk["lang"].unique().to_pylist():
                lang_rows = chunk.filter(pc.equal(chunk["lang"], lang))
                forward_entropy, reversed_entropy = (
                    trial_models.models[lang].cross_entropies(
                        extract_character_ngrams(
                            texts, trial_models.order, letter_table
                        )
                    )
                    for texts in (lang_rows["text"], pc.utf8_reverse(lang_rows["text"]))
                )
                yield pa.record_batch(
                    {
                        "lang": lang_rows["lang"],
                        "own": forward_entropy,
                        "foreign": reversed_entropy,
                    }
                )

    entropies = holdout_docs.mapInArrow(
        score_batches, "lang string, own double, foreign double"
    ).dropna()
    entropy_stats = entropies.groupBy("lang").agg(
        avg("own"), stddev_pop("own"), avg("foreign")
    )
    thresholds = {}
    for lang, forward_mean, forward_stddev, reversed_mean in entropy_stats.collect():
        margin = max(
            (reversed_mean - forward_mean) / 2, MIN_DEVIATIONS * forward_stddev, 1.0
        )
        thresholds[lang] = RejectionThreshold(
            round(forward_mean + margin, 4), round(margin / 3, 4)
        )
    return thresholds
