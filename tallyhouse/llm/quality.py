"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

All rules use built-in expressions on each row's text, so the job is a single scan with no
shuffle or UDF. The default rules follow Rae et al., "Scaling Language Models: Methods, Analysis &
Insights from Training Gopher" (2021), relaxed to support short texts and four languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    inline_outer,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import WORD_PATTERN, bind, sanitize_text, extract_words
from tallyhouse.operators.columns import alias_columns


@dataclass(frozen=True)
class QualityRule:
    """Thresholds on a count or, if ``per`` is set, on its percentage of another count.

    Bounds are inclusive, and a percentage with a zero denominator passes. Texts with fewer than
    ``from_words`` words are exempt.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        value = counts[self.count] * (100 if self.per else 1)
        denominator = counts[self.per] if self.per else lit(1)
        below_min = (
            lit(False) if self.at_least is None else value < self.at_least * denominator
        )
        above_max = (
            lit(False) if self.at_most is None else value > self.at_most * denominator
        )
        return (
            (counts["n_words"] >= self.from_words)
            & (denominator > 0)
            & (below_min | above_max)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=20),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=250, at_most=1200),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=10),
    QualityRule("few_letters", "n_letterless_words", per="n_words", at_most=30),
    QualityRule("shouting", "n_capital_words", per="n_words", at_most=50),
    QualityRule(
        "no_stop_words", "n_stop_words", per="n_words", at_least=2, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=30),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=30),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to in a is that it for was with as be by on are this from at or have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al es lo
""".split()

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = r"^\s*+[-*•‣◦▪·]"
ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+\z"
# Whole-word patterns: a word with no letters, and one with consecutive capitals and no lowercase.
NO_LETTERS_PATTERN = r"^\P{L}*+\z"
ALL_CAPS_PATTERN = r"^(?=\P{Ll}*+\z).*\p{Lu}{2}"
PHRASE_WORDS = 5


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_counts`` fields, ``failed_rules`` and ``kept`` per row.

    All counts are 0 for null or empty text, so by default it fails as too short. Rows are evaluated
    independently, and duplicate rows get the same result.
    """

    def apply_rules(counts: Column) -> Column:
        violations = [when(rule.broken(counts), rule.name) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return array(counts.withField("failed_rules", failed_rules))

    assessment = bind(compute_text_counts(sanitize_text(), stop_words), apply_rules)
    # Spark duplicates a plain projection into every downstream filter; inline_outer prevents that.
    assessed = docs.select("doc_id", inline_outer(assessment))
    return assessed.withColumn("kept", size("failed_rules") == 0)


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts available to rules. Lines without words are not counted."""

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        stop_word_variants = sorted(
            {*stop_words, *(word.capitalize() for word in stop_words)}
        )
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letterless_words": count_matches(words, NO_LETTERS_PATTERN),
            "n_capital_words": count_matches(words, ALL_CAPS_PATTERN),
            "n_lines": size(lines),
            "n_bullet_lines": count_matches(lines, BULLET_PATTERN),
            "n_ellipsis_lines": count_matches(lines, ELLIPSIS_PATTERN),
        }
        return struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        struct(extract_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``PHRASE_WORDS`` words that repeat within the text."""
    starts = sequence(lit(1), size(words) - PHRASE_WORDS + 1)
    phrases = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, PHRASE_WORDS))
    )

    def count_repeated_words(phrases: Column) -> Column:
        indexed = transform(
            phrases, lambda phrase, pos: struct(phrase.alias("is"), pos.alias("at"))
        )
        has_duplicates = size(array_distinct(phrases)) < size(phrases)
        return when(
            has_duplicates,
            bind(
                bind(sort_array(indexed), _find_repeated_phrase_positions),
                _count_covered_words,
            ),
        )

    return coalesce(
        when(size(words) > PHRASE_WORDS, bind(phrases, count_repeated_words)), lit(0)
    )


def _find_repeated_phrase_positions(ordered: Column) -> Column:
    """Return the sorted positions of phrases that equal an adjacent entry in the sorted array."""

    def is_duplicate(phrase: Column, index: Column) -> Column:
        prev_phrase = get(ordered, index - 1)
        next_phrase = get(ordered, index + 1)
        return (phrase["is"] == prev_phrase["is"]) | (phrase["is"] == next_phrase["is"])

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(places: Column) -> Column:
    """Count covered words, truncating each phrase at the next one to avoid double counting."""
    lengths = transform(
        places, lambda pos, i: least(get(places, i + 1) - pos, lit(PHRASE_WORDS))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
