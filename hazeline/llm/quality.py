"""Quality filters that compare a document's histograms with its language profile, in pure Spark SQL.

One histogram counts character classes. The other counts the language's most common words, with an extra
bin for all other words. Each is compared with the profile by Jensen-Shannon distance. Short texts deviate
from any profile by chance, so the threshold is raised by the expected sampling noise, and the check is
skipped for histograms with too few items. Document text is never shuffled.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.errors import DataError
from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero
from hazeline.llm.text_measures import (
    COUNT_COLUMNS,
    N_CHAR_CLASSES,
    NON_UPPERCASE_LETTERS,
    array_sum,
    let,
    compute_text_metrics,
    step,
    with_words,
)

COMMON_WORDS = 20
MAX_LANGUAGES = 1000
PROFILE_TYPE = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's relative frequencies of character classes and common words. The last word bin covers all others."""

    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. Max distances apply to very long texts; `noise_factor` times the expected noise is added."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.2
    max_word_distance: float = 0.28
    min_chars_to_judge: int = 100
    min_words_to_judge: int = 50
    noise_factor: float = 1.5


def fit_language_profiles(docs: DataFrame) -> dict[str, LanguageProfile]:
    """Fit a profile for each `lang` from all its texts. Rows with a null language or no words are ignored.

    Class shares are medians over documents, so they are robust to outliers. Common words consist of lower-case
    letters; ties are broken by code point order. Raises `DataError` for more than `MAX_LANGUAGES` languages.
    """
    profiles = _fit_word_profiles(docs)
    return _with_class_shares(profiles, _compute_text_metrics(docs, profiles))


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each row (`doc_id`, `lang`, `text`) on its full text. By default, profiles are fitted on `docs`.

    Returns `doc_id`, the counts from `compute_text_metrics`, `base_failed` (too short or too repetitive), `kept`,
    and the two distances, which range from 0 to 1.

    A row whose language is null or has no profile is compared with the nearest profile. If there are no
    profiles, the distances are null and only the base rules apply. A null text has no words and fails.
    Ids may be duplicated or null, other columns are ignored, and empty input gives empty output.
    """
    if profiles is None:
        profiles = _fit_word_profiles(docs)
        metrics_df = checkpoint(_compute_text_metrics(docs, profiles))
        profiles = _with_class_shares(profiles, metrics_df)
    else:
        metrics_df = _compute_text_metrics(docs, profiles)

    def is_outlier(
        divergence: Column,
        n_bins: Column,
        n_items: Column,
        min_items: int,
        max_distance: float,
    ) -> Column:
        noise = F.try_divide(n_bins - 1, 8 * math.log(2) * n_items)
        return (n_items >= min_items) & (
            divergence > max_distance**2 + thresholds.noise_factor * noise
        )

    n_words = F.col("n_words")
    n_chars = array_sum(F.col("class_counts"))
    nearest = F.col("nearest")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_char_outlier = is_outlier(
        nearest.classes,
        F.lit(N_CHAR_CLASSES),
        n_chars,
        thresholds.min_chars_to_judge,
        thresholds.max_class_distance,
    )
    is_word_outlier = is_outlier(
        nearest.words,
        nearest.n_word_bins,
        n_words,
        thresholds.min_words_to_judge,
        thresholds.max_word_distance,
    )
    return step(
        metrics_df,
        nearest=F.array_min(
            F.transform(_candidate_references(profiles), _divergence_struct)
        ),
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (
            ~base_failed & ~F.coalesce(is_char_outlier | is_word_outlier, F.lit(False))
        ).alias("kept"),
        F.sqrt(nearest.classes).alias("class_distance"),
        F.sqrt(nearest.words).alias("word_distance"),
    )


def jensen_shannon_divergence(counts: Column, total: Column, shares: Column) -> Column:
    """Return the divergence in bits between a histogram of `total` items and a distribution, or null if it is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = F.zip_with(
        F.transform(counts, lambda count: count / total),
        shares,
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.when(total > 0, F.greatest(array_sum(terms, 0.0), F.lit(0.0)))


def _fit_word_profiles(docs: DataFrame) -> dict[str, LanguageProfile]:
    """Fit each language's word frequencies, leaving `class_shares` empty."""
    # The empty string is never a word, so it serves as a sentinel to compute language totals in the same aggregation.
    tokenized_df = with_words(docs.select("lang", "text").dropna())
    words_df = tokenized_df.select(
        "lang", "n_words", F.explode(F.array_append("words", "")).alias("word")
    )
    counts_df = words_df.groupBy("lang", "word").agg(
        F.expr("sum(if(word = '', n_words, 1)) AS n")
    )
    # Referencing `n` prevents predicate pushdown below the aggregation, so the regex runs once per distinct word.
    lowercase_df = counts_df.filter(
        F.when(F.col("n") > 0, F.col("word").rlike(rf"\A[{NON_UPPERCASE_LETTERS}]*\z"))
    )
    word_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    )
    ranked_df = lowercase_df.select(
        "lang", word_rank.alias("place"), "word", "n"
    ).filter(F.col("place") <= COMMON_WORDS + 1)

    profiles = {}
    rows = sorted(ranked_df.limit(MAX_LANGUAGES * (COMMON_WORDS + 1) + 1).collect())
    for lang, (total_row, *word_rows) in groupby(rows, key=lambda row: row.lang):
        word_counts = [
            *(row.n for row in word_rows),
            total_row.n - sum(row.n for row in word_rows),
        ]
        profiles[lang] = LanguageProfile(
            [], [row.word for row in word_rows], _normalise(word_counts)
        )
    if len(profiles) > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return profiles


def _with_class_shares(
    profiles: Mapping[str, LanguageProfile], metrics_df: DataFrame
) -> dict[str, LanguageProfile]:
    """Add median class shares to the profiles. Rounding to 0.001 caps each median at about 1,000 distinct values."""
    counts = F.col("class_counts")
    per_mille = (
        F.round(1000.0 * counts[class_index] / array_sum(counts))
        for class_index in range(N_CHAR_CLASSES)
    )
    valid_df = metrics_df.filter("lang IS NOT NULL AND n_words > 0")
    medians = dict(
        valid_df.groupBy("lang").agg(F.array(*map(F.median, per_mille))).collect()
    )
    return {
        lang: replace(profile, class_shares=_normalise(medians[lang]))
        for lang, profile in profiles.items()
    }


def _compute_text_metrics(
    docs: DataFrame, profiles: Mapping[str, LanguageProfile]
) -> DataFrame:
    vocabulary = sorted(
        {word for profile in profiles.values() for word in profile.words}
    )
    return compute_text_metrics(docs.select("doc_id", "lang", "text"), vocabulary)


def _candidate_references(profiles: Mapping[str, LanguageProfile]) -> Column:
    """Return an array with the profile for the row's language, falling back to all profiles."""
    profiles_json = json.dumps(
        [{"lang": lang, **asdict(profile)} for lang, profile in profiles.items()]
    )
    all_profiles = F.from_json(F.lit(profiles_json), f"array<{PROFILE_TYPE}>")
    matching_profiles = F.filter(
        all_profiles, lambda reference: reference.lang == F.col("lang")
    )
    return F.when(
        F.array_contains(all_profiles["lang"], F.col("lang")), matching_profiles
    ).otherwise(all_profiles)


def _divergence_struct(reference: Column) -> Column:
    """Return the row's divergences from the `reference` profile, as a struct that sorts the nearest profile first."""
    n_words = F.col("n_words")
    class_counts = F.col("class_counts")
    common_word_counts = F.transform(
        reference.words,
        lambda word: coalesce_zero(F.try_element_at("word_counts", word)),
    )
    word_histogram = let(
        common_word_counts,
        lambda counts: F.concat(counts, F.array(n_words - array_sum(counts))),
    )
    return F.struct(
        jensen_shannon_divergence(word_histogram, n_words, reference.word_shares).alias(
            "words"
        ),
        jensen_shannon_divergence(
            class_counts, array_sum(class_counts), reference.class_shares
        ).alias("classes"),
        F.size(reference.word_shares).alias("n_word_bins"),
    )


def _normalise(values: list[float]) -> list[float]:
    total = sum(values)
    return [value / total if total else 1 / len(values) for value in values]
