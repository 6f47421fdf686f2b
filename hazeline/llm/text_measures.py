"""Per-document text counts and histograms, computed in pure Spark SQL without a shuffle.

Spark generates code only for expressions without lambdas. The rest are interpreted, which is several times slower.
Metrics are therefore built in steps that keep lambda-free expressions separate from higher-order functions.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import coalesce_zero

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
# The character classes are non-uppercase letters, whitespace, the rare classes below, and everything else.
NON_UPPERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
}
N_CHAR_CLASSES = len(RARE_CHAR_CLASSES) + 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_metrics(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS`, `class_counts` and `word_counts`. Null text is treated as empty.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    repeated windows of `WINDOW_WORDS` words. `word_counts` maps each `vocabulary` word in the text to its frequency.
    """
    df = with_words(_with_duplicate_line_count(docs.fillna({"text": ""})))
    df = _with_repeated_word_count(
        _with_word_counts(_with_class_counts(df), vocabulary)
    )
    counts = (F.col(name).cast("long") for name in COUNT_COLUMNS)
    return df.select(*docs.drop("text").columns, *counts, "class_counts", "word_counts")


def with_words(df: DataFrame) -> DataFrame:
    """Add `words`, `n_words` and `n_spaces`. Whitespace is normalized to spaces to avoid a regex split."""
    normalized_text = F.col("text")
    for character in "\t\n\v\f\r":
        normalized_text = F.replace(normalized_text, F.lit(character), F.lit(" "))
    split_df = step(df, parts=F.split(normalized_text, " "))
    words_df = step(
        split_df, words=F.array_remove("parts", ""), n_spaces=F.size("parts") - 1
    )
    return words_df.withColumn("n_words", F.size("words"))


def step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so each is evaluated once and never inlined into a later expression."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column, zero: int | float = 0) -> Column:
    return F.aggregate(values, F.lit(zero), lambda total, value: total + value)


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Add character class counts, stripping spaces and a-z first so later regexes scan less text.

    Listing the letters explicitly instead of as a range lets the regex engine use a lookup table.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("unplain", f"[^{char_class}]+", ""))

    stripped_text = F.regexp_replace("text", f"[ {string.ascii_lowercase}]+", "")
    rare_chars = F.regexp_replace(stripped_text, rf"[\s{NON_UPPERCASE_LETTERS}]+", "")
    df = step(df, unplain=rare_chars, word_chars=F.length("text") - F.col("n_spaces"))
    df = step(
        df,
        n_symbols=count_chars(SYMBOLS),
        **{name: count_chars(chars) for name, chars in RARE_CHAR_CLASSES.items()},
    )
    n_non_uppercase = F.col("word_chars") - F.length("unplain")
    n_other = F.length("unplain") - sum(map(F.col, RARE_CHAR_CLASSES))
    return step(
        df,
        class_counts=F.array(n_non_uppercase, "n_spaces", *RARE_CHAR_CLASSES, n_other),
    )


def _with_duplicate_line_count(df: DataFrame) -> DataFrame:
    df = step(df, all_lines=F.split("text", "\n"))
    df = step(
        df,
        lines=F.filter(
            "all_lines", lambda line: F.ltrim(line, F.lit(" \t\v\f\r")) != ""
        ),
    )
    return step(df, n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")))


def _with_word_counts(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add `word_counts` by sorting each text's in-vocabulary words and run-length encoding them."""

    def run_end(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get("in_order", index + 1)), index + 1)

    def run_lengths(ends: Column) -> Column:
        words = F.transform(ends, lambda end: F.element_at("in_order", end))
        return F.map_from_arrays(
            words,
            F.transform(ends, lambda end, i: end - coalesce_zero(F.get(ends, i - 1))),
        )

    df = step(df, found=F.filter("words", lambda word: word.isin(list(vocabulary))))
    df = step(df, in_order=F.sort_array("found"))
    return step(
        df,
        word_counts=let(F.array_compact(F.transform("in_order", run_end)), run_lengths),
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by duplicate windows.

    A hash of words 1, 3, 6 and 8 of each window acts as a prefilter: only texts with a duplicate hash are searched.
    """
    df = step(df, later_words=F.slice("words", 3, F.col("n_words")))
    df = step(
        df,
        pairs=F.zip_with(
            "words", "later_words", lambda left, right: F.xxhash64(left, right)
        ),
    )
    df = step(df, later_pairs=F.slice("pairs", 6, F.col("n_words")))
    df = step(
        df,
        fours=F.zip_with(
            "pairs",
            "later_pairs",
            lambda left, right: F.shiftleft(left, 1).bitwiseXOR(right),
        ),
    )
    # The last five hashes are null because `later_pairs` is shorter, so they count as one distinct value.
    may_repeat = (F.col("n_words") > WINDOW_WORDS) & (
        F.size(F.array_distinct("fours")) < F.col("n_words") - 4
    )
    df = step(df, windows=F.when(may_repeat, _sorted_windows()))
    return step(
        df,
        n_repeat_words=coalesce_zero(
            _count_words_in_duplicate_windows(F.col("windows"))
        ),
    )


def _sorted_windows() -> Column:
    """Return all sliding windows as (`words`, `start`) structs, sorted so duplicates are adjacent."""
    n_windows = F.col("n_words") - WINDOW_WORDS + 1
    words = F.arrays_zip(
        *(F.slice("words", offset + 1, n_windows) for offset in range(WINDOW_WORDS))
    )
    return F.sort_array(
        F.arrays_zip(
            words.alias("words"), F.sequence(F.lit(1), n_windows).alias("start")
        )
    )


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == F.get(windows, index - 1).words) | (
            window.words == F.get(windows, index + 1).words
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    return let(
        F.sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
    )
