"""Format-preserving pseudonymization of personal data in pure Spark SQL.

A value that passes its format's validation is parsed as a mixed-radix number, permuted under a secret
key and written back in its original layout. Card numbers still pass the Luhn check, and dates remain
valid. Equal values get the same pseudonym in every document, regardless of their separators, and
distinct values never collide. No lookup table or shuffle is needed.

Candidates are found with a lookahead at every position, so they may overlap and a false positive cannot mask a valid
match. Overlaps are resolved after validation, by selecting the valid matches that cover the most text.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.feistel import let, permute_sql
from hazeline.llm.personal_formats import Format, all_formats

KINDS = ("email", "secret", "iban", "card", "ssn", "ipv4", "phone", "date")

# A value must not be part of a longer word or number, but a date may be followed by a time.
STARTS = r"(?<![A-Za-z\d])"
ENDS = r"(?=T\d\d:|[^A-Za-z\d]|\z)"
# Every value contains a match for this pattern, which is far cheaper to search for than the full patterns.
PREFILTER_PATTERN = "[0-9@_]|A[KS]IA"
# Matches that start at the same position differ in length by less than this.
MARGIN = 64


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[str] = KINDS,
    inverse: bool = False,
    day_first: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of the given `kinds` in each row's full `text`, and count them in `n_pseudonyms`.

    Values of any length are replaced. Candidates that fail validation and all text between values are left
    unchanged. If two valid matches of equal length overlap, the earlier one is used. `day_first` parses 3/7/1985
    as 3 July; it only affects which other representations are treated as the same date.

    With `inverse`, the same key restores the originals, unless a pseudonym happens to form another valid value
    with adjacent text. An abbreviated month that was mapped to May is restored as its full name.

    Null and empty texts are unchanged, with a count of 0. Rows are processed independently, so duplicates are kept
    and empty input gives empty output. All other columns are preserved; an existing `n_pseudonyms` is overwritten.
    A digest of the key appears in the query plan, so plans and event logs are as sensitive as the key.
    """
    if not key or not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"a key and some of the kinds {KINDS} are needed")
    formats = [fmt for fmt in all_formats(day_first) if fmt.kind in kinds]
    combined_pattern = "|".join(pattern for fmt in formats for pattern in fmt.patterns)
    # Prepend a space, because `split` ignores a zero-width match at the start of the text.
    regex_args = f"' ' || text, r'{STARTS}(?=((?:{combined_pattern}){ENDS}(?s:.{{0,{MARGIN}}})))'"
    column_exprs = {
        "candidates": f"if(text RLIKE '{PREFILTER_PATTERN}', regexp_extract_all({regex_args}, 1), array())",
        "parts": f"if(size(candidates) > 0, split({regex_args}), array())",
        "readings": _candidate_matches_sql(
            formats, hashlib.sha256(key.encode()).hexdigest(), inverse
        ),
        "openings": _overlap_group_starts_sql(),
        "chosen": _select_matches_sql(),
    }
    df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("document"), "text"
    )
    # Spark evaluates each column once, as the next references it twice. The generator stops filters from inlining them.
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    updated_doc = (
        F.col("document")
        .withField("text", F.expr(_replace_matches_sql()))
        .withField("n_pseudonyms", F.size("chosen"))
    )
    return df.select(F.inline(F.array(updated_doc)))


def _candidate_matches_sql(
    formats: Sequence[Format], digest: str, inverse: bool
) -> str:
    """Build SQL for each candidate's valid matches: the range [`start`, `stop`) of parts, `size` and `pseudonym`.

    The text is split into `parts` at the start of each candidate, so candidate `origin` starts part `origin + 1`.
    """
    valid_matches = ", ".join(
        _valid_matches_sql(fmt, digest, inverse) for fmt in formats
    )
    accumulate_parts = "(so_far, part) -> if(so_far[1] < one.size, array(part + 1, so_far[1] + length(parts[part])), so_far)"
    stop = f"aggregate(sequence(origin + 1, least(origin + one.size, size(parts) - 1)), array(0, 0), {accumulate_parts})[0]"
    add_span = f"one -> named_struct('start', origin + 1, 'stop', {stop}, 'size', one.size, 'pseudonym', one.pseudonym)"
    return f"transform(candidates, (ahead, origin) -> transform(array_compact(concat({valid_matches})), {add_span}))"


def _valid_matches_sql(fmt: Format, digest: str, inverse: bool) -> str:
    """Build SQL for the `size` and `pseudonym` of each match of `fmt` at the start of `ahead`, or null if invalid."""
    bindings = {
        "secret": f"'{digest}|{fmt.kind}'",
        "direction": "-1" if inverse else "1",
        "digits": fmt.digits,
    }
    pseudonym = _bind_terms(
        bindings | {"image": permute_sql("digits", fmt.radices, "secret", inverse)},
        fmt.written,
    )
    match_or_null = f"if({fmt.is_valid}, named_struct('size', length(value), 'pseudonym', {pseudonym}), NULL)"
    values = ", ".join(
        f"regexp_extract(ahead, r'^(?:{pattern}){ENDS}', 0)" for pattern in fmt.patterns
    )
    return f"transform(array_remove(array({values}), ''), value -> {_bind_terms(fmt.terms, match_or_null)})"


def _bind_terms(terms: dict[str, str], body: str) -> str:
    for name, value in reversed(terms.items()):
        body = let(name, value, body)
    return body


def _overlap_group_starts_sql() -> str:
    """Build SQL for the indices of candidates that no earlier match overlaps. Each starts an independent group."""
    overlapped = "transform(filter(flatten(readings), r -> r.stop > r.start + 1), r -> sequence(r.start, r.stop - 2))"
    return f"array_except(transform(readings, (own, origin) -> origin), flatten({overlapped}))"


def _select_matches_sql() -> str:
    """Build SQL that selects the non-overlapping matches covering the most characters (weighted interval scheduling).

    Each option is a partial solution over the group's matches so far. Match indices are negated, so that
    `array_max` breaks ties on weight in favour of the earliest matches.
    """
    initial_options = "array(named_struct('weight', 0, 'picks', CAST(array() AS array<int>), 'stop', 0))"
    extended_option = """named_struct('weight', base.weight + rivals[pick].size, 'picks', base.picks || array(-pick),
                             'stop', rivals[pick].stop)"""
    next_options = let(
        "base",
        "array_max(filter(options, option -> option.stop <= rivals[pick].start))",
        f"filter(options, option -> option.stop > rivals[pick].start) || array(base, {extended_option})",
    )
    best_option = f"array_max(aggregate(sequence(0, size(rivals) - 1), {initial_options}, (options, pick) -> {next_options}))"
    candidate_indices = (
        "sequence(opening, coalesce(get(openings, number + 1), size(readings)) - 1)"
    )
    selected_matches = let(
        "rivals",
        f"flatten(transform({candidate_indices}, origin -> readings[origin]))",
        f"if(size(rivals) < 2, rivals, transform({best_option}.picks, pick -> rivals[-pick]))",
    )
    return f"flatten(transform(openings, (opening, number) -> {selected_matches}))"


def _replace_matches_sql() -> str:
    """Build SQL that concatenates each pseudonym with the text up to the next match, dropping the prepended space."""
    leading_space = "named_struct('start', 0, 'stop', 1, 'size', 1, 'pseudonym', '')"
    part_indices = (
        "sequence(value.start, coalesce(get(chosen, number).start, size(parts)) - 1)"
    )
    trailing_text = f"substr(array_join(transform({part_indices}, part -> parts[part]), ''), value.size + 1)"
    segments = f"transform(array({leading_space}) || chosen, (value, number) -> value.pseudonym || {trailing_text})"
    return f"if(size(chosen) = 0, text, array_join({segments}, ''))"
