"""Strict parsers for manually entered and downloaded text.

Spark's built-in casts are too permissive (`1d` parses as a number and `2030` as a date), so each parser
validates the format first. Unparseable text returns null, with or without ANSI mode.

Each function takes and returns a SQL expression string, so it works on both columns and array
elements.
"""

# Alert stages range from 0 (no active alert) to 4.
STAGES = (0, 1, 2, 3, 4)

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PLAIN_DECIMAL = r"-?\d{1,15}+(?:\.\d*+)?"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_YEAR_MONTH_DAY = r"(?!0000)\d{4}-\d\d?-\d\d?"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return rf"regexp_extract({text}, r'(?s)\A{_SPACE}*+((?:.*(?!{_SPACE}).)?)')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only."""
    return f"({text} IS NULL OR {_full_match_sql(text, f'{_SPACE}*+')})"


def is_true(text: str) -> str:
    """Check whether the trimmed text equals "true", ignoring case. Never evaluates to null."""
    return f"(lower({trimmed(text)}) <=> 'true')"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number such as `7.`, `+18` or `2.5e1`, ignoring surrounding whitespace."""
    number = f"double({trimmed(text)})"
    # Fast path: nearly all values are plain numbers that need no trimming or overflow check.
    return f"""CASE WHEN {_full_match_sql(text, _PLAIN_DECIMAL)} THEN double({text})
                    WHEN {_full_match_sql(text, _allow_padding(_DECIMAL))}
                    THEN if(abs({number}) < double('inf'), {number}, NULL) END"""


def parse_stage(text: str) -> str:
    """Parse an alert stage. Accepts values such as `2.0`, because spreadsheets export integers that way."""
    map_entries = ", ".join(f"{stage}D, {stage}" for stage in STAGES)
    return f"try_element_at(map({map_entries}), {parse_decimal(text)})"


def parse_timestamp_date(text: str) -> str:
    """Parse the date from `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`, ignoring surrounding whitespace."""
    return f"""try_cast(CASE WHEN {_full_match_sql(text, _TIMESTAMP)} THEN {text}
                             WHEN {_full_match_sql(text, _allow_padding(_TIMESTAMP))} THEN {trimmed(text)} END AS date)"""


def parse_date(text: str) -> str:
    """Parse a `yyyy-M-d` date. Leading zeros are optional; surrounding whitespace or text is rejected."""
    return (
        f"try_cast(if({_full_match_sql(text, _YEAR_MONTH_DAY)}, {text}, NULL) AS date)"
    )


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _allow_padding(pattern: str) -> str:
    return f"{_SPACE}*+{pattern}{_SPACE}*+"
