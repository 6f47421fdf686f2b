"""Chat turn markers, and escaping to prevent marker injection.

A marker inside a text is escaped by inserting a backslash after its first character; if backslashes are
already there, one more is added. Nothing else changes, so code and prose are preserved and escaping is
reversible. `[` and `<` appear only at the start of a marker, so none can form across a text boundary.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
WINDOW_START = "<s>"
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between OTHER_OPEN and OTHER_TEXT.
OTHER_OPEN = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_CLOSE = "[/ROLE]"
OPENERS = (*(opener for opener, _ in ROLE_MARKERS.values()), OTHER_OPEN)
CLOSERS = (*(closer for _, closer in ROLE_MARKERS.values()), OTHER_CLOSE)
MARKERS = (WINDOW_START, OTHER_TEXT, *OPENERS, *CLOSERS)


def _marker_start_pattern(backslashes: str) -> str:
    """Build a regex matching a marker's first character when followed by `backslashes` and the rest of the marker."""
    suffixes = {
        prefix: "|".join(
            re.escape(marker[1:]) for marker in MARKERS if marker[0] == prefix
        )
        for prefix in "[<"
    }
    return rf"([\[<])(?:(?<=\[)(?={backslashes}(?:{suffixes['[']}))|(?<=<)(?={backslashes}(?:{suffixes['<']})))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_start_pattern(r"\\*"), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_start_pattern(r"\\+") + r"\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Escape a turn and wrap it in its role's markers. A null role or text is rendered as an empty string."""
    role, body = (escape(F.coalesce(column, F.lit(""))) for column in (role, text))
    opener = F.concat(F.lit(OTHER_OPEN), role, F.lit(OTHER_TEXT))
    closer = F.lit(OTHER_CLOSE)
    for name, (role_opener, role_closer) in ROLE_MARKERS.items():
        opener = F.when(role == name, role_opener).otherwise(opener)
        closer = F.when(role == name, role_closer).otherwise(closer)
    return F.concat(opener, body, closer)


def parse_turns(window: Column) -> Column:
    """Parse a formatted window into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            return F.substring(
                turn, len(opener) + 1, F.length(turn) - len(opener + closer)
            )

        def to_struct(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        role, text = (
            F.substring_index(strip_markers(OTHER_OPEN, OTHER_CLOSE), OTHER_TEXT, side)
            for side in (1, -1)
        )
        parsed = to_struct(unescape(role), text)
        for name, (opener, closer) in ROLE_MARKERS.items():
            parsed = F.when(
                turn.startswith(opener),
                to_struct(F.lit(name), strip_markers(opener, closer)),
            ).otherwise(parsed)
        return parsed

    parts = F.split(
        window,
        r"(?=\[(?:" + "|".join(re.escape(opener[1:]) for opener in OPENERS) + "))",
    )
    return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)
