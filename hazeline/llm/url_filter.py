"""URL filtering with glob rules, evaluated simultaneously by a bit-parallel automaton.

Each position in each rule is one bit of a state vector spanning as many 64-bit words as needed. Each URL
byte advances all rules with one shift and two masks (Shift-And), and wildcards are self-loops. Each step
is vectorized across the URLs in a batch.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.errors import DataError
from hazeline.llm.batches import Columns, to_byte_buffer, map_texts
from hazeline.llm.urls import (
    canonical_url,
    canonicalize_urls,
    extract_raw_host,
    extract_raw_path,
)

ALLOW, BLOCK = "allow", "block"
WORD_BITS = 64
# URLs are processed in groups whose states total about this many 64-bit words, regardless of the rule count.
STATE_WORDS = 1 << 16
# Limits the broadcast size: the two mask tables take 64 bytes per byte of rule patterns.
MAX_RULE_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_UTF8_CONTINUATION = (_BYTES & 0xC0) == 0x80
_NOT_SLASH = _BYTES != ord("/")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for canonical URLs (host + path) that fully match one of `globs`.

    `?` matches one character and `*` zero or more, both excluding `/`. `**` matches any sequence, and
    a backslash escapes the next character. The matching rule with the highest `priority` applies.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule for a host and its subdomains with the path prefix `path`. Longer rules take priority."""
    if not path.startswith("/"):
        raise ValueError(f"the path {path!r} must start with a slash")
    name = host.lower() + path
    escaped = re.sub(r"([*?\\])", r"\\\1", name)
    return Rule(name, verdict, (f"{escaped}**", f"*.{escaped}**"), priority=len(name))


def host_word_rule(verdict: str, word: str) -> Rule:
    """Build a rule for hosts containing `word`, delimited by dots or hyphens, before the top-level domain."""
    return Rule(
        word,
        verdict,
        tuple(
            f"{prefix}{word}{suffix}**"
            for prefix in ("", "*.", "*-")
            for suffix in ".-"
        ),
    )


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format described in `url_rules.txt`, canonicalizing site patterns."""
    rules = []
    for line_number, line in enumerate(text.splitlines(), 1):
        match line.partition("#")[0].split():
            case []:
                pass
            case ["allow" | "block" as verdict, "site", site]:
                host, _, path = canonical_url(site).partition("/")
                rules.append(site_rule(verdict, host, f"/{path}"))
            case ["allow" | "block" as verdict, "word", word]:
                rules.append(host_word_rule(verdict, word.lower()))
            case ["allow" | "block" as verdict, "glob", glob]:
                rules.append(Rule(glob, verdict, (glob,)))
            case _:
                raise DataError(
                    f"line {line_number} of the URL rules is not 'allow|block site|word|glob PATTERN': {line}"
                )
    return rules


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    literal_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Return each row's `page_id`, `verdict`, `canonical_url` and best matching `canonical_rule`, if any.

    `rules` match the canonical URL, so ports, usernames, trailing dots, percent-encoding and dot segments cannot
    bypass them. `host` and `path` hold the raw values; both are empty if `url` is null or has no `://`.
    `literal_rules` match these raw values and take precedence, with the best match reported in `rule`.
    If no rule matches, the verdict is `default`.

    Priority ties go to the earlier rule. URLs are never truncated. Ids may be duplicated or null, other columns
    are ignored, and empty input returns no rows. No shuffle is performed.
    """
    automata = pages.sparkSession.sparkContext.broadcast(
        (Automaton(literal_rules), Automaton(rules))
    )

    def classify_batch(raw_urls: pa.Array) -> Columns:
        canonical_urls = canonicalize_urls(raw_urls)
        literal_matches, canonical_matches = map(
            Automaton.judge, automata.value, (raw_urls, canonical_urls)
        )
        return {
            "rule": literal_matches["rule"],
            "verdict": pc.coalesce(
                literal_matches["verdict"], canonical_matches["verdict"], default
            ),
            "canonical_url": canonical_urls,
            "canonical_rule": canonical_matches["rule"],
        }

    url_parts = pages.select(
        "page_id",
        extract_raw_host("url").alias("host"),
        extract_raw_path("url").alias("path"),
    )
    schema = "rule string, verdict string, canonical_url string, canonical_rule string"
    return map_texts(
        url_parts.withColumn("text", F.concat("host", "path")), classify_batch, schema
    )


class Automaton:
    """Rules compiled into transition bitmasks indexed by byte value.

    Higher-priority rules use lower bits, so the lowest accepting bit identifies the best match.
    """

    def __init__(self, rules: Sequence[Rule]):
        ranked = sorted(rules, key=lambda rule: -rule.priority)
        n_bits = sum(len(glob.encode()) + 1 for rule in ranked for glob in rule.globs)
        if n_bits > MAX_RULE_BYTES:
            raise ValueError(
                f"the rules take more than {MAX_RULE_BYTES} bytes; join long lists of hosts instead"
            )
        n_words = n_bits // WORD_BITS + 1
        self.names = pa.array([rule.name for rule in ranked], pa.string())
        self.verdicts = pa.array([rule.verdict for rule in ranked], pa.string())
        self.enter, self.stay = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.final = np.zeros((2, 1, n_words), np.uint64)
        self.rule_of_bit = np.zeros((n_words + 1) * WORD_BITS, np.int32)

        bit = 0
        for rule_index, rule in enumerate(ranked):
            for glob in rule.globs:
                _set_bit(self.initial, 0, bit)
                bit = self._add_glob(glob, bit)
                _set_bit(self.final, 0, bit)
                self.rule_of_bit[bit] = rule_index
                bit += 1

    def judge(self, urls: pa.Array) -> Columns:
        data, offsets = to_byte_buffer(urls)
        lengths = np.diff(offsets)
        best_rules = np.empty(len(urls), np.int32)
        n_groups = min(len(urls), 1 + len(urls) * self.initial.size // STATE_WORDS)
        for group in np.array_split(np.argsort(-lengths), n_groups):
            best_rules[group] = self._best_rules(
                self._final_states(data, offsets[group], lengths[group])
            )
        rule_indices = pa.array(best_rules, mask=best_rules < 0)
        return {
            "rule": self.names.take(rule_indices),
            "verdict": self.verdicts.take(rule_indices),
        }

    def _add_glob(self, glob: str, bit: int) -> int:
        """Add the transitions for a glob starting at `bit`, and return its accepting bit."""
        for token in re.findall(r"\\.|\*\*|.", glob, re.DOTALL):
            if token in ("*", "**"):
                _set_bit(self.stay, _NOT_SLASH if token == "*" else _BYTES, bit)
            elif token == "?":
                bit += 1
                _set_bit(self.enter, _NOT_SLASH & ~_IS_UTF8_CONTINUATION, bit)
                _set_bit(self.stay, _IS_UTF8_CONTINUATION, bit)
            else:
                for byte in token[-1].encode():
                    bit += 1
                    _set_bit(self.enter, byte, bit)
        return bit

    def _final_states(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each URL's accepting states. URLs must be sorted longest first so active rows stay at the front."""
        states = np.repeat(self.initial, len(starts), axis=0)
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (WORD_BITS - 1)
            state &= self.stay[byte]
            state |= shifted & self.enter[byte]
        return states & self.final

    def _best_rules(self, states: np.ndarray) -> np.ndarray:
        word_index = (states != 0).argmax(axis=1)
        word = states[np.arange(len(states)), word_index]
        lowest_bit = word_index * WORD_BITS + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, self.rule_of_bit[lowest_bit], -1)


def _set_bit(masks: np.ndarray, rows: int | np.ndarray, bit: int) -> None:
    masks[rows, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)
