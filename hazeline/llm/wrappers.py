"""Wrappers: union-free regular expressions over a site's token streams (after Crescenzi et al., 2001).

Each page starts as a wrapper that matches only that page. Aligning two wrappers scans both streams and generalises at
each mismatch. Differing texts become a *slot*. If one stream repeats the terms just aligned, they become a *repeated*
group. Otherwise the skipped terms are marked *optional*, in the stream that needs the shorter skip to resynchronise.
"""

import json
import math
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

from hazeline.llm.html_tokens import TEXT, Node

GROUP = "#group"
# Maximum number of trailing terms to search for a repeated group.
MAX_PERIOD = 6
# At least `EVIDENT_RUN` consecutive siblings with the same label count as a repetition even without a mismatch,
# as does any sequence longer than `MAX_SEQUENCE`.
EVIDENT_RUN, MAX_SEQUENCE = 5, 64
# Larger wrappers have their least frequent terms pruned. Subtrees missing from a wrapper are evaluated on their own.
MAX_TERMS = 4096
SKETCH_SIZE = 8


class Term(NamedTuple):
    """An element with child `terms`, a repeated group of terms, or a text node.

    `n` is the occurrence count. Text nodes also track total `chars`, `link_chars` and a k-minimum-values `sketch`.
    """

    label: str
    terms: Sequence["Term"] = ()
    optional: bool = False
    repeated: bool = False
    n: int = 1
    chars: int = 0
    link_chars: int = 0
    sketch: Sequence[int] = ()

    @property
    def members(self) -> Sequence["Term"]:
        return self.terms if self.label == GROUP else (self,)

    @property
    def labels(self) -> set[str]:
        return {member.label for member in self.members}

    @property
    def n_distinct(self) -> float:
        """Number of distinct texts: 1 for a constant, approximate at or above `SKETCH_SIZE`."""
        if len(self.sketch) < SKETCH_SIZE:
            return len(self.sketch)
        return min(
            max((SKETCH_SIZE - 1) * 2**32 / self.sketch[-1], SKETCH_SIZE), self.n
        )


def outline(node: Node) -> Term:
    """Build the wrapper for a single page or subtree."""
    if node.tag == TEXT:
        return Term(
            TEXT,
            (),
            False,
            False,
            1,
            len(node.text),
            node.link_chars,
            (zlib.crc32(node.text.encode()),),
        )
    runs = (
        list(run)
        for _, run in groupby(map(outline, node.children), key=attrgetter("label"))
    )
    terms = chain.from_iterable(
        [_build_repeated_term(run)] if len(run) >= EVIDENT_RUN else run for run in runs
    )
    return Term(node.label, _collapse_long_sequence(list(terms)))


def align(left: Term, right: Term) -> Term:
    """Merge two terms with the same label into one that matches everything either matches."""
    return Term(
        left.label,
        _resolve(left.terms, right.terms) if left.terms or right.terms else (),
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.n + right.n,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        left.sketch and sorted({*left.sketch, *right.sketch})[:SKETCH_SIZE],
    )


def generalise(wrappers: Iterable[Term]) -> Term:
    """Align one or more wrappers sequentially, pruning after each batch to bound memory use."""
    remaining = iter(wrappers)
    wrapper = _prune_wrapper(next(remaining))
    while batch := list(islice(remaining, 16)):
        wrapper = _prune_wrapper(reduce(align, batch, wrapper))
    return wrapper


def match_children(term: Term, nodes: Sequence[Node]) -> Iterator[Term]:
    """Yield the child of `term` that matches each node, falling back to the node's own outline."""
    members_by_label: dict[str, list[tuple[int, Term]]] = {}
    for index, child in enumerate(term.terms):
        for member in child.members:
            members_by_label.setdefault(member.label, []).append((index, member))
    position = 0
    for node in nodes:
        if candidates := members_by_label.get(node.label):
            index, member = next(
                (candidate for candidate in candidates if candidate[0] >= position),
                candidates[-1],
            )
            position = index + (not term.terms[index].repeated)
            yield member
        else:
            yield outline(node)


def expression(term: Term) -> str:
    """Format the term as a human-readable expression, such as `ul(li(#slot)+)? footer(#fixed)`."""
    element = (
        f"{term.label.removeprefix(GROUP)}({' '.join(map(expression, term.terms))})"
    )
    body = (
        element if term.label != TEXT else "#fixed" if term.n_distinct == 1 else "#slot"
    )
    return body + (
        ("*" if term.optional else "+") if term.repeated else "?" * term.optional
    )


def encode(term: Term) -> str:
    return json.dumps(term, separators=(",", ":"))


def decode(text: str) -> Term:
    def build_term(label: str, terms: list, *fields) -> Term:
        return Term(label, [build_term(*term) for term in terms], *fields)

    return build_term(*json.loads(text))


def _resolve(*sequences: Sequence[Term]) -> list[Term]:
    if _member_labels(sequences[0]) == _member_labels(sequences[1]) and all(
        term.label != GROUP for term in chain(*sequences)
    ):
        return list(map(align, *sequences))
    left, right = streams = [deque(terms) for terms in sequences]
    aligned: list[Term] = []
    while left or right:
        if (
            aligned
            and aligned[-1].repeated
            and any(
                runs := [
                    _take_matching_terms(stream, aligned[-1].labels)
                    for stream in streams
                ]
            )
        ):
            aligned.append(_build_repeated_term([aligned.pop()], *runs))
        elif left and right and left[0].label == right[0].label != GROUP:
            aligned.append(align(left.popleft(), right.popleft()))
        elif left and right and left[0].labels & right[0].labels:
            labels = left[0].labels | right[0].labels
            aligned.append(
                _build_repeated_term(
                    _take_matching_terms(left, labels),
                    _take_matching_terms(right, labels),
                )
            )
        elif labels := _find_repeat_labels(aligned, left) or _find_repeat_labels(
            aligned, right
        ):
            previous_run = _take_matching_terms(deque(reversed(aligned)), labels)[::-1]
            aligned[-len(previous_run) :] = [
                _build_repeated_term(
                    previous_run,
                    _take_matching_terms(left, labels),
                    _take_matching_terms(right, labels),
                )
            ]
        else:
            skip_stream = (
                left if _skip_cost(left, right) <= _skip_cost(right, left) else right
            )
            aligned.append(skip_stream.popleft()._replace(optional=True))
    return _collapse_long_sequence(aligned)


def _find_repeat_labels(aligned: list[Term], stream: deque[Term]) -> set[str] | None:
    """Return the labels of the trailing aligned terms if the stream repeats them or resumes a repeated term."""
    for period in range(1, min(len(aligned), MAX_PERIOD) + 1):
        if stream and stream[0].labels & aligned[-period].labels:
            labels = _member_labels(aligned[-period:])
            if aligned[-period].repeated or labels == _member_labels(
                islice(stream, period)
            ):
                return set(labels) | stream[0].labels
    return None


def _skip_cost(stream: deque[Term], other: deque[Term]) -> tuple[float, int]:
    """Count the terms to skip in `stream` to match the head of `other`. Ties favour the longer stream."""
    target_labels = other[0].labels if other else set()
    return next(
        (index for index, term in enumerate(stream) if term.labels & target_labels),
        math.inf,
    ), -len(stream)


def _take_matching_terms(stream: deque[Term], labels: set[str]) -> list[Term]:
    matched = []
    while stream and stream[0].labels <= labels:
        matched.append(stream.popleft())
    return matched


def _build_repeated_term(*runs: Sequence[Term]) -> Term:
    """Build a repeated term that matches every run. Members are optional unless they follow a fixed cycle."""
    members_by_label: dict[str, list[Term]] = {}
    for member in (member for term in chain(*runs) for member in term.members):
        members_by_label.setdefault(member.label, []).append(member)
    optional = any(all(term.optional for term in run) for run in runs if run)
    cycle, members = list(members_by_label), list(
        map(_align_by_halves, members_by_label.values())
    )
    if len(members) == 1:
        return members[0]._replace(optional=optional, repeated=True)
    if any(
        labels != cycle * (len(labels) // len(cycle))
        for labels in map(_member_labels, runs)
    ) or any(
        term.label == GROUP and len(term.terms) < len(cycle) for term in chain(*runs)
    ):
        members = [member._replace(optional=True) for member in members]
    return Term(GROUP, members, optional, repeated=True)


def _align_by_halves(terms: list[Term]) -> Term:
    """Align terms by divide and conquer. Sequential alignment is quadratic when every term adds new structure."""
    midpoint = len(terms) // 2
    return (
        align(_align_by_halves(terms[:midpoint]), _align_by_halves(terms[midpoint:]))
        if midpoint
        else terms[0]
    )


def _member_labels(terms: Iterable[Term]) -> list[str]:
    return [member.label for term in terms for member in term.members]


def _collapse_long_sequence(terms: list[Term]) -> list[Term]:
    return terms if len(terms) <= MAX_SEQUENCE else [_build_repeated_term(terms)]


def _prune_wrapper(wrapper: Term) -> Term:
    def iter_counts(term: Term) -> Iterator[int]:
        for member in (member for child in term.terms for member in child.members):
            yield member.n
            yield from iter_counts(member)

    def prune(term: Term, cutoff: int) -> Term:
        frequent_terms = (
            child
            for child in term.terms
            if max(member.n for member in child.members) > cutoff
        )
        return term._replace(terms=[prune(child, cutoff) for child in frequent_terms])

    counts = sorted(iter_counts(wrapper), reverse=True)
    return prune(wrapper, counts[MAX_TERMS]) if len(counts) > MAX_TERMS else wrapper
