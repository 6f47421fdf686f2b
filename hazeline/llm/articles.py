"""Main content extraction for a page matched against its host's wrapper.

The article is the container whose slots hold the most non-link text that varies between pages. Semantic markup is
also used, and is the only available signal for a host with a single page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise, takewhile
from typing import NamedTuple

from hazeline.llm.html_tokens import (
    ASIDE,
    HEADER,
    HEADINGS,
    HINTED_ASIDE,
    LAYOUT_TAGS,
    PROSE_TAGS,
    TEXT,
    Node,
)
from hazeline.llm.wrappers import Term, match_children, outline

# Text within an article is boilerplate if it is identical on at least this many pages and half of the host's pages.
MIN_SUPPORT = 3
MENU_LINK_SHARE = 0.8
# Weight of constant text relative to varying text. Nonzero so the longest text is chosen when all pages are duplicates.
CONSTANT_WEIGHT = 0.01
# Score multiplier for the container of the text directly after a headline.
LEAD_WEIGHT = 8
MAX_NAME_CHARS = 60


class Block(NamedTuple):
    """A text block with its wrapper `slot`, its ancestor elements, and the term of its nearest container ancestor.

    `in_record` is true if an ancestor is a repeated element that starts with a byline, such as a reader comment.
    """

    text: str
    slot: Term
    path: tuple[Node, ...]
    container: Term
    in_record: bool

    @property
    def tag(self) -> str:
        return self.path[-1].tag

    @property
    def place(self) -> list[str]:
        return [node.label for node in self.path if node.tag not in PROSE_TAGS]

    @property
    def novelty(self) -> float:
        return (self.slot.n_distinct - 1 + CONSTANT_WEIGHT) / (
            self.slot.n - 1 + CONSTANT_WEIGHT
        )

    @property
    def is_constant(self) -> bool:
        return self.slot.n_distinct == 1 < self.slot.n

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and not self.is_constant

    @property
    def is_menu(self) -> bool:
        is_prose = self.tag == "p" or self.tag in HEADINGS
        return not is_prose and self.slot.link_chars > MENU_LINK_SHARE * self.slot.chars


def main_text(page: Node, wrapper: Term | None) -> str:
    """Extract the article's headline and text blocks, one per line."""
    wrapper = wrapper or outline(page)
    blocks = [
        block
        for block in _iter_blocks((page,), wrapper, wrapper, False)
        if not block.is_menu
    ]
    article = _select_article_blocks(_drop_titled_asides(blocks))

    def is_boilerplate(block: Block) -> bool:
        return (
            block.is_constant
            and block.slot.n >= max(MIN_SUPPORT, wrapper.n / 2)
            and block.tag != "h1"
        )

    # If most of the article is identical across pages, the pages are duplicates and repetition does not imply boilerplate.
    content_blocks = [block for block in article if not is_boilerplate(block)]
    is_duplicate = 2 * sum(len(block.text) for block in content_blocks) <= sum(
        len(block.text) for block in article
    )
    is_duplicate |= all(block.is_constant for block in article)
    headings = _find_preceding_headings(content_blocks)
    output_blocks = (
        block
        for block in article
        if is_duplicate or not is_boilerplate(block) or block.path[-1] in headings
    )
    return "\n".join(block.text for block in output_blocks)


def _find_preceding_headings(blocks: list[Block]) -> set[Node]:
    """Return the headings directly before any of the blocks. These count as content even if every page has them."""
    ancestors = {node for block in blocks for node in block.path}
    sibling_pairs = (pair for parent in ancestors for pair in pairwise(parent.children))
    return {
        node
        for node, next_node in sibling_pairs
        if node.tag in HEADINGS and next_node in ancestors
    }


def _drop_titled_asides(blocks: list[Block]) -> list[Block]:
    """If the page has its own headline, drop hinted asides that were retained only for a site-wide title."""
    headline_ancestors = {
        node for block in blocks if block.is_headline for node in block.path
    }
    hinted_asides = {
        node
        for block in blocks
        if block.tag == "h1"
        for node in block.path
        if node.role == HINTED_ASIDE
    }
    asides = {
        node
        for node in hinted_asides - headline_ancestors
        if headline_ancestors and not node.has_main
    }
    return [block for block in blocks if asides.isdisjoint(block.path)]


def _iter_blocks(
    path: tuple[Node, ...], term: Term, container: Term, in_record: bool
) -> Iterator[Block]:
    """Yield the text blocks under the last element of `path`, skipping asides and non-heading text in headers."""
    children = path[-1].children
    label_counts = Counter(node.label for node in children) if len(children) > 1 else {}
    for node, child_term in zip(children, match_children(term, children)):
        if node.tag == TEXT:
            if path[-1].tag in HEADINGS or not _in_header(path):
                yield Block(node.text, child_term, path, container, in_record)
        elif not _is_aside(node, path):
            is_record = (
                child_term.repeated or label_counts.get(node.label, 1) > 1
            ) and _starts_with_byline(node)
            yield from _iter_blocks(
                (*path, node),
                child_term,
                container if node.tag in PROSE_TAGS else child_term,
                in_record or is_record,
            )


def _starts_with_byline(node: Node) -> bool:
    """Return whether a `div` starts with short text in a child labelled differently from its last child.

    A leading `h1`, `h2` or `h3` indicates a section rather than a byline.
    """
    first = node.children[0]
    if node.tag != "div" or first.label == node.children[-1].label:
        return False
    while first.tag not in (TEXT, "h1", "h2", "h3"):
        first = first.children[0]
    return first.tag == TEXT and len(first.text) <= MAX_NAME_CHARS


def _in_header(path: tuple[Node, ...]) -> bool:
    return any(node.role == HEADER for node in path)


def _is_aside(node: Node, path: tuple[Node, ...]) -> bool:
    """Return whether `node` is an explicit aside, a hinted aside or a comment (a nested `article`).

    Hinted asides and comments are exempt if they contain a headline, `main` or the whole page.
    """
    is_comment = node.tag == "article" and any(
        ancestor.tag == "article" for ancestor in path
    )
    is_whole_page = node.tag == "form" and all(
        len(ancestor.children) == 1 for ancestor in path
    )
    wraps_content = (
        node.has_headline
        or node.has_main
        or (is_whole_page and node.children[0].tag in LAYOUT_TAGS)
    )
    return node.role == ASIDE or (
        (node.role == HINTED_ASIDE or is_comment) and not wraps_content
    )


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select the blocks of the `article` enclosing the top-scoring container, falling back to that container.

    Trailing records are treated as comments and dropped.
    """
    articles = {
        node for block in blocks for node in block.path if node.tag == "article"
    }
    is_standalone = len(articles) == 1 and not _is_teaser(*articles, blocks)
    semantic_roots = {node for node in articles if node.has_headline or is_standalone}
    semantic_roots = semantic_roots or {
        node for block in blocks for node in block.path if node.tag == "main"
    }
    candidates = [
        block for block in blocks if not semantic_roots.isdisjoint(block.path)
    ]
    candidates = candidates or [block for block in blocks if not _in_header(block.path)]
    if not candidates:
        return []

    top_block = _find_top_scoring_block(candidates)
    region = next((node for node in top_block.path if node in articles), None)
    article_blocks = (
        _extract_explicit_article(blocks, region)
        if region
        else _infer_article_blocks(blocks, top_block)
    )
    while article_blocks[-1].in_record and not top_block.in_record:
        article_blocks.pop()
    return article_blocks


def _is_teaser(article: Node, blocks: list[Block]) -> bool:
    """Return whether the page's headline is in a separate element with more varying text than `article`."""

    def score_node(node: Node) -> float:
        return sum(
            block.novelty * len(block.text)
            for block in blocks
            if node in block.path and block.tag != "h1"
        )

    headline_parent = next(
        (
            block.path[-2]
            for block in blocks
            if block.is_headline and not _in_header(block.path)
        ),
        None,
    )
    is_disjoint = headline_parent and not any(
        headline_parent in block.path and article in block.path for block in blocks
    )
    return bool(is_disjoint) and score_node(headline_parent) > score_node(article)


def _find_top_scoring_block(blocks: list[Block]) -> Block:
    """Return a block from the container with the most varying non-link text, averaged over the host's pages."""
    slot_scores = defaultdict(dict)
    for block in blocks:
        slot = block.slot
        slot_scores[id(block.container)][id(slot)] = (
            block.novelty * (slot.chars - slot.link_chars) / block.container.n
        )
    lead_ids = {
        id(block.container)
        for previous, block in pairwise(blocks)
        if previous.is_headline
    }
    totals = {
        key: sum(scores.values()) * (LEAD_WEIGHT if key in lead_ids else 1)
        for key, scores in slot_scores.items()
    }
    return max(blocks, key=lambda block: totals[id(block.container)])


def _extract_explicit_article(blocks: list[Block], region: Node) -> list[Block]:
    """Return the blocks of an `article` element, prepending the preceding headline if it has none of its own."""
    start, end = _span(blocks, region)
    headline_index = (
        None if region.has_headline else _last_headline_index(blocks, start)
    )
    return _find_outer_headline(blocks, headline_index, start) + blocks[start:end]


def _infer_article_blocks(blocks: list[Block], top_block: Block) -> list[Block]:
    """Infer the article's blocks from the page layout, starting at the headline.

    Uses the smallest container enclosing all varying blocks with the same container path as `top_block`.
    """
    body = [
        block
        for block in blocks
        if block is top_block
        or (not block.is_constant and block.place == top_block.place)
    ]
    *ancestors, region = (
        node
        for node in takewhile(body[-1].path.__contains__, body[0].path)
        if node.tag not in PROSE_TAGS
    )
    start, end = _span(blocks, region)
    headline_index = _last_headline_index(blocks, blocks.index(body[0]))
    if headline_index is None:
        return blocks[start:end]

    headline = blocks[headline_index]
    if (
        headline_index >= start
        or len(headline.path) == 2
        or (len(ancestors) > 1 and ancestors[-1] in headline.path)
    ):
        return blocks[headline_index:end]
    return _find_outer_headline(blocks, headline_index, start) + blocks[start:end]


def _span(blocks: list[Block], region: Node) -> tuple[int, int]:
    indices = [index for index, block in enumerate(blocks) if region in block.path]
    return indices[0], indices[-1] + 1


def _last_headline_index(blocks: list[Block], max_index: int) -> int | None:
    return next(
        (index for index in range(max_index, -1, -1) if blocks[index].is_headline), None
    )


def _find_outer_headline(
    blocks: list[Block], headline_index: int | None, start: int
) -> list[Block]:
    """Return the headline preceding the article as a list of zero or one blocks.

    A headline seen only once may be the site name, so it must directly precede the article and be outside any header.
    """
    if headline_index is None:
        return []
    headline = blocks[headline_index]
    return [headline] * (
        headline.slot.n > 1
        or (headline_index + 1 == start and not _in_header(headline.path))
    )
