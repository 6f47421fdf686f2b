"""Parse HTML into a well-nested tree of block elements and text nodes, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"
# Element roles inferred from the markup: boilerplate, likely boilerplate (based on its name), or header.
ASIDE = "aside"
HINTED_ASIDE = "hinted aside"
HEADER = "header"
# Elements beyond this depth still split text nodes, but add no nesting level.
MAX_DEPTH = 64

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Block elements used for body text, and those used for page layout.
PROSE_TAGS = HEADINGS | {
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
    "hgroup",
}
LAYOUT_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "header",
    "center",
    "details",
    "summary",
    "address",
    "fieldset",
}
LAYOUT_TAGS |= {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
ASIDE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | ASIDE_TAGS | {"form"}
CONTROL_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
}
NO_CONTENT_TAGS = {
    "html",
    "head",
    "body",
    "img",
    "input",
    "meta",
    "link",
    "source",
    "wbr",
    "area",
    "col",
    "embed",
}
# Maps a start tag to the tags it implicitly closes when one of them is the innermost open element.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Keywords in a class, id or role that identify page sections outside the article.
HEADER_WORDS = {"header", "masthead", "banner"}
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement sponsor sponsored promo".split()
)
ASIDE_WORDS = ADVERT_WORDS.union(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar complementary related footer contentinfo
    cookie cookies consent notice alert dialog alertdialog newsletter subscribe popup
    share social comment comments commentlist replies disqus""".split()
)
# Class names that describe an element's contents or state rather than its purpose.
_STATE_CLASS = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled|free)"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Matches comments, non-rendered elements, tags and declarations. Unterminated ones extend to the end of the page.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])(?!{_ATTRIBUTES}(?<=[\s\x22\x27]/)>)"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Node:
    """An element with `children`, or a `text` node. Alignment compares nodes by `label`."""

    tag: str
    label: str
    role: str | None = None
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    has_headline: bool = False
    has_main: bool = False


def parse_page(page: str) -> Node:
    """Parse HTML: drop scripts, styles, comments, controls and inline tags, decode entities, and close open tags."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        builder.add_text(page[position : match.start()])
        position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("page", "page")]
        self.n_open = Counter()
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        # Tag stack for the skipped inline element and nested ones with the same tag, and the block depth at its start.
        self.muted, self.muted_at = [], 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.muted:
            self.parts.append(_decode_entities(raw_text))
            self.link_chars += self.in_link and len(self.parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self.open.append(Node(tag, *_get_label_and_role(tag, attributes)))
            self.n_open[tag] += 1
        elif tag in ("br", "hr"):
            self._flush()
        elif tag not in NO_CONTENT_TAGS:
            self.in_link |= tag == "a" and not _is_named_anchor(attributes)
            if tag in self.muted:
                self.muted.append(tag)
            elif (
                not self.muted
                and not attributes.endswith("/")
                and self._mutes(_get_label_and_role(tag, attributes)[1])
            ):
                self.muted, self.muted_at = [tag], len(self.open)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
            while self.n_open[tag] and self._close().tag != tag:
                pass
        self.in_link &= tag != "a"
        if tag in self.muted:
            self.muted.pop()

    def finish(self) -> Node:
        self._flush()
        while len(self.open) > 1:
            self._close()
        return self.open[0]

    def _mutes(self, role: str | None) -> bool:
        """Return whether to skip an inline element. A `HINTED_ASIDE` is kept inside a sentence or a `pre` block."""
        if role != HINTED_ASIDE:
            return role == ASIDE
        in_sentence = self.open[-1].tag in PROSE_TAGS and any(
            map(str.strip, self.parts[-2:])
        )
        return not in_sentence and not self.n_open["pre"]

    def _flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                parent = self.open[min(len(self.open) - 1, MAX_DEPTH)]
                parent.children.append(
                    Node(
                        TEXT,
                        TEXT,
                        text=text,
                        link_chars=min(self.link_chars, len(text)),
                    )
                )
            self.parts, self.link_chars = [], 0

    def _close(self) -> Node:
        node = self.open.pop()
        self.n_open[node.tag] -= 1
        if len(self.open) < self.muted_at:
            self.muted = []
        self.in_link &= node.tag not in LAYOUT_TAGS and node.role is None
        if node.tag in LAYOUT_TAGS and node.label == node.tag and node.children:
            node.label += ">" + node.children[0].tag
        node.has_headline |= node.tag == "h1"
        node.has_main |= node.tag == "main"
        self.open[-1].has_headline |= node.has_headline
        self.open[-1].has_main |= node.has_main
        if node.children:
            self.open[-1].children.append(node)
        return node


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are truncated: they are invalid and can make Python raise."""
    return (
        html.unescape(re.sub(r"(?<=&#)0*(\d{1,8})\d*", r"\1", text))
        if "&" in text
        else text
    )


def _is_named_anchor(attributes: str) -> bool:
    """Return whether an anchor is only an in-page target rather than a link."""
    if "href" in attributes.lower():
        return False
    return any(
        name.lower() in ("name", "id") for name, *_ in _ATTRIBUTE.findall(attributes)
    )


@lru_cache(maxsize=4096)
def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return the label and role. The label uses the first class, role or id, minus digits, which vary across pages."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [name for key in ("class", "role") for name in attrs.get(key, "").split()]
    if tag in LAYOUT_TAGS:
        names += attrs.get("id", "").split()
    label = re.sub(r"(?<!\Ah)\d+", "", f"{tag}.{names[0]}") if names else tag

    semantic_names = " ".join(
        name for name in names if not _STATE_CLASS.fullmatch(name)
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", semantic_names)}
    is_hidden = "hidden" in attrs or re.search(
        r"display\s*:\s*none", attrs.get("style", "")
    )
    if is_hidden or tag in ASIDE_TAGS or tag in CONTROL_TAGS:
        return label, ASIDE
    if tag == "form" or words & ASIDE_WORDS:
        return label, (
            ASIDE if tag not in BLOCK_TAGS and words & ADVERT_WORDS else HINTED_ASIDE
        )
    return label, HEADER if tag == "header" or words & HEADER_WORDS else None
