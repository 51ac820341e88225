"""Parse HTML, including malformed markup, into text blocks and their tag paths."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field, replace

# Block-level elements, split into text structure and page layout.
FLOW_TAGS = set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol "
    "p pre summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
# Elements whose content is excluded from the page text.
_CODE_TAGS = {"script", "style"}
_HIDDEN_TAGS = _CODE_TAGS | set(
    "audio button canvas iframe label noscript object select svg template textarea title "
    "video".split()
)
_INLINE_TAGS = set("a b em font i ins small span strong sup".split())
# Tokens in class names, ids and roles that mark boilerplate around the main content.
_ADVERT_NAMES = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsor sponsored".split()
)
COMMENT_NAMES = set(
    "comment comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_NAMES = set(
    "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer feedback foot footer gdpr header hidden legal login masthead menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo rail "
    "recommended related share sharing side sidebar signup social subscribe toolbar topbar "
    "widget".split()
).union(_ADVERT_NAMES, COMMENT_NAMES)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Without name tokens these elements have no known role, so each one with child blocks gets its own path.
_PLAIN_CONTAINERS = {"article", "div", "td"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.I | re.S | re.A,
)
_HIDDEN_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.I) for tag in _HIDDEN_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# Splits a name into tokens. State and style names, such as "has-comments", are kept whole.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category|overflow)-\S+|\b(?:sm|md|lg|xl|print):\S+"
    r"|[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{0,8}+)[0-9]*+(?<=[0-9]{9})")


@dataclass(eq=False)
class TagPath:
    """A group of block elements with the same sequence of tags and class names from the root.

    Paths that differ only in which plain container instance they traverse have the same ``shape``.
    """

    tag: str = ""
    names: frozenset[str] = frozenset()
    parent: TagPath | None = None
    shape: int = 0
    n_elements: int = 0


@dataclass
class Block:
    """The text between two block boundaries, with whitespace collapsed and entities decoded."""

    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page: blocks in document order, and paths with parents before their children."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath()])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML in a single pass, ignoring unmatched end tags and inferring missing ones."""
    builder = _PageBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(source, pos):
        builder.text(source[pos : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _HIDDEN_END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _HIDDEN_END_TAG_PATTERNS[tag].search(source, pos):
                pos = end_match.end()
            elif tag in _CODE_TAGS:
                pos = len(source)
            else:
                unclosed_tags.add(tag)
    builder.text(source[pos:])
    builder.end_block()
    return builder.page


def _words(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))


def _extract_name_tokens(tag: str, attributes: str) -> frozenset[str]:
    """Return the tokens that describe an element's role, plus ``hidden`` if it is not displayed."""
    if not attributes:
        return frozenset()
    attrs = defaultdict(str)
    attrs.update(
        (name.lower(), "".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    )
    tokens = _words(f"{attrs['class']} {attrs['role']} {attrs['itemprop']}")
    # ARIA labels and section ids may repeat heading text: "side-effects" is not a sidebar.
    labels = [attrs["aria-label"]]
    if tag == "section":
        labels.append(attrs["id"])
    elif tag not in HEADING_TAGS:
        tokens |= _words(attrs["id"])
    tokens = tokens.union(
        *[
            label_tokens
            for label_tokens in map(_words, labels)
            if label_tokens - {tag} <= BOILERPLATE_NAMES
        ]
    )
    is_hidden = "hidden" in attrs or attrs["aria-hidden"] == "true"
    return (
        tokens | {"hidden"}
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        else tokens
    )


def _should_skip_element(tag: str, attributes: str) -> bool:
    """Return whether a non-block element is hidden, an advert, or a boilerplate custom element."""
    if "-" in tag:
        return not BOILERPLATE_NAMES.isdisjoint(
            _words(tag) | _extract_name_tokens(tag, attributes)
        )
    if tag not in _INLINE_TAGS:
        return False
    tokens = _extract_name_tokens(tag, attributes)
    return "hidden" in tokens or not _ADVERT_NAMES.isdisjoint(tokens)


@dataclass
class _SkippedElement:
    """An open element whose text is skipped until it or its enclosing block closes."""

    tag: str
    n_blocks_around: int
    depth: int = 0


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._path = self.page.paths[0]
        self._known: dict[tuple, TagPath] = {}
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._after_break = False
        self._intrusion: _SkippedElement | None = None

    def text(self, data: str) -> None:
        if self._intrusion:
            return
        if "&" in data:
            data = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", data))
        self._parts.append(data)
        if data and not data.isspace():
            self._after_break = False
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            not self._intrusion
            and not attributes.endswith("/")
            and _should_skip_element(tag, attributes)
        ):
            self._intrusion = _SkippedElement(tag, self._open.total())
        self._nest(tag, 1)
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            while self._path.tag == "p" or self._path.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self._enter(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        self._nest(tag, -1)
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link = False
            while self._leave() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(Block(self._path, text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _nest(self, tag: str, depth_delta: int) -> None:
        if self._intrusion and self._intrusion.tag == tag:
            self._intrusion.depth += depth_delta
            if not self._intrusion.depth:
                self._intrusion = None

    def _enter(self, tag: str, attributes: str) -> None:
        tokens = _extract_name_tokens(tag, attributes)
        parent = self._path
        is_shared = self._known.get((parent.tag, frozenset(), parent.parent)) is parent
        if is_shared and parent.tag in _PLAIN_CONTAINERS:
            parent.n_elements -= 1
            parent = replace(parent, n_elements=1)
            self.page.paths.append(parent)
        path_key = (tag, tokens, parent)
        if path_key not in self._known:
            self._known[path_key] = TagPath(
                *path_key, hash((tag, tokens, parent.shape))
            )
            self.page.paths.append(self._known[path_key])
        self._path = self._known[path_key]
        self._path.n_elements += 1
        self._open[tag] += 1

    def _leave(self) -> str:
        if self._intrusion and self._open.total() <= self._intrusion.n_blocks_around:
            self._intrusion = None
        tag, self._path = self._path.tag, self._path.parent
        self._open[tag] -= 1
        return tag
