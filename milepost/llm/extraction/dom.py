"""Parsing of possibly malformed HTML into flattened DOM trees of block elements and text nodes."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np

# Block-level tags, grouped by structural role. All other elements are treated as inline.
ROLES = {
    "box": "body div section center details summary hgroup",
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th caption",
    "figure": "figure figcaption",
    "main": "main",
    "article": "article",
    "header": "header",
    "form": "form fieldset legend",
    "margin": "nav footer aside dialog menu address",
}
# Keywords in a class, id or role that suggest main content, a header or boilerplate ("furniture").
HINTS = {
    "content": "article body content entry main post prose story text",
    "header": "head header top masthead",
    "furniture": (
        "ad ads adsense advert advertisement advertising alert author banner breadcrumb "
        "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
        "copyright cta dialog disclaimer discussion disqus foot footer gdpr legal login menu meta "
        "modal nav navbar navigation newsletter notice overlay pager pagination popular popup "
        "promo rail recommended related replies reply respond search share sharing side sidebar "
        "signup skip social sponsor sponsored subscribe tags toolbar trending widget"
    ),
}

_ROLE_BY_TAG = {tag: n for n, tags in enumerate(ROLES.values()) for tag in tags.split()}
_HINT_BIT_BY_WORD = {
    word: 1 << n for n, words in enumerate(HINTS.values()) for word in words.split()
}
_FURNITURE = _HINT_BIT_BY_WORD["ad"]
_LINK = 1 << len(HINTS)
_HIDDEN = 2 << len(HINTS)
_FLAG_BITS = len(HINTS) + 2

_IGNORED_TAGS = {"html", "head"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"input", "button", "select", "label"}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?:-->|\Z) )
           | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Forest:
    """The DOM nodes of a batch of pages, stored as parallel arrays in document order.

    The subtree of node `i` is the index range `[i, end[i])`. Each page has a root, which is its
    own parent. A text node is a leaf that inherits its parent's role, hints and style; `text` is
    empty for all other nodes. Nodes with the same class tokens share a `style`, and nodes without
    any have style 0.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        builder = _ForestBuilder()
        for page in pages:
            builder.read(page)
        table = np.array(builder.nodes, np.int64).reshape(-1, 8).T.copy()
        self.parent, self.depth, self.role, self.hints = table[:4]
        self.style = self.hints >> _FLAG_BITS
        self.chars, self.link_chars, self.furniture_chars, self.stops = table[4:]
        self.end = np.array(builder.ends, np.int64)
        self.text = builder.texts
        self.controls = np.bincount(
            np.array(builder.controls, np.int64), minlength=len(self.end)
        )
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1

    def __len__(self) -> int:
        return len(self.end)

    def has_role(self, *names: str) -> np.ndarray:
        return np.isin(self.role, [list(ROLES).index(name) for name in names])

    def has_hint(self, name: str) -> np.ndarray:
        return self.hints >> list(HINTS).index(name) & 1 > 0

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


class _ForestBuilder:
    """Parses pages one at a time and accumulates their nodes, in time linear in page length."""

    def __init__(self) -> None:
        self.nodes = []
        self.ends = []
        self.texts = []
        self.controls = []
        self._flags_of = {"": 0}
        self._run = []
        self._link_chars = 0
        self._furniture_chars = 0

    def read(self, page: str) -> None:
        root = self._add((len(self.nodes), 0, 0, 0, 0, 0, 0, 0))
        # Stack of open elements: (tag, own or enclosing block node, that block's tag, flags).
        self._open, self._n_open = [("", root, "", 0)], Counter()
        parts = _MARKUP.split(page)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in range(2, 6))):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if closing:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._add_text(text)
        self._end_run()
        self._close("")
        self.ends[root] = len(self.nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self.controls.append(self._open[-1][1])
        if tag == "hr" or tag == "br" and self._ends_in_break():
            self._end_run()
        elif tag == "br":
            self._run.append("\v")
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        if (flags := self._flags_of.get(attributes)) is None:
            flags = self._flags_of[attributes] = _parse_attribute_flags(attributes)
        if tag in _ROLE_BY_TAG:
            self._end_run()
            while (
                block_tag := self._open[-1][2]
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
            _, parent, _, inherited_flags = self._open[-1]
            node = (
                parent,
                self.nodes[parent][1] + 1,
                _ROLE_BY_TAG[tag],
                flags,
                0,
                0,
                0,
                0,
            )
            self._open.append(
                (tag, self._add(node), tag, inherited_flags | flags & _HIDDEN)
            )
        else:
            _, block, block_tag, inherited_flags = self._open[-1]
            flags |= _LINK * (tag == "a") | _HIDDEN * (tag in _NON_TEXT_TAGS)
            self._open.append((tag, block, block_tag, inherited_flags | flags))
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if not self._n_open[tag] or tag == "body":
            return
        if tag in _ROLE_BY_TAG:
            self._end_run()
        if tag in _ROLE_BY_TAG or self._open[-1][3] & _HIDDEN:
            self._close(tag)
            return
        # A misnested inline end tag does not close its enclosing block.
        while (open_tag := self._open[-1][0]) not in _ROLE_BY_TAG:
            self._close(open_tag)
            if open_tag == tag:
                break

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            closed_tag, node, _, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag in _ROLE_BY_TAG:
                self.ends[node] = len(self.nodes)
            if closed_tag == tag:
                return

    def _ends_in_break(self) -> bool:
        return "\v" in self._run[-2:] and self._run[-1].isspace()

    def _add_text(self, text: str) -> None:
        flags = self._open[-1][3]
        if flags & _HIDDEN:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._run.append(text)
        if flags & _LINK:
            self._link_chars += len(text)
        if flags & _FURNITURE:
            self._furniture_chars += len(text)

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            parent, n_chars = self._open[-1][1], len(text)
            _, depth, role, hints = self.nodes[parent][:4]
            char_counts = min(self._link_chars, n_chars), min(
                self._furniture_chars, n_chars
            )
            n_punctuation = text.count(".") + text.count(",")
            self._add(
                (parent, depth + 1, role, hints, n_chars, *char_counts, n_punctuation),
                text,
            )
        self._run, self._link_chars, self._furniture_chars = [], 0, 0

    def _add(self, node: tuple[int, ...], text: str = "") -> int:
        self.nodes.append(node)
        self.texts.append(text)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1


def _parse_attribute_flags(attributes: str) -> int:
    """Pack a tag's hints and hidden flag into a bitmask, with its class hash in the high bits."""
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "class":
            flags |= zlib.crc32(value.strip("\"'").encode()) << _FLAG_BITS
        if name in ("class", "id", "role", "itemprop"):
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value):
                flags |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            flags |= _HIDDEN
    return flags
