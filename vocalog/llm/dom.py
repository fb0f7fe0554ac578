"""Parse HTML into a tree of block elements with text blocks as leaves, and extract features for each node."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np

# HTML tags grouped by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre".split())
_LANDMARK_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_INVISIBLE_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "address body caption center dd details div dl dt fieldset figcaption figure hr li ol section summary table td th "
    "tr ul".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS | _PROSE_TAGS | _LANDMARK_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
)
# The open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in class, id and role attributes that usually indicate boilerplate or main content, respectively.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply responses share sharing sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# As in browsers, unterminated markup extends to the end of the page, so nothing is scanned twice. The standard
# library's parser takes quadratic time on such pages and fails on some others.
_MARKUP = re.compile(
    r"""< (?: !-- .*? (?:-->|\Z)
            | (?P<code>script|style) (?=[\s>]) .*? (?: </(?P=code) [^>]*+ >? | \Z)
            | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes> (?: =\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>] )*+ ) >?
            | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Signals that an element is boilerplate. "leading_name" means a class, id or role starts with a boilerplate keyword.
BOILERPLATE_SIGNALS = ("furniture_tag", "form", "leading_name", "other_name")
# A signal may be weak on an element that contains the headline or the "bulk" (the element with most paragraph text).
FEATURE_SUFFIXES = ("", "_with_bulk", "_with_headline")
FEATURES = (
    *(signal + suffix for signal in BOILERPLATE_SIGNALS for suffix in FEATURE_SUFFIXES),
    *(
        f"below_{signal}{suffix}"
        for signal in BOILERPLATE_SIGNALS
        for suffix in FEATURE_SUFFIXES[:2]
    ),
    *"landmark in_article in_main off_article off_main content_name".split(),
    *"holds_headline holds_bulk in_bulk in_core before_headline between".split(),
    *"bias is_text length link_share link_in_prose page_share prose heading".split(),
)


@dataclass(slots=True)
class Node:
    """An element, or a text block if `tag` is "". Counts cover the subtree, whose exclusive end index is `end`."""

    parent: int
    depth: int
    tag: str
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    end: int = 0
    landmark: str = ""
    sign: str = ""
    content_name: bool = False


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Accepts any input, however malformed or deeply nested.

    Elements without text are dropped, as are wrappers that carry no signal and contain all of their parent's text, so
    redundant nesting does not affect the result.
    """
    builder = _TreeBuilder()
    builder.read(html)
    raw_nodes = builder.nodes
    for node in reversed(raw_nodes[1:]):
        raw_nodes[node.parent].n_chars += node.n_chars
        raw_nodes[node.parent].n_link_chars += node.n_link_chars
    nodes, index_map = raw_nodes[:1], [0]
    for node in raw_nodes[1:]:
        is_wrapper = node.tag in _CONTAINER_TAGS and not (
            node.sign or node.landmark or node.content_name
        )
        if not node.n_chars or (
            is_wrapper and node.n_chars == raw_nodes[node.parent].n_chars
        ):
            index_map.append(index_map[node.parent])
            continue
        node.parent = index_map[node.parent]
        node.depth = nodes[node.parent].depth + 1
        index_map.append(len(nodes))
        nodes.append(node)
    for index, node in reversed(list(enumerate(nodes))):
        node.end = node.end or index + 1
        nodes[node.parent].end = nodes[node.parent].end or node.end
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """Return one row of `FEATURES` per node. No feature is a hard filter; the model weights decide what is kept."""
    headline = _find_headline(nodes)
    main_text = _find_largest_text_element(nodes)
    headline_path = _path_to(nodes, headline) if headline else []
    main_text_path = _path_to(nodes, main_text)
    common_ancestor = max(
        set(main_text_path).intersection(headline_path), default=main_text
    )
    suffixes = dict.fromkeys(main_text_path, FEATURE_SUFFIXES[1]) | dict.fromkeys(
        headline_path, FEATURE_SUFFIXES[2]
    )
    matrix = np.zeros((len(FEATURES), len(nodes)))
    columns = dict(zip(FEATURES, matrix))
    marked_until = Counter()

    def mark_subtree(feature: str, start: int, end: int) -> None:
        columns[feature][max(start, marked_until[feature]) : end] = 1
        marked_until[feature] = max(end, marked_until[feature])

    for index, node in enumerate(nodes):
        if node.sign:
            feature = node.sign + suffixes.get(index, "")
            columns[feature][index] = 1
            if f"below_{feature}" in columns:
                mark_subtree(f"below_{feature}", index + 1, node.end)
        if node.landmark and index in suffixes:
            columns["landmark"][index] = 1
            mark_subtree(f"in_{node.landmark}", index, node.end)
    for landmark in _LANDMARK_TAGS:
        if marked_until[f"in_{landmark}"]:
            columns[f"off_{landmark}"][:] = 1 - columns[f"in_{landmark}"]
            columns[f"off_{landmark}"][list(suffixes)] = 0
    columns["holds_headline"][headline_path] = columns["holds_bulk"][main_text_path] = 1
    mark_subtree("in_bulk", main_text, nodes[main_text].end)
    mark_subtree("in_core", common_ancestor, nodes[common_ancestor].end)
    mark_subtree("before_headline", 0, headline)
    mark_subtree("between", headline or main_text, nodes[main_text].end)
    columns["content_name"][:] = [node.content_name for node in nodes]

    n_non_link_chars = max(nodes[0].n_chars - nodes[0].n_link_chars, 1)
    matrix.T[:, FEATURES.index("bias") :] = [
        (
            1,
            not node.tag,
            math.log(min(node.n_chars, 1000) / 40) if node.text else 0,
            node.n_link_chars / (node.n_chars or 1),
            (
                node.n_link_chars / node.n_chars
                if (node.tag or nodes[node.parent].tag) in _PROSE_TAGS
                else 0
            ),
            (node.n_chars - node.n_link_chars) / n_non_link_chars,
            node.tag in _PROSE_TAGS,
            node.tag in _HEADING_TAGS,
        )
        for node in nodes
    ]
    columns["link_share"] -= columns["link_in_prose"]
    return matrix.T


def _path_to(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_headline(nodes: list[Node]) -> int:
    """Return the index of the likeliest h1/h2 title text, preferably in an article and not boilerplate; 0 if none."""
    ranks, article_end = {}, 0
    for index, node in enumerate(nodes):
        article_end = max(article_end, node.end * (node.landmark == "article"))
        if node.text and (heading := nodes[node.parent]).tag in ("h1", "h2"):
            container = nodes[heading.parent]
            if (
                heading.tag == "h1"
                or not container.sign
                or container.n_chars == node.n_chars
            ):
                ranks[index] = (
                    index < article_end,
                    not container.sign,
                    heading.tag == "h1",
                )
    return max(ranks, key=ranks.get, default=0)


def _find_largest_text_element(nodes: list[Node]) -> int:
    """Return the index of the element with the most non-link text in its own paragraphs."""
    char_counts = Counter()
    for node in nodes:
        if node.text:
            block = nodes[node.parent]
            container = (
                block.parent
                if block.tag in _PROSE_TAGS or block.tag in _HEADING_TAGS
                else node.parent
            )
            char_counts[container] += node.n_chars - node.n_link_chars
    return max(char_counts, key=char_counts.get, default=0)


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, "html")]
        # Stack of open elements: (tag, index of the parent node for its text, whether that text is invisible).
        self._open = [("", 0, False)]
        self._n_open = Counter()
        self._parts, self._n_link_chars = [], 0

    def read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if tag := markup["tag"]:
                if not markup["end"]:
                    self._start(tag.lower(), markup["attributes"])
                if markup["end"] or markup["attributes"].endswith("/"):
                    self._end(tag.lower())
        self._add_text(html[position:])
        self._end_text()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while (
                block := self.nodes[self._open[-1][1]].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        if tag in _VOID_TAGS:
            self._add_text(" " * (tag == "br"))
            return
        _, parent, invisible = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        hidden = attributes and (
            "hidden" in attributes or _DISPLAY_NONE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self.nodes.append(self._element(tag, attributes, parent))
            parent = len(self.nodes) - 1
        self._open.append(
            (tag, parent, invisible or tag in _INVISIBLE_TAGS or bool(hidden))
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        if self._n_open[tag]:
            self._close(tag)

    def _add_text(self, data: str) -> None:
        if data and not self._open[-1][2]:
            data = unescape(_NUMERIC_REFERENCE.sub(r"&#\1", data))
            self._parts.append(data)
            self._n_link_chars += len(data) if self._n_open["a"] else 0

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1][1]
            n_link_chars = min(self._n_link_chars, len(text))
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    "",
                    text,
                    len(text),
                    n_link_chars,
                )
            )
        self._parts, self._n_link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_text()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def _element(self, tag: str, attributes: dict[str, str], parent: int) -> Node:
        node = Node(parent, self.nodes[parent].depth + 1, tag)
        node.landmark = next(
            (role for role in (tag, attributes.get("role")) if role in _LANDMARK_TAGS),
            "",
        )
        if attributes and tag != "body":
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).split()
            tokenized_names = [
                [word.lower() for word in _NAME_WORD.findall(name)] for name in names
            ]
            node.content_name = any(
                _CONTENT_WORDS.intersection(words) for words in tokenized_names
            )
            if matches := [
                words
                for words in tokenized_names
                if _BOILERPLATE_WORDS.intersection(words)
            ]:
                node.sign = (
                    "leading_name"
                    if any(words[0] in _BOILERPLATE_WORDS for words in matches)
                    else "other_name"
                )
        if tag in _BOILERPLATE_TAGS:
            node.sign = "form" if tag == "form" else "furniture_tag"
        return node
