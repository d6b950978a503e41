"""Segment HTML into text blocks with shallow features (based on Kohlschütter et al., 2010)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa

from barlens.llm.kernels.batches import slice_batches

# "furniture": inside boilerplate markup such as a menu or an ad. "content": 1 inside article
# markup, -1 outside it, 0 if the page has none. "core": 2 directly in the main container (the
# element with the most prose), 1 nested deeper inside it, 0 outside it.
FEATURES = (
    *("words", "link_density"),
    *("previous_words", "previous_link_density", "next_words", "next_link_density"),
    *("title", "furniture", "content", "core"),
)

# HTML tags, grouped by how they affect text segmentation.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_PROSE_CONTAINER_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
_ROOT_TAGS = ("", "html", "body")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_CLOSED_BY_SIBLING = {"li": {"li"}, "tr": {"tr", "td", "th"}, "a": {"a"}}
_CLOSED_BY_SIBLING |= {
    tag: pair for pair in ({"td", "th"}, {"dd", "dt"}) for tag in pair
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python refuses to parse integers with thousands of digits, and they are not valid code points.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{1000,};?")

# Keywords in tag names, classes, ids and roles that distinguish boilerplate from article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert advertisement advertising aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are booleans, True if the block is main text."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the blocks from ``start`` to ``stop`` (exclusive).

    For lists, quotes and tables, ``section`` is the ancestor that their prose is attributed to.
    """

    tag: str
    parent: _Element | None = None
    section: _Element | None = None
    start: int = 0
    stop: int = 0
    own_blocks: int = 0
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    content: bool = False


@dataclass(frozen=True)
class _Block:
    text: str
    words: int
    link_density: float
    owner: _Element

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def holder(self) -> _Element:
        container = (
            self.owner if self.owner.own_blocks > 1 else self.owner.parent or self.owner
        )
        return container.section or container


class _BlockParser:
    """Splits text at block elements and double line breaks, implicitly closing unclosed tags."""

    def __init__(self, html: str) -> None:
        self.blocks: list[_Block] = []
        self.containers = [_Element("")]
        self._stack, self._owner, self._open = (
            self.containers[:],
            self.containers[0],
            Counter(),
        )
        self._parts = []
        self._linked_words = 0
        self._after_break = False
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._close(tag)
            elif tag in _NON_CONTENT_TAGS and markup["rest"].endswith("/"):
                continue
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
            elif tag:
                self._start(tag, markup["rest"])
        self._text(html[pos:])
        while self._stack:
            self._pop()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._line_break()
        if tag in _BLOCK_TAGS and (
            self._stack[-1].tag == "p" or not self._stack[-1].unseen
        ):
            self._end_block()
            self._close("p")
        while self._stack[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._pop()
        if tag not in _VOID_TAGS:
            pairs = _ATTRIBUTE_PATTERN.findall(raw_attributes)
            self._push(tag, {name.lower(): value.strip("\"'") for name, value in pairs})

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            self._parts.append(
                text := unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            )
            self._after_break = self._after_break and text.isspace()
            if self._stack[-1].link:
                self._linked_words += len(text.split())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        section = (
            self._owner.section or self._owner if tag in _PROSE_CONTAINER_TAGS else None
        )
        outer = self._stack[-1]
        element = _Element(tag, self._owner, section, len(self.blocks))
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element.unseen = (
            outer.unseen or tag in _NON_CONTENT_TAGS or (bool(hidden) and tag != "body")
        )
        element.link = outer.link or (tag == "a" and "href" in attributes)
        if tag in _BLOCK_TAGS and not element.unseen:
            names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
            words = {
                tag,
                *map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
                ),
            }
            if tag not in _ROOT_TAGS:
                element.furniture = tag != "main" and not words.isdisjoint(
                    _BOILERPLATE_KEYWORDS
                )
                element.content = not words.isdisjoint(_CONTENT_KEYWORDS)
            self.containers.append(element)
            self._owner = element
        self._stack.append(element)
        self._open[tag] += 1

    def _pop(self) -> _Element:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element is self._owner:
            self._end_block()
            element.stop, self._owner = len(self.blocks), element.parent
        return element

    def _line_break(self) -> None:
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(1.0, self._linked_words / len(words))
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self._owner)
            )
            self._owner.own_blocks += 1
        self._parts, self._linked_words, self._after_break = [], 0, False


def extract_text_blocks(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """Return each block's visible text and ``FEATURES`` values, in document order."""
    page = _BlockParser(html)
    _propagate_flags(page.containers, page.blocks)
    top_candidate, main_container = _find_main_container(
        page.blocks, page.containers[0]
    )
    non_content = -any(
        block.owner.content and not block.owner.furniture for block in page.blocks
    )
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]

    def compute_features(index: int, block: _Block) -> tuple[float, ...]:
        owner = block.owner
        in_main_container = main_container.start <= index < main_container.stop
        core_level = in_main_container + (
            block.holder in (main_container, top_candidate)
        )
        markup = (
            owner.tag == "h1",
            owner.furniture,
            owner.content or non_content,
            core_level,
        )
        return (*stats[index + 1], *stats[index], *stats[index + 2], *markup)

    return [
        (block.text, compute_features(index, block))
        for index, block in enumerate(page.blocks)
    ]


def extract_main_text(tree: SplitNode | bool, html: str) -> str:
    """Return the blocks that the decision tree classifies as main text, one per line."""

    def is_main_text(features: Sequence[float]) -> bool:
        node = tree
        while not isinstance(node, bool):
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        return node

    return "\n".join(
        text for text, features in extract_text_blocks(html) if is_main_text(features)
    )


def main_texts(
    tree: SplitNode | bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``html``, with a ``text`` column of the extracted main text."""
    for batch in slice_batches(batches, "html"):
        texts = [extract_main_text(tree, html) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def labelled_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``features`` for each ``html`` block, with ``label`` 1 if it is a line of ``text``."""
    for page in (page for batch in batches for page in batch.to_pylist()):
        reference_lines = set(page["text"].split("\n"))
        if blocks := extract_text_blocks(page["html"]):
            features = [list(map(float, values)) for _, values in blocks]
            labels = [float(text in reference_lines) for text, _ in blocks]
            yield pa.record_batch({"features": features, "label": labels})


def _propagate_flags(containers: Sequence[_Element], blocks: Sequence[_Block]) -> None:
    """Propagate the boilerplate and content flags from parents to children.

    An element containing the title and most of the prose is a page wrapper, not boilerplate.
    """
    prose = [
        0,
        *accumulate(block.prose * (block.owner.tag != "h1") for block in blocks),
    ]
    titles = [0, *accumulate(block.owner.tag == "h1" for block in blocks)]
    for element in containers[1:]:
        start = element.start
        stop = element.stop
        parent = element.parent
        is_wrapper = (
            titles[stop] > titles[start] and prose[stop] - prose[start] > prose[-1] / 2
        )
        element.furniture = parent.furniture or (element.furniture and not is_wrapper)
        element.content = parent.content or (element.content and not element.furniture)


def _find_main_container(
    blocks: Sequence[_Block], root: _Element
) -> tuple[_Element, _Element]:
    """Return the element with the highest prose score and the main container.

    The main container is that element, or its parent if only the parent has a title. Prose directly
    under an element has weight 1, prose one level deeper has weight 0.5, and a title triples the
    element's score.
    """
    scores, with_title = Counter(), set()
    for block in blocks:
        owner, container = block.owner, block.holder
        if owner.tag == "h1" and block.prose:
            with_title.add(container.parent if container.furniture else container)
        if not owner.furniture:
            scores[container] += block.prose
            scores[container.parent or container] += block.prose / 2
    with_title = {elem for elem in with_title if elem.tag not in _ROOT_TAGS}
    best = max(
        scores,
        key=lambda elem: scores[elem] * (3 if elem in with_title else 1),
        default=root,
    )
    return best, (
        best.parent if best not in with_title and best.parent in with_title else best
    )
