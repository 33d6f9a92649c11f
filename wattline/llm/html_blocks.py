"""Split an HTML page into text blocks and classify each one from the page's markup."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Block roles inferred from markup: boilerplate (page chrome), unclassified, or article content.
CHROME, UNMARKED, ARTICLE = range(3)

# HTML elements grouped by how they are rendered.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)

# Maps a start tag to the elements with optional end tags that it implicitly closes.
IMPLICIT_CLOSE_RULES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tag names and class, id or role tokens that indicate boilerplate. The second set also appears on page-wide wrappers.
BOILERPLATE_NAMES = frozenset(
    "aside button comment commentlist comments complementary contentinfo dialog footer nav recommended related replies"
    " reply".split()
)
BOILERPLATE_OR_WRAPPER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies form header masthead menu"
    " modal navbar navigation newsletter notice pager pagination popup promo share sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)

# State and taxonomy classes such as ``has-sidebar`` or ``tag-cookies`` don't describe the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


class Block(NamedTuple):
    """A text block (entities decoded, whitespace collapsed) with its role and its two nearest enclosing containers."""

    text: str
    role: int
    outer_container: int
    container: int


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    containers: tuple[int, int] = (0, 0)
    landmark: str = ""
    is_unseen: bool = False
    is_chrome: bool = False
    chrome_hints: frozenset[str] = frozenset()
    is_link: bool = False


class _RawBlock(NamedTuple):
    text: str
    linked_chars: int
    element: _Element


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, handling unclosed, stray and misnested tags roughly as a browser does."""
    parser = _BlockParser()
    raw_blocks = _drop_wrapper_hints(parser.split(html))
    landmarks = {
        raw.element.landmark for raw in raw_blocks if not _is_boilerplate(raw.element)
    }
    landmark = next((name for name in ("article", "main") if name in landmarks), None)

    def classify_block(text: str, linked_chars: int, element: _Element) -> int:
        if _is_boilerplate(element) or (landmark and element.landmark != landmark):
            return CHROME
        if landmark == "article":
            return ARTICLE
        has_high_link_density = linked_chars > (
            0.9 if element.tag == "p" else 0.5
        ) * len(text.replace(" ", ""))
        return CHROME if has_high_link_density and element.tag != "h1" else UNMARKED

    blocks = [
        Block(raw.text, classify_block(*raw), *raw.element.containers)
        for raw in raw_blocks
    ]
    headlines = [
        block
        for block, raw in zip(blocks, raw_blocks)
        if block.role == UNMARKED and raw.element.tag == "h1"
    ]
    return (
        _restrict_to_article(blocks, headlines[0], parser.parents)
        if len(headlines) == 1
        else blocks
    )


def _drop_wrapper_hints(raw_blocks: list[_RawBlock]) -> list[_RawBlock]:
    """Drop boilerplate hints shared by every block, since they come from a page-wide wrapper such as a form."""
    shared_hints = (
        frozenset.intersection(*(raw.element.chrome_hints for raw in raw_blocks))
        if len(raw_blocks) > 1
        else None
    )
    if not shared_hints:
        return raw_blocks
    elements = (
        raw.element._replace(chrome_hints=raw.element.chrome_hints - shared_hints)
        for raw in raw_blocks
    )
    return [raw._replace(element=element) for raw, element in zip(raw_blocks, elements)]


def _restrict_to_article(
    blocks: list[Block], headline: Block, parents: list[int]
) -> list[Block]:
    """Mark as boilerplate all blocks outside the smallest container holding the headline and most of the other text."""
    char_counts = [0] * len(parents)
    for block in blocks:
        char_counts[block.container] += len(block.text) * (
            block.role == UNMARKED and block is not headline
        )
    for container in reversed(range(1, len(parents))):
        char_counts[parents[container]] += char_counts[container]
    article_root = headline.container
    while article_root and 2 * char_counts[article_root] <= char_counts[0]:
        article_root = parents[article_root]
    subtree_end = next(
        (
            container
            for container in range(article_root + 1, len(parents))
            if parents[container] < article_root
        ),
        len(parents),
    )
    return [
        (
            block
            if article_root <= block.container < subtree_end
            else block._replace(role=CHROME)
        )
        for block in blocks
    ]


def _is_boilerplate(element: _Element) -> bool:
    is_headline = (
        element.landmark
        and element.tag in HEADING_TAGS
        and element.chrome_hints == {"header"}
    )
    return element.is_chrome or bool(element.chrome_hints and not is_headline)


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements and ends the current block at every non-inline tag.

    Containers are numbered in opening order, with 0 for the page root, and ``parents`` holds each one's parent. The
    depths of open elements are indexed by tag and by category, so end tags never scan a stack of unclosed elements.
    """

    def split(self, html: str) -> list[_RawBlock]:
        self.open, self.parents = [_Element()], [0]
        self.tag_depths, self.block_depths, self.unseen_depths = (
            defaultdict(list),
            [0],
            [0],
        )
        self.texts, self.pieces, self.linked_chars, self.block = [], [], 0, self.open[0]
        self.feed(html)
        self.close()
        self._end_block()
        return self.texts

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS and tag != "input":
            self._end_block()
            for tag_to_close in ("p", *IMPLICIT_CLOSE_RULES.get(tag, ())):
                if self.block.tag == tag_to_close:
                    self.handle_endtag(tag_to_close)
        if tag not in VOID_TAGS:
            self.open.append(self._element(tag, dict(attrs)))
            for depths in self._depths_of(tag):
                depths.append(len(self.open) - 1)
            self.block = self.open[self.block_depths[-1]]

    def handle_endtag(self, tag: str) -> None:
        if not self.tag_depths[tag]:
            return
        depth = self.tag_depths[tag][-1]
        if tag in INLINE_TAGS and depth < max(
            self.block_depths[-1], self.unseen_depths[-1]
        ):
            return
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self._end_block()
        while len(self.open) > depth:
            for depths in self._depths_of(self.open.pop().tag):
                depths.pop()
        self.block = self.open[self.block_depths[-1]]

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        is_inline_boilerplate = _is_boilerplate(
            element._replace(tag=self.block.tag)
        ) and not _is_boilerplate(self.block)
        if not element.is_unseen and not is_inline_boilerplate:
            self.pieces.append(data)
            if element.is_link:
                self.linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat marked sections as comments, as browsers do. The base class would reject the whole page."""
        return self.parse_bogus_comment(i, report)

    def _depths_of(self, tag: str) -> tuple[list[int], ...]:
        if tag in INLINE_TAGS:
            return (self.tag_depths[tag],)
        return self.tag_depths[tag], (
            self.unseen_depths if tag in INVISIBLE_TAGS else self.block_depths
        )

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self.open[-1]
        names = {tag}
        is_hidden = False
        if attributes and tag not in ("html", "body"):
            attribute_text = _STATE_CLASS_PATTERN.sub(
                "",
                " ".join(
                    attributes.get(name) or "" for name in ("class", "id", "role")
                ),
            )
            names.update(
                word.lower()
                for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", attribute_text)
            )
            is_hidden = "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
        landmark = next(
            (
                name
                for name in ("article", "main")
                if name in (tag, attributes.get("role"))
            ),
            "",
        )
        containers = parent.containers
        if tag in CONTAINER_TAGS:
            containers = (containers[-1], len(self.parents))
            self.parents.append(containers[0])
        return _Element(
            tag,
            containers,
            "article" if parent.landmark == "article" else landmark or parent.landmark,
            parent.is_unseen or is_hidden or tag in INVISIBLE_TAGS,
            parent.is_chrome or not names.isdisjoint(BOILERPLATE_NAMES),
            (
                frozenset()
                if landmark
                else parent.chrome_hints | (names & BOILERPLATE_OR_WRAPPER_NAMES)
            ),
            parent.is_link or tag == "a",
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.texts.append(_RawBlock(text, self.linked_chars, self.block))
        self.pieces, self.linked_chars = [], 0
