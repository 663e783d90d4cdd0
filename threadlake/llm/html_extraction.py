"""Main-content extraction from web pages by scoring the HTML element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

from pyspark.sql import DataFrame

from threadlake.llm.blocks import map_texts


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SUBHEADING_TAGS = _to_name_set("h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _SUBHEADING_TAGS | _to_name_set(
    "address caption dd dt figcaption h1 li p pre summary th"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _to_name_set(
    "article aside blockquote body center details div dl fieldset figure footer form header hgroup"
    " hr html main menu nav ol section table tbody td tfoot thead tr ul"
)
_FORMATTING_TAGS = _to_name_set("b big code em font i s small strike strong tt u")
_NON_CONTENT_TAGS = _to_name_set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style"
    " svg template textarea title video"
)
_PAGE_CONTAINER_TAGS = _to_name_set("body html main")
_LINK_LIST_TAGS = _to_name_set("div dl ol section table ul")

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in an element's class, id or role that mark it as boilerplate or content.
_BOILERPLATE_HINTS = _to_name_set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies dialog footer"
    " gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination paywall"
    " popup promo related replies reply respond search share sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget"
)
_CONTENT_HINTS = _to_name_set("article content entry main post story")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Truncate to eight digits: that exceeds every code point, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)"
    r"( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_BYLINE_CHARS = 60
_ARTICLE_CHARS = 200
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with each page's article, one whitespace-normalised block per line.

    Paragraphs are scored by length and comma count. Scores propagate to ancestor elements and are
    discounted by link density. The output contains the top-scoring container, any siblings that
    score well, look like prose or share its class, and the headline matching the page title.
    Menus, headers, footers, sidebars, notices, adverts, forms and scripts are excluded, as are
    reader comments, which are detected by their attributes, section heading or bylines.

    `text` is empty if the page is null, empty or has no article. Malformed markup is parsed on a
    best-effort basis with no length or depth limit; as in a browser, an unterminated tag or comment
    consumes the rest of the page. Rows are processed independently. Empty input yields empty
    output, and an existing `text` column is overwritten.
    """
    article_text = map_texts(
        lambda batch: [extract_article(raw.decode(errors="replace")) for raw in batch],
        "string",
        html,
    )
    return pages.withColumn("text", article_text)


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html)
    _compute_element_stats(page.elements, page.blocks)
    _propagate_boilerplate(page.elements)
    headline = _find_headline(page)
    for comment in (
        *_find_comments_by_heading(page),
        *_find_comments_by_byline(page, headline),
    ):
        comment.clutter = True
    _propagate_boilerplate(page.elements)

    blocks = [block for block in page.blocks if not block.owner.clutter]
    if not blocks:
        return ""
    _compute_element_stats(page.elements, blocks)
    for block in blocks:
        container = (
            block.owner.parent if block.owner.tag in _PARAGRAPH_TAGS else block.owner
        )
        points = block.points()
        for element, weight in zip(container.lineage(), _ANCESTOR_SCORE_WEIGHTS):
            element.points += weight * points

    selected = _find_article_roots(page.elements, headline)
    if selected and headline and not headline.link_chars and page.is_titled(headline):
        selected.add(headline.owner)
    for element in page.elements:
        if element.parent in selected and not element.is_menu():
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


@dataclass(eq=False)
class _Element:
    """A block-level element spanning the page's text blocks in the range [`start`, `end`).

    Character counts include all descendants.
    """

    tag: str
    parent: _Element | None
    clutter: bool = False
    announces_content: bool = False
    holds_headline: bool = False
    classes: str = ""
    start: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent

    def outermost(self) -> _Element:
        """Return the highest ancestor with exactly the same text, or this element if none."""
        return next(
            node
            for node in self.lineage()
            if not node.parent or node.parent.chars > node.chars
        )

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def is_menu(self) -> bool:
        return self.tag in _LINK_LIST_TAGS and self.link_density() > _MENU_LINK_DENSITY

    def score(self) -> float:
        bonus = _CONTENT_BONUS if self.announces_content and self.points else 0
        return (self.points + bonus) * (1 - self.link_density())


@dataclass(frozen=True)
class _TextBlock:
    """A run of text between two block boundaries."""

    owner: _Element
    text: str
    link_chars: int

    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",，、،"))
        length_factor = min(len(self.text) / _FULL_PARAGRAPH_CHARS, 1)
        return length_factor * (1 + comma_count + min(len(self.text) // 100, 3))

    def signs(self, entry: _Element) -> bool:
        """Return whether this looks like a byline (author or date) rather than a heading or prose."""
        is_plain = self.owner is entry or self.owner.tag in ("address", "div", "p")
        is_label = len(self.text) <= _BYLINE_CHARS and self.text[-1] not in '.!?…。"”»'
        return is_plain and is_label and not self.owner.clutter


@dataclass(frozen=True)
class _OpenTag:
    """An element that has not been closed yet, with the parser state for the text inside it."""

    name: str
    block: _Element
    muted: bool = False
    linked: bool = False
    in_content: bool = False


class _Page(HTMLParser):
    """A parsed page: its elements (parents before children) and text blocks in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks: list[_TextBlock] = []
        self._title = ""
        self._open = [_OpenTag("", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        # Treat marked sections as comments, as browsers do; HTMLParser would reject most of them.
        self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
        # Flush with a final tag: close() would parse truncated markup as text, in quadratic time.
        self.feed("<br>")
        self._end_block()

    def is_titled(self, block: _TextBlock) -> bool:
        """Return whether the block's text makes up at least half of the page title."""
        return 2 * len(block.text) >= len(self._title) and block.text in self._title

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            while self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open[-1].block.tag)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._describe(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if self._open[depth - 1].block is not self._open[-1].block:
            if tag in _FORMATTING_TAGS:
                return
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().name].pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1].name == "title":
            self._title = self._title or " ".join(data.split())
        if not self._open[-1].muted:
            self._pieces.append(data)
            if self._open[-1].linked:
                self._link_chars += len(" ".join(data.split()))

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _OpenTag:
        parent = self._open[-1]
        hints = self._hints(tag, attributes)
        is_content = tag in ("article", "main") or (
            tag != "body" and bool(hints & _CONTENT_HINTS)
        )
        is_header = "header" in {tag, *hints} and not (parent.in_content or is_content)
        is_boilerplate = tag not in _PAGE_CONTAINER_TAGS and (
            is_header or tag == "form" or bool(hints & _BOILERPLATE_HINTS)
        )
        skip_text = (
            parent.muted
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        block = parent.block
        if tag in _BLOCK_TAGS:
            block = _Element(
                tag, parent.block, is_boilerplate, is_content, tag in ("h1", "main")
            )
            block.classes, block.start = attributes.get("class") or "", len(self.blocks)
            self.elements.append(block)
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        return _OpenTag(tag, block, skip_text, in_link, parent.in_content or is_content)

    def _hints(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        """Return the lowercase keywords in an element's class, id and role.

        Inline tags inside code are skipped because their classes are only syntax highlighting.
        Heading ids are skipped because they only repeat the heading text.
        """
        if tag not in _BLOCK_TAGS and (self._depths["pre"] or self._depths["code"]):
            return set()
        attr_names = (
            ("class", "role")
            if tag == "h1" or tag in _SUBHEADING_TAGS
            else ("class", "id", "role")
        )
        attr_values = " ".join(attributes.get(name) or "" for name in attr_names)
        return {
            word.lower()
            for word in _HINT_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_values))
        }

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(_TextBlock(self._open[-1].block, text, self._link_chars))
            self._open[-1].block.end = len(self.blocks)
        self._pieces, self._link_chars = [], 0


def _compute_element_stats(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_headline |= element.holds_headline
        element.parent.end = max(element.parent.end, element.end)


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants.

    The flag is first cleared on wrappers that contain the headline and most of the page's text.
    """
    for element in islice(elements, 1, None):
        is_wrapper = element.holds_headline and 2 * element.chars > elements[0].chars
        element.clutter = element.parent.clutter or (element.clutter and not is_wrapper)


def _find_headline(page: _Page) -> _TextBlock | None:
    """Return the `h1` block that matches the page title, falling back to the first `h1`."""
    candidates = [
        block
        for block in page.blocks
        if block.owner.tag == "h1" and not block.owner.clutter
    ]
    return max(candidates, key=page.is_titled, default=None)


def _find_comments_by_heading(page: _Page) -> Iterator[_Element]:
    """Yield each comment section heading that follows enough prose, and its later siblings.

    A single-word heading must come first in its container, since the article itself may have a
    section with that name.
    """
    comment_headings, prose_chars = set(), 0
    for block in page.blocks:
        is_heading = block.owner.tag in _SUBHEADING_TAGS and block.owner.chars == len(
            block.text
        )
        if (
            is_heading
            and prose_chars >= _ARTICLE_CHARS
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            heading = block.owner.outermost()
            if " " in block.text or heading.start == heading.parent.start:
                comment_headings.add(heading)
        if not block.owner.clutter:
            prose_chars += len(block.text) - block.link_chars
    comment_containers = set()
    for element in page.elements:
        if element in comment_headings:
            comment_containers.add(element.parent)
        if element.parent in comment_containers:
            yield element


def _find_comments_by_byline(
    page: _Page, headline: _TextBlock | None
) -> Iterator[_Element]:
    """Yield same-tag siblings after the article body that each start or end with a byline."""
    if headline is None:
        return
    min_chars = len(headline.text) + _ARTICLE_CHARS
    article = next(
        (node for node in headline.owner.lineage() if node.chars >= min_chars),
        page.elements[0],
    )
    sibling_groups = defaultdict(list)
    for element in page.elements:
        if element.start >= article.end and element.end - element.start > 1:
            boundary_blocks = page.blocks[element.start], page.blocks[element.end - 1]
            is_continuation = (
                boundary_blocks[0].owner.tag == "h2"
                or element.classes == article.classes != ""
            )
            if not is_continuation and any(
                block.signs(element) for block in boundary_blocks
            ):
                sibling_groups[element.parent, element.tag].append(element)
    for entries in sibling_groups.values():
        if len(entries) > 1:
            yield from entries


def _score_elements(elements: list[_Element]) -> dict[_Element, float]:
    """Score each element. A wrapper with no other text scores at least as high as its child."""
    scores = {element: element.score() for element in elements}
    for element in reversed(elements[1:]):
        if element.chars == element.parent.chars:
            scores[element.parent] = max(scores[element.parent], scores[element])
    return scores


def _find_article_roots(
    elements: list[_Element], headline: _TextBlock | None
) -> set[_Element]:
    """Return the top-scoring container, or its enclosing `article`, plus qualifying siblings."""
    best = max(elements, key=_Element.score)
    if best.link_density() > _MENU_LINK_DENSITY:
        return set()
    scores = _score_elements(elements)
    min_sibling_score = _SIBLING_SCORE_RATIO * best.score()
    headline_ancestors = list(headline.owner.lineage()) if headline else []
    if best.tag == "body":
        # Stray paragraphs can make `body` win, so prefer a high-scoring child with the headline.
        candidates = (
            node
            for node in headline_ancestors
            if node.parent is best and 2 * scores[node] > scores[best]
        )
        best = next(candidates, best)
    article = next(
        (element for element in best.lineage() if element.tag == "article"), None
    )
    is_wrapped = not article and best.outermost() is not best
    best = article or best.outermost()
    contains_headline = best in headline_ancestors

    def should_include(sibling: _Element) -> bool:
        if article and sibling.tag not in ("article", "h1"):
            return False
        if contains_headline and sibling.start < best.start:
            return False
        is_prose = sibling.link_density() < _PROSE_LINK_DENSITY
        if not article and (sibling.tag, sibling.classes) == (best.tag, best.classes):
            return scores[sibling] >= min_sibling_score or (
                is_prose and bool(best.classes)
            )
        is_content = (
            is_prose and sibling.tag in _PARAGRAPH_TAGS
        ) or sibling.score() >= min_sibling_score
        # A wrapper's sibling with a different tag or class is a separate layout column.
        return is_content and not is_wrapped

    return {
        best,
        *(
            other
            for other in elements
            if other.parent is best.parent and should_include(other)
        ),
    }
