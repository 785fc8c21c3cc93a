"""Extract text blocks from an HTML page and use its markup to identify main content candidates.

Markup is only needed for boilerplate that repetition across a host can't reveal, such as ads or
comments that differ on every page. The rules are therefore conservative: a class or id excludes an
element only if the entire name indicates boilerplate. A partial match, such as ``nav-open``, marks
the element as ambiguous, and it is kept if it is inside the page's article or contains it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Block zones (FURNITURE is boilerplate), then additional element kinds inferred from markup.
FURNITURE, BODY, MAIN, ARTICLE = range(4)
DOUBTFUL, FORM, HEADER, NAMED_CONTENT = range(4, 8)

# Outside an article, a block with a higher fraction of link characters is treated as navigation.
MAX_LINK_DENSITY = 0.6

RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = {"div", "section", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Class and id keywords that indicate boilerplate, layout only, a wrapper, or content.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container global inner item items left links list "
    "page posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
WRAPPER_WORDS = {"and", "category", "has", "layout", "no", "tag", "with", "without"}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)


class _Block(NamedTuple):
    zone: int
    in_main: bool
    text: str
    is_headline: bool


class _Container(NamedTuple):
    """An element's block indices. Siblings with the same tag and class share a ``look`` signature."""

    blocks: range
    look: tuple


class _Element(NamedTuple):
    """An open element. ``block_tag`` is the nearest enclosing block-level tag, including its own."""

    tag: str
    attributes: str
    number: int
    block_tag: str
    first_block: int


class PageBlocks(NamedTuple):
    """A page's block ``texts`` in document order.

    ``allowed`` flags the main content candidates, and ``in_article`` is true if they were selected
    from an article.
    """

    texts: list[str]
    allowed: list[bool]
    in_article: bool


def read_blocks(page: str) -> PageBlocks:
    """Parse a page into text blocks, tolerating malformed HTML."""
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(*(parts[k::5] for k in range(2, 6))):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end("")
    blocks = parser.blocks()
    candidates, in_article = _select_main_content(blocks)
    indices = set(
        candidates
        if in_article
        else _find_headline_container_blocks(candidates, parser.containers)
    )
    allowed = [index in candidates and index in indices for index in blocks]
    return PageBlocks([block.text for block in blocks.values()], allowed, in_article)


def _select_main_content(blocks: dict[int, _Block]) -> tuple[dict[int, _Block], bool]:
    """Select the page's main region, if any, narrowed to its articles unless they are teasers."""

    def score(subset: dict[int, _Block]) -> tuple[bool, int]:
        return any(b.is_headline for b in subset.values()), sum(
            len(b.text) for b in subset.values()
        )

    def filter_blocks(predicate: Callable[[_Block], bool]) -> dict[int, _Block]:
        return {index: block for index, block in blocks.items() if predicate(block)}

    blocks = filter_blocks(lambda block: block.zone != FURNITURE)
    main = filter_blocks(lambda block: block.in_main)
    if score(main) > score(
        filter_blocks(lambda block: block.zone == ARTICLE and not block.in_main)
    ):
        blocks = main
    articles = filter_blocks(lambda block: block.zone == ARTICLE)
    in_article = score(articles) > score(
        filter_blocks(lambda block: block.zone != ARTICLE)
    )
    return articles if in_article else blocks, in_article


def _find_headline_container_blocks(
    blocks: dict[int, _Block], containers: list[_Container]
) -> Iterable[int]:
    """Return the block indices of the smallest container with the headline and most of the text.

    Later siblings with the same tag and class are included as continuations. Other siblings usually
    contain comments or similar boilerplate. Falls back to all blocks if no container qualifies.
    """
    headline_index = next(
        (index for index, block in blocks.items() if block.is_headline), -1
    )
    lengths = (
        len(blocks[n].text) if n in blocks else 0
        for n in range(max(blocks, default=0) + 1)
    )
    offsets = [0, *accumulate(lengths)]
    for position, (indices, signature) in enumerate(containers):
        if headline_index in indices and len(indices) > 1:
            text_length = (
                offsets[min(indices.stop, len(offsets) - 1)] - offsets[indices.start]
            )
            if 2 * text_length > offsets[-1]:
                return chain(
                    *(
                        other.blocks
                        for other in containers[position:]
                        if other.look == signature
                    )
                )
    return blocks


class _BlockParser:
    """Tracks open elements and collects text blocks from possibly malformed HTML."""

    def __init__(self) -> None:
        self.containers: list[_Container] = []
        # The sentinel root element has an empty tag and is closed at the end of the page.
        self._open = [_Element("", "", 0, "", 0)]
        self._counts = Counter([""])
        # (parent, kind) for each element, and the ancestors of h1, main and article elements.
        self._elements: list[tuple[int, int]] = [(0, BODY)]
        self._holders = {0}
        # Each block stores its text fragments as (text, element index, is_link).
        self._blocks: list[tuple[list[tuple[str, int, bool]], bool]] = []
        self._pieces: list[tuple[str, int, bool]] = []

    def start(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self.end(self._open[-1].block_tag)
        _, _, parent, block_tag, _ = self._open[-1]
        if tag in BLOCK_TAGS:
            block_tag = tag
            self._finish_block()
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            index = len(self._elements)
            kind = _classify_element(tag, attributes)
            self._elements.append((parent, kind))
            self._open.append(
                _Element(tag, attributes, index, block_tag, len(self._blocks))
            )
            self._counts[tag] += 1
            while (
                tag == "h1" or kind in (MAIN, ARTICLE)
            ) and parent not in self._holders:
                self._holders.add(parent)
                parent = self._elements[parent][0]

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or not tag:
            self._finish_block()
        closed_tag = None if self._counts.get(tag) else tag
        while closed_tag != tag:
            closed_tag, attributes, _, _, first_block = self._open.pop()
            self._counts[closed_tag] -= 1
            if closed_tag in CONTAINER_TAGS:
                signature = (
                    self._open[-1].number,
                    closed_tag,
                    _parse_attributes(attributes).get("class"),
                )
                self.containers.append(
                    _Container(range(first_block, len(self._blocks)), signature)
                )

    def text(self, text: str) -> None:
        self._pieces.append(
            (html.unescape(text), self._open[-1].number, self._counts["a"] > 0)
        )

    def blocks(self) -> dict[int, _Block]:
        """Return the non-empty blocks keyed by index. Call after the whole page has been parsed."""
        zones, in_main = self._zones()
        result = {}
        for index, (fragments, is_headline) in enumerate(self._blocks):
            fragments = [
                frag for frag in fragments if zones[frag[1]] != FURNITURE
            ] or fragments
            if text := " ".join("".join([frag[0] for frag in fragments]).split()):
                zone, element = max(
                    [(zones[parent], parent) for _, parent, _ in fragments]
                )
                link_chars = sum(
                    [
                        len(content.strip())
                        for content, _, is_link in fragments
                        if is_link
                    ]
                )
                if zone != ARTICLE and link_chars > MAX_LINK_DENSITY * len(text):
                    zone = FURNITURE
                result[index] = _Block(zone, in_main[element], text, is_headline)
        return result

    def _zones(self) -> tuple[list[int], list[bool]]:
        zones, in_main = [BODY], [False]
        for index, (parent, kind) in enumerate(self._elements[1:], 1):
            parent_zone = zones[parent]
            wraps_content = index in self._holders
            is_boilerplate = (
                FURNITURE in (parent_zone, kind)
                or (kind == HEADER and parent_zone == BODY)
                or (
                    not wraps_content
                    and (kind == FORM or kind == DOUBTFUL and parent_zone != ARTICLE)
                )
            )
            zone = {ARTICLE: ARTICLE, MAIN: MAIN, NAMED_CONTENT: MAIN}.get(kind, BODY)
            zones.append(
                FURNITURE if is_boilerplate and kind != MAIN else max(parent_zone, zone)
            )
            in_main.append(in_main[parent] or zone == MAIN and parent_zone != ARTICLE)
        return zones, in_main

    def _finish_block(self) -> None:
        if self._pieces:
            self._blocks.append((self._pieces, self._open[-1].block_tag == "h1"))
            self._pieces = []


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }


@lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> int:
    """Classify an element by its tag and attributes."""
    attrs = {}
    if _RELEVANT_ATTRIBUTE.search(attributes) and tag not in ("html", "body"):
        attrs = _parse_attributes(attributes)
    role = attrs.get("role")
    style = attrs.get("style", "").replace(" ", "")
    # Ignore heading ids, which are often generated from the heading text.
    names = (
        f"{attrs.get('class', '')} {attrs.get('id', '') if tag not in HEADINGS else ''}"
    )
    names = [set(re.findall("[a-z]+", name)) for name in names.split()]
    names = [
        parts
        for parts in names
        if not (parts & WRAPPER_WORDS or parts > {"content", "sidebar"})
    ]
    words = set().union(*names)
    if tag == "main" or role == "main":
        return MAIN
    has_boilerplate_name = any(
        set() < parts - LAYOUT_WORDS <= BOILERPLATE_WORDS for parts in names
    )
    is_hidden = "hidden" in attrs or "display:none" in style
    if (
        has_boilerplate_name
        or is_hidden
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
    ):
        return FURNITURE
    if tag == "article" or role == "article":
        return ARTICLE
    if tag == "form":
        return FORM
    if words & BOILERPLATE_WORDS and tag in BLOCK_TAGS:
        return DOUBTFUL
    if words & CONTENT_WORDS:
        return NAMED_CONTENT if tag in CONTAINER_TAGS else BODY
    return HEADER if tag == "header" or "header" in words else BODY
