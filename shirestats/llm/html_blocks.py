"""Parse an HTML page into a flat list of text blocks with features for boilerplate detection."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TYPE = """struct<text: string, n_words: int, link_density: double, style: string,
    content_mark: int, furniture: int, zone_share: double, box_share: double>"""
# Which semantic markup hints to use: none, boilerplate only, or boilerplate and content.
NO_HINTS, FURNITURE_HINTS, ALL_HINTS = range(3)
_TITLE_WEIGHT = 4

_TAG_STYLES = {"h1": "title"} | dict.fromkeys("h2 h3 h4 h5 h6".split(), "heading")
_TAG_STYLES |= dict.fromkeys("p blockquote pre".split(), "paragraph")
_BOILERPLATE_TAGS = set("nav aside header footer form dialog menu".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "html body main article div td center fieldset".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TAG_STYLES.keys()
_BLOCK_TAGS |= set(
    "ul ol li dl dt dd table caption tr th hr figure figcaption address".split()
)
_BLOCK_TAGS |= set("section details summary hgroup legend".split())
_SKIPPED_TAGS = set(
    "title script style noscript template svg iframe select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("li dt dd tr td th".split())
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Keywords in an element's class, id or role that indicate its type of content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ad|adv|advert|advertisement|sponsor|sponsored|promo|banner|cta|cookie|consent|gdpr"
    r"|notice|alert|popup|modal|dialog|nav|navbar|navigation|(top|sub|main)?menu|breadcrumb|toolbar"
    r"|pagination|pager|search|login|side|aside|sidebar|widget|complementary|header|masthead|foot"
    r"|footer|contentinfo|copyright|byline|meta|tags|reply|replies|comment|commentlist|disqus|share"
    r"|social|related|recommended|recommendation|newsletter|subscribe|signup)s?(?![a-z])"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(article(body)?|post|entry|story)(?![a-z])"
)
_MAIN_NAME_PATTERN = re.compile(r"(?<![a-z])(main|content)(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(has|with|no|tag|category)-\S+|(?<!\S)\S*layout\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate long numeric character references: int() rejects thousands of digits, and eight
# digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def split_blocks(html: str, hints: int = ALL_HINTS) -> list[tuple]:
    """Return the page's text blocks in document order, as rows of :data:`BLOCK_TYPE`.

    Malformed HTML is tolerated. Markup hints only affect a block's features and never remove it.

    * ``link_density`` is the fraction of the block's characters that are inside links.
    * ``content_mark`` is 2 inside an article element, 1 inside a main content element, else 0.
    * ``furniture`` is 2 inside an element whose tag or attributes mark it as boilerplate (menu,
      advert, comment, etc.), 1 if that element contains a title and may be just a wrapper, else 0.
    * ``zone_share`` is the weight of the block's zone (all blocks with the same boilerplate depth
      and content mark) relative to the page's highest zone weight. The weight is the non-link word
      count, boosted by a content mark or a title, and is zero for boilerplate without a title.
    * ``box_share`` is the non-link word count of the block's innermost container, relative to the
      highest such count outside boilerplate without a title.
    """
    parser = _BlockParser(hints)
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.close_down_to(None)

    zone_weights, title_zones, max_container_words = Counter(), set(), 1.0
    for _, n_words, link_density, element in parser.blocks:
        if element.zone:
            zone_weights[element.zone] += (
                n_words * (1 - link_density) * (1 + element.content_mark)
            )
            max_container_words = max(max_container_words, element.container.own_words)
        if element.style == "title" and not element.furniture:
            title_zones.add(element.zone)
    for zone in title_zones:
        zone_weights[zone] *= _TITLE_WEIGHT
    max_zone_weight = max([1.0, *zone_weights.values()])

    def compute_features(element: _Element) -> tuple:
        boilerplate_level = bool(element.furniture) + (element.zone is None)
        shares = zone_weights[element.zone] / max_zone_weight, min(
            element.container.own_words / max_container_words, 1.0
        )
        return element.style, element.content_mark, boilerplate_level, *shares

    return [(*block, *compute_features(element)) for *block, element in parser.blocks]


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the state it inherits from its ancestors.

    ``titles`` counts the ``h1`` and ``main`` tags in its subtree and is only valid once it closes.
    """

    tag: str | None
    style: str = "other"
    content_mark: int = 0
    unread: bool = False
    linked: bool = False
    heads_article: bool = False
    block_tag: str | None = None
    container: "_Element | None" = None
    furniture: "_Element | None" = None
    furniture_depth: int = 0
    titles: int = 0
    own_words: float = 0

    @property
    def zone(self) -> tuple[int, int] | None:
        """The (boilerplate depth, content mark) key, or None in boilerplate without a title."""
        is_untitled_boilerplate = self.furniture and not self.furniture.titles
        return (
            None
            if is_untitled_boilerplate
            else (self.furniture_depth, self.content_mark)
        )


class _BlockParser(HTMLParser):
    def __init__(self, hints: int) -> None:
        super().__init__()
        self._hints = hints
        self.blocks: list[tuple[str, int, float, _Element]] = []
        self._open = [_Element(None, container=_Element(None))]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars = self._titles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self._end_block()
            current_tag = self._open[-1].block_tag
            if (
                current_tag == "p"
                or current_tag == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close_down_to(current_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            self._titles += tag in ("h1", "main")

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.close_down_to(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            if self._open[-1].linked:
                self._linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close_down_to(self, tag: str | None) -> None:
        """Close the innermost ``tag`` element and its descendants, or all elements if None."""
        while len(self._open) > 1:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unread:
                self._end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            closed.titles = self._titles - closed.titles
            if closed.tag == tag:
                return
        self._end_block()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent, hint_text = self._open[-1], ""
        if attrs and tag in _BLOCK_TAGS and tag not in ("html", "body", "main"):
            # A heading's id is usually a slug of its text, so it does not indicate its role.
            attr_names = (
                ("class",) if _TAG_STYLES.get(tag) == "heading" else _HINT_ATTRIBUTES
            )
            hint_text = " ".join(attrs.get(name) or "" for name in attr_names)
            hint_text = _MODIFIER_CLASS_PATTERN.sub(
                "", re.sub("(?<=[a-z])(?=[A-Z])", "-", hint_text).lower()
            )
        content_mark = {"article": 2, "main": 1}.get(tag, 0)
        if hint_text and tag in _CONTAINER_TAGS:
            content_mark = (
                2
                if _ARTICLE_NAME_PATTERN.search(hint_text)
                else max(content_mark, bool(_MAIN_NAME_PATTERN.search(hint_text)))
            )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        element = _Element(
            tag,
            style=_TAG_STYLES.get(tag, "other") if tag in _BLOCK_TAGS else parent.style,
            content_mark=(
                int(max(parent.content_mark, content_mark))
                if self._hints == ALL_HINTS
                else 0
            ),
            unread=parent.unread or tag in _SKIPPED_TAGS or is_hidden,
            linked=parent.linked or tag == "a" and "href" in attrs,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            furniture_depth=parent.furniture_depth,
            titles=self._titles,
        )
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        if self._hints and (
            tag in _BOILERPLATE_TAGS
            or hint_text
            and _BOILERPLATE_NAME_PATTERN.search(hint_text)
        ):
            element.furniture = element
            element.furniture_depth += 1
            in_article = element.content_mark == 2 and not parent.furniture
            element.heads_article = in_article and "header" in f"{tag} {hint_text}"
        else:
            element.furniture = parent.furniture
        if tag == "h1" and element.furniture and element.furniture.heads_article:
            element.furniture, element.furniture_depth = None, 0
        return element

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append((text, len(words), link_density, element))
            element.container.own_words += len(words) * (1 - link_density)
        self._parts, self._linked_chars = [], 0
