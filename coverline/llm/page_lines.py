"""Parse a web page into lines, one per text block, using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags, roles and common class names, grouped by their purpose in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = frozenset("aside dialog footer header menu nav".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr li ol p pre summary ul".split()
)
_TABLE_TAGS = frozenset("tbody td tfoot th thead tr".split())
_CONTAINER_TAGS = (
    LANDMARKS
    | _TABLE_TAGS
    | frozenset(
        "article body center details div fieldset form html main section table".split()
    )
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo respond sidebar signup "
    "sponsor sponsored subscribe toolbar topbar".split()
)
# These indicate boilerplate only on their own: ``related-posts`` does, but ``related-work`` may be part of the article.
_PROMOTION_WORDS = frozenset(
    "recommended related share sharing social trending".split()
)
_AMBIGUOUS_WORDS = _PROMOTION_WORDS | frozenset(
    "alert discussion feedback foot paywall replies reply responses search side teaser widget".split()
)
# These describe an element's layout or position, not its purpose.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container inner left links list outer posts right section stories top "
    "wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset(
    "article body content entry intro lead outro post story text".split()
)
_STATE_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
_ADVERT_LABELS = frozenset(
    ("advertisement", "advertisements", "sponsored", "sponsored content")
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A form, or a name such as ``ad-supported``.
    IN_PASSING = 1
    # A name such as ``post-comments``, or an unclosed landmark.
    LIKELY = 2
    # A landmark, or a name such as ``comment-list``.
    PLAIN = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with references to its nearest ancestor-or-self of several kinds.

    ``box`` is the nearest container, and ``furniture`` is the nearest element whose tag or name suggests boilerplate.
    ``heads_story`` marks an article header, which is boilerplate except for its headings. ``style`` is a hash shared by
    containers whose tag and class match, as do those of their enclosing containers; 0 means no class. For a table
    section, row or cell, ``host`` is the container enclosing the table.
    """

    tag: str
    parent: Element | None = None
    block: str = ""
    box: Element | None = None
    article: Element | None = None
    furniture: Element | None = None
    host: Element | None = None
    hint: BoilerplateHint = BoilerplateHint.NONE
    depth: int = 0
    style: int = 0
    doubtful: bool = False
    named_story: bool = False
    heads_story: bool = False
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    unseen: bool = False


@dataclass(eq=False, slots=True)
class Line:
    """A block of text.

    ``chars`` counts non-link characters. ``tags`` and ``walls`` count the tags and container boundaries since the
    previous line.
    """

    text: str
    chars: int
    tags: int
    walls: int
    is_prose: bool
    element: Element


def parse_visible_lines(html: str) -> list[Line]:
    """Return the visible lines of a page. Malformed markup is parsed on a best-effort basis."""
    parser = _LineParser()
    # HTMLParser raises on unknown marked sections and overlong numeric references. Handle both as browsers do.
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!_["
        )
    )
    # Any buffered input is either text or a truncated tag or comment. Only flush it if it is text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open, self.n_open = Element(""), Counter()
        self.open.box = self.open
        self.pieces: list[tuple[str, Element]] = []
        self.tags = self.walls = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_line()
            if tag != "br" and (
                self.open.block == "p"
                or self.open.block in _CLOSED_BY_SIBLING.get(tag, ())
            ):
                self._close(self.open.block)
        self.tags += 1
        if tag not in _VOID_TAGS:
            self.n_open[tag] += 1
            self.walls += tag in _CONTAINER_TAGS
            self.open = _create_child_element(self.open, tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_line()
        if self.n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open.unseen:
            self.pieces.append((data, self.open))

    def end_line(self) -> None:
        fragments, self.pieces = self.pieces, []
        non_blank = [
            (data, element)
            for data, element in fragments
            if data and not data.isspace()
        ]
        if not non_blank:
            return
        # Attribute the line to the element with the longest text fragment.
        line_element = max(non_blank, key=lambda fragment: len(fragment[0]))[1]
        content_fragments = _remove_inline_boilerplate(fragments, line_element)
        text = " ".join("".join(data for data, _ in content_fragments).split())
        if line_element.block not in HEADINGS and text.lower() in _ADVERT_LABELS:
            return
        link_chars = sum(
            len(" ".join(data.split()))
            for data, element in content_fragments
            if element.in_link
        )
        is_prose = (
            2 * link_chars <= len(text)
            or line_element.block == "p"
            or line_element.block in HEADINGS
        )
        self.lines.append(
            Line(
                text,
                len(text) - link_chars if is_prose else 0,
                self.tags,
                self.walls,
                is_prose,
                line_element,
            )
        )
        self.tags = self.walls = 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self.open.tag == tag and tag in LANDMARKS:
                self.open.hint = BoilerplateHint.PLAIN
            closed_tag, self.open = self.open.tag, self.open.parent
            self.n_open[closed_tag] -= 1
            self.walls += closed_tag in _CONTAINER_TAGS


def _remove_inline_boilerplate(
    fragments: list[tuple[str, Element]], line_element: Element
) -> list[tuple[str, Element]]:
    """Remove boilerplate between sentences, such as a share button. Within a sentence, keep it as part of the text."""
    content_fragments = []
    pending = []
    in_sentence = False
    for data, element in fragments:
        if element.furniture not in (None, line_element.furniture):
            pending += [(data, element)] * in_sentence
        elif data.strip():
            content_fragments += [*pending, (data, element)]
            pending = []
            in_sentence = not data.rstrip().endswith((".", "!", "?"))
        else:
            (pending or content_fragments).append((data, element))
    return content_fragments


def _create_child_element(parent: Element, tag: str, attributes: dict) -> Element:
    names = [] if parent.in_code else _extract_semantic_names(tag, attributes)
    class_attr = attributes.get("class")
    words = set().union(*names)
    hint = _classify_boilerplate(tag, names)
    in_article = (
        parent.article or parent.in_main or parent.named_story or words & _ARTICLE_WORDS
    )
    child = Element(
        tag,
        parent,
        block=tag if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS else parent.block,
        host=(
            parent.box
            if tag == "table"
            else parent.host if tag in _TABLE_TAGS else None
        ),
        hint=max(hint, parent.hint),
        depth=parent.depth + 1,
        style=(
            hash((parent.box.style, tag, class_attr))
            if class_attr or tag == "section"
            else 0
        ),
        doubtful=parent.doubtful or not words.isdisjoint(_AMBIGUOUS_WORDS),
        named_story=any(map(_ARTICLE_WORDS.issuperset, names)),
        heads_story="header" in (tag, *words) and bool(in_article),
        in_main=parent.in_main or "main" in (tag, attributes.get("role")),
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        in_code=parent.in_code or tag in ("code", "pre"),
        unseen=parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(tag, attributes),
    )
    child.box = child if tag in _CONTAINER_TAGS else parent.box
    child.article = child if tag == "article" else parent.article
    child.furniture = child if hint else parent.furniture
    if tag in HEADINGS and parent.furniture and parent.furniture.heads_story:
        child.furniture = parent.furniture.parent.furniture
    # The page's main content element is never boilerplate, regardless of its name.
    if child.in_main and not parent.in_main:
        child.furniture, child.hint = None, BoilerplateHint.NONE
    return child


def _is_hidden(tag: str, attributes: dict) -> bool:
    """Return whether an element is hidden. Ignore ``html`` and ``body``, which are only hidden until scripts run."""
    if not attributes or tag in ("html", "body"):
        return False
    is_screen_reader_only = not _SCREEN_READER_CLASSES.isdisjoint(
        (attributes.get("class") or "").split()
    )
    return (
        is_screen_reader_only
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _classify_boilerplate(tag: str, names: list[list[str]]) -> BoilerplateHint:
    """Return an element's boilerplate hint. A name's last word identifies the element; earlier words give context."""
    hint = (
        BoilerplateHint.LIKELY
        if tag in LANDMARKS
        else BoilerplateHint.IN_PASSING if tag == "form" else BoilerplateHint.NONE
    )
    for name in names:
        if all(word in _BOILERPLATE_WORDS or word in _PROMOTION_WORDS for word in name):
            return BoilerplateHint.PLAIN
        if not _BOILERPLATE_WORDS.isdisjoint(name):
            hint = max(
                hint,
                (
                    BoilerplateHint.LIKELY
                    if name[-1] in _BOILERPLATE_WORDS
                    else BoilerplateHint.IN_PASSING
                ),
            )
    return hint


def _extract_semantic_names(tag: str, attributes: dict) -> list[list[str]]:
    """Split an element's classes, role and id into words, skipping state modifiers such as ``has-sidebar``.

    Section and heading ids are anchors that name a topic, so they are ignored unless a section's id is a single
    boilerplate word. The word "header" is ignored on headings, where it adds no information.
    """
    if not attributes or tag in ("html", "body", "main", "h1"):
        return []
    names = [*(attributes.get("class") or "").split(), attributes.get("role") or ""]
    element_id = attributes.get("id") or ""
    if tag not in HEADINGS and (tag != "section" or element_id in _BOILERPLATE_WORDS):
        names.append(element_id)
    stop_words = _LAYOUT_WORDS | {"header"} if tag in HEADINGS else _LAYOUT_WORDS
    tokenized_names = (
        [
            word
            for word in map(str.lower, _NAME_PART.findall(name))
            if word not in stop_words
        ]
        for name in names
    )
    return [
        words for words in tokenized_names if words and _STATE_WORDS.isdisjoint(words)
    ]
