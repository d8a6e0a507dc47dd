"""Tokenize HTML into a flat sequence of tag and text tokens, each with its element context."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they contain or separate text.
NON_RENDERED_ELEMENTS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PROSE_ELEMENTS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option p td th tr".split())

# Elements and class, id or role keywords that indicate boilerplate around the main content.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
ARTICLE_ELEMENTS = frozenset(["article", "main"])

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-social" describe the content, so match them as a single word.
_ATTRIBUTE_WORD_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*|[a-z]+")


class ElementContext(NamedTuple):
    """Context of a position in a page, derived from its enclosing elements."""

    article: bool = False
    furniture: bool = False
    link: bool = False
    block: str = "body"


class Token(NamedTuple):
    """An HTML tag, or a run of unescaped text when `tag` is empty."""

    tag: str
    text: str
    zone: ElementContext


def tokenize(html: str) -> Iterator[Token]:
    """Tokenize a page in a single pass, tolerating unclosed, unmatched and truncated tags."""
    elements, position = _OpenElements(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield Token("", unescape(html[position : match.start()]), elements.zone)
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            context = elements.close(tag)
        elif (
            tag in VOID_ELEMENTS
            or match[3] == "/"
            or match[3].endswith((" /", '"/', "'/"))
        ):
            context = elements.zone
        elif tag in NON_RENDERED_ELEMENTS:
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.end() if end_tag else len(html)
            continue
        else:
            context = elements.open(tag, match[3])
        yield Token(tag, "" if tag in INLINE_ELEMENTS else " ", context)
    if position < len(html):
        yield Token("", unescape(html[position:]), elements.zone)


class _OpenElements:
    def __init__(self):
        self._stack = [("", ElementContext())]
        self._open = Counter()

    @property
    def zone(self) -> ElementContext:
        return self._stack[-1][1]

    def open(self, tag: str, attributes: str) -> ElementContext:
        """Push an element onto the stack and return the context inside it."""
        block = self.zone.block
        if block in OPTIONAL_END_TAG_ELEMENTS and (
            block == tag or block == "p" and tag not in INLINE_ELEMENTS
        ):
            self.close(block)
        in_article, in_boilerplate, in_link, block = self.zone
        # Reset at <main>: some sites wrap the whole page in a form or a sidebar-named block.
        in_boilerplate = in_boilerplate and tag != "main"
        context = ElementContext(
            in_article or tag in ARTICLE_ELEMENTS and not in_boilerplate,
            in_boilerplate or _is_boilerplate(tag, attributes, in_article),
            in_link or tag == "a",
            block if tag in INLINE_ELEMENTS else tag,
        )
        self._stack.append((tag, context))
        self._open[tag] += 1
        return context

    def close(self, tag: str) -> ElementContext:
        """Pop an element and any unclosed descendants, and return the element's context."""
        popped_tag, context = "", self.zone
        while popped_tag != tag and self._open[tag]:
            popped_tag, context = self._stack.pop()
            self._open[popped_tag] -= 1
        return context


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    words = set(
        _ATTRIBUTE_WORD_PATTERN.findall(
            " ".join(_ATTRIBUTE_PATTERN.findall(attributes)).lower()
        )
    )
    # A header inside an article contains its title, so it is not treated as a page header.
    is_page_header = not in_article and "header" in words | {tag}
    return (
        tag in BOILERPLATE_ELEMENTS
        or is_page_header
        or not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
