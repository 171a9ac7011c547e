"""Tokenize an HTML page into block-element start tokens, end tokens and text-block tokens.

Each token is a hash that includes its ancestor path, so the same tag or text yields a different token under a different
DOM path. The parser tolerates malformed HTML as browsers do, and runs in linear time on any input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

START, END, TEXT = range(3)

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){ATTRIBUTES}(?<!/)>(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""")
HIDING = re.compile(
    r"""\shidden(?=[\s=/]|$)|display:\s*none|visibility:\s*hidden|aria-hidden=["']?true"""
)

# Layout containers, block-level elements, and elements whose content is never body text.
CONTAINERS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li menu ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
CONTROLS = frozenset(
    "audio button canvas label object select svg template video".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_ENDS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class/id/role keywords that indicate boilerplate around the main content.
CHROME_TAGS = frozenset("aside dialog footer header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
CHROME_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply "
    "search share sharing sidebar social subscribe topbar widget".split()
)
# Words that only describe position or layout. Any other extra word, as in "market-share", makes a name ambiguous.
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons col column container form global icons inline inner "
    "item items left links list main page panel post posts primary reader right secondary section site slot stories "
    "top unit user wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class name prefixes that describe a state or topic rather than the element's role.
MODIFIERS = ("has-", "with-", "no-", "is-", "tag-", "category-")
LANDMARKS = frozenset("article articlebody main".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text blocks ``[first, last)``, with ``prose`` non-link characters.

    ``chrome`` marks boilerplate, based on the tag, a full class/id/role name match or an ancestor. ``doubtful`` marks
    possible boilerplate, for which a partial name match is enough.
    """

    tag: str
    token: int
    parent: "Element | None"
    first: int
    named: bool = False
    chrome: bool = False
    suspect: bool = False
    doubtful: bool = False
    landmark: bool = False
    mute: bool = False
    has_headline: bool = False
    last: int = 0
    prose: int = 0


class TextBlock(NamedTuple):
    """A run of text with normalized whitespace. ``prose`` is the number of characters outside links."""

    element: Element
    token: int
    text: str
    prose: int


class ParsedPage:
    """A parsed HTML page: its ``title``, and its ``elements``, ``blocks`` and ``tokens`` in document order."""

    def __init__(self, html: str):
        self.root = self._top = Element("div", 0, None, 0)
        self.elements, self.blocks, self.tokens, self.title = (
            [self.root],
            [],
            [self.root.token],
            "",
        )
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        parts = iter(MARKUP.split(html) + [None] * 5)
        for text, raw_tag, raw_text, closing_slash, tag, attributes in zip(
            *[parts] * 6
        ):
            if text and not self._top.mute:
                self._pieces.append(text := unescape(text))
                self._linked += len(text.strip()) if self._in_link else 0
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(unescape(raw_text).split())
        while self._top:
            self._pop()
        self._judge_suspects()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._flush()
        elif tag in BLOCKS:
            while self._top.tag in ("p", *IMPLIED_ENDS.get(tag, "").split()):
                self._pop()
            self._push(tag, attributes)
        elif (
            tag not in VOID
            and tag not in ("html", "head", "body")
            and not attributes.endswith("/")
        ):
            is_hidden = self._top.mute or tag in CONTROLS or HIDING.search(attributes)
            if is_hidden or _has_role(
                _tokenize_attribute_names(attributes), ADVERT_WORDS
            ):
                self._top = Element(tag, 0, self._top, 0, mute=True)
                self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "p":
            self._flush()

    def _push(self, tag: str, attributes: str) -> None:
        self._flush()
        tokenized_names = (
            [] if tag in HEADINGS else _tokenize_attribute_names(attributes)
        )
        words = set().union(*tokenized_names)
        token = _hash_token(" ".join([tag, *sorted(words)]), self._top, START)
        self._top = element = Element(
            tag, token, self._top, len(self.blocks), named=bool(words)
        )
        self._open[tag] += 1
        element.chrome = tag in CHROME_TAGS
        element.suspect = tag == "form" or _has_role(tokenized_names, CHROME_WORDS)
        element.doubtful = not words.isdisjoint(CHROME_WORDS)
        element.landmark = tag in LANDMARKS or not words.isdisjoint(LANDMARKS)
        element.has_headline = tag in ("h1", "main")
        element.mute = element.parent.mute or bool(
            attributes and HIDING.search(attributes)
        )
        if not element.mute:
            self.elements.append(element)
            self.tokens.append(token)

    def _pop(self) -> Element:
        element = self._top
        if not element.mute:
            self._flush()
            self.tokens.append(element.token + END)
            element.last = len(self.blocks)
            self._in_link &= element.tag not in CONTAINERS
        if element.parent:
            element.parent.prose += element.prose
            element.parent.has_headline |= element.has_headline
        self._top = element.parent
        self._open[element.tag] -= 1
        return element

    def _flush(self) -> None:
        if self._pieces and not self._top.mute:
            if text := " ".join("".join(self._pieces).split()):
                block = TextBlock(
                    self._top,
                    _hash_token(text, self._top, TEXT),
                    text,
                    max(len(text) - self._linked, 0),
                )
                self.blocks.append(block)
                self.tokens.append(block.token)
                self._top.prose += block.prose
            self._pieces, self._linked = [], 0

    def _judge_suspects(self) -> None:
        """Mark forms and elements with boilerplate names as ``chrome``, and propagate the flag to descendants.

        Main-content wrappers are exempt: those containing the title heading, or a headline and most non-link text.
        """
        h1_indices = [
            index
            for index, block in enumerate(self.blocks)
            if block.element.tag == "h1"
        ]
        title_index = next(
            (
                index
                for index in h1_indices
                if self.title.startswith(self.blocks[index].text)
            ),
            -1,
        )
        for element in self.elements[1:]:
            is_wrapper = (
                element.first <= title_index < element.last
                or 2 * element.prose > self.root.prose
            )
            if element.has_headline and is_wrapper:
                element.suspect = element.doubtful = False
            element.chrome |= element.parent.chrome or element.suspect


def _tokenize_attribute_names(attributes: str) -> list[set[str]]:
    """Split each class, id, role and itemprop name into words. Digits are dropped, as they are mostly page-specific."""
    names = [
        name
        for value in NAMING.findall(attributes)
        for name in value.lstrip("\"'").split()
    ]
    return [
        set(re.findall("[a-z]+", name))
        for name in names
        if not name.startswith(MODIFIERS)
    ]


def _has_role(tokenized_names: list[set[str]], role_words: frozenset[str]) -> bool:
    """Return whether any name contains a role word and consists only of role and layout words."""
    return any(
        words & role_words and not words - role_words - LAYOUT_WORDS
        for words in tokenized_names
    )


def _hash_token(content: str, parent: Element, kind: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent.token) >> 3 << 2 | kind
