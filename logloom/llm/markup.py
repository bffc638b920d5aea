"""Tokenize HTML, even if malformed, into tags and text runs, each with a feature for scoring."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements grouped by their role in a page.
TEXT_BLOCKS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
LISTS_AND_TABLES = frozenset(
    "caption dd dl dt figcaption figure li ol table tbody td tfoot th thead tr ul".split()
)
LANDMARKS = frozenset("article main".split())
CONTAINERS = frozenset(
    "address body center details div head header hgroup hr html section summary".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset(
    "aside dialog fieldset footer form menu nav".split()
)
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas label object select svg video".split()
)
_BLOCK_TAGS = (
    TEXT_BLOCKS | LISTS_AND_TABLES | LANDMARKS | CONTAINERS | _BOILERPLATE_BLOCK_TAGS
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keywords in a class, id or role that commonly mark the boilerplate around an article.
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
      (?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|masthead|menu
        |modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|search|share|sidebar
        |social|sponsored|subscribe|widget)(?![a-z])""",
    re.VERBOSE,
)
_SITE_HEADER_NAME = re.compile(r"(?<!article-)(?<!entry-)(?<!post-)header")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag, or a text run with its word count.

    ``feature`` is ``tag:<category>`` or ``word:<category>``. The category is ``furniture`` inside boilerplate (menus,
    adverts, forms, etc.); otherwise it is the tag name, ``inline``, ``link``, or the text's enclosing block tag.
    """

    feature: str
    size: int
    text: str
    ends_block: bool
    landmark: tuple[str, int] | None


@dataclass
class _BoilerplateCandidate:
    """An element that looks like boilerplate. It is treated as a wrapper if it contains the page's main content."""

    words_before: int
    words: int = 0
    has_headline: bool = False
    has_main: bool = False


class _Element(NamedTuple):
    name: str = ""
    block: str = "body"
    in_link: bool = False
    furniture: _BoilerplateCandidate | None = None
    landmark: tuple[str, int] | None = None


def tokenize_page(page: str) -> list[Token]:
    """Return the page's tags and decoded text in order, skipping comments, scripts, styles and the title."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if closing:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(page[position:])
    return parser.tokens()


class _PageParser:
    """Tracks the stack of open elements. An end tag also closes any elements still open inside it."""

    def __init__(self):
        self.open = [_Element()]
        self.open_names = Counter()
        self.n_words = 0
        self.seen: list[tuple[str, str, int, str, _Element]] = []

    def text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            parent, size = self.open[-1], len(text.split())
            self.seen.append(
                ("word", "link" if parent.in_link else parent.block, size, text, parent)
            )
            self.n_words += size

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS and self.open[-1].block == "p":
            self._close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self.open[-1].block == name:
            self._close(name)
        _, block, in_link, boilerplate, landmark = self.open[-1]
        if _looks_like_boilerplate(name, attributes, in_landmark=landmark is not None):
            boilerplate = _BoilerplateCandidate(self.n_words)
        if boilerplate:
            boilerplate.has_headline |= name == "h1"
            boilerplate.has_main |= name == "main"
        if name in LANDMARKS:
            landmark = (name, len(self.seen))
        element = _Element(
            name,
            name if name in _BLOCK_TAGS else block,
            in_link or name == "a",
            boilerplate,
            landmark,
        )
        self._note_tag(name, element)
        if name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            self.open.append(element)
            self.open_names[name] += 1

    def end_tag(self, name: str) -> None:
        self._note_tag(
            name, self._close(name) if self.open_names[name] else self.open[-1]
        )

    def tokens(self) -> list[Token]:
        while len(self.open) > 1:
            self._close(self.open[-1].name)
        tokens = []
        for kind, name, size, text, (_, _, _, candidate, landmark) in self.seen:
            is_boilerplate = candidate and not (
                candidate.has_main
                or candidate.has_headline
                and 2 * candidate.words > self.n_words
            )
            feature = f"{kind}:{'furniture' if is_boilerplate else name}"
            tokens.append(
                Token(
                    feature, size, text, kind == "tag" and name in _BLOCK_TAGS, landmark
                )
            )
        return tokens

    def _note_tag(self, name: str, element: _Element) -> None:
        self.seen.append(
            (
                "tag",
                name if name in _BLOCK_TAGS else "link" if name == "a" else "inline",
                1,
                "",
                element,
            )
        )

    def _close(self, name: str) -> _Element:
        while True:
            element = self.open.pop()
            self.open_names[element.name] -= 1
            inner = element.furniture
            outer = self.open[-1].furniture
            if inner is not outer:
                inner.words = self.n_words - inner.words_before
                if outer:
                    outer.has_headline |= inner.has_headline
                    outer.has_main |= inner.has_main
            if element.name == name:
                return element


def _looks_like_boilerplate(name: str, attributes: str, in_landmark: bool) -> bool:
    """Detect boilerplate by tag, class, id, role or hidden state. An article's own header counts as content."""
    if name in _BOILERPLATE_TAGS or name == "header" and not in_landmark:
        return True
    if not attributes or name in ("html", "body", "h1"):
        return False
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    ).lower()
    return bool(
        _BOILERPLATE_NAME.search(names)
        or not in_landmark
        and _SITE_HEADER_NAME.search(names)
    )
