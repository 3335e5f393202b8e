"""Extract the visible text of an HTML page as one line per block, annotated with its markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

_HIDDEN_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_LAYOUT_TAGS = frozenset(
    "html body div section ul ol dl table tr figure address details summary fieldset center br hr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTENT_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS

# Matches roles, and leading words of classes and ids, that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|global|user|reader)[-_]?)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social"
    r"|related|comments?|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?"
    r"|header|masthead|footer|contentinfo)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)

# Python rejects integers with thousands of digits, and eight digits already exceed the largest Unicode code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, and whether it is boilerplate (``furniture``), inside an article, and inside a prose element."""

    text: str
    furniture: bool
    in_article: bool
    prose: bool


class _ElementContext(NamedTuple):
    tag: str = ""
    hidden: bool = False
    furniture: bool = False
    in_article: bool = False
    prose: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the lines in document order, with character references decoded and whitespace collapsed."""
    reader = _LineReader()
    # Marked sections are invalid HTML and make some parser versions raise. Rewritten as declarations, they are skipped.
    reader.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<!")))
    reader.close()
    reader.end_line()
    return reader.lines


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._parts, self._place = [], _ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open["p"]:
                self.handle_endtag("p")
            if (
                tag in _PROSE_TAGS
                and tag != "blockquote"
                and self._places[-1].tag == tag
            ):
                self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return
        parent, attr_map = self._places[-1], dict(attrs)
        content = tag in _CONTENT_TAGS or attr_map.get("role") == "main"
        names = (
            " ".join(attr_map.get(name) or "" for name in ("class", "id", "role"))
            if attr_map
            else ""
        )
        name_matches = (
            not content
            and tag not in ("html", "body")
            and bool(_BOILERPLATE_NAME_PATTERN.search(names))
        )
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate = (
            name_matches
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and self._open["article"])
        )
        hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attr_map
            or boilerplate
            and tag not in _BLOCK_TAGS
        )
        prose = (
            parent.prose if tag not in _BLOCK_TAGS else tag in _PROSE_TAGS or content
        )
        # <main> does not inherit the flag: some sites wrap the whole page in a form or a sidebar-named layout.
        boilerplate |= parent.furniture and tag != "main"
        self._places.append(
            _ElementContext(
                tag,
                parent.hidden or hidden,
                boilerplate,
                parent.in_article or content,
                prose,
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            if self._places[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._places[-1].hidden:
            self._parts.append(data)
            self._place = self._places[-1]

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    self._place.furniture,
                    self._place.in_article,
                    self._place.prose,
                )
            )
        self._parts = []
