"""A lenient HTML tree builder that infers omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Parse whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
TABLE_FRAME = ROW_GROUPS | tag_set("table tr")
TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption tr")
BLOCKS = (
    HEADINGS
    | LISTS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
FOREIGN_TAGS = tag_set("math svg")

# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("caption object")
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _SCOPE | BLOCKS),
    "li": (tag_set("li"), _SCOPE | LISTS),
    "option": (tag_set("option"), _SCOPE),
    "optgroup": (tag_set("optgroup option"), _SCOPE),
    "tr": (CELLS | tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), _SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | tag_set("caption"), (TABLE_PARTS, _TABLE_SCOPE)),
}
# These tags are skipped: they only wrap other elements, and content after their end tags is still rendered.
_WRAPPERS = tag_set("body colgroup head html")

_MARKUP = re.compile(
    r"""< (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
      | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> tuple[Element, str]:
    """Parse a page into its element tree and embedded CSS. Accepts any input and runs in linear time."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while match := _MARKUP.search(html, position):
        builder.add(_decode_char_references(html[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _WRAPPERS:
            continue
        if match["slash"]:
            builder.end(tag)
            continue
        builder.start(
            Element(tag, _parse_attributes(match["rest"])),
            self_closing=match["rest"].endswith("/"),
        )
        if tag in RAW_TEXT_TAGS and builder.current.tag == tag:
            raw_text = html[position : _RAW_END[tag].search(html, position).start()]
            builder.add(
                _decode_char_references(raw_text) if tag == "textarea" else raw_text
            )
            position += len(raw_text)
            if tag == "style":
                stylesheets.append(raw_text)
    builder.add(_decode_char_references(html[position:]))
    return builder.root, "\n".join(stylesheets)


def _decode_char_references(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the Unicode range,
    because references with thousands of digits would fail to parse.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): _decode_char_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to keep lookups fast under deep nesting."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def current(self) -> Element:
        return self._open[-1]

    def add(self, node: Element | str) -> None:
        if node:
            self.current.children.append(node)

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if tag in TABLE_PARTS and not self._innermost(_TABLE_SCOPE):
            self.add(" ")
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close(["p"], _SCOPE)
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self._pop()
        if tag in CELLS and self._innermost(["tr"]) < self._innermost(_TABLE_SCOPE):
            self._push(Element("tr"))
        self._push(element)
        if tag in VOID_TAGS or self_closing and self._innermost(FOREIGN_TAGS):
            self._pop()

    def end(self, tag: str) -> None:
        if tag == self.current.tag:
            self._pop()
        elif tag == "br":
            self.start(Element("br"))
        elif tag in TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close([tag], _TABLE_SCOPE)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else [tag], _SCOPE)
            and tag == "p"
        ):
            self.add(Element("p"))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scope_boundaries: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants. Return False if none is in scope."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_boundaries):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _push(self, element: Element) -> None:
        self.add(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
