"""The subset of the CSS cascade that controls text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from tapewatch.llm.html_tree import Element

# Compound selectors from outermost ancestor to target. Each holds the required tag, classes and id, e.g. {"a", ".wide"}.
Selector = tuple[frozenset[str], ...]

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_COMPOUND = re.compile(r"[\w-]*+(?:[.#][\w-]++)*+")
_NAME = re.compile(r"[.#]?[\w-]+")


class StyleSheet:
    """CSS rules with tag, class, id and descendant selectors. Other selectors and conditional blocks are ignored.

    Selectors are stored in a trie with one node id per prefix. Each element passes its matched ids to its
    descendants, so matching never walks up the element tree. Node 0 is the empty prefix.
    """

    def __init__(self, source: str):
        self._numbers: dict[tuple[int, frozenset[str]], int] = {}
        self._by_name: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        self._declared: dict[int, dict[tuple[str, bool], tuple]] = defaultdict(dict)
        for source_order, (selector, declarations) in enumerate(_parse_rules(source)):
            properties = self._declared[self._number(selector)]
            specificity = _specificity(selector)
            for name, value, important in declarations:
                properties[name, bool(important)] = (
                    bool(important),
                    False,
                    specificity,
                    source_order,
                    name,
                    value,
                )

    def matches(self, element: Element, ancestor_matches: frozenset[int]) -> set[int]:
        """Return the ids of the selector prefixes an element matches, given those matched by its ancestors."""
        if not self._numbers:
            return set()
        classes = [f".{name}" for name in element.attributes.get("class", "").split()]
        names = {element.tag, *classes, f"#{element.attributes.get('id', '')}"}
        return {
            self._numbers[prefix_id, compound]
            for name in names
            for prefix_id, compound in self._by_name.get(name, ())
            if compound <= names and (not prefix_id or prefix_id in ancestor_matches)
        }

    def cascade(self, element: Element, matched_ids: Iterable[int]) -> dict[str, str]:
        """Resolve each property by precedence: ``!important``, inline style, specificity, then source order."""
        candidates = [
            entry
            for node_id in matched_ids
            for entry in self._declared[node_id].values()
        ]
        if inline_style := element.attributes.get("style"):
            for source_order, (name, value, important) in enumerate(
                _DECLARATION.findall(inline_style.lower())
            ):
                candidates.append(
                    (bool(important), True, (), source_order, name, value)
                )
        return {name: value for *_, name, value in sorted(candidates)}

    def _number(self, selector: Selector) -> int:
        node_id = 0
        for compound in selector:
            edge = node_id, compound
            if edge not in self._numbers:
                self._numbers[edge] = len(self._numbers) + 1
                # Ids sort before classes and classes before tags, so min() picks the most selective name.
                self._by_name[min(compound)].append(edge)
            node_id = self._numbers[edge]
        return node_id


def _parse_rules(source: str) -> Iterator[tuple[Selector, list[tuple[str, str, str]]]]:
    depth, selectors = 0, ""
    parts = re.split(r"([{}])", _COMMENT.sub("", source))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selectors = "" if depth else text.rpartition(";")[2]
        elif declarations := _DECLARATION.findall(text.lower()):
            for compounds in map(str.split, selectors.split(",")):
                if compounds and all(map(_COMPOUND.fullmatch, compounds)):
                    yield tuple(map(_parse_compound_selector, compounds)), declarations
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_compound_selector(compound: str) -> frozenset[str]:
    """Split a compound selector into simple selectors. Tags are lowercased; classes and ids are case-sensitive."""
    return frozenset(
        name if name[0] in ".#" else name.lower() for name in _NAME.findall(compound)
    )


def _specificity(selector: Selector) -> tuple[int, int, int]:
    first_chars = [name[0] for compound in selector for name in compound]
    return first_chars.count("#"), first_chars.count("."), len(first_chars)
