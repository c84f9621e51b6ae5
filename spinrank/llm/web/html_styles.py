"""Apply the ``display`` and ``visibility`` rules of a page's embedded stylesheets.

Selectors consisting of a tag, classes and an id follow the CSS cascade. All other rules are treated
as conditional, since they depend on ancestors, state or media. To avoid losing visible text, a
conditional rule never hides an element, and keeps any element it might show from being hidden.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from spinrank.llm.web.html_tree import Element

_HIDING_VALUES = frozenset(["collapse", "hidden", "none"])

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]?)")
_DECLARATION = re.compile(
    r"(?:\A|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND_SELECTOR = re.compile(r"[\w-]*(?:[.#][\w-]+)*")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")


class _Declaration(NamedTuple):
    """A CSS declaration for elements matching all ``parts``. The highest ``weight`` takes precedence."""

    weight: tuple
    parts: frozenset[str]
    name: str
    value: str


def inline_styles(root: Element) -> None:
    """Prepend stylesheet declarations to each element's ``style``, so inline styles override them."""
    elements = list(_iter_descendants(root))
    declarations = _parse_declarations(
        element for element in elements if element.tag == "style"
    )
    deduplicated = {
        (d.parts, d.name): d for d in sorted(declarations, key=lambda d: d.weight)
    }
    by_part = defaultdict(list)
    for declaration in deduplicated.values():
        by_part[min(declaration.parts)].append(declaration)
    for element in elements if by_part else ():
        selectors = _get_simple_selectors(element)
        matching = [
            d
            for part in selectors
            for d in by_part.get(part, ())
            if d.parts <= selectors
        ]
        if cascaded := {
            d.name: d.value for d in sorted(matching, key=lambda d: d.weight)
        }:
            styles = "".join(f"{name}:{value};" for name, value in cascaded.items())
            element.attributes["style"] = styles + element.attributes.get("style", "")


def _iter_descendants(root: Element) -> Iterator[Element]:
    """Yield descendant elements in document order, skipping templates and their inert content."""
    stack = root.children[::-1]
    while stack:
        if isinstance(node := stack.pop(), Element) and node.tag != "template":
            yield node
            stack += node.children[::-1]


def _get_simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _parse_rules(stylesheets: Iterable[Element]) -> Iterator[tuple[str, str, bool]]:
    """Yield (selectors, body, whether the rule applies to all screens) for each CSS rule."""
    for sheet in stylesheets:
        is_screen_media = sheet.attributes.get("media", "").strip().lower() in (
            "",
            "all",
            "screen",
        )
        open_rules = []
        for text, brace in _UP_TO_BRACE.findall(
            _COMMENT.sub("", "".join(sheet.children))
        ):
            if brace == "{":
                open_rules.append(text.rpartition(";")[2])
            elif open_rules:
                yield open_rules.pop(), text, is_screen_media and not open_rules


def _parse_declarations(stylesheets: Iterable[Element]) -> Iterator[_Declaration]:
    for order, (selectors, body, applies_to_all_screens) in enumerate(
        _parse_rules(stylesheets)
    ):
        matches = _DECLARATION.findall(body.lower())
        values = {(name, bool(important)): value for name, value, important in matches}
        for selector in set(map(str.strip, selectors.split(","))) if values else ():
            subject = _COMPOUND_SELECTOR.match(_COMBINATOR.split(selector)[-1])[0]
            parts = [
                part if part[0] in ".#" else part.lower()
                for part in _SIMPLE_SELECTOR.findall(subject)
            ]
            is_conditional = (
                subject != selector or not parts or not applies_to_all_screens
            )
            specificity = subject.count("#"), subject.count("."), len(parts)
            for (name, important), value in values.items():
                if not (is_conditional and value in _HIDING_VALUES):
                    weight = important, is_conditional, specificity, order
                    # A block styled as inline keeps its line breaks, since otherwise only CSS
                    # margins would separate its text from adjacent words.
                    effective_value = (
                        "revert"
                        if is_conditional or value.startswith("inline")
                        else value
                    )
                    yield _Declaration(
                        weight, frozenset(parts or "*"), name, effective_value
                    )
