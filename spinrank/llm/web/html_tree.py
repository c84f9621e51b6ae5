"""A lenient HTML tree builder that handles the implied tags affecting page layout."""

import html
import re
from dataclasses import dataclass, field

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 200

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre search section summary table
    xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_LIST_ITEM_SCOPE_TAGS = (_SCOPE_TAGS | BLOCK_TAGS) - {"address", "div", "p"}

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, {"table"})
    ),
}

# Every alternative can match up to the end of the input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)(?P<closed>>?)
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str) -> Element:
    """Parse any string into a ``body`` element. Head elements are included, but hidden by tag."""
    tree, pos = _OpenElementStack(), 0
    while markup := _MARKUP.search(page, pos):
        tree.add_text(_unescape(page[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if not markup["closed"] or tag in ("html", "head", "body"):
            continue
        if markup["slash"]:
            tree.end(tag)
        elif tree.start(tag, markup["attributes"]) and tag in _RAW_TEXT_END:
            end = _RAW_TEXT_END[tag].search(page, pos).start()
            tree.add_text(
                _unescape(page[pos:end])
                if tag in ("textarea", "title")
                else page[pos:end]
            )
            pos = end
    tree.add_text(_unescape(page[pos:]))
    return tree.root


def _unescape(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands would exceed the ``int`` limit.
    """
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _OpenElementStack:
    def __init__(self):
        self.root = Element("body")
        self._stack = [self.root]

    def add_text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Add an element and return whether it remains open."""
        if tag in _TABLE_PART_TAGS and not self._is_open({"table"}):
            self.add_text(" ")
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in CELL_TAGS and not self._close({"tr"}, {"table"}, keep=True):
            self.start("tr")
        if len(self._stack) > MAX_DEPTH:
            self._stack.pop()

        attribute_matches = reversed(_ATTRIBUTE.findall(attributes))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        self._stack[-1].children.append(element)
        if tag in _VOID_TAGS:
            return False
        self._stack.append(element)
        if attributes.endswith("/") and self._is_open({"svg", "math"}):
            self._stack.pop()
        return self._stack[-1] is element

    def end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            scope_tags = {"table"} if tag in _TABLE_PART_TAGS else ()
        else:
            scope_tags = _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
        if (
            not self._close({tag}, scope_tags)
            and tag in ("br", "p")
            and self.start(tag)
        ):
            self._stack.pop()

    def _is_open(self, tags) -> bool:
        return any(element.tag in tags for element in self._stack)

    def _close(self, tags, scope_tags, keep: bool = False) -> bool:
        """Close the innermost open element in ``tags``, or only its descendants if ``keep`` is set."""
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag in tags:
                del self._stack[depth + keep :]
                return True
            if self._stack[depth].tag in scope_tags:
                break
        return False
