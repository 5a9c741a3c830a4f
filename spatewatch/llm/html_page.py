"""Parse an HTML page into an element tree with a content hash for each subtree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tag categories: block tags start a new text block, void tags have no content, hidden tags
# are never rendered as text, and boilerplate tags denote content outside the main article.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Words in a class, id or role that indicate boilerplate, and prefixes that only describe layout.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsored""".split()
)
LAYOUT_WORDS = frozenset("category has is no tag with".split())

# Open elements that a start tag implicitly closes, where HTML allows end tags to be omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, raw text element, tag or declaration, any of which may be truncated.
# For tags, captures the end-tag slash, the name and the attributes.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea)(?![^\s/>])(?![^>]*/>).*?(?:</\1[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
ROLE_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    tag: str
    parent: Element | None
    unseen: bool = False
    furniture: bool = False
    marks_content: bool = False
    has_headline: bool = False
    block: Element | None = None  # nearest enclosing block element, possibly this one
    digest: int = 0
    contents: list[str] = field(default_factory=list)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors."""
        element: Element | None = self
        while element is not None:
            yield element
            element = element.parent


class Page:
    """Lenient HTML parser that accepts any string, tolerating unbalanced tags as browsers do.

    ``elements`` is in document order. ``runs`` holds the visible text fragments as
    (block index, element, text) tuples. Hashes cover tags and words but not attributes, which
    often differ between pages that share a template.
    """

    def __init__(self, html: str) -> None:
        root = Element("", None)
        root.block = root
        self.elements = [root]
        self.runs: list[tuple[int, Element, str]] = []
        self._top = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._n_blocks = 0
        # Truncate numeric character references, since unescaping fails on thousands of digits.
        leading_text, *tokens = MARKUP.split(
            re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html)
        )
        self._add_text(leading_text)
        for _, slash, tag, attributes, text in zip(
            *[iter(tokens)] * (MARKUP.groups + 1)
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_below(root)

    def within(self, roots: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def layout(self) -> tuple[Element, set[Element]]:
        """Return the main content element and the elements to exclude based on the markup.

        If the page explicitly marks its main content, everything outside it is excluded.
        Otherwise, the element with the most text in its direct child blocks is selected.
        """
        candidates = [e for e in self.elements if e.marks_content and not e.unseen]
        main_content = next(
            (e for e in candidates if e.has_headline or e.tag == "main"), None
        )
        boilerplate = {e for e in self.elements if e.furniture}
        if main_content:
            # Keep the ancestors of the main content and the header that contains its headline.
            boilerplate -= set(main_content.lineage())
            boilerplate -= {e for e in self.within({main_content}) if e.has_headline}
        excluded = self.within(boilerplate)

        paragraph_chars: Counter[Element] = Counter()
        subtree_chars: Counter[Element] = Counter()
        for _, element, text in self.runs:
            if element not in excluded:
                paragraph_chars[element.block.parent or element.block] += len(
                    text.strip()
                )
                subtree_chars[element] += len(text.strip())
        for element in reversed(self.elements[1:]):
            subtree_chars[element.parent] += subtree_chars[element]

        if candidates := [e for e in candidates if subtree_chars[e]]:
            article = max(
                candidates,
                key=lambda e: (e.has_headline, e.tag == "article", subtree_chars[e]),
            )
            return article, excluded | (set(self.elements) - self.within({article}))
        return (
            max(paragraph_chars, key=paragraph_chars.get, default=self.elements[0]),
            excluded,
        )

    def text(self, excluded: set[Element]) -> str:
        """Return the text outside ``excluded``, one block per line, with whitespace collapsed."""
        blocks: dict[int, list[str]] = defaultdict(list)
        for block_idx, element, text in self.runs:
            if element not in excluded:
                blocks[block_idx].append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(filter(None, lines))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._n_blocks += not self._top.unseen
        if tag in VOID_TAGS or tag in HIDDEN_TAGS and attributes.endswith("/"):
            return
        tags_to_close = (
            {"p", *IMPLIED_END_TAGS.get(tag, ())} if tag in BLOCK_TAGS else ()
        )
        while (
            self._top.block.tag in tags_to_close
            and self._top.unseen == self._top.block.unseen
        ):
            self._end_below(self._top.block.parent)
        parent = self._top
        element = Element(
            tag, parent, *_classify_element(tag, attributes), has_headline=tag == "h1"
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.unseen |= parent.unseen
        self.elements.append(element)
        self._open[tag].append(element)
        self._top = element

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            closes_blocks = tag in BLOCK_TAGS or element.unseen or element.furniture
            if closes_blocks or element.block is self._top.block:
                self._end_below(element.parent)

    def _add_text(self, text: str) -> None:
        if not self._top.unseen:
            text = unescape(text)
            self.runs.append((self._n_blocks, self._top, text))
            if normalized := " ".join(text.split()):
                self._top.contents.append(normalized)

    def _end_below(self, ancestor: Element) -> None:
        while self._top is not ancestor:
            element, self._top = self._top, self._top.parent
            self._open[element.tag].pop()
            self._n_blocks += element.tag in BLOCK_TAGS and not element.unseen
            self._top.has_headline |= element.has_headline
            if element.contents:
                content = "\0".join([element.tag, *element.contents])
                element.digest = xxh3_64_intdigest(content.encode()) >> 1
                self._top.contents.append(str(element.digest))


def _classify_element(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return whether an element is hidden, is boilerplate, and marks the main content."""
    is_hidden = tag in HIDDEN_TAGS
    is_boilerplate = tag in BOILERPLATE_TAGS
    is_content = tag in ("article", "main")
    if attributes and ROLE_ATTRIBUTE_PATTERN.search(attributes):
        attr_values = {
            name: "".join(value)
            for name, *value in ATTRIBUTE.findall(attributes.lower())
        }
        is_hidden |= "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        is_content |= attr_values.get("role") == "main"
        names = " ".join(
            attr_values.get(key, "") for key in ("class", "id", "role")
        ).split()
        is_boilerplate |= tag not in ("html", "body") and any(
            map(_is_boilerplate_name, names)
        )
    return is_hidden, is_boilerplate, is_content


def _is_boilerplate_name(name: str) -> bool:
    words = name.replace("_", "-").split("-")
    return words[0] not in LAYOUT_WORDS and not BOILERPLATE_WORDS.isdisjoint(words)
