"""Parse an HTML page into text blocks and their enclosing elements. Accepts malformed HTML."""

import html
import re
from dataclasses import dataclass

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article body center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hr legend li menu nav ol p pre summary table th tr ul".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in classes, ids and roles that indicate boilerplate or main content.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
CONTENT_WORDS = set("article articlebody content entry main post story".split())

# Prefixes of modifier classes, such as ``has-sidebar``, that do not describe the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")

# Truncate numeric character references: Python rejects integers with thousands of digits, and
# eight digits already exceed the Unicode range.
_EXCESS_DIGITS = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Text weight decays by this factor per enclosing container, which favors the innermost one.
_DECAY = 0.6
_BOILERPLATE_PENALTY = 0.05


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its content score.

    ``step`` is its path segment: the tag plus its first class with digits removed, such as
    ``div.post-`` for ``post-17``. ``is_furniture`` flags boilerplate.
    """

    tag: str
    step: str
    parent: "Element | None"
    is_furniture: bool = False
    bonus: float = 1.0
    penalty: float = 1.0
    prose: float = 0.0
    first_block: int = 0
    end_block: int | None = None
    furniture_depth: int = 0

    @property
    def score(self) -> float:
        return self.prose * self.bonus * self.penalty

    @property
    def path(self) -> str:
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.parent
        return " ".join(reversed(steps))


class Page:
    """Single-pass HTML parser that scores containers by the length of their non-link text."""

    def __init__(self, source: str):
        self._block_elements = [Element("body", "body", None)]
        self._blocks: list[tuple[str, int]] = []
        self._open = [self._block_elements[0]]
        self._open_tags = {}
        self._pieces: list[str] = []
        self._depth, position = 0, 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position, (_, closing_slash, tag, attributes) = (
                markup.end(),
                markup.groups(),
            )
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if tag in BLOCK_TAGS:
                    self._end_block()
                if closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and element.furniture_depth == self._innermost_block().furniture_depth:
            self._pieces.append(html.unescape(_EXCESS_DIGITS.sub(r"&#\1", text)))
            self._depth = element.furniture_depth
            element.prose += 0 if self._open_tags.get("a") else len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._blocks.append((text, self._depth))
        self._pieces.clear()

    def _innermost_block(self) -> Element:
        return (
            self._open[-1]
            if self._open[-1].tag in BLOCK_TAGS
            else self._open[-1].parent
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and attributes.endswith(("'/", '"/', " /"))
        ):
            return
        self._close("p" if tag in BLOCK_TAGS else tag if tag == "a" else "")
        while (block := self._innermost_block()).tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(block.tag)
        element = Element(
            tag, tag, block, tag in BOILERPLATE_TAGS, first_block=len(self._blocks)
        )
        if attributes:
            _describe(element, attributes)
        if tag == "article":
            element.bonus *= 2
        if tag == "header" and self._open_tags.get("article"):
            element.is_furniture = False
        enclosing = self._open[-1]
        element.furniture_depth = enclosing.furniture_depth + element.is_furniture
        element.penalty = enclosing.penalty * (
            _BOILERPLATE_PENALTY if element.is_furniture else 1
        )
        self._open.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        if tag in BLOCK_TAGS:
            self._block_elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = self._open_tags.get(tag, 0) - 1
        while self._open_tags.get(tag, 0) > remaining >= 0:
            element = self._open.pop()
            if element.tag in BLOCK_TAGS:
                self._end_block()
            self._open_tags[element.tag] -= 1
            element.end_block = len(self._blocks)
            if not element.is_furniture:
                self._open[-1].prose += element.prose * (
                    _DECAY if element.tag in CONTAINER_TAGS else 1
                )

    def best(self) -> Element | None:
        """Return the highest-scoring container (the first on ties), or None if all score zero."""
        containers = (
            element for element in self._block_elements if element.tag in CONTAINER_TAGS
        )
        best = max(containers, key=lambda container: container.score)
        return best if best.score else None

    def text_at(self, path: str) -> str:
        """Return the text of all containers matching ``path``, excluding nested boilerplate."""
        steps = dict(enumerate(path.split(" ")))
        matched = {None: 0}
        for element in self._block_elements:
            if steps.get(matched.get(element.parent)) == element.step:
                matched[element] = matched[element.parent] + 1
        return "\n".join(
            text
            for container, matched_steps in matched.items()
            if matched_steps == len(steps)
            for text, depth in self._blocks[container.first_block : container.end_block]
            if depth == container.furniture_depth
        )


def _describe(element: Element, attributes: str) -> None:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if classes := attrs.get("class", "").split():
        element.step += "." + re.sub(r"\d+", "", classes[0])
    names = [*classes, *(attrs.get(name, "") for name in ("id", "role", "itemprop"))]
    non_modifiers = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    words = set(re.findall("[a-z]+", " ".join(non_modifiers)))
    style = attrs.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_page_header = "header" in words and not words & CONTENT_WORDS
    if is_hidden or is_page_header or words & BOILERPLATE_WORDS:
        element.is_furniture = True
        element.step += "!"
    if words & CONTENT_WORDS:
        element.bonus = 1.25
