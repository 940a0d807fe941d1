"""Parse possibly malformed HTML into a balanced stream of block tags and text."""

import html
import re

import xxhash

from moodlake.llm.wrappers import TEXT, Term

# Tags nested deeper than this are treated only as block boundaries.
MAX_DEPTH = 60

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a block or hold controls. Other tags are stripped and their text kept inline.
_STRUCTURAL_TAGS = HEADING_TAGS | frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog div dl
    dt fieldset figcaption figure footer form header hgroup legend li main menu nav object ol p pre
    section select summary svg table tbody td template tfoot th thead tr ul video""".split()
)
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset(
    "audio button canvas object select svg template video".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_TOKEN_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_RE = re.compile("[a-z]+")


def read_page(markup: str | None, with_blocks: bool) -> Term:
    """Parse a page into a wrapper that matches only that page; `with_blocks` retains its text.

    Comments, scripts, styles and elements without text are dropped. Unclosed elements are closed
    with their parent or at the end of the page, and unmatched end tags only end a block.
    """
    builder = _PageBuilder(with_blocks)
    for text, _, end_slash, tag, attributes in _TOKEN_RE.findall(markup or ""):
        if text:
            builder.add_text(text)
        elif (tag := tag.lower()) == "a":
            builder.in_link = not end_slash and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            builder.end_block()
        elif tag in _STRUCTURAL_TAGS and end_slash:
            builder.close(tag)
        elif tag in _STRUCTURAL_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            builder.open(
                tag, _build_element_label(tag, attributes) if attributes else tag
            )
    return builder.finish()


def _build_element_label(tag: str, attributes: str) -> str:
    """Join the tag and the words of its class, id and role, dropping digits, which vary by page."""
    words = []
    for key, value in _ATTRIBUTE_RE.findall(attributes.lower()):
        if key in ("class", "id", "role"):
            words += _WORD_RE.findall(value)
        elif key == "hidden":
            words.append(key)
    return " ".join([tag, *words])[:200]


class _PageBuilder:
    """Parser state for one page: the stack of open elements and the current text block."""

    def __init__(self, with_blocks: bool):
        self.in_link = False
        self._with_blocks = with_blocks
        self._open: list[tuple[str, str, list[Term]]] = [("", "", [])]
        self._parts: list[str] = []
        self._link_chars = self._blocks = 0
        self._control = ""

    def add_text(self, text: str) -> None:
        if not self._control:
            self._parts.append(text := html.unescape(text))
            self._link_chars += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            blocks = ((self._blocks, text),) if self._with_blocks else ()
            link_chars = min(self._link_chars, len(text))
            digest = xxhash.xxh32_intdigest(text.encode())
            slot = Term(
                TEXT,
                TEXT,
                chars=len(text),
                link_chars=link_chars,
                constant=digest,
                blocks=blocks,
            )
            self._open[-1][2].append(slot)
            self._blocks += 1
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, label: str) -> None:
        if tag in _TAGS_ALLOWED_IN_PARAGRAPH:
            self._control = self._control or tag
        if self._control:
            return
        self.end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        if len(self._open) <= MAX_DEPTH:
            self._open.append((tag, label, []))

    def close(self, tag: str) -> None:
        if self._control:
            # A control that is never closed ends with its form or article.
            if tag not in (self._control, "form", "article"):
                return
            self._control = ""
        if tag in _TAGS_ALLOWED_IN_PARAGRAPH:
            return
        self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                while len(self._open) > depth:
                    self._close_innermost()
                return

    def finish(self) -> Term:
        self.end_block()
        while len(self._open) > 1:
            self._close_innermost()
        return Term("", "", tuple(self._open[0][2]))

    def _close_innermost(self) -> None:
        _, label, children = self._open.pop()
        self.in_link = False
        if children:
            self._open[-1][2].append(
                Term(label, f"{label}>{children[0].label}", tuple(children))
            )
