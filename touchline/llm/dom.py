"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

TEXT_NODE = "#text"

# Element categories, following the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("body head hr html".split())
_RAW_TEXT_TAGS_PATTERN = "iframe|noscript|script|style|textarea|title"
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select".split())
# Open elements that each start tag implicitly closes, in addition to <p>, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    **dict.fromkeys(["dd", "dt"], ["dd", "dt"]),
    **dict.fromkeys(["td", "th"], ["td", "th"]),
    "tr": ["td", "th", "tr"],
}

# Tokenize with regexes: the stdlib parser is quadratic on unclosed tags and emits them as text.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS_PATTERN})(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class Dom:
    """The nodes of one page, stored as parallel lists in document order. Node 0 is the root.

    Parsing is lenient, as in browsers: omitted end tags are implied and unmatched ones are ignored.
    Scripts, styles, form controls and hidden elements contribute no text. A single ``<br>`` is
    treated as whitespace, and two consecutive ones end a text block.
    """

    def __init__(self, html: str) -> None:
        self.parents = [-1]
        self.tags = ["body"]
        self.names = [""]
        self.texts = [""]
        self.link_chars = [0]
        self.inner_tags = [0]
        self.controls = [0]
        # Stack of open elements as (tag, node index). The index is None for hidden elements.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._n_open: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._line_is_empty = False

        tokens = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        for text, closing_slash, tag, raw_attributes in zip(
            *(tokens[i::5] for i in (0, 2, 3, 4))
        ):
            if text:
                self._text(text)
            if tag and closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._text(tokens[-1])
        while self._open[-1][1] is None:
            self._close()
        self._end_block()

    def _add(
        self, tag: str, names: str = "", text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(self._open[-1][1])
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.inner_tags.append(0)
        self.controls.append(0)
        return len(self.tags) - 1

    def _text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._parts.append(_decode_entities(text))
            self._linked += self._in_link * len(self._parts[-1])
            self._line_is_empty &= text.isspace()

    def _line_break(self) -> None:
        if self._line_is_empty:
            self._end_block()
        self._text(" ")
        self._line_is_empty = True

    def _end_block(self) -> None:
        if self._parts and self._open[-1][1] is not None:
            if text := " ".join("".join(self._parts).split()):
                self._add(TEXT_NODE, text=text, link_chars=min(self._linked, len(text)))
            self._parts, self._linked = [], 0

    def _close(self) -> str:
        self._end_block()
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        is_block = not (
            tag in _INLINE_TAGS or tag in _VOID_TAGS or tag in _NON_TEXT_TAGS
        )
        if is_block:
            self._end_block()
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][0] == tag_to_close:
                    self._close()
        if (parent := self._open[-1][1]) is not None:
            self.inner_tags[parent] += 1
            self.controls[parent] += tag in _FORM_CONTROL_TAGS
        if tag == "br":
            self._line_break()
        if (
            tag in _VOID_TAGS
            or tag in _BREAK_TAGS
            or tag in _NON_TEXT_TAGS
            and raw_attributes.endswith("/")
        ):
            return
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        )
        if parent is None or tag in _NON_TEXT_TAGS or is_hidden:
            self._open.append((tag, None))
        elif is_block:
            names = " ".join(
                attributes[name] for name in _NAME_ATTRIBUTES if name in attributes
            )
            self._open.append((tag, self._add(tag, names)))
        else:
            self._in_link |= tag == "a" and "href" in attributes
            return
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()
