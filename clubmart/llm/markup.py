"""An HTML tokenizer that runs in linear time, even on malformed input."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Matches a comment, declaration or tag (capturing slash, name, attributes), even if unterminated.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Numeric references far outside the Unicode range, which can exceed Python's int() digit limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A start tag with its attributes, or an end tag (``attributes=None``). Names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in order, skipping comments, scripts and other raw text."""
    html = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield unescape(html[position : match.start()])
        (slash, name, attr_text), position = match.groups(), match.end()
        if not name:
            continue
        name = name.lower()
        if not slash:
            attr_matches = _ATTRIBUTE.findall(attr_text)
            yield Tag(
                name, {key.lower(): "".join(value) for key, *value in attr_matches}
            )
        if slash or attr_text == "/" or attr_text.endswith((" /", '"/', "'/")):
            yield Tag(name, None)
        elif name in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[name].search(html, position).start()
    yield unescape(html[position:])
