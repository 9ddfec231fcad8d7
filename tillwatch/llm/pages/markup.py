"""A linear-time HTML tokenizer.

The standard library's parser takes quadratic time on some malformed pages and fails on others. In a
crawl, one such page would stall or fail the job. Here an unterminated construct always matches,
consuming the rest of the page if necessary, as it does in a browser.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*+)
      (?P<rest>(?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?![^\s/>])|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Truncate to eight digits, already outside the Unicode range: int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


class Tag(NamedTuple):
    """A start or end tag. `attributes` is None for an end tag."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in order, skipping comments, scripts and other raw text."""
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            yield _decode_entities(page[position : match.start()])
        position = match.end()
        name = (match["name"] or "").lower()
        if match["slash"]:
            yield Tag(name, None)
        elif name:
            attributes = _ATTRIBUTE.findall(match["rest"])
            yield Tag(
                name, {key.lower(): "".join(values) for key, *values in attributes}
            )
            if match["rest"].endswith("/"):
                yield Tag(name, None)
            elif name in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[name].search(page, position).start()
    yield _decode_entities(page[position:])


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
