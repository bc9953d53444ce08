"""Plain text of HTML pages, one line per block element."""

from __future__ import annotations

import re
from html import unescape

_SILENT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|"
    r"pre|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)


def page_text(html: str | None) -> str:
    """The visible text; scripts, styles and comments go, entities are decoded, empty lines are left out."""
    text = _SILENT.sub(" ", html or "")
    text = unescape(_TAG.sub("", _BLOCK.sub("\x00", " ".join(text.split()))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\x00")) if line)


def page_title(html: str | None) -> str:
    found = _TITLE.search(html or "")
    return " ".join(unescape(_TAG.sub("", found[1])).split()) if found else ""
