"""The text that a reader sees of a web page."""

from __future__ import annotations

import html
import re

INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s small span strong sub sup u var wbr".split())
"""Tags that don't end a line."""

# What is left open runs to the end of the page, as in browsers, so every match succeeds where it starts and no page is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)(?![^\s/>]){_ATTRIBUTES}.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)|</?([a-z][a-z0-9]*+){_ATTRIBUTES}|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)


def visible_text(page: str) -> str:
    """Text of a page without tags, comments, scripts and styles, one line for each block; '' without any."""
    text = MARKUP.sub(lambda m: "" if (m[2] or "a").lower() in INLINE else "\n", page)
    lines = (line.strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


REGIONS = {"article": 1, "main": 1, "nav": 0, "footer": 0, "header": 0, "aside": 0}
"""Whether the text in a part of a page is what the page is about (1) or surrounds it (0)."""

_ADVERT = re.compile(r"""\b(?:class|id)\s*=\s*["']?[^"'>]*\b(?:ads?|advert\w*|banner|sponsor\w*)\b""", re.IGNORECASE)


def region_lines(page: str) -> list[tuple[str, int]]:
    """Visible lines of a page with a label each: 1 in its article, 0 in menus, footers and advertisements.

    Lines outside all of these are left out, and so are empty ones.
    """
    found: list[tuple[str, int]] = []
    inside: list[tuple[str, int | None]] = []  # tags that are open and the label that holds in each
    pieces: list[str] = []
    at = 0

    def end_line() -> None:
        line = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if line and inside and inside[-1][1] is not None:
            found.append((line, inside[-1][1]))

    for mark in MARKUP.finditer(page):
        pieces.append(page[at:mark.start()])
        at, tag = mark.end(), (mark[2] or "a").lower()
        if tag in INLINE:
            continue
        end_line()
        if tag not in REGIONS and tag not in ("div", "section"):
            continue
        if mark[0].startswith("</"):
            depth = next((n for n in range(len(inside) - 1, -1, -1) if inside[n][0] == tag), None)
            if depth is not None:
                del inside[depth:]
        else:
            around = inside[-1][1] if inside else None
            inside.append((tag, 0 if _ADVERT.search(mark[0]) else REGIONS.get(tag, around)))
    pieces.append(page[at:])
    end_line()
    return found
