"""A small per-page helper: text of the first element matching simple CSS selectors.

Supported selector forms: ``tag``, ``.class``, ``[attr]``, ``[attr=v]``,
``[attr*=v]``, ``[attr^=v]``, ``[attr$=v]``, compounds of these (``a.x[href$='.ics']``),
descendant chains (``div .x``) and comma lists.  Text is the element's text
nodes, each stripped, joined by one space.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_PART = re.compile(r"([a-zA-Z][\w-]*)|\.([\w-]+)|\[\s*([\w-]+)\s*(?:([*^$]?=)\s*['\"]?([^'\"\]]*)['\"]?)?\s*\]")


def parse_selector(text: str) -> list[list[tuple]]:
    """Comma list → alternatives, each a descendant chain of compounds (tag, classes, attrs)."""
    alts = []
    for alt in (text or "").split(","):
        chain = []
        for comp in alt.split():
            tag, classes, attrs = None, [], []
            for m in _PART.finditer(comp):
                if m.group(1):
                    tag = m.group(1).lower()
                elif m.group(2):
                    classes.append(m.group(2))
                else:
                    attrs.append((m.group(3).lower(), m.group(4), m.group(5)))
            chain.append((tag, classes, attrs))
        if chain:
            alts.append(chain)
    return alts


def _matches(comp, tag, attrs) -> bool:
    want_tag, classes, conds = comp
    if want_tag and want_tag != tag:
        return False
    have = dict(attrs)
    cls = (have.get("class") or "").split()
    if any(c not in cls for c in classes):
        return False
    for name, op, value in conds:
        v = have.get(name)
        if v is None:
            return False
        if op == "=" and v != value or op == "*=" and value not in v or op == "^=" and not v.startswith(value) \
                or op == "$=" and not v.endswith(value):
            return False
    return True


class _FirstText(HTMLParser):
    def __init__(self, fields: dict[str, list]):
        super().__init__(convert_charrefs=True)
        self.fields = fields
        self.stack: list[tuple[str, list]] = []
        self.active: dict[str, int] = {}
        self.text: dict[str, list[str]] = {}

    def _chain_ok(self, chain, tag, attrs) -> bool:
        if not _matches(chain[-1], tag, attrs):
            return False
        k = len(self.stack) - 1
        for comp in reversed(chain[:-1]):
            while k >= 0 and not _matches(comp, *self.stack[k]):
                k -= 1
            if k < 0:
                return False
            k -= 1
        return True

    def handle_starttag(self, tag, attrs):
        for name, alts in self.fields.items():
            if name not in self.text and name not in self.active and any(self._chain_ok(c, tag, attrs) for c in alts):
                self.active[name] = len(self.stack)
                self.text[name] = []
        if tag not in VOID:
            self.stack.append((tag, attrs))

    def parse_marked_section(self, i, report=1):
        """A section with an unknown keyword is a comment up to the next ``>``, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_endtag(self, tag):
        names = [t for t, _ in self.stack]
        if tag not in names:
            return
        depth = len(names) - 1 - names[::-1].index(tag)
        del self.stack[depth:]
        for name, d in list(self.active.items()):
            if d >= depth:
                del self.active[name]

    def handle_data(self, data):
        piece = data.strip()
        if piece:
            for name in self.active:
                self.text[name].append(piece)


def first_texts(html: str, selectors: dict[str, str | None]) -> dict[str, str | None]:
    """For each field, the text of the first element matching its selector (None when nothing matches)."""
    fields = {k: parse_selector(v) for k, v in selectors.items() if v}
    p = _FirstText(fields)
    p.feed(html or "")
    p.close()
    return {k: (" ".join(p.text[k]) if k in p.text else None) for k in selectors}
