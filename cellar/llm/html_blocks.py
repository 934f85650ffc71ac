"""Cut an HTML page into its leaf blocks: runs of text that no block element divides."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass, field

#: Where a comment, a tag or another declaration begins.
_MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
#: What matters inside a tag: its end, and quotes, in which > is text.
_SIGNS = re.compile("""[>"']""")
_ATTRIBUTE = re.compile(r"""(?<![^\s=/"'>])([^\s=/"'>]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(\bhidden\b)""")
#: Elements nested deeper are read, but not as parts of those around them.
_DEEPEST = 512

BLOCK = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p
    pre search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no page text.
SKIPPED = frozenset("""script style title noscript template iframe object audio video canvas textarea
    annotation annotation-xml desc metadata""".split())
#: Those of them whose content is markup: without an end tag, what follows is the page's.
_MEDIA = frozenset("object audio video canvas annotation annotation-xml desc metadata".split())
#: Drawings and formulas, in which a tag may end itself.
_FOREIGN = frozenset(("svg", "math"))
#: Elements that a start tag ends, up to the next enclosing element of the second set.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_CLOSED = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in SKIPPED}


@dataclass
class Block:
    """A leaf block: its text, the characters of it in links, and the elements around it, outermost first."""

    text: str
    linked: int
    around: tuple[tuple[str, frozenset[str]], ...]


@dataclass
class _Reader:
    open: list[tuple[str, frozenset[str]]] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    around: tuple = ()
    links: int = 0

    def text(self, raw: str) -> None:
        if not raw:
            return
        text = html.unescape(raw) if "&" in raw else raw
        if not self.around and not text.isspace():
            self.around = tuple(self.open)
        self.parts.append(text)
        if self.links:
            self.linked += len(text)

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.around))
        self.parts, self.linked, self.around = [], 0, ()

    def close(self, names: set[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``names``, and all in it, unless one of ``within`` is further in."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in names:
                self.links -= sum(x == "a" for x, _ in self.open[i:])
                del self.open[i:]
                return
            if name in within:
                return


def _marks(attributes: str) -> frozenset[str]:
    """The words of an element's class, id and role, and whether it is hidden."""
    found = set()
    for name, double, single, bare, hidden in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), (double or single or bare).lower()
        if hidden or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            found.add("hidden")
        elif name in ("class", "id", "role"):
            found.update(w for w in re.split(r"[^a-z]+", value) if w)
    return frozenset(found)


class _TagEnds:
    """Finds where tags end. Each sign is followed once, however many tags are left open before it."""

    def __init__(self, page: str):
        self.page = page
        self.signs = [m.start() for m in _SIGNS.finditer(page)]
        self.known: dict[int, int] = {}

    def after(self, at: int) -> int:
        """The place after the > that ends a tag whose attributes begin ``at``, or -1 if none does."""
        passed, end = [], -1
        while (i := bisect_left(self.signs, at)) < len(self.signs):
            sign = self.signs[i]
            if self.page[sign] == ">":
                end = sign + 1
                break
            if sign in self.known:
                end = self.known[sign]
                break
            passed.append(sign)
            at = self.page.find(self.page[sign], sign + 1) + 1
            if not at:
                break
        self.known.update(dict.fromkeys(passed, end))
        return end


def leaf_blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of a page in order; tags may be unclosed or crossed.

    Character references are decoded and runs of white space become one space.
    """
    r, at, told, none, endless = _Reader(), 0, 0, frozenset(), set()
    ends, last = _TagEnds(page), page.rfind(">") + 1
    while m := _MARKUP.search(page, at):
        at = m.end()
        if m[2] is None:
            end = page.find("-->", at) + 3 if m[0] == "<!--" else page.find(">", at) + 1 if at < last else 0
            end = len(page) if m[0] == "<!--" and end < 3 else end
        else:
            end = ends.after(at)
        if end <= 0:  # no tag after all
            continue
        attributes = page[at:end - 1]
        r.text(page[told:m.start()])
        at = told = end
        if m[2] is None:
            continue
        name = m[2].lower()
        if name in SKIPPED:
            if not m[1] and not attributes.endswith("/"):
                found = None if name in endless else _CLOSED[name].search(page, at, max(at, last))
                if not found:
                    endless.add(name)
                at = told = found.end() if found else at if name in _MEDIA else len(page)
            continue
        block = name in BLOCK
        if block:
            r.flush()
        elif name == "br":
            r.text(" ")
        if name in VOID or attributes.endswith("/") and (name in _FOREIGN or any(x in _FOREIGN for x, _ in r.open)):
            continue
        if m[1]:
            r.close({name}, none if block else BLOCK)
            continue
        if block:
            r.close({"p", "h1", "h2", "h3", "h4", "h5", "h6"} if name != "p" else {"p"}, BLOCK - {"p"} if name == "p" else
                    BLOCK - {"p", "h1", "h2", "h3", "h4", "h5", "h6"})
            if name in _ENDS:
                r.close(*_ENDS[name])
        if len(r.open) < _DEEPEST:
            r.links += name == "a"
            r.open.append((name, _marks(attributes) if attributes else none))
    r.text(page[told:])
    r.flush()
    return r.blocks
