"""Text blocks of web pages, and labelled example pages to learn from.

A page is read as a run of leaf blocks: text between two block-level tags, with
the tags it stands in. :func:`example_pages` makes pages of many layouts, whose
main text is known, from a random seed.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Tags that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Tags whose content is not text of the page.
HIDDEN = frozenset("canvas iframe noscript object script style svg template textarea".split())

#: Tags that end an open tag of their kind or of these kinds.
CLOSES = {"li": {"li"}, "option": {"option"}, "tr": {"tr", "td", "th"}}
CLOSES |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(("dt", "dd"), {"dt", "dd"})

#: Tags that say what a part of a page is for.
MEANING = frozenset(["article", "aside", "footer", "form", "header", "main", "nav", "section", "title"])

# A quote holds a value together, ">" included, only where the value begins with it.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+)*+"
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>|<[!?/][^>]*+>", re.S)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?][^<]*\Z")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Za-z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An open tag: its name, and the words of its class, id and role. ``around`` has
    these two of each different tag that it stands in, its own included. ``named`` is the
    innermost of them with such words or a meaning. All blocks inside an element share it."""

    name: str
    words: str
    parent: "Element | None"
    around: frozenset[tuple[str, str]] = field(init=False)
    named: "Element | None" = field(init=False)

    def __post_init__(self) -> None:
        own, outer = (self.name, self.words), self.parent.around if self.parent else frozenset()
        self.around = outer if own in outer else outer | {own}
        if self.words or self.name in MEANING:
            self.named = self
        else:
            self.named = self.parent.named if self.parent else None


@dataclass
class Block:
    """A text, the innermost element around it, and how many of its characters are links."""

    text: str
    element: Element | None
    linked: int


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks with visible characters, in page order. Character references are
    decoded and runs of white space are one blank."""
    blocks: list[Block] = []
    stack: list[Element] = []
    open_: Counter[str] = Counter()
    parts: list[str] = []
    linked = anchors = at = 0
    html = html or ""
    # No tag ends after the last of these, so none is looked for there.
    last = html.rfind(">") + 1

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1] if stack else None, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if anchors else 0

    def leave(element: Element) -> None:
        while True:
            open_[stack[-1].name] -= 1
            if stack.pop() is element:
                return

    while at < last and (tag := _TAG.search(html, at, last)) is not None:
        add(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(html)
            continue
        if name in HIDDEN:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
                at = end.start() if end else len(html)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                anchors = 0 if tag[1] else 1
            continue
        close()
        anchors = 0
        if tag[1]:
            if open_[name]:
                leave(next(e for e in reversed(stack) if e.name == name))
        elif name not in VOID:
            # An open paragraph ends where another block begins.
            ends = CLOSES.get(name, set()) | {"p"}
            while stack and stack[-1].name in ends:
                leave(stack[-1])
            names = " ".join(_NAMES.findall(tag[3])) if tag[3] else ""
            stack.append(Element(name, " ".join(_WORDS.findall(names)).lower(), stack[-1] if stack else None))
            open_[name] += 1
    add(_UNFINISHED.sub("", html[at:]))
    close()
    return blocks


# Parts of the example pages. Each is (tag, class words).
_MAIN = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article body"),
    ("div", "entry content"), ("div", "post"), ("div", "story text"), ("section", "article"), ("div", "main text"),
]
_ASIDES = [
    ("div", "ad"), ("div", "ads banner"), ("aside", "ad"), ("div", "advert"), ("div", "sponsored promo"),
    ("aside", "sidebar"), ("div", "sidebar widget"), ("div", "related links"), ("section", "related posts"),
    ("div", "cookie notice"), ("div", "consent banner"), ("div", "notice"), ("section", "cookies"),
    ("form", ""), ("form", "search"), ("div", "newsletter subscribe"), ("div", "share social"),
    ("div", "breadcrumb"), ("aside", ""), ("div", "popup modal"), ("div", "login"),
]
_COMMENTS = [
    ("section", "comments"), ("div", "comments"), ("div", "comment list"), ("ol", "comment thread"),
    ("div", "discussion replies"), ("section", "responses"), ("div", "reader comments"),
]
_MENUS = [("nav", ""), ("nav", "menu"), ("div", "menu"), ("div", "navigation"), ("ul", "nav"), ("nav", "navbar")]
_HEADERS = [("header", ""), ("header", "site header"), ("div", "header"), ("div", "masthead top")]
_FOOTERS = [("footer", ""), ("footer", "site footer"), ("div", "footer"), ("div", "bottom legal")]


def example_pages(pages: int, seed: int = 0) -> list[tuple[list[Block], list[int]]]:
    """Blocks of pages of random layouts, and 1 for each block of main text.

    The words are meaningless, so that only layout and form can be learned.
    """
    dice = random.Random(seed)

    def sentences(least: int, most: int) -> str:
        out = []
        for _ in range(dice.randint(least, most)):
            words = ["x" * dice.randint(1, 10) for _ in range(dice.randint(1, 18))]
            out.append(" ".join(words) + ".")
        return " ".join(out)

    def element(kind: tuple[str, str], inner: str) -> str:
        names = f' class="{kind[1].replace(" ", dice.choice("- _"))}"' if kind[1] else ""
        return f"<{kind[0]}{names}>{inner}</{kind[0]}>"

    def prose(least: int, most: int) -> str:
        tags = ["p"] * 8 + ["h2", "li", "blockquote", "div", "td", "pre"]
        out = (element((dice.choice(tags), ""), sentences(1, 6)) for _ in range(dice.randint(least, most)))
        return "".join(out)

    def links() -> str:
        items = (f'<a href="/">{"x" * dice.randint(2, 12)}</a>' for _ in range(dice.randint(2, 9)))
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"

    def aside() -> str:
        inner = dice.choice([links(), sentences(1, 2), prose(1, 3), "<h3>xxxx</h3>" + links()])
        return element(dice.choice(_ASIDES), inner)

    def article() -> str:
        title = f"<h1>{sentences(1, 1)}</h1>"
        title = dice.choice([title, title, f"<header>{title}</header>", ""])
        inside = [prose(1, 6), *(aside() for _ in range(dice.choice([0, 0, 0, 1, 2]))), prose(0, 6)]
        if dice.random() < 0.15:
            inside.append(element(dice.choice(_COMMENTS), prose(1, 6)))
        if dice.random() < 0.1:
            inside.append(element(("footer", ""), links()))
        return element(dice.choice(_MAIN), title + "".join(inside))

    out = []
    for _ in range(pages):
        parts = [element(dice.choice(_MENUS), links()), *(aside() for _ in range(dice.randint(0, 2)))]
        if dice.random() < 0.6:
            parts.insert(0, element(dice.choice(_HEADERS), dice.choice([sentences(1, 1), links(), "<h1>xxx</h1>"])))
        parts.append(article())
        parts += [aside() for _ in range(dice.randint(0, 2))]
        if dice.random() < 0.4:
            parts.append(element(dice.choice(_COMMENTS), prose(1, 8)))
        if dice.random() < 0.9:
            parts.append(element(dice.choice(_FOOTERS), dice.choice(["&copy; xxx. ", ""]) + sentences(1, 2)))
        body = "".join(parts)
        if dice.random() < 0.3:
            body = element(("div", dice.choice(["wrapper", "page", "container", "site"])), body)
        blocks = leaf_blocks(f"<html><head><title>{sentences(1, 1)}</title></head><body>{body}</body></html>")
        out.append((blocks, [int(_is_main(b)) for b in blocks]))

    # Pages that are laid out as a table, with the article in a cell without a name.
    # There, the letter y marks its text; the model doesn't see letters.
    for _ in range(pages // 8):
        own = dice.choice([element(("h1", ""), sentences(1, 1)), ""]) + dice.choice([prose(2, 9), sentences(2, 12)])
        cells = [dice.choice([links(), aside()]), own.replace("x", "y"), dice.choice([links(), aside()])]
        row = "".join(element(("td", ""), cell) for cell in cells[dice.randint(0, 1) : dice.randint(2, 3)])
        rows = [element(("td", ""), links()), row, element(("td", ""), f"&copy; xxx. {sentences(1, 1)}")]
        table = "".join(element(("tr", ""), r) for r in rows[dice.randint(0, 1) : dice.randint(2, 3)])
        blocks = leaf_blocks(f"<html><body><table>{table}</table></body></html>")
        out.append((blocks, [int("y" in b.text) for b in blocks]))
    return out


def _is_main(block: Block) -> bool:
    """In an example page: inside the main part, and not in a part inside it that
    belongs elsewhere."""
    around = block.element.around if block.element else frozenset()
    other = any(tag in _OTHER or tag[0] in ("nav", "footer") for tag in around)
    return not other and any(tag in _MAIN for tag in around)


_OTHER = frozenset(_ASIDES + _COMMENTS + _MENUS + _FOOTERS)
