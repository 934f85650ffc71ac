"""Labelled web pages of many layouts, to train the recognition of main text.

Pages are put together at random, always the same ones: a container with an article,
and around and within it the other parts that pages have. Their words are made
up, as only layout, marks and text shape matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Elements that hold the article.
CONTAINERS = [
    "<article>", "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">',
    '<div class="article-body">', '<div class="entry-content">', '<div id="main">', '<section class="story">',
    '<div role="main">', '<div class="text">', "<section>", "<div>", "<table><tr><td>", "",
]
#: Marks of elements around everything.
FRAMES = ["page", "container", "wrapper", "wrap", "row", "site", "layout", "inner", "body"]
#: Words that mark parts other than the article, by kind.
MARKS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs links topbar",
    "header": "header masthead top logo branding",
    "footer": "footer bottom colophon copyright legal imprint",
    "sidebar": "sidebar aside side rail widget related recommended popular trending tags archive recent teaser",
    "notice": "cookie cookies consent gdpr notice banner alert message popup modal overlay dialog warning paywall subscribe "
              "newsletter",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion promoted",
    "form": "form search login signup register contact poll survey",
    "comment": "comment comments disqus respond replies reply discussion feedback reviews",
    "sharing": "share sharing social follow author meta tools print",
}
KIND_OF = {word: kind for kind, words in MARKS.items() for word in words.split()}


def _vocabulary(r: random.Random, size: int = 5000) -> list[str]:
    return ["".join(r.choices("abcdefghijklmnopqrstuvwxyzéäñ", k=r.randint(1, 11))) for _ in range(size)]


VOCABULARY = _vocabulary(random.Random(5))


def _words(r: random.Random, n: int) -> str:
    return " ".join(r.choices(VOCABULARY, k=n))


def _sentences(r: random.Random, n: int) -> str:
    end = r.choice(["."] * 6 + ["", " |", "!!", ":"])
    return " ".join(_words(r, max(1, int(r.expovariate(1 / 9)))).capitalize() + end for _ in range(n))


def _aside(r: random.Random) -> str:
    """A part that isn't main text."""
    line = lambda: r.choice([_words(r, r.randint(1, 6)), _sentences(r, r.randint(1, 5))])
    link = lambda: f'<a href="/x">{_words(r, r.randint(1, 5))}</a>'
    items = "".join(f"<li>{link()}</li>" for _ in range(r.randint(1, 4)))
    says = "".join(f"<p>{line()}</p>" for _ in range(r.randint(1, 4)))
    kind, elements, inside = r.choice([
        ("menu", ["nav", "nav", "div", "ul", "section"], items), ("header", ["header", "div"], line() + link()),
        ("footer", ["footer", "footer", "div"], r.choice(["&copy; ", "© ", ""]) + line()),
        ("sidebar", ["aside", "aside", "div", "section"], r.choice([items, f"<h3>{line()}</h3>{items}", says])),
        ("notice", ["div", "section", "aside", "dialog"], r.choice([line(), says + "<button>ok</button>"])),
        ("advert", ["div", "div", "aside", "ins"], r.choice([line(), says, link()])),
        ("form", ["form", "form", "div"], f"<label>{line()}</label><input><button>{_words(r, 1)}</button>"),
        ("comment", ["section", "div", "div", "ol", "ul"],
         f"<h3>{line()}</h3>" + "".join(r.choice([f'<div class="comment"><b>{_words(r, 1)}</b><p>{line()}</p></div>',
                                                  f"<p>{line()}</p>", f"<li><p>{line()}</p></li>"])
                                        for _ in range(r.randint(1, 5)))),
        ("sharing", ["div", "ul", "p"], items), ("hidden", ["div", "p"], line()),
    ])
    element = r.choice(elements)
    own = element in ("nav", "header", "footer", "aside", "form", "dialog") and r.random() < 0.5
    if kind == "hidden":
        return f"<{element} hidden>{inside}</{element}>"
    mark = "" if own else f' {r.choice(["class", "id"])}="{r.choice(MARKS[kind].split())}"'
    return f"<{element}{mark}>{inside}</{element}>"


def labelled_pages(count: int = 2000, seed: int = 7) -> Iterator[tuple[str, set[str]]]:
    """Pages, and the texts of the blocks in each that are main text."""
    r = random.Random(seed)
    for _ in range(count):
        main, body = set(), []

        def say(element: str, text: str) -> str:
            main.add(text)
            shut = f"</{element}>" if element != "p" or r.random() < 0.9 else ""
            return f"<{element}>{text}{shut}"

        if r.random() < 0.85:
            body.append(say("h1", _words(r, r.randint(1, 12))))
        for _ in range(r.choice([1, 2, 3, 6, 12])):
            body.append(say(r.choice(["p"] * 12 + ["h2", "blockquote", "pre", "div"]), _sentences(r, r.choice([1, 1, 2, 5, 9]))))
            if r.random() < 0.07:
                body.append("<ul>" + "".join(say("li", _sentences(r, 1)) for _ in range(3)) + "</ul>")
            if r.random() < 0.12:
                body.append(_aside(r))
        start = r.choice(CONTAINERS)
        end = "".join(f"</{x.split()[0].rstrip('>')}>" for x in reversed(start.split("<")[1:]))
        before, after = ("".join(_aside(r) for _ in range(r.randint(0, 3))) for _ in range(2))
        page = f"{before}{start}{''.join(body)}{end}{after}"
        for frame in r.sample(FRAMES, r.choice([0, 0, 1, 2])):
            page = f'<div class="{frame}">{page}</div>'
        yield f"<html><head><title>x</title></head><body>{page}</body></html>", main
