"""Labelled pages that train the main-text extractor.

The pages are invented.  Each is put together from containers that hold either
main text or everything around it, filled with random words; the label of a
block follows from the containers that it lies in.
"""

from __future__ import annotations

import random

MAIN_CONTAINERS = (
    "article", "main", "div class=content", "div class=post-body", "div id=article-text", "div class=entry-content",
    "section class=story", "div role=main", "article class=post",
)
MAIN_BLOCKS = ("p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "div")
SIDE_CONTAINERS = (
    "nav", "header", "footer", "aside", "form", "div class=ad", "div class=advert", "div class=sidebar",
    "div id=cookie-notice", "div class=banner", "div class=comments", "section id=comments", "ul class=menu",
    "div class=related", "div class=share", "div class=newsletter", "div role=navigation", "div class=breadcrumb",
    "div class=comment", "div class=notice", "div class=footer", "div class=header", "div class=promo",
    "div role=banner", "div role=contentinfo", "div class=popup", "div class=login",
)
INNER_SIDES = ("aside", "div class=ad", "form", "div class=share", "div class=comments", "nav", "div class=related")
LABEL = "data-main"


def _words(random_: random.Random, count: int) -> str:
    words = ["".join(random_.choices("aeiounrstlmdc", k=random_.randint(2, 9))) for _ in range(count)]
    return " ".join(words).capitalize()


def _block(random_: random.Random, tag: str, main: bool) -> str:
    count = random_.choice((1, 3, 8, 20, 60)) if main else random_.choice((1, 2, 4, 10, 25))
    text = _words(random_, count) + random_.choice((".", ".", "", "!"))
    if random_.random() < (0.1 if main else 0.5):
        text = f'<a href="/x">{text}</a>'
    return f"<{tag} {LABEL}={int(main)}>{text}</{tag}>"


def _container(random_: random.Random, opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def _side(random_: random.Random, opening: str) -> str:
    tags = random_.choices(("p", "li", "div", "span", "h3"), k=random_.randint(1, 5))
    return _container(random_, opening, "".join(_block(random_, tag, False) for tag in tags))


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Pages whose text blocks carry their label, 1 for main text, in an attribute."""
    random_ = random.Random(seed)
    pages = []
    for _ in range(count):
        blocks = [_block(random_, "h1", True)] + [
            _block(random_, random_.choice(MAIN_BLOCKS), True) for _ in range(random_.randint(0, 8))]
        if random_.random() < 0.4:
            blocks.insert(random_.randint(1, len(blocks)), _side(random_, random_.choice(INNER_SIDES)))
        before = [_side(random_, opening) for opening in random_.sample(SIDE_CONTAINERS, random_.randint(0, 4))]
        after = [_side(random_, opening) for opening in random_.sample(SIDE_CONTAINERS, random_.randint(0, 4))]
        main = _container(random_, random_.choice(MAIN_CONTAINERS), "".join(blocks))
        body = "".join([*before, main, *after])
        if random_.random() < 0.3:
            body = _container(random_, random_.choice(("div class=page", "div id=wrapper", "div")), body)
        pages.append(f"<html><body>{body}</body></html>")
    return pages
