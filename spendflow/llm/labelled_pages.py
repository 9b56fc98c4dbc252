"""Labelled web pages to learn from: made-up pages in the layouts that sites use.

The attribute ``data-main`` carries the label: 1 where the main text begins,
0 where something inside it is not part of it. Elements below inherit it.
"""

from __future__ import annotations

import random

_WORDS = "a the city river report people said after new plan water music year school team road house open first light".split()

#: Parts around the main text, as (opening tag, kind of content, closing tag).
AROUND = (
    ("<nav class='{menu}'>", "links", "</nav>"),
    ("<div class='{menu}'>", "links", "</div>"),
    ("<header class='site-header'>", "links", "</header>"),
    ("<div id='header'>", "short", "</div>"),
    ("<footer>", "short", "</footer>"),
    ("<div class='footer'>", "short", "</div>"),
    ("<aside class='sidebar'>", "links", "</aside>"),
    ("<aside>", "mixed", "</aside>"),
    ("<aside class='{advert}'>", "mixed", "</aside>"),
    ("<div id='sidebar'>", "mixed", "</div>"),
    ("<div class='{advert}'>", "mixed", "</div>"),
    ("<div class='{notice}'>", "mixed", "</div>"),
    ("<form class='newsletter'>", "short", "</form>"),
    ("<form>", "short", "</form>"),
    ("<section class='{comments}'>", "long", "</section>"),
    ("<div id='comments'>", "long", "</div>"),
    ("<section class='related'>", "links", "</section>"),
    ("<div class='share'>", "links", "</div>"),
)

#: Elements that hold the main text.
MAIN = (
    "article", "article", "article class='post'", "main", "main id='content'", "div class='content'", "div id='content'",
    "div class='post-content'", "div class='entry'", "div class='article-body'", "section class='story'", "div", "div role='main'",
)

_NAMES = {
    "menu": ("menu", "nav", "navbar", "breadcrumb", "topbar", "pagination"),
    "advert": ("ad", "ads", "advert", "banner", "sponsored", "promo"),
    "notice": ("cookie", "cookie-notice", "consent", "notice", "alert", "popup"),
    "comments": ("comments", "comment-list", "discussion", "responses"),
}


def _text(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(low, high))).capitalize() + rng.choice(("", ".", ".", "!"))


def _filling(rng: random.Random, kind: str) -> str:
    if kind == "links":
        return "<ul>" + "".join(f"<li><a href='#'>{_text(rng, 1, 4)}</a></li>" for _ in range(rng.randint(1, 7))) + "</ul>"
    if kind == "long":
        return "".join(f"<div class='comment'><p>{_text(rng, 2, 60)}</p></div>" for _ in range(rng.randint(1, 5)))
    low, high = (1, 12) if kind == "short" else (1, 40)
    text = _text(rng, low, high)
    return text if rng.random() < 0.6 else f"<p>{text}</p>"


def _around(rng: random.Random, label: str = "") -> str:
    opening, kind, closing = rng.choice(AROUND)
    opening = opening.format(**{k: rng.choice(v) for k, v in _NAMES.items()})
    return opening.replace(">", f"{label}>") + _filling(rng, kind) + closing


def labelled_page(rng: random.Random) -> str:
    """One page with its labels."""
    parts = []
    if rng.random() < 0.9:
        parts.append(f"<h1>{_text(rng, 1, 12)}</h1>")
    for _ in range(rng.randint(1, 10)):
        tag = rng.choice(("p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td"))
        text = _text(rng, 1, rng.choice((3, 40, 120)))
        parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if rng.random() < 0.25:
            parts.append(_around(rng, " data-main='0'"))
    body = "".join(parts)
    if rng.random() < 0.08:
        return f"<html><body data-main='1'>{body}</body></html>"
    tag = rng.choice(MAIN)
    main = f"<{tag} data-main='1'>{body}</{tag.split()[0]}>"
    before = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
    after = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
    if rng.random() < 0.4:
        before, after = f"<div class='{rng.choice(('wrapper', 'container', 'page', 'row'))}'>{before}", f"{after}</div>"
    return f"<html><body>{before}{main}{after}</body></html>"


def labelled_pages(count: int, seed: int = 5) -> list[str]:
    """The same ``count`` pages at every call."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
