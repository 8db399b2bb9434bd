"""Example pages to learn from: articles amid menus, notices, adverts and comments, in many usual kinds of markup.

The words mean nothing, so a model learns from tags, names, links and lengths, and from the few words listed here.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

ARTICLE = ["article", "main", "div class=content", "div class=post-body", "div id=article", "div class=entry-content",
           "section class=story", "div class=text", "div"]

#: What else a page holds: markup, and words that often occur there.
AROUND = {
    "menu": (["nav", "div class=menu", "ul class=navigation", "div id=navbar", "header", "div class=breadcrumbs"],
             ["Home", "About", "Contact", "Menu", "News", "Login"]),
    "banner": (["header", "div id=header", "div class=masthead", "div class=top-bar"], ["Welcome", "Search", "Sign in"]),
    "notice": (["div class=cookie-notice", "div id=consent", "div class=alert", "div class=notice", "div role=dialog", "div class=banner"],
               ["We use cookies", "Accept", "privacy policy", "Wir verwenden Cookies", "Nous utilisons des cookies"]),
    "advert": (["div class=ad", "div class=advert", "aside class=sponsored", "div id=ads", "div class=promo", "ins class=adsbygoogle"],
               ["Advertisement", "Sponsored", "Buy now", "Anzeige", "Publicidad"]),
    "form": (["form", "form class=newsletter", "div class=subscribe", "form id=search"],
             ["Subscribe", "Your e-mail", "Send", "Newsletter", "Sign up"]),
    "side": (["aside", "div class=sidebar", "div id=secondary", "div class=widget", "div class=related", "aside class=related-posts"],
             ["Related", "Most read", "Read more", "Popular", "Tags"]),
    "share": (["div class=share", "ul class=social", "div class=toolbar"], ["Share", "Tweet", "Print"]),
    "comments": (["section class=comments", "div id=comments", "ol class=comment-list", "div class=comment", "article class=comment",
                  "div class=discussion", "div class=responses"],
                 ["comments", "Reply", "says:", "Kommentare", "Commentaires", "Comentarios"]),
    "footer": (["footer", "div id=footer", "div class=site-footer", "div class=copyright"],
               ["©", "Copyright", "All rights reserved", "Terms", "Imprint", "·"]),
}
LINKED = {"menu", "side", "share"}


class _Maker:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.kept: list[str] = []

    def word(self) -> str:
        return "".join(self.draw.choice("aeiouäéó") + self.draw.choice("bcdfghklmnprstvz") for _ in range(self.draw.choice((1, 1, 2, 3))))

    def words(self, few: int, many: int) -> str:
        return " ".join(self.word() for _ in range(self.draw.randint(few, many))).capitalize()

    def prose(self) -> str:
        return " ".join(self.words(2, 16) + self.draw.choice("....?!") for _ in range(self.draw.choice((1, 1, 2, 3, 5, 8))))

    def put(self, markup: str, inside: str) -> str:
        """Put something into a tag, and now and then into further ones whose names tell nothing."""
        for _ in range(self.draw.choice((0, 0, 0, 1, 2))):
            inside = f'<div class="{self.word()}">{inside}</div>'
        tag, _, name = markup.partition(" ")
        name = name.replace("=", '="') + '"' if name else ""
        return f"<{tag} {name}>{inside}</{tag}>"

    def keep(self, tag: str, text: str) -> str:
        self.kept.append(text)
        if self.draw.random() < 0.1:
            first, _, rest = text.partition(" ")
            text = f"<{self.draw.choice(('b', 'a', 'em'))}>{first}</{self.draw.choice(('b', 'a', 'em'))}> {rest}"
        return f"<{tag}>{text}" + (f"</{tag}>" if self.draw.random() < 0.9 else "")

    def around(self, kind: str) -> str:
        places, cues = AROUND[kind]
        parts = []
        for _ in range(self.draw.choice((1, 2, 3, 6)) if kind in LINKED or kind == "comments" else self.draw.choice((1, 1, 2))):
            long = kind in ("comments", "advert", "notice") or self.draw.random() < 0.2
            text = self.prose() if long else self.words(1, 6)
            if self.draw.random() < 0.4:
                text = f"{self.draw.choice(cues)} {text}" if self.draw.random() < 0.7 else self.draw.choice(cues)
            if kind in LINKED or self.draw.random() < 0.15:
                text = f'<a href="/">{text}</a>'
            parts.append(f"<{(tag := self.draw.choice(('li', 'p', 'div', 'span')))}>{text}</{tag}>")
        if len(parts) == 1 and self.draw.random() < 0.5:
            parts = [text]           # right inside its place, without a tag of its own
        if self.draw.random() < 0.3:
            parts.insert(0, f"<h3>{self.draw.choice(cues)}</h3>")
        return self.put(self.draw.choice(places), "".join(parts))

    def some(self, *kinds: str, chance: float = 0.5) -> str:
        return "".join(self.around(k) for k in kinds if self.draw.random() < chance)

    def page(self) -> tuple[str, str]:
        title = self.keep("h1", self.words(2, 10))
        body = [f"<header>{title}</header>" if self.draw.random() < 0.15 else title]
        for _ in range(self.draw.choice((1, 2, 3, 5, 8, 12))):
            kind = self.draw.random()
            if kind < 0.08:
                body.append(self.keep("h2", self.words(1, 6)))
            elif kind < 0.14:
                body.append("<ul>" + "".join(self.keep("li", self.words(2, 12)) for _ in range(3)) + "</ul>")
            elif kind < 0.18:
                body.append(self.put("blockquote", self.keep("p", self.prose())))
            else:
                body.append(self.keep("p", self.prose()))
            if self.draw.random() < 0.06:
                body.append(self.some("advert", "share", "side", "form", "notice", chance=0.3))
        inner = self.some("share", "comments", "form", chance=0.15)
        article = self.put(self.draw.choice(ARTICLE), "".join(body) + inner)
        html = (self.some("notice", "banner", "menu", "advert", "side") + article
                + self.some("share", "side", "comments", "form", "notice", "advert") + self.some("footer", chance=0.9))
        return f"<html><body>{html}</body></html>", "\n".join(self.kept)


def example_pages(n: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """``n`` pages as (html, main text)."""
    for i in range(n):
        yield _Maker(seed * 1_000_003 + i).page()
