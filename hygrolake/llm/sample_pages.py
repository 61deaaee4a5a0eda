"""Labelled pages to learn from: common layouts around invented text.

No words of these pages are real; they only give the learner layouts whose
main text is known.  An element with ``data-keep`` belongs to the main text or
holds it.
"""

from __future__ import annotations

import random
import string

ARTICLE_NAMES = "article post entry-content story-body main-content post-body article-text content".split()
WRAPPER_NAMES = "main content wrapper page container site-content layout".split()
MISLEADING_NAMES = "header-fixed nav-open sidebar-left footer-sticky menu-closed banner-free".split()
TEXT_NAMES = "lead intro share-price ad-free comment-policy first".split()
JUNK_NAMES = {
    "header": "header site-header masthead top-bar branding".split(),
    "nav": "nav menu navbar breadcrumb main-menu".split(),
    "ad": "ad ads advert banner sponsored promo ad-slot".split(),
    "notice": "notice cookie-notice consent alert-bar gdpr".split(),
    "aside": "sidebar related widget side-column recommended".split(),
    "form": "newsletter subscribe search-form signup".split(),
    "share": "share social share-buttons".split(),
    "comments": "comments comment-list responses reader-comments discussion".split(),
    "footer": "footer site-footer copyright bottom".split(),
}
OWN_TAGS = {"header": "header", "nav": "nav", "aside": "aside", "form": "form", "comments": "section", "footer": "footer"}


class PageWriter:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        made = ["".join(r.choices(string.ascii_lowercase, k=r.randint(1, 11))) for _ in range(r.randint(low, high))]
        return " ".join(made)

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.random.choice("....!?") for _ in range(self.random.randint(low, high)))

    def prose(self, low: int, high: int) -> str:
        """Sentences, some with links or emphasis inside."""
        parts = [self.sentences(1, 1) for _ in range(self.random.randint(low, high))]
        if self.random.random() < 0.3:
            inner = self.random.choice(['<a href="/x">{}</a>', "<em>{}</em>", "<strong>{}</strong>", '<span class="term">{}</span>'])
            parts.insert(self.random.randint(0, len(parts)), f"{self.words(1, 4)} {inner.format(self.words(1, 6))} {self.words(1, 4)}.")
        return " ".join(parts)

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 3)}</a>' for i in range(self.random.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.random.random() < 0.7 else " ".join(items)

    def junk(self, kind: str) -> str:
        r = self.random
        names = f' class="{r.choice(JUNK_NAMES[kind])}"'
        tag = OWN_TAGS.get(kind, "div") if r.random() < 0.6 else "div"
        if tag == OWN_TAGS.get(kind) and r.random() < 0.6:
            names = ""
        if kind in ("nav", "share"):
            inner = self.links()
        elif kind == "comments":
            inner = "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.sentences(1, 6)}</p></div>' for _ in range(r.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif kind == "aside":
            inner = f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(), f"<p>{self.sentences(1, 3)}</p>"])
        elif kind == "header":
            inner = r.choice([f"<h1>{self.words(1, 3)}</h1>", f"<div>{self.words(1, 4)}</div>"]) + r.choice(["", self.links()])
        else:
            inner = r.choice([self.sentences(1, 4), f"<p>{self.sentences(1, 3)}</p>", f'{self.words(1, 6)} <a href="#">{self.words(1, 2)}</a>'])
        return f"<{tag}{names}>{inner}</{tag}>"

    def article(self) -> str:
        r, keep = self.random, " data-keep"
        parts = [f"<h{r.choice('112')}{keep}>{self.words(1, 12)}</h1>"] if r.random() < 0.85 else []
        if parts and r.random() < 0.2:
            parts = [f"<header{keep}>{parts[0]}" + r.choice(["", f"<p{keep}>{self.words(2, 6)}</p>"]) + "</header>"]
        for _ in range(r.choice([0, 1, 1, 2, 3, 5, 8, 13, 30]) if parts else r.randint(1, 12)):
            kind = r.random()
            if kind < 0.12:
                parts.append(f"<p{keep}><b{keep}>{self.sentences(1, 2)}<br>")
            elif kind < 0.82:
                names = f' class="{r.choice(TEXT_NAMES)}"' if r.random() < 0.15 else ""
                parts.append(f"<p{names}{keep}>{self.prose(1, 7)}" + r.choice(["</p>", "</p>", ""]))
            elif kind < 0.86:
                parts.append(f"<h2{keep}>{self.words(1, 7)}</h2>")
            elif kind < 0.90:
                parts.append(f"<ul{keep}>" + "".join(f"<li{keep}>{self.sentences(1, 2)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote{keep}><p{keep}>{self.sentences(1, 3)}</p></blockquote>")
            elif kind < 0.95:
                parts.append(f"<table{keep}><tr{keep}><td{keep}>{self.words(1, 5)}</td><td{keep}>{self.words(1, 5)}</td></tr></table>")
            else:
                parts.append(self.junk(r.choice(["ad", "share", "aside", "form"])))
        tag, names = ("article", r.choice(["", "", f' class="{r.choice(ARTICLE_NAMES)}"'])) if r.random() < 0.6 else ("div", f' class="{r.choice(ARTICLE_NAMES)}"')
        return f"<{tag}{names}{keep}>{''.join(parts)}</{tag}>"

    def page(self) -> str:
        r = self.random
        before = [self.junk(kind) for kind in ("notice", "header", "nav", "ad") if r.random() < 0.6]
        after = [self.junk(kind) for kind in ("share", "comments", "aside", "ad", "form", "footer") if r.random() < 0.5]
        middle = [self.article(), *after[: r.randint(0, len(after))]]
        for _ in range(r.choice([0, 0, 1, 2])):
            tag = r.choice(["div", "div", "main", "section"])
            middle = [f'<{tag} class="{r.choice(WRAPPER_NAMES if r.random() < 0.8 else MISLEADING_NAMES)}" data-keep>' + "".join(middle) + f"</{tag}>"]
        rest = after[len(after) // 2 :] if len(middle) == 1 else [self.junk("footer")]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before + middle + rest)}</body></html>"
