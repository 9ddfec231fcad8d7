"""Generate synthetic pages in varied layouts from corpus words, as extra labeller training data.

A sample of real pages may cover only a few templates and contain no comments or sidebars at all.
"""

from __future__ import annotations

import html
from collections.abc import Callable, Sequence
from random import Random

# Common boilerplate phrases for each role.
PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Next",
        "Back",
        "Skip to content",
    ],
    "header": ["Welcome to our site", "Posted by admin", "Updated 5 min read"],
    "footer": [
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Tags:",
        "Powered by",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "Read more",
        "Share this",
        "Follow us",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "By using this site you agree",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save"],
    "form": ["Subscribe to our newsletter", "Your email", "Search", "Sign up"],
    "comments": [
        "Comments",
        "Reply",
        "says:",
        "wrote:",
        "Leave a comment",
        "2 days ago",
    ],
}


class SyntheticPageGenerator:
    """Generates random HTML pages in which every section is annotated with its role."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng

    def page(self) -> str:
        above = self._some(notice=0.3, header=0.5, menu=0.8, advert=0.3)
        before = self._some(menu=0.2, sidebar=0.25, advert=0.2, notice=0.05)
        after = self._some(sidebar=0.5, comments=0.5, advert=0.2, form=0.3)
        below = self._some(footer=0.85, notice=0.15, menu=0.15)
        layout = self._random.random()
        if layout > 0.9:
            rows = (
                [above],
                [before, _wrap_in_div("article", self._article()), after],
                [below],
            )
            cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
            return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"
        if layout < 0.2:
            return self._wrapped(
                above + before + _wrap_in_div("main", self._article()) + after + below
            )
        middle = before + _wrap_in_div("article", self._article()) + after
        middle = _wrap_in_div("main", middle) if layout < 0.5 else self._wrapped(middle)
        return self._wrapped(above + middle + below)

    def _article(self) -> str:
        rng = self._random
        headline = f"<h1>{self._text(2, 12)}</h1>" if rng.random() < 0.85 else ""
        if rng.random() < 0.15:
            headline = _wrap_in_div(
                "header", headline + self._times(0, 1, lambda: self._line("header"))
            )
        tag = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        body = self._times(1, rng.choice([2, 6, 16]), lambda: self._passage(tag))
        body = (
            self._paragraph(tag) + body if rng.random() < 0.9 else self._paragraph(tag)
        )
        ending = self._some(footer=0.2, sidebar=0.15, comments=0.1)
        return (
            headline + (f"<div>{body}</div>" if rng.random() < 0.25 else body) + ending
        )

    def _paragraph(self, tag: str) -> str:
        text = self._text(1, self._random.choice([8, 60, 150, 150]))
        if self._random.random() < 0.15:
            text += f" {self._link(self._text(1, 4))} {self._text(3, 30)}"
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _passage(self, tag: str) -> str:
        def make_items(item_tag: str, max_words: int) -> str:
            return self._times(
                2, 4, lambda: f"<{item_tag}>{self._text(1, max_words)}</{item_tag}>"
            )

        rng = self._random
        heading_tag = rng.choice(["h2", "h3", "h4"])
        list_tag = rng.choice(["ul", "ol"])
        builders = [
            lambda: f"<{heading_tag}>{self._text(1, 8)}</{heading_tag}>{self._paragraph(tag)}",
            lambda: f"<section><h2>{self._text(1, 8)}</h2>{self._paragraph(tag)}</section>",
            lambda: f"<{list_tag}>{make_items('li', 25)}</{list_tag}>",
            lambda: f"<dl>{make_items('dd', 25)}</dl>",
            lambda: f"<table><tr>{make_items('td', 5)}</tr><tr>{make_items('td', 5)}</tr></table>",
            lambda: f"<blockquote>{self._paragraph(self._random.choice(['p', 'br']))}</blockquote>",
            lambda: f"<figure><figcaption>{self._text(3, 15)}</figcaption></figure>",
            lambda: self._paragraph("pre"),
            lambda: self._wrapped(self._paragraph(tag)),
            lambda: self._some(advert=0.6, form=0.2, sidebar=0.3, notice=0.1, menu=0.1),
            lambda: self._some(advert=0.3, form=0.3, sidebar=0.3, notice=0.2, menu=0.2),
        ]
        return self._paragraph(tag) if rng.random() < 0.7 else rng.choice(builders)()

    def _some(self, **role_probs: float) -> str:
        roles = [
            role for role, prob in role_probs.items() if self._random.random() < prob
        ]
        self._random.shuffle(roles)
        return "".join(
            _wrap_in_div(role, self._wrapped(self._furniture(role))) for role in roles
        )

    def _furniture(self, role: str) -> str:
        rng = self._random
        title_tag = rng.choice(["h2", "h3", "h4"])
        title = self._times(
            0, 1, lambda: f"<{title_tag}>{self._phrase(role, 4)}</{title_tag}>"
        )
        if role == "comments":
            tag = rng.choice(["div", "li", "article"])

            def make_comment() -> str:
                author = self._times(
                    0, 1, lambda: f"<div>{self._phrase(role, 3)}</div>"
                )
                return f"<{tag}>{author}{self._paragraph(rng.choice(['p', 'p', 'br']))}</{tag}>"

            return title + self._times(1, 5, make_comment)
        if role == "menu" or (
            role in ("sidebar", "footer", "header") and rng.random() < 0.4
        ):
            return title * (role == "sidebar") + self._links(role)
        return title * (role in ("sidebar", "form")) + self._times(
            1, 2, lambda: self._line(role)
        )

    def _links(self, role: str) -> str:
        max_words = 2 if role == "menu" else 9
        if self._random.random() < 0.3:
            return self._times(
                2, 6, lambda: self._link(self._phrase(role, max_words)) + " "
            )
        items = self._times(
            2, 7, lambda: f"<li>{self._link(self._phrase(role, max_words))}</li>"
        )
        return f"<ul>{items}</ul>"

    def _line(self, role: str) -> str:
        text = self._phrase(role, self._random.choice([8, 20, 20, 90]))
        return self._random.choice(
            [f"<p>{text}</p>", f"<div>{text}</div>", f"{text}<br>"]
        )

    def _phrase(self, role: str, max_words: int) -> str:
        boilerplate = self._random.choice(PHRASES[role])
        sampled = self._text(1, max_words)
        return self._random.choice(
            [boilerplate, f"{boilerplate} {sampled}", sampled, sampled]
        )

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        is_sentence = self._random.random() < (0.9 if max_words > 7 else 0.3)
        return html.escape(" ".join(words).rstrip(".") + "." * is_sentence)

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _times(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _wrapped(self, content: str) -> str:
        depth = self._random.choice([0, 0, 0, 1, 1, 2, 3])
        return "<div>" * depth + content + "</div>" * depth


def _wrap_in_div(role: str, content: str) -> str:
    return f'<div class="{role}">{content}</div>'
