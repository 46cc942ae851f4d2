"""Synthetic labelled training pages: filler text rendered in common web page layouts.

The content model uses only DOM structure, text lengths and tag and class names, never the words
themselves, so it can be trained on synthetic data. Hand-labelled pages can supplement or replace
these pages.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordergate.llm import frames

# Page section -> (semantic HTML5 tag, or div if there is none; commonly used class names).
_PAGE_SECTIONS = {
    "masthead": ("header", "header site-header masthead topbar page-head banner"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget side-column right-rail popular"),
    "footer": ("footer", "footer site-footer page-foot legal copyright"),
    "notice": ("div", "cookie-banner notice consent alert modal gdpr"),
    "advert": ("div", "ad ads advert ad-slot sponsored promo"),
    "related": ("aside", "related share social tags recommended"),
    "signup": ("div", "newsletter subscribe search login"),
    "byline": ("div", "byline post-meta author"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply item"),
    "main": ("main", "main content main-content"),
    "article": ("article", "article post entry story"),
    "title": ("header", "entry-header title-block article-head"),
    "body": ("div", "entry-content post-body article-text text"),
    "wrapper": ("div", "container wrapper row page has-sidebar"),
}
# Non-paragraph article elements, written as parent>child tag paths.
_CONTENT_ELEMENTS = (
    "h2 h2 h3 h4 pre blockquote blockquote>p ul>li ul>li ol>li dl>dd table>tr>td table>tbody>tr>td"
    " table>tr>th figure>figcaption"
).split()
_FILLER = "lorem ipsum dolor sit amet elit sed do eiusmod tempor ut labore et magna aliqua".split()


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` pages, each with its `html` and ground-truth main `text`."""

    def generate_batch(batch: pa.RecordBatch) -> dict:
        pages = [
            _SyntheticPage(f"{seed}/{page_id}") for page_id in batch["id"].to_pylist()
        ]
        html_docs = [page.html() for page in pages]
        return {
            "html": html_docs,
            "text": ["\n\n".join(page.content) for page in pages],
        }

    return frames.map_batches(
        spark.range(num_pages), generate_batch, "html string, text string"
    )


class _SyntheticPage:
    """A random page whose sections use semantic HTML5 tags, class names, or neither."""

    def __init__(self, seed: str):
        self.random = random.Random(seed)
        self.styles = self.random.choice(
            [
                ["tag"],
                ["tag", "class"],
                ["class"],
                ["none"],
                ["tag", "class", "class", "none"],
            ]
        )
        self.content: list[str] = []

    def html(self) -> str:
        article = self.maybe(0.96, self.article)
        main_html = (
            self.maybe(0.2, self.advert) + article + self.maybe(0.4, self.comments)
        )
        main = (
            self.part("main", main_html)
            if self.chance(0.4)
            else self.wrapped(main_html)
        )
        columns = self.some(0.5, self.sidebar, self.advert)
        columns.insert(self.random.randint(0, len(columns)), main)
        if self.chance(0.12):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = self.some(0.6, self.masthead, self.menu, self.notice, self.advert)
        bottom = self.some(0.25, self.signup, self.related, self.notice, self.advert)
        body = "".join(
            [
                *top,
                self.wrapped("".join(columns)),
                *bottom,
                self.maybe(0.9, self.footer),
            ]
        )
        body = (
            f"<form><input>{body}</form>" if self.chance(0.04) else self.wrapped(body)
        )
        return f"<html><body>{body if self.chance(0.96) else article}</body></html>"

    def article(self) -> str:
        level = self.random.choice([1, 1, 1, 1, 2])
        title = self.maybe(
            0.88, lambda: self.kept(f"h{level}", self.line(1, 12, ends=0.3))
        )
        title += self.inset(
            0.3, lambda: self.part("byline", self.line(2, 7, ends=0.2), True)
        )
        block_tag = self.random.choice(["p"] * 7 + ["div", "br"])
        max_words = self.random.choice([12, 40, 90, 90, 200])
        blocks = []
        for _ in range(self.random.choice([1, 1, 2, 3, 4, 5, 7, 10, 20])):
            blocks.append(
                self.kept(block_tag, self.line(1, max_words, ends=0.9), links=0.2)
            )
            blocks[-1] += self.maybe(0.25, self.feature)
            blocks[-1] += self.inset(
                0.1, self.random.choice([self.advert, self.related, self.signup])
            )
        if self.chance(0.15):
            blocks = [
                f"<section>{''.join(blocks[i:i + 2])}</section>"
                for i in range(0, len(blocks), 2)
            ]
        title = self.part("title", title) if self.chance(0.25) else title
        body = (
            self.part("body", "".join(blocks)) if self.chance(0.35) else "".join(blocks)
        )
        trailing_sections = [
            self.inset(0.12, builder)
            for builder in (self.related, self.footer, self.sidebar, self.comments)
        ]
        markup = title + body + "".join(trailing_sections)
        omit_wrapper = self.styles == ["none"] and self.chance(0.2)
        return markup if omit_wrapper else self.part("article", markup)

    def feature(self) -> str:
        """Render a non-paragraph article element, such as a heading, list or table."""
        *parent_tags, leaf_tag = self.random.choice(_CONTENT_ELEMENTS).split(">")
        max_words = self.random.choice([3, 8, 25])
        ends = self.random.choice([0, 0, 1])
        count = self.random.randint(1, 4) if parent_tags else 1
        markup = "".join(
            self.kept(leaf_tag, self.line(1, max_words, ends)) for _ in range(count)
        )
        for tag in reversed(parent_tags):
            markup = f"<{tag}>{markup}</{tag}>"
        return markup

    def masthead(self) -> str:
        tag = self.random.choice(["h1", "div", "h2"])
        name = self.link(1, 3) if self.chance(0.6) else self.line(1, 3)
        slogan = self.maybe(0.4, lambda: self.prose(10))
        return self.part(
            "masthead", f"<{tag}>{name}</{tag}>{slogan}{self.maybe(0.4, self.menu)}"
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        button = self.maybe(0.6, lambda: f"<button>{self.line(1, 2)}</button>")
        return self.part("notice", self.prose(35) + button)

    def advert(self) -> str:
        return self.part(
            "advert", self.prose(30) + self.maybe(0.4, lambda: self.link(1, 5))
        )

    def related(self) -> str:
        return self.part("related", self.heading() + self.links(9))

    def signup(self) -> str:
        label, button = (
            f"<{tag}>{self.line(1, 3)}</{tag}>" for tag in ("label", "button")
        )
        parts = [
            part
            for part in (self.prose(25), label, "<input>", button)
            if self.chance(0.7)
        ]
        form = f"<form>{''.join(parts)}</form>"
        return self.part("signup", form) if self.chance(0.5) else form

    def sidebar(self) -> str:
        widgets = self.some(
            0.7, lambda: self.links(6), lambda: self.prose(60), lambda: self.prose(25)
        )
        return self.part(
            "sidebar", "".join(self.heading() + widget for widget in widgets)
        )

    def footer(self) -> str:
        legal = self.random.choice(["{}", "<p>{}</p>"]).format(
            f"&copy; {self.line(2, 25, ends=0.7)}"
        )
        return self.part(
            "footer", "".join(self.some(0.4, self.menu, lambda: self.prose(50))) + legal
        )

    def comments(self) -> str:
        max_words = self.random.choice([20, 60, 120])
        tag = self.random.choice(["b", "div", "h4"])
        entries = (
            self.part(
                "comment", f"<{tag}>{self.line(1, 4)}</{tag}> {self.prose(max_words)}"
            )
            for _ in range(self.random.choice([1, 2, 3, 5, 12]))
        )
        return self.part(
            "comments", self.heading() + "".join(entries) + self.maybe(0.3, self.signup)
        )

    def part(self, section: str, inner_html: str, force_class: bool = False) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        style = "class" if force_class else self.random.choice(self.styles)
        if style == "tag" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        opaque_class = self.random.choice(
            ["", "".join(self.random.choices("bcdfgxz", k=4))]
        )
        class_name = (
            opaque_class if style == "none" else self.random.choice(classes.split())
        )
        tag = tag if style == "tag" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def inset(self, probability: float, builder) -> str:
        """Render boilerplate inside the article with the given probability.

        Unmarked boilerplate text is indistinguishable from the article, so pages without semantic
        tags or class names only get related links and signup forms.
        """
        if self.styles == ["none"] and builder not in (self.related, self.signup):
            return ""
        old_styles, self.styles = (
            self.styles,
            [s for s in self.styles if s != "none"] or self.styles,
        )
        markup, self.styles = self.maybe(probability, builder), old_styles
        return markup

    def kept(self, tag: str, text: str, links: float = 0) -> str:
        self.content.append(text)
        words = text.split()
        if len(words) > 5 and self.chance(links):
            stop = self.random.randint(2, len(words) // 2)
            text = f'{words[0]} <a href="/">{" ".join(words[1:stop])}</a> {" ".join(words[stop:])}'
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def wrapped(self, inner_html: str) -> str:
        return self.part("wrapper", inner_html) if self.chance(0.4) else inner_html

    def heading(self) -> str:
        tag = f"h{self.random.randint(2, 4)}"
        return self.maybe(0.5, lambda: f"<{tag}>{self.line(1, 4)}</{tag}>")

    def prose(self, max_words: int) -> str:
        return self.random.choice(["{} ", "<p>{}</p>"]).format(
            self.line(2, max_words, ends=0.85)
        )

    def links(self, max_words: int) -> str:
        links = [self.link(1, max_words) for _ in range(self.random.randint(2, 5))]
        if self.chance(0.3):
            return self.random.choice([" ", " | "]).join(links)
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.line(min_words, max_words)}</a>'

    def line(self, min_words: int, max_words: int, ends: float = 0) -> str:
        """Generate filler text with a random prefix, so it is likely unique within the page."""
        words = self.random.choices(
            _FILLER, k=self.random.randint(min_words, max_words) - 1
        )
        return " ".join(
            [f"{self.random.getrandbits(16):x}", *words]
        ) + "." * self.chance(ends)

    def some(self, probability: float, *builders) -> list[str]:
        return [
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(probability)
        ]

    def maybe(self, probability: float, builder) -> str:
        return builder() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
