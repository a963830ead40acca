"""Synthetic labelled pages in common web layouts, for bootstrapping a content extraction model.

Pages are generated from rules and filled with placeholder text; the model learns only from their
structure. Markup ranges from semantic HTML through `div` elements with descriptive classes to
blocks without class names. Hand-labelled pages can supplement or replace them.
"""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic HTML tag and common CSS class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs"),
    "sidebar": ("aside", "sidebar widget-area side-content right-rail"),
    "footer": ("footer", "footer site-footer legal copyright"),
    "form": ("form", "newsletter signup-box search"),
    "notice": ("div", "cookie-notice consent alert disclaimer"),
    "advert": ("div", "ad advert sponsored-content promo text-ad"),
    "related": ("aside", "related related-posts share tags"),
    "comments": ("section", "comments discussion post-comments responses"),
    "comment": ("article", "comment reply comment-body"),
    "main": ("main", "main content page-content"),
    "article": ("article", "post entry story article"),
    "heading": ("header", "entry-header post-title headline"),
    "byline": ("footer", "byline post-meta"),
    "body": ("div", "entry-content article-body text"),
    "wrapper": ("div", "wrapper container row layout has-sidebar"),
}
_SEMANTIC = "semantic"
_NAMED = "named"
_BARE = "bare"


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """A column `html` of `count` labelled pages."""
    pages = ((generate_page(f"{seed}/{index}"),) for index in range(num_pages))
    return create_literal_df(spark, pages, "html STRING")


def generate_page(seed: str) -> str:
    """Generate one labelled page deterministically from `seed`."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._style = self._random.choice((_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _BARE))

    def page(self) -> str:
        content = self._some(0.95 if self._style != _BARE else 1, self._article)
        content += self._some(0.3, self._advert, self._related, self._comments)
        if self._chance(0.5):
            content = self._part(
                "main", self._some(0.15, self._menu, self._advert) + content
            )
        columns = [
            content,
            self._some(0.5, self._sidebar),
            self._some(0.2, self._comments),
        ]
        if self._chance(0.4):
            columns[:2] = columns[1], columns[0]
        content = "".join(columns)
        if self._chance(0.1):
            blurb = self._some(0.5, lambda: self._words(1, 6))
            menu = f'<td {LABEL_ATTRIBUTE}="false">{self._links(2)}{blurb}</td>'
            cells = "".join(f"<td>{column}</td>" for column in columns)
            content = f"<table><tr>{menu}{cells}</tr></table>"
        elif self._chance(0.4):
            content = self._part("wrapper", content)
        top = self._some(0.55, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.25, self._form, self._notice) + self._some(
            0.85, self._footer
        )
        body = top + content + bottom
        if self._chance(0.3):
            body = (
                f"<form>{body}</form>"
                if self._chance(0.15)
                else self._part("wrapper", body)
            )
        return f'<html {LABEL_ATTRIBUTE}="true"><body>{body}</body></html>'

    def _article(self) -> str:
        is_brief = self._style != _BARE and self._chance(0.25)
        blocks = [self._paragraph(1, 12)] if is_brief else self._blocks()
        body = "".join(blocks)
        if self._chance(0.35):
            body = self._part("body", body)
        level = self._random.choice("11112")
        title = (
            f"<h{level}>{self._words(1, 12)}</h{level}>" if self._chance(0.9) else ""
        )
        if self._chance(0.25):
            title = self._part("heading", title + self._asides(0.5, self._byline))
        footer = self._asides(
            0.15, self._byline, self._related, self._form, self._comments
        )
        if self._style != _BARE and not is_brief and self._chance(0.15):
            return title + body + footer
        return self._part("article", title + body + footer)

    def _blocks(self) -> list[str]:
        tag = self._random.choices(("p", "div", "span"), (15, 4, 1))[0]
        builders = (
            lambda: self._paragraph(15, 90, tag),
            lambda: self._paragraph(1, 10, tag),
            lambda: f"<h2>{self._words(1, 8)}</h2>",
            lambda: f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._prose(2, 15)}</li>')}</ul>",
            lambda: f"<blockquote>{self._paragraph(5, 40)}</blockquote>",
            lambda: f"<table>{self._repeat(1, 3, self._table_row)}</table>",
            lambda: f"<section><h2>{self._words(1, 8)}</h2>{self._paragraphs(1, 4, 90)}</section>",
            lambda: self._wrapped(self._paragraphs(1, 4, 90)),
            lambda: self._asides(
                0.35, self._advert, self._sidebar, self._notice, self._form
            ),
            self._related,
        )
        weights = (20, 8, 3, 2, 1, 1, 2, 3, 3, 1)
        selected = self._random.choices(
            builders, weights, k=self._random.randint(1, 10)
        )
        return [self._paragraph(25, 90, tag), *(builder() for builder in selected)]

    def _wrapped(self, inner_html: str) -> str:
        for tag in self._random.choices(
            ("div", "section"), k=self._random.randint(1, 3)
        ):
            inner_html = f"<{tag}>{inner_html}</{tag}>"
        return inner_html

    def _table_row(self) -> str:
        return f"<tr>{self._repeat(2, 3, lambda: f'<td>{self._words(1, 4)}</td>')}</tr>"

    def _header(self) -> str:
        site_name = self._random.choice(("<h1>{}</h1>", "<div>{}</div>", "{}")).format(
            self._link(1, 3) if self._chance(0.7) else self._words(1, 3)
        )
        return self._furniture(
            "header", site_name + self._some(0.5, self._menu, self._slogan)
        )

    def _slogan(self) -> str:
        return self._paragraph(3, 10)

    def _menu(self) -> str:
        return self._furniture("menu", self._links(2))

    def _related(self) -> str:
        return self._furniture(
            "related", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}"
        )

    def _sidebar(self) -> str:
        blurb = self._paragraphs(0, 2, 70)
        links = self._links(6) if self._chance(0.7) else self._words(1, 20)
        return self._furniture("sidebar", f"<h3>{self._words(1, 3)}</h3>{blurb}{links}")

    def _footer(self) -> str:
        return self._furniture(
            "footer", self._blurb() + self._some(0.5, lambda: self._links(2))
        )

    def _notice(self) -> str:
        return self._furniture(
            "notice", self._blurb() + self._some(0.5, lambda: self._link(1, 3))
        )

    def _advert(self) -> str:
        return self._furniture(
            "advert", self._link(3, 12) if self._chance(0.3) else self._blurb()
        )

    def _byline(self) -> str:
        return self._furniture("byline", self._prose(2, 8))

    def _form(self) -> str:
        return self._furniture(
            "form", f"{self._blurb()}<label>{self._words(1, 3)}</label><input>"
        )

    def _comments(self) -> str:
        def build_author() -> str:
            return f"<div>{self._link(1, 2) if self._chance(0.5) else self._words(1, 5)}</div>"

        def build_comment() -> str:
            text = self._paragraphs(1, 2, 90)
            return self._furniture("comment", self._some(0.7, build_author) + text)

        comments = (
            self._repeat(1, 4, build_comment)
            if self._chance(0.8)
            else self._paragraphs(1, 3, 30)
        )
        return self._furniture("comments", f"<h3>{self._words(1, 3)}</h3>{comments}")

    def _asides(self, probability: float, *builders: Callable[[], str]) -> str:
        """Generate in-article boilerplate only if tags or classes can distinguish it from text."""
        return "" if self._style == _BARE else self._some(probability, *builders)

    def _furniture(self, section: str, inner_html: str) -> str:
        return self._part(section, inner_html, f' {LABEL_ATTRIBUTE}="false"')

    def _part(self, section: str, inner_html: str, label_attr: str = "") -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style != _SEMANTIC or self._chance(0.15):
            tag = "div"
        needs_class = tag in ("div", "section") or self._chance(0.25)
        class_name = (
            self._random.choice(class_names.split())
            if needs_class and self._style != _BARE
            else ""
        )
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def _blurb(self) -> str:
        return self._prose(1, 50) if self._chance(0.5) else self._paragraphs(1, 2, 50)

    def _links(self, max_words: int) -> str:
        if self._chance(0.4):
            separator = self._random.choice((" ", " | "))
            return self._repeat(3, 6, lambda: self._link(1, max_words) + separator)
        return f"<ul>{self._repeat(3, 6, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"

    def _paragraphs(self, min_count: int, max_count: int, max_words: int) -> str:
        return self._repeat(min_count, max_count, lambda: self._paragraph(4, max_words))

    def _paragraph(self, min_words: int, max_words: int, tag: str = "p") -> str:
        return f"<{tag}>{self._prose(min_words, max_words)}</{tag}>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words)} {self._some(0.2, lambda: self._link(1, 6))}."

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self._random.randint(min_words, max_words))

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
