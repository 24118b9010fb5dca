"""Synthetic training pages (filler text in common layouts) for use without labelled data.

The features ignore the meaning of the text, so the model only has to learn layouts. Pages mark up
their sections with semantic tags, descriptive class names, opaque class names or none of these,
which forces the model to rely on structure when names are missing.
"""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in ol us".split()


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate rows of `html` and ground-truth `main_text`. Deterministic for a given seed."""
    pages = [generate_page(f"{seed}:{index}") for index in range(n_pages)]
    return spark.createDataFrame(pa.table(list(zip(*pages)), ["html", "main_text"]))


def generate_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._uses_tags, self._uses_names = self._maybe(0.55), self._maybe(0.75)
        self._numbers_styles, self._styles_text = self._maybe(0.6), self._maybe(0.25)
        self._is_terse = self._maybe(0.25)
        self._stop = self._one(".", ".", ".", "")
        self.main_text = []

    def page(self) -> str:
        top = self._some(0.5, self._notice, self._masthead, self._menu, self._advert)
        column = self._some(0.2, self._breadcrumbs, self._advert) + self._article()
        column += self._some(
            0.35, self._sharing, self._related, self._comments, self._form
        )
        if self._maybe(0.6):
            column = self._part("main", "main content main-column primary", column)
        sidebar = self._some(0.5, self._sidebar)
        middle = self._wrapped(self._one(sidebar + column, column + sidebar))
        bottom = self._some(0.2, self._advert) + self._some(0.9, self._footer)
        body = self._wrapped(top + middle + bottom + self._some(0.2, self._notice))
        if self._maybe(0.08):
            self.main_text.clear()
            body = self._one(
                self._article, self._body, self._body, lambda: top + bottom
            )()
        elif self._maybe(0.03):
            body = f"<form><input type=hidden>{body}</form>"
        return (
            self._one("<body>", "<body>", '<body class="single has-sidebar">', "")
            + body
        )

    def _article(self) -> str:
        tag = self._one("h1", "h1", "h1", "h1", "h2")
        header = self._kept(tag, self._words(1, 12)) if self._maybe(0.9) else ""
        header += self._some(0.3 * self._uses_names, self._byline)
        if self._maybe(0.25):
            header = self._part("header", "entry-header article-head", header)
        body = self._body()
        if self._maybe(0.4):
            body = self._part("div", "entry-content article-body post-text prose", body)
        footer = self._some(0.15, self._sharing, self._related, self._form)
        footer += self._some(0.15 * self._uses_names, self._comments, self._footer)
        return self._part(
            "article", "post article story entry content", header + body + footer
        )

    def _body(self) -> str:
        if self._maybe(0.15):
            sections = (self._blocks() for _ in range(self._random.randint(2, 4)))
            return "".join(
                self._part("section", "section chapter", part) for part in sections
            )
        return self._blocks()

    def _blocks(self) -> str:
        tag = self._one("p", "p", "p", "p", "p", "div")
        is_styled = self._uses_names or self._numbers_styles
        blocks = [self._paragraph(tag, " class=lead" * self._maybe(0.1))]
        for _ in range(self._one(0, 0, 1, 2, 3, 5, 8, 14, 30)):
            blocks.append(self._some(0.25, self._insert))
            blocks.append(self._some(0.03, self._related, self._form, self._sharing))
            blocks.append(self._some(0.04 * is_styled, self._advert, self._notice))
            blocks.append(self._some(0.03 * self._uses_tags, self._sidebar))
            blocks.append(self._paragraph(tag))
        return "".join(blocks) + self._some(0.2, self._insert)

    def _paragraph(self, tag: str, attrs: str = "") -> str:
        text = (
            self._words(1, 6) if self._is_terse or self._maybe(0.15) else self._prose()
        )
        self.main_text.append(text)
        words = text.split()
        if len(words) > 2 and self._maybe(0.25):
            i = self._random.randrange(len(words))
            n = self._random.randint(1, len(words) // 2)
            words[i : i + min(n, 6)] = [
                f"<a href=/>{' '.join(words[i : i + min(n, 6)])}</a>"
            ]
        return f"<{tag}{attrs or ' class=para' * self._styles_text}>{' '.join(words)}</{tag}>"

    def _insert(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            count = self._random.randint(1, 5)
            return "".join(
                self._kept(tag, self._words(1, max_words)) for _ in range(count)
            )

        return self._one(
            lambda: self._kept(self._one("h2", "h3"), self._words(1, 9)),
            lambda: self._kept(self._one("h2", "h3"), self._words(1, 9)),
            lambda: f"<ul>{render_items('li', self._one(6, 40))}</ul>",
            lambda: f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 6)}</tr></table>",
            lambda: f"<blockquote>{self._paragraph('p')}</blockquote>",
            lambda: f"<div>{self._paragraph('p')}</div>",
            lambda: self._paragraph("div"),
            lambda: self._paragraph(self._one("div", "blockquote", "pre")),
            lambda: f"<figure><img>{self._kept('figcaption', self._words(2, 14))}</figure>",
        )()

    def _masthead(self) -> str:
        template = self._one(
            "<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<a href=/>{}</a>"
        )
        content = template.format(self._words(1, 3))
        content += self._some(0.4, self._line, self._menu, self._form)
        return self._part("header", "header site-header masthead top", content)

    def _menu(self) -> str:
        return self._part("nav", "nav menu navbar main-menu navigation", self._links(2))

    def _breadcrumbs(self) -> str:
        return self._part("nav", "breadcrumbs", self._links(2) + self._words(1, 3))

    def _sharing(self) -> str:
        return self._part(
            "div", "share social-links tags post-tags pagination", self._links(1)
        )

    def _related(self) -> str:
        content = self._some(0.7, self._heading) + self._links(9)
        return self._part("aside", "related related-posts recommended popular", content)

    def _byline(self) -> str:
        tag = self._one("p", "div", "span")
        class_name = self._one("byline", "post-meta", "author")
        return f"<{tag} class={class_name}>{self._words(2, 7)}</{tag}>"

    def _advert(self) -> str:
        content = self._one("{}", "{}", "<p>{}</p>", "<a href=/>{}</a>").format(
            self._blurb()
        )
        if self._maybe(0.5):
            return f"<div class={self._one('ad', 'promo')}>{content}</div>"
        return self._part("div", "ad advert ad-slot sponsored-content banner", content)

    def _notice(self) -> str:
        content = self._one("{}", "<p>{}</p>").format(self._blurb())
        content += self._one(
            "", "<button>x</button>", f" <a href=/>{self._words(1, 2)}</a>"
        )
        return self._part("div", "cookie-notice consent alert modal", content)

    def _form(self) -> str:
        return f"<form>{self._some(0.5, self._heading, self._line)}<input><button>x</button></form>"

    def _sidebar(self) -> str:
        def render_widget() -> str:
            content = self._some(0.7, self._heading) + self._one(
                self._line(), self._links(6)
            )
            return self._part(
                self._one("section", "article"), "widget box text-widget", content
            )

        content = self._one(
            render_widget() + self._some(0.5, render_widget, render_widget),
            self._line(),
        )
        return self._part("aside", "sidebar side-column right-rail", content)

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._one(
                "<div><a href=/>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""
            )
            text = "".join(f"<p>{self._prose()}</p>" for _ in range(self._one(1, 1, 2)))
            text = self._one(text, self._part("div", "comment-body content text", text))
            content = author.format(self._words(1, 3)) + text
            return self._part(
                self._one("article", "div", "li"), "comment reply item", content
            )

        thread = "".join(render_comment() for _ in range(self._one(1, 2, 3, 7)))
        content = self._some(0.7, self._heading) + thread + self._some(0.4, self._form)
        return self._part("section", "comments comment-list discussion", content)

    def _footer(self) -> str:
        content = self._some(0.5, lambda: self._links(3)) + self._one(
            self._line(), self._blurb()
        )
        return self._part("footer", "footer site-footer legal", content)

    def _links(self, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [f"<a href=/>{self._words(1, max_words)}</a>" for _ in range(count)]
        return self._one(
            f"<ul><li>{'<li>'.join(links)}</ul>", self._one(" | ", " ").join(links)
        )

    def _part(self, tag: str, classes: str, content: str) -> str:
        tag = tag if self._uses_tags else "div"
        if self._uses_names and self._maybe(0.93):
            return f"<{tag} class={self._one(*classes.split())}>{content}</{tag}>"
        attrs = f" class=c{zlib.crc32(classes.encode())}" * (
            self._uses_names or self._numbers_styles
        )
        return f"<{tag}{attrs}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        for _ in range(self._one(0, 0, 0, 1, 1, 3)):
            content = self._part(
                "div", "wrapper container row site-content with-sidebar", content
            )
        return f"<table><tr><td>{content}</table>" if self._maybe(0.04) else content

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _line(self) -> str:
        return f"<p>{self._blurb()}</p>"

    def _blurb(self) -> str:
        return (
            self._prose()
            if self._maybe(0.3)
            else self._words(2, 16) + self._one(".", "")
        )

    def _prose(self) -> str:
        return " ".join(
            self._words(3, 18) + self._stop for _ in range(self._one(1, 2, 3, 4, 9))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n = self._random.randint(min_words, max_words)
        syllables = (
            self._random.choices(_SYLLABLES, k=n) for _ in range(self._one(2, 3, 3))
        )
        return " ".join(map("".join, zip(*syllables)))

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._maybe(probability))

    def _one(self, *options):
        return self._random.choice(options)

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability
