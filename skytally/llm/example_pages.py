"""Synthetic training pages for the content model, for when no hand-labelled data is available.

Pages fill common site layouts with placeholder words, using HTML5 elements, descriptive class
names or neither. Because they are generated, the ground-truth article text is known.
"""

import random
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.html_features import ARTICLE_NAMES, PART_NAMES
from skytally.operators.layout import create_small_dataframe

_CLASS_NAMES_BY_PART = {part: words.split() for part, words in PART_NAMES.items()} | {
    "article": ARTICLE_NAMES,
    "frame": [
        "page",
        "wrapper",
        "container",
        "row",
        "main",
        "content",
        "content-sidebar-wrap",
    ],
}
_TAGS_BY_PART = {
    "article": ["article", "article", "main", "section"],
    "frame": ["main", "div", "div", "section"],
    "comments": ["section"],
    "advert": ["aside", "div", "div"],
    "form": ["form"],
    "links": ["aside", "nav", "section"],
    "menu": ["nav"],
    "sidebar": ["aside"],
    "footer": ["footer"],
    "header": ["header"],
}
_BOILERPLATE_PHRASES = {
    "advert": ["Advertisement", "Sponsored"],
    "notice": ["We use cookies.", "Log in to go on."],
    "form": ["Subscribe to the newsletter", "Leave a reply"],
    "links": ["Related", "Share this", "Read more"],
    "footer": ["© 2020", "All rights reserved."],
    "comments": ["Comments", "3 comments"],
    "byline": ["By", "Posted by"],
}


def generate_example_pages(
    spark: SparkSession, count: int = 2000, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages, with the markup in ``html`` and the article in ``text``."""
    pages = map(compose_page, range(first_seed, first_seed + count))
    return create_small_dataframe(spark, pages, "html STRING, text STRING")


def compose_page(seed: int) -> tuple[str, str]:
    """Return one page's HTML and its article text, one block per line."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.article_blocks)


class _SyntheticSite:
    """Page generator for a synthetic site with randomly chosen markup conventions."""

    def __init__(self, seed: int) -> None:
        self._random = rng = random.Random(seed)
        self._pick = rng.choice
        self._semantic, self._named = self._pick([0, 0, 0.6, 1, 1]), self._pick(
            [0, 0, 0.7, 1, 1]
        )
        self._paragraph_tag = self._pick(["p"] * 8 + ["div", "br"])
        self._paragraph_class = self._pick(["", "", self._opaque_class()])
        self._paragraph_boxes = [
            self._opaque_class() for _ in range(self._pick([0] * 12 + [1, 2]))
        ]
        self._wordiness = self._pick([3, 8, 25, 25, 60, 60, 60, 120, 400])
        self._topical = self._pick([0.03] * 18 + [0.4, 0.9])
        self._vocabulary = [
            string.ascii_lowercase[: rng.randint(2, 9)] for _ in range(20)
        ]
        self.article_blocks = []

    def page(self) -> str:
        if self._chance(0.05):
            return self._framed(self._pick([self._paragraph, self._section])())
        headline = self._misleading(self._words(1, 10))
        site_name = self._words(1, 2).title()
        headline += self._pick(["", "", "", "?"])
        banner, article = (
            self._banner_and_article(headline) if self._chance(0.95) else ("", "")
        )
        after_article = self._maybe(0.3, self._teasers), self._maybe(
            0.5 * bool(article), self._comments
        )
        parts = [self._maybe(0.3, self._advert), article, *after_article]
        if self._chance(0.08):
            parts = [_tag("div", part, "box") for part in parts if part]
        main_column = self._framed("".join(parts))
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self._pick([0, 0, 1, 1, 2]))),
        ]
        self._random.shuffle(columns)
        top = [
            self._maybe(0.6, lambda: self._header(site_name)),
            self._maybe(0.7, self._menu),
        ]
        bottom = [self._maybe(0.2, self._form), self._maybe(0.85, self._footer)]
        for render in (self._notice, self._advert):
            self._pick([top, bottom]).insert(
                self._random.randrange(3), self._maybe(0.4, render)
            )
        body = self._framed(self._laid_out([*top, banner], columns, bottom))
        title = self._pick([headline, f"{headline} | {site_name}", site_name, ""])
        return _tag("title", title) + (
            _tag("form", body) if self._chance(0.03) else body
        )

    def _laid_out(self, top: list[str], columns: list[str], bottom: list[str]) -> str:
        if self._semantic or self._chance(0.7):
            return "".join([*top, self._framed("".join(columns)), *bottom])
        if self._chance(0.5):
            return "".join([*top, _render_table([columns]), *bottom])
        top = [self._maybe(0.5, lambda: self._words(1, 5)), *top]
        return _render_table(
            [*zip(filter(None, top)), columns, *zip(filter(None, bottom))]
        )

    def _banner_and_article(self, headline: str) -> tuple[str, str]:
        """Return (banner, article). The banner is empty unless the headline is above all columns."""
        heading_tag = self._pick(["h1"] * 7 + ["h2", None])
        header = _tag(heading_tag, self._content(headline)) if heading_tag else ""
        header += self._maybe(0.25, self._byline)
        if heading_tag and self._chance(0.25):
            header = self._part("header", header)
        if heading_tag == "h1" and self._chance(0.12):
            return _tag("div", header, self._opaque_class()), self._article("")
        return "", (
            self._divided_article(header)
            if self._chance(0.08)
            else self._article(header)
        )

    def _divided_article(self, header: str) -> str:
        """Render an article as same-class divs separated by boilerplate, with no wrapper element."""
        classes = self._class_for("article") or "box"
        sections = [
            _tag("div", prefix + self._section(), classes) for prefix in (header, "")
        ]
        return self._pick(
            [self._advert, self._advert, self._link_list, self._form]
        )().join(sections)

    def _article(self, header: str) -> str:
        sections = [self._section() for _ in range(self._pick([1, 1, 1, 1, 2, 3]))]
        if len(sections) > 1 or self._chance(0.3):
            tag = self._pick(["div", "section"])
            classes = self._class_for("article")
            sections = [_tag(tag, section, classes) for section in sections]
        body = "".join(
            section + self._maybe(0.15, self._advert) for section in sections
        )
        extra_renderers = (self._link_list, self._footer, self._comments, self._form)
        article = (
            header
            + body
            + "".join(self._maybe(0.12, render) for render in extra_renderers)
        )
        return self._part("article", article) if self._chance(0.9) else article

    def _section(self) -> str:
        renderers = [self._paragraph] * 12 + [
            self._subheading,
            self._list,
            self._quote,
            self._table,
        ]
        renderers += self._pick(
            [[], [self._advert, self._link_list], [self._notice, self._sidebar]]
        )
        num_extra_blocks = self._pick([0, 1, 2, 4, 6, 12])
        return self._paragraph() + "".join(
            self._pick(renderers)() for _ in range(num_extra_blocks)
        )

    def _paragraph(self) -> str:
        text = self._misleading(
            self._prose() if self._chance(0.85) else self._words(1, 6)
        )
        link_length = int(
            len(self._content(text)) * self._pick([0] * 12 + [0.1, 0.2, 0.4, 0.6])
        )
        text = _render_link(text[:link_length]) + text[link_length:]
        if self._paragraph_tag == "br":
            return f"<br>{text}<br>"
        classes = self._opaque_class() if self._chance(0.05) else self._paragraph_class
        paragraph = _tag(self._paragraph_tag, text, classes)
        for wrapper_class in self._paragraph_boxes:
            paragraph = _tag("div", paragraph, wrapper_class)
        return paragraph

    def _subheading(self) -> str:
        heading = _tag(self._pick(["h2", "h3", "h4"]), self._short_content())
        if self._chance(0.7):
            return heading + self._paragraph()
        tag = self._pick(["section", "div"])
        classes = self._pick(["", "section"])
        return _tag(tag, heading + self._some(self._paragraph), classes)

    def _list(self) -> str:
        list_tag, *child_tags = self._pick(
            [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dt", "dd")]
        )
        item_tags = child_tags * self._random.randint(2, 5)
        return _tag(
            list_tag, "".join(_tag(tag, self._short_content(14)) for tag in item_tags)
        )

    def _quote(self) -> str:
        quoted = self._content(self._prose())
        for tag in self._pick(
            ["blockquote", "p blockquote", "pre", "figcaption figure"]
        ).split():
            quoted = _tag(tag, quoted)
        return quoted

    def _table(self) -> str:
        def render_row(cell_tag: str) -> str:
            return _tag(
                "tr", self._some(lambda: _tag(cell_tag, self._short_content(3)))
            )

        body = render_row("th") + render_row("td") + render_row("td")
        return _tag("table", self._pick([body, _tag("tbody", body)]))

    def _header(self, site_name: str) -> str:
        title = _tag(
            self._pick(["div", "div", "h1"]),
            self._pick([site_name, _render_link(site_name)]),
        )
        slogan = self._maybe(0.4, lambda: _tag("p", self._sentence()))
        return self._part("header", title + slogan + self._maybe(0.4, self._menu))

    def _menu(self) -> str:
        return self._part_or_bare("menu", self._links(2))

    def _link_list(self) -> str:
        return self._part("links", self._caption("links") + self._links(9))

    def _teasers(self) -> str:
        classes = self._opaque_class()

        def render_teaser() -> str:
            inner_html = _tag("h3", _render_link(self._words(3, 9))) + _tag(
                "p", self._sentence()
            )
            return _tag(
                "article" if self._semantic == 1 else "div", inner_html, classes
            )

        return self._part("links", self._caption("links") + self._some(render_teaser))

    def _sidebar(self) -> str:
        renderers = [
            self._link_list,
            self._teasers,
            self._advert,
            lambda: _tag("p", self._prose()),
        ]
        return self._part(
            "sidebar", self._caption("links") + self._some(self._pick(renderers), 2)
        )

    def _advert(self) -> str:
        text = self._pick([self._sentence, self._sentence, self._prose])()
        inner_html = self._pick(
            [
                text,
                _render_link(text),
                _tag("p", text) + _render_link(self._words(1, 3)),
            ]
        )
        return self._part(
            "advert", self._maybe(0.5, lambda: self._caption("advert")) + inner_html
        )

    def _notice(self) -> str:
        text = f"{self._phrase('notice')} {self._sentence()}"
        button = self._pick(["", _tag("button", "OK"), _render_link("OK")])
        return self._part("notice", self._pick([text, _tag("p", text)]) + button)

    def _form(self) -> str:
        fields = (
            _tag("p", self._sentence()) + _tag("label", "Name") + _tag("button", "Send")
        )
        return self._part("form", self._caption("form") + fields)

    def _byline(self) -> str:
        return self._part("byline", f"{self._phrase('byline')} {self._words(2, 4)}")

    def _footer(self) -> str:
        text = f"{self._phrase('footer')} {self._pick([self._sentence, self._prose])()}"
        links = self._maybe(0.5, lambda: self._links(2))
        variants = [text, _tag("p", text)] * 2 + [
            _tag("address", text),
            _tag("ul", _tag("li", text)),
        ]
        return self._part_or_bare("footer", links + self._pick(variants))

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        classes = self._class_for("comments")
        has_author = self._chance(0.75)
        has_reply_link = self._chance(0.4)

        def render_comment() -> str:
            author = (
                _tag("div", self._pick([_render_link, str])(self._words(1, 3)))
                * has_author
            )
            text = self._some(lambda: _tag("p", self._prose()), 2)
            return _tag(
                tag, author + text + _render_link("Reply") * has_reply_link, classes
            )

        thread = self._some(render_comment, 6)
        thread = _tag("ol", thread) if tag == "li" else thread
        return self._part("comments", self._caption("comments") + thread)

    def _links(self, max_words: int) -> str:
        links = [
            _render_link(self._words(1, max_words))
            for _ in range(self._random.randint(2, 7))
        ]
        list_html = _tag("ul", "".join(_tag("li", link) for link in links))
        return self._pick(
            [list_html, list_html, " | ".join(links), _tag("p", " ".join(links))]
        )

    def _framed(self, inner_html: str) -> str:
        return self._part("frame", inner_html) if self._chance(0.4) else inner_html

    def _part_or_bare(self, part: str, inner_html: str) -> str:
        return (
            f"<hr>{inner_html}<hr>"
            if self._chance(0.12)
            else self._part(part, inner_html)
        )

    def _part(self, part: str, inner_html: str) -> str:
        tag = (
            self._pick(_TAGS_BY_PART.get(part, ["div"]))
            if self._chance(self._semantic)
            else "div"
        )
        if self._named == 1 and "<" not in inner_html:
            tag = self._pick([tag, tag, "p", "span"])
        return _tag(tag, inner_html, self._class_for(part))

    def _class_for(self, part: str) -> str:
        if not self._chance(self._named):
            return self._opaque_class()
        return (
            f"{self._pick(_CLASS_NAMES_BY_PART[part])} {self._opaque_class()}".strip()
        )

    def _opaque_class(self) -> str:
        return self._pick(["", f"x{self._random.randrange(40)}"])

    def _caption(self, part: str) -> str:
        return self._maybe(
            0.6, lambda: _tag(self._pick(["h2", "h3", "div"]), self._phrase(part))
        )

    def _phrase(self, part: str) -> str:
        return self._pick(
            [*_BOILERPLATE_PHRASES[part], self._words(1, 3), self._words(1, 3)]
        )

    def _misleading(self, text: str) -> str:
        """Randomly prepend a boilerplate phrase, since real articles can cover the same topics."""
        phrase = self._phrase(self._pick(list(_BOILERPLATE_PHRASES)))
        return f"{phrase} {text}" if self._chance(self._topical) else text

    def _short_content(self, max_words: int = 7) -> str:
        return self._content(self._words(1, max_words))

    def _content(self, text: str) -> str:
        self.article_blocks.append(text)
        return text

    def _prose(self) -> str:
        return self._words(1, 2 * self._wordiness) + self._pick(["."] * 9 + [""])

    def _sentence(self) -> str:
        return self._words(3, 22) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._vocabulary, k=self._random.randint(min_words, max_words)
            )
        )

    def _some(self, render: Callable[[], str], max_count: int = 4) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _tag(tag: str, inner_html: str, classes: str = "") -> str:
    return (
        f'<{tag} class="{classes}">{inner_html}</{tag}>'
        if classes
        else f"<{tag}>{inner_html}</{tag}>"
    )


def _render_table(rows: Sequence[Sequence[str]]) -> str:
    cells = ("".join(_tag("td", cell) for cell in row) for row in rows)
    return _tag("table", "".join(_tag("tr", row) for row in cells))


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>' if text else ""
