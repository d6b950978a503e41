"""Generate a small labelled dataset of synthetic pages from common website components.

The text is filler, since the classifier uses only counts and markup. Each component is rendered
with a semantic tag, a descriptive class or ID, or a plain ``div``, so the tree learns to use markup
hints when present and fall back on word counts and link densities otherwise. Articles may be
nested in sections or appear without a wrapper element.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from barlens.sources.workspace import create_small_df

EXAMPLE_PAGES = 1000


def generate_example_pages(
    spark: SparkSession, num_pages: int = EXAMPLE_PAGES, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages as rows of ``html`` and the expected main ``text``."""
    rows = (
        _PageGenerator(random.Random(f"{seed}/{i}")).labelled()
        for i in range(num_pages)
    )
    return create_small_df(spark, rows, "html string, text string")


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._draw = rng
        self._serial = count()
        self._main = []
        self._hinted_share = rng.choice((0.0, 0.7, 1.0, 1.0))
        self._is_flat = self._chance(0.2)

    def labelled(self) -> tuple[str, str]:
        before = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._sidebar
        )
        content = self._article() + self._some(self._related, self._comments)
        if self._chance(0.4):
            content = self._part("main", "content", content)
        after = self._some(
            self._sidebar, self._advert, self._form, self._footer, self._notice
        )
        return f"<html><body>{before}{content}{after}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        title = self._main_block("h1", 1, 14) if self._chance(0.9) else ""
        if self._chance(0.25):
            title = self._part(
                "header", "entry-header", f"{title}<p>{self._link(2, 3)}</p>"
            )
        body = self._passage()
        if self._chance(0.2):
            body += self._several(
                lambda: f"<div>{self._section()}{self._passage()}</div>", 1, 2
            )
        if self._chance(0.3):
            body = self._part("section", "entry-content", body)
        return (
            title + body
            if self._is_flat
            else self._part("article", "post", title + body)
        )

    def _passage(self) -> str:
        weights = {
            self._paragraph: 24,
            self._remark: 8,
            self._section: 3,
            self._items: 2,
        }
        weights |= {self._quote: 1, self._table: 1, self._inset: 2, self._related: 1}
        builders = self._draw.choices(
            list(weights), list(weights.values()), k=self._draw.randint(0, 9)
        )
        intro = self._paragraph() if self._chance(0.85) else self._remark()
        return intro + "".join(builder() for builder in builders)

    def _paragraph(self) -> str:
        return self._main_block("p", 12, 120, linked=self._draw.choice((0, 0, 0, 2, 5)))

    def _remark(self) -> str:
        if self._chance(0.8):
            return self._main_block("p", 1, 11)
        return self._main_block("p", 6, 12, linked=3)

    def _section(self) -> str:
        return self._main_block("h2", 1, 8) + self._paragraph()

    def _items(self) -> str:
        return f"<ul>{self._several(lambda: self._main_block('li', 1, 20), 2, 5)}</ul>"

    def _quote(self) -> str:
        return f"<blockquote>{self._main_block('p', 5, 50)}</blockquote>"

    def _table(self) -> str:
        cells = self._several(lambda: self._main_block("td", 1, 4), 2, 6)
        return f"<table><tr>{cells}</tr></table>"

    def _inset(self) -> str:
        return f'<div class="promo">{self._words(1, 90)}</div>'

    def _masthead(self) -> str:
        tag = self._draw.choice(("h1", "div", "div"))
        name = self._link(1, 3) if self._chance(0.5) else self._words(1, 3)
        return self._part(
            "header", "masthead", f"<{tag}>{name}</{tag}><p>{self._words(0, 9)}</p>"
        )

    def _menu(self) -> str:
        template = self._draw.choice(("<li>{}</li>", "{} | ", "{} "))
        return self._part(
            "nav",
            "menu",
            self._several(lambda: template.format(self._link(1, 2)), 2, 8),
        )

    def _notice(self) -> str:
        return self._part(
            "dialog", "cookie", f"<p>{self._words(8, 45)} {self._link(0, 3)}</p>"
        )

    def _advert(self) -> str:
        return self._part("aside", "ad", f"{self._words(1, 25)} {self._link(0, 4)}")

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 3)}</h3><p>{self._words(0, 140)}</p>"
        return self._part("aside", "sidebar", about + self._link_list())

    def _related(self) -> str:
        return self._part("nav", "related", self._link_list())

    def _comments(self) -> str:
        def build_comment() -> str:
            author = f"<div>{self._link(0, 2)} {self._words(1, 4)}</div>"
            return f"<div>{author}<p>{self._words(3, 140)}</p>{self._link(0, 1)}</div>"

        thread = f"<h3>{self._words(1, 2)}</h3>{self._several(build_comment, 1, 4)}"
        return self._part("aside", "comments", thread)

    def _form(self) -> str:
        return f"<form><p>{self._words(2, 25)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        small_print = f"<p>{self._words(3, 40)}</p><p>{self._link(0, 6)}</p>"
        return self._part("footer", "footer", small_print)

    def _link_list(self) -> str:
        items = self._several(
            lambda: f"<li>{self._link(3, 10)} {self._words(0, 1)}</li>", 2, 5
        )
        return f"<ul>{items}</ul>"

    def _main_block(
        self, tag: str, min_words: int, max_words: int, linked: int = 0
    ) -> str:
        self._main.append(self._words(min_words, max_words))
        words = self._main[-1].split()
        link_text = " ".join(words[:linked])
        plain_text = " ".join(words[linked:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def _part(self, tag: str, div_id: str, inner: str) -> str:
        if not self._chance(self._hinted_share):
            return f"<div>{inner}</div>"
        return (
            f"<{tag}>{inner}</{tag}>"
            if self._chance(0.5)
            else f'<div id="{div_id}">{inner}</div>'
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._serial)}"] * self._draw.randint(min_words, max_words)
        )

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        probability = self._draw.choice((0.0, 0.5, 0.5, 0.8))
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
