"""Generate a small labelled dataset of synthetic web pages for users without their own.

Pages are assembled from typical article page sections in three markup styles: semantic elements,
descriptive class names, and bare ``div`` elements. The text is filler, since the classifier uses
word counts rather than the words themselves.
"""

from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from clickrank.runtime.reports import create_report_df

STYLES = ("semantic", "named", "bare")


class _PageBuilder:
    """Builds one synthetic page and records which blocks are main text."""

    def __init__(self, style: str, seed: int) -> None:
        self._style = style
        self._chance = Random(seed)
        self._numbers = count()
        self.main_blocks = []

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._numbers):03}"] * self._chance.randint(min_words, max_words)
        )

    def _aside(self) -> str:
        """Generate boilerplate text, usually short but sometimes as long as a full paragraph."""
        return self._text(2, self._chance.choice([20, 50, 150]))

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._chance.random() < 0.6)

    def _wrap(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{"" if self._style == "bare" else class_name}">{inner_html}</div>'

    def _links(self, max_words: int) -> str:
        links = [f'<a href="/">{self._text(1, max_words)}</a>' for _ in range(5)]
        if self._chance.random() < 0.3:
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = markup = self._text(min_words, max_words)
        if tag == "p" and self._chance.random() < 0.2:
            link_text = self._text(1, min(8, len(text.split())))
            text, markup = f"{text} {link_text}", f'{text} <a href="/">{link_text}</a>'
        self.main_blocks.append(text)
        return f"<{tag}>{markup}</{tag}>"

    def _article(self) -> str:
        block_specs = (
            [("p", 20, 150)] * 4 + [("p", 1, 20)] * 2 + [("h2", 1, 8), ("li", 1, 15)]
        )
        sampled_specs = self._chance.choices(
            block_specs, k=self._chance.choice([0, 2, 5, 9, 14])
        )
        title = self._main("h1", 1, 12)
        if self._style != "bare" and self._chance.random() < 0.3:
            title = self._wrap(
                "header", "entry-header", f"{title}<p>{self._text(2, 8)}</p>"
            )
        blocks = [self._main("p", 30 if self._style == "bare" else 1, 120)]
        for spec in sampled_specs:
            block = self._main(*spec)
            blocks.append(
                f"<div>{block}</div>" if self._chance.random() < 0.1 else block
            )
        inline_ad = self._some(self._wrap("div", "advert", self._aside())) * (
            self._style != "bare"
        )
        related_links = self._some(f"<div>{self._links(6)}</div>")
        body = "".join([blocks[0], inline_ad, *blocks[1:], related_links])
        if title.startswith("<h1>") and self._chance.random() < 0.25:
            return title + self._wrap("article", "post", body)
        return self._wrap("article", "post", title + body)

    def _comments(self) -> str:
        wrap, text = self._wrap, self._text
        comments = (
            wrap("div", "comment", f'<a href="/">{text(1, 2)}</a><p>{self._aside()}')
            for _ in range(self._chance.randint(1, 5))
        )
        return wrap("div", "comments", f"<h3>{text(1, 2)}</h3>{''.join(comments)}")

    def page(self) -> str:
        """Generate the page's HTML."""
        wrap = self._wrap
        text = self._text
        brand_tag = self._chance.choice(["h1", "p", "p"])
        before_article = self._some(
            wrap("div", "cookie-notice", f"<p>{self._aside()}</p>"),
            wrap(
                "header",
                "header",
                f"<{brand_tag}>{text(1, 3)}</{brand_tag}><p>{text(2, 12)}</p>",
            ),
            wrap("nav", "menu", self._links(2)),
            wrap("div", "ad", text(2, 30)),
        )
        article = self._article()
        after_article = self._some(
            self._comments(),
            wrap(
                "aside",
                "sidebar",
                f"<h3>{text(1, 3)}</h3><p>{self._aside()}{self._links(9)}",
            ),
            wrap("form", "newsletter", f"<p>{text(4, 20)}</p><input>"),
            f"<div>{self._aside()}</div>",
            wrap("footer", "footer", f"<p>{text(3, 30)}</p>{self._links(2)}"),
        )
        return f"<html><body>{before_article}{article}{after_article}</body></html>"


def generate_example_pages(
    spark: SparkSession, num_pages: int = 240, first_seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic pages with ``style``, ``html`` and ``main_text`` columns."""
    rows = []
    for seed in range(first_seed, first_seed + num_pages):
        builder = _PageBuilder(style := STYLES[seed % len(STYLES)], seed)
        html = builder.page()
        rows.append(
            {"style": style, "html": html, "main_text": "\n".join(builder.main_blocks)}
        )
    return create_report_df(spark, rows, "style string, html string, main_text string")
