"""Generate labelled pages for an unlabelled crawl by filling random layouts, whose main text is known, with its words.

Layouts mark their sections with semantic tags, descriptive names, misleading names or nothing at all, so that a model
cannot rely on any single feature.
"""

import random
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from vocalog.llm import dom
from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.main_text import MAX_TRAINING_PAGES
from vocalog.llm.training import hash_sample
from vocalog.session import stage

# Pipe-delimited start tags for each page section.
_ARTICLE_TAGS = (
    "article|article|article|article class=post|article class='entry has-replies'|article class='story tag-share'|main|"
    "div role=main|div id=content|div class=entry-text|div class='main with-sidebar'|div class='page no-ads'|"
    "div|section"
)
_ARTICLE_BODY_TAGS = "div|div class=post-body|div class=text-widget|div class='rich has-promo'|section|div class=block-widget-box"
_WRAPPER_TAGS = (
    "div|div|main|form|form id=page|div class=wrapper|div class='layout sidebar-left'|div class=has-sidebar|"
    "div class='menu-open'|div id=main|div class=site-content"
)
_BOILERPLATE_TAGS_BY_KIND = {
    "menu": "nav|nav|header|div id=menu|div class=navbar|div class=top-nav|div class=share|div class=breadcrumbs",
    "advert": "div class=ad|div class=ad|aside|div class=sponsored|div class=top-banner|div class=promoBox|p class=ads",
    "notice": "div class=cookie-consent|div id=gdpr-notice|dialog|div role=alert",
    "sidebar": "aside|aside|div id=sidebar|div class=related-posts|div class=widget|div class=right-sidebar",
    "footer": "footer|footer|div id=footer|div class=site-footer",
    "form": "form|div class=newsletter",
    "comments": "section id=comments|div class=comments-area|div class=user-replies|section class=responses",
}
_COMMENT_TAGS = "div|div class=comment|article|li|div class=item"


def generate_synthetic_pages(
    pages: DataFrame, n_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate about `n_pages` rows of `html` and `main_text`, using words from a sample of as many input pages."""

    def generate_batch(sources: list[str]) -> list[list]:
        words_by_page = (
            [word for node in dom.parse(source) for word in node.text.split()]
            for source in sources
        )
        return [
            [
                [generate_page(words or ["word"], seed) for seed in range(n_variants)]
                for words in words_by_page
            ]
        ]

    sample = stage(hash_sample(pages.select(text_of("html").alias("text")), n_pages))
    n_variants = max(1, round(n_pages / max(sample.count(), 1)))
    generated = map_texts(
        sample,
        lambda: generate_batch,
        "pages array<struct<html: string, main_text: string>>",
    )
    return generated.select(inline("pages"))


def generate_page(words: list[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a random page built from `words`."""
    builder = _PageBuilder(words, random.Random(repr((seed, words[:20]))))
    return builder.whole(), "\n".join(builder.blocks)


class _PageBuilder:
    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words = words
        self._dice = rng
        self.blocks = []

    def whole(self) -> str:
        html = self._story()
        for _ in range(self._dice.randint(0, 2)):
            siblings = self._parts(["advert", "menu"], 0.15), self._parts(
                ["comments", "advert", "sidebar", "form"], 0.3
            )
            html = self._tagged(_WRAPPER_TAGS, html.join(siblings))
        if self._chance(0.1):
            return html
        masthead = self._tagged(
            "header|div id=header", f"<h1>{self._text(1, 3)}</h1>"
        ) * self._chance(0.3)
        header = (
            masthead
            + self._parts(["menu", "advert"], 0.6)
            + self._parts(["notice"], 0.2)
        )
        return f"<body>{header}{html}{self._parts(['comments', 'sidebar', 'advert'], 0.2)}{self._parts(['footer'], 0.8)}"

    def _story(self) -> str:
        title = self._content("h1|h1|h1|h2", 1, 12) if self._chance(0.8) else ""
        if title and self._chance(0.2):
            title = self._tagged("header|div class=entry-header|div", title)
        body = self._content("p", 1, self._dice.choice([6, 30, 120]))
        for _ in range(self._dice.choice([0, 0, 0, 1, 1, 1, 2, 2, 4, 4, 9, 30])):
            body += self._passage() + self._parts(
                ["advert", "menu", "form"], 0.05, named=True
            )
        body = self._tagged(_ARTICLE_BODY_TAGS, body) if self._chance(0.35) else body
        return self._tagged(
            _ARTICLE_TAGS,
            title
            + body
            + self._parts(["comments", "sidebar", "footer"], 0.1, named=True),
        )

    def _passage(self) -> str:
        draw = self._dice.random()
        if draw < 0.1:
            return self._tagged(
                "ul|ol",
                "".join(
                    self._content("li", 1, 10) for _ in range(self._dice.randint(1, 4))
                ),
            )
        if draw < 0.15:
            return self._content("p", 1, 2, link_chance=1)
        if draw < 0.25:
            return self._tagged(
                "blockquote|div|section|figure",
                self._content("p|div|figcaption", 1, 40),
            )
        return (
            self._content("h2|h3|p|li|div", 1, 4)
            if draw < 0.4
            else self._content("p|p|p|p|div|pre", 5, 90)
        )

    def _parts(self, kinds: list[str], probability: float, named: bool = False) -> str:
        selected = (kind for kind in kinds if self._chance(probability))
        tags = {
            kind: (
                _BOILERPLATE_TAGS_BY_KIND[kind]
                if named or self._chance(0.75)
                else "div|section|div class=box"
            )
            for kind in selected
        }
        return "".join(self._tagged(tags[kind], self._filling(kind)) for kind in tags)

    def _filling(self, kind: str) -> str:
        link = f"<a href=/>{self._text(1, 4)}</a>"
        heading = self._tagged("h2|h3", self._text(1, 2))
        links = "<ul>" + "".join(
            f"<li><a href=/>{self._text(1, 3)}</a>"
            for _ in range(self._dice.randint(2, 7))
        )
        if kind == "comments":
            byline = self._dice.choice(["", f"<div><b>{self._text(1, 2)}</b></div>"])
            replies = [
                f"{byline}<p>{self._text(3, 70)}</p>"
                for _ in range(self._dice.choice([1, 1, 2, 5]))
            ]
            tag = self._dice.choice(_COMMENT_TAGS.split("|")) * self._chance(0.8)
            return heading * self._chance(0.6) + "".join(
                self._tagged(tag, reply) if tag else reply for reply in replies
            )
        return {
            "menu": f"{links}</ul>",
            "advert": self._dice.choice(
                [
                    link,
                    self._text(2, 30),
                    self._text(2, 30),
                    f"{self._text(2, 12)} {link}",
                ]
            ),
            "notice": f"<p>{self._text(8, 35)} {link}</p>",
            "sidebar": self._dice.choice(
                [f"{heading}{links}</ul>", f"{heading}<p>{self._text(8, 50)}</p>"]
            ),
            "footer": self._dice.choice(
                [self._text(2, 25), f"{link} {self._text(1, 5)}", f"{links}</ul>"]
            ),
            "form": f"<p>{self._text(2, 12)}<input></p>",
        }[kind]

    def _content(
        self, tags: str, min_words: int, max_words: int, link_chance: float = 0.15
    ) -> str:
        self.blocks.append(
            " ".join(
                self._dice.choices(
                    self._words, k=self._dice.randint(min_words, max_words)
                )
            )
        )
        words = escape(self.blocks[-1]).split(" ")
        if self._chance(link_chance):
            words[:2] = [f"<a href=/>{' '.join(words[:2])}</a>"]
        return self._tagged(tags, " ".join(words))

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._dice.choices(
                    self._words, k=self._dice.randint(min_words, max_words)
                )
            )
        )

    def _tagged(self, tags: str, inner_html: str) -> str:
        tag = self._dice.choice(tags.split("|"))
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
