"""Build weakly supervised training examples for the block labeller from unlabelled pages.

Many pages identify main content and boilerplate in their markup, which provides the labels. To
cover layouts missing from the sample, its texts are also used to generate synthetic pages of varied
structure. Some of these omit semantic names, so the model has to rely on context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from html import escape
from random import Random

from tillhouse.llm.html_blocks import Block, split_blocks

MAIN, FURNITURE, UNKNOWN = 1.0, 0.0, math.nan

# The (block, label) pairs of one page.
Example = list[tuple[Block, float]]

# Semantic names (tags and class, id or role words) that identify page sections, most common first.
ARTICLE_NAMES = "article main .article .content .entry .main .post .story".split()
BOILERPLATE_NAMES = {
    "menu": "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination .pager",
    "header": "header .header .masthead .banner .topbar .logo",
    "footer": "footer .footer .foot .contentinfo .copyright .legal",
    "sidebar": "aside .aside .sidebar .side .complementary .widget .related .recommended .popular",
    "sharing": ".share .sharing .social .tags",
    "notice": "dialog .notice .cookie .cookies .consent .gdpr .alert .modal .popup .dialog",
    "advert": ".ad .ads .advert .advertisement .sponsor .sponsored .promo",
    "form": "form button fieldset search .newsletter .subscribe .signup .login .search",
    "comments": ".comment .comments .reply .replies .respond .discussion",
}
NEUTRAL_NAMES = (
    "section center .container .wrapper .wrap .page .row .col .inner .box .block .body .text .item"
).split()

_ALL_BOILERPLATE_NAMES = frozenset(" ".join(BOILERPLATE_NAMES.values()).split())
_IN_ARTICLE_BOILERPLATE = [kind for kind in BOILERPLATE_NAMES if kind != "header"]
_HEADERS = frozenset({"header", ".header"})
# CSS class that marks boilerplate in synthetic pages. Removed before training to avoid leakage.
_LABEL_MARKER = "telltale"
_MAX_PARAGRAPH_LENGTH = 10_000
_FILLER_TEXT = (
    "Plain words stand in for the text of a sample that has too little of its own."
)
# Each entry is (tag, item template, max words per item, max items).
_INSERT_TEMPLATES = (
    ("h2", "{}", 8, 1),
    ("h3", "{}", 8, 1),
    ("ul", "<li>{}", None, 5),
    ("ol", "<li>{}", 12, 4),
    ("table", "<tr><td>{}", 8, 4),
    ("blockquote", "<p>{}", None, 2),
    ("pre", "<code>{}</code>", None, 1),
    ("figure", "<figcaption>{}", 12, 1),
)
_COMMENT_TEMPLATES = (
    "<div><a>{}</a><p>{}</div>",
    "<div><div>{}</div><div>{}</div></div>",
    "<article><b>{}</b><p>{}</article>",
    "<p>{}: {}</p>",
    '<div>{}<div class="content"><p>{}</div></div>',
)


def build_training_examples(
    pages: Iterable[str], num_synthetic: int, seed: int
) -> list[Example]:
    """Label pages from their markup and add ``num_synthetic`` pages generated from their texts."""
    labelled = [label_by_markup(blocks) for blocks in map(split_blocks, pages)]
    texts = [
        block.text for page in labelled for block, label in page if label != FURNITURE
    ]
    paragraphs = [text for text in texts if len(text) <= _MAX_PARAGRAPH_LENGTH]
    generator = _SyntheticPageGenerator(
        [*paragraphs, _FILLER_TEXT, " ".join([_FILLER_TEXT] * 4)], Random(seed)
    )
    return labelled + [generator.example() for _ in range(num_synthetic)]


def label_by_markup(blocks: Sequence[Block]) -> Example:
    """Label blocks by their paths as boilerplate, main content or unknown, in that precedence.

    Boilerplate names common to all blocks are ignored, as some sites wrap whole pages in a form.
    """
    common_names = (
        frozenset.intersection(*(block.path for block in blocks)) if blocks else set()
    )

    def infer_label(path: frozenset[str]) -> float:
        boilerplate_names = (path & _ALL_BOILERPLATE_NAMES) - common_names
        is_headline = {"article", "h1"} <= path and boilerplate_names <= _HEADERS
        if boilerplate_names and not is_headline:
            return FURNITURE
        return UNKNOWN if path.isdisjoint(ARTICLE_NAMES) else MAIN

    return [(block, infer_label(block.path)) for block in blocks]


class _SyntheticPageGenerator:
    """Generates randomly structured pages with known labels from the given texts."""

    def __init__(self, texts: Sequence[str], rng: Random):
        self._texts, self._rng = texts, rng

    def example(self) -> Example:
        marker = f".{_LABEL_MARKER}"
        return [
            (
                block._replace(path=block.path - {marker}),
                FURNITURE if marker in block.path else MAIN,
            )
            for block in split_blocks(self._page())
        ]

    def _page(self) -> str:
        rng = self._rng
        if self._chance(0.06):
            return self._story(rng.choice([1, 1, 2, 6]))
        # Choose whether all, some or none of this page's sections get semantic names.
        name_prob = rng.choice([1.0, 1.0, 0.6, 0.0, 0.0])

        def sample_boilerplate(
            kinds: str, max_count: int, name_prob: float = name_prob
        ) -> str:
            sampled_kinds = rng.sample(kinds.split(), rng.randint(0, max_count))
            return "".join(
                self._furniture(kind, self._chance(name_prob)) for kind in sampled_kinds
            )

        if self._chance(name_prob * 0.9):
            name = rng.choice(["article"] * 6 + ARTICLE_NAMES)
            article = _render_element(
                name, self._story(rng.choice([1, 1, 2, 3, 5, 8, 14]))
            )
        else:
            article_body = self._story(rng.choice([3, 5, 8, 14]))
            article = article_body if name_prob == 1 else self._box(article_body)

        sibling_kinds = "sharing sidebar comments comments advert form"
        if self._chance(name_prob * 0.3):
            middle = _render_element(
                rng.choice(ARTICLE_NAMES[1:]),
                article + sample_boilerplate(sibling_kinds, 3, name_prob=1.0),
            )
        else:
            middle = self._maybe_boxed(article + sample_boilerplate(sibling_kinds, 3))
        top = sample_boilerplate("header menu menu notice advert form sidebar", 4)
        page = self._maybe_boxed(
            top + middle + sample_boilerplate("comments menu footer footer notice", 3)
        )
        return _render_element("form", page) if top and self._chance(0.03) else page

    def _story(self, num_paragraphs: int) -> str:
        rng, fragments = self._rng, []
        template = rng.choice(["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"])
        for _ in range(num_paragraphs):
            link = f" <a>{self._text(3)}</a>" if self._chance(0.15) else ""
            text = self._text() + link
            fragments.append(
                template.format(f"<b>{text}</b>" if self._chance(0.05) else text)
            )
            if num_paragraphs > 1 and self._chance(0.12):
                fragments.append(self._insert())
        for kind in rng.sample(_IN_ARTICLE_BOILERPLATE, rng.choice([0, 0, 1, 3])):
            position = rng.choice([0, rng.randint(0, len(fragments)), len(fragments)])
            fragments.insert(position, self._furniture(kind, named=True))
        title = _render_element(
            rng.choice(["h1"] * 5 + ["h2"]), self._text(12)
        ) * self._chance(0.8)
        if title.startswith("<h1") and self._chance(0.1):
            header = _render_element(rng.choice(sorted(_HEADERS)), title)
            return _render_element("article", header + "".join(fragments))
        return title + self._maybe_boxed("".join(fragments))

    def _insert(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        tag, template, max_words, max_items = self._rng.choice(_INSERT_TEMPLATES)
        items = (
            template.format(self._text(max_words))
            for _ in range(self._rng.randint(1, max_items))
        )
        return _render_element(tag, "".join(items))

    def _furniture(self, kind: str, named: bool) -> str:
        """Generate a boilerplate section, with a semantic name if ``named`` is true.

        Unnamed sections are short or link-heavy, so they can be distinguished from the article.
        """
        rng = self._rng
        heading = rng.choice(
            ["h2", "h3", "h4"] + ["h1"] * 3 * (named and kind == "header")
        )
        content = _render_element(heading, self._text(4)) * self._chance(0.3)
        if kind == "comments":
            template = rng.choice(
                _COMMENT_TEMPLATES if named else _COMMENT_TEMPLATES[:2]
            )
            for _ in range(rng.randint(1, 4)):
                content += template.format(
                    self._text(2), self._text(None if named else 40)
                )
        elif kind == "menu" or (
            kind in ("sidebar", "sharing", "footer") and self._chance(0.4)
        ):
            template = rng.choice(
                ["<li><a>{}</a>"] * 2 + ["<a>{}</a> | ", "<p><a>{}</a></p>"]
            )
            links = "".join(
                template.format(self._text(5)) for _ in range(rng.randint(2, 6))
            )
            content += (
                _render_element("ul", links) if template.startswith("<li>") else links
            )
        else:
            template = rng.choice(
                ["{} ", "{} ", "<p>{}</p>", "<p>{}</p>", "<ul><li>{}</ul>"]
            )
            for _ in range(rng.choice([1, 1, 2, 4]) if named else 1):
                content += template.format(
                    self._text(rng.choice([None, 25]) if named else 25)
                )
        primary_name, *other_names = BOILERPLATE_NAMES[kind].split()
        name = rng.choice([primary_name] * 4 + other_names) if named else None
        return self._box(self._maybe_boxed(content), name, _LABEL_MARKER)

    def _box(self, content: str, name: str | None = None, marker: str = "") -> str:
        if not name and self._chance(0.1):
            return f"<table><tr>{_render_element('td', content, marker)}</table>"
        return _render_element(
            name or self._rng.choice(["div"] * 14 + NEUTRAL_NAMES), content, marker
        )

    def _maybe_boxed(self, content: str) -> str:
        return self._box(content) if self._chance(0.25) else content

    def _text(self, max_words: int | None = None) -> str:
        text = self._rng.choice(self._texts)
        if max_words:
            text = " ".join(
                text.split(" ", max_words)[: self._rng.randint(1, max_words)]
            )
        return escape(text, quote=False)

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability


def _render_element(name: str, content: str, marker: str = "") -> str:
    tag, css_class = ("div", name[1:]) if name.startswith(".") else (name, "")
    return f'<{tag} class="{css_class} {marker}">{content}</{tag}>'
