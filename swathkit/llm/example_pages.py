"""Labelled example pages bundled with the library. All content is fictional.

Handwritten pages are stored in ``examples/pages.html``. Synthetic pages are generated here from common page sections,
with random count, order and length. Markup quality varies as it does on real sites: semantic elements, class names
only, or no hints at all. The classifier uses word counts rather than word meaning, so any filler text works.
"""

import random
from collections.abc import Iterator
from importlib.resources import files

from swathkit.llm.html_blocks import extract_text_blocks

_PAGE_BREAK, _MAIN_MARK = "<!-- page -->", "¶"
_FILLER_WORDS = "the river runs past an old mill where we stop for bread and tea before walking home in light rain".split()

_SEMANTIC, _NAMED, _BARE = range(3)
# The semantic HTML element and typical class names for each boilerplate section.
_BOILERPLATE_SECTIONS = {
    "menu": ("nav", ("menu", "main-nav", "navbar", "breadcrumbs")),
    "masthead": ("header", ("site-header", "masthead")),
    "notice": ("div", ("cookie-notice", "alert", "consent-bar")),
    "advert": ("div", ("ad", "promo-box", "sponsored")),
    "sidebar": ("aside", ("sidebar", "widget-area", "related-posts")),
    "signup": ("form", ("newsletter", "signup")),
    "comments": ("section", ("comments", "comment-list")),
    "footer": ("footer", ("footer", "site-footer")),
}
# Class names that contain a boilerplate keyword but appear on main content.
_MISLEADING_CLASS_NAMES = (
    "post tag-social",
    "content has-sidebar",
    "related-work",
    "share-prices",
    "no-comments-yet",
)


class _PageBuilder:
    """Generates one synthetic page. Each main content block is prefixed with ``_MAIN_MARK``."""

    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._style = seed % 3
        self._paragraph = self._draw.choice(["p"] * 5 + ["div"])

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choices(
                _FILLER_WORDS,
                k=round(min_words * (max_words / min_words) ** self._draw.random()),
            )
        )

    def _links(self, max_words: int) -> str:
        count = self._draw.randint(2, 7)
        return (
            "<ul>"
            + "".join(
                f"<li><a href=/>{self._words(1, max_words)}</a>" for _ in range(count)
            )
            + "</ul>"
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words)
        return (
            f"<p>{words}</p>"
            if self._draw.random() < (0.1 if self._style == _BARE else 0.5)
            else words
        )

    def _content(self, section: str) -> str:
        if section == "menu":
            return self._links(3)
        if section == "sidebar":
            return f"<h3>{self._words(1, 3)}</h3>" + self._draw.choice(
                [self._links(14), self._remark(10, 60)]
            )
        if section == "comments":
            comments = (
                f"<div><a href=/>{self._words(1, 2)}</a></div>{self._remark(2, 80)}"
                for _ in range(2)
            )
            return f"<h3>{self._words(1, 3)}</h3>" + "".join(comments)
        return self._remark(2, 20 if self._style == _BARE else 60)

    def _part(self, section: str) -> str:
        element, class_names = _BOILERPLATE_SECTIONS[section]
        element = element if self._style == _SEMANTIC else "div"
        has_class = self._style != _BARE and (
            element in ("div", "section") or self._draw.random() < 0.3
        )
        class_attr = f" class={self._draw.choice(class_names)}" * has_class
        return f"<{element}{class_attr}>{self._content(section)}</{element}>"

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._part(section)
            for section, probability in probabilities.items()
            if self._draw.random() < probability
        )

    def _odd_name(self) -> str:
        has_class = self._style != _BARE and self._draw.random() < 0.2
        return f' class="{self._draw.choice(_MISLEADING_CLASS_NAMES)}"' * has_class

    def _passage(self) -> str:
        link = f" <a href=/>{self._words(1, 4)}</a> {self._words(3, 30)}" * (
            self._draw.random() < 0.2
        )
        paragraph = f"<{self._paragraph}>{_MAIN_MARK}{self._words(1, 150)}{link}</{self._paragraph}>"
        items = "".join(f"<li>{_MAIN_MARK}{self._words(1, 15)}" for _ in range(3))
        section = f"<div{self._odd_name()}><h2>{_MAIN_MARK}{self._words(1, 8)}</h2>{paragraph}</div>"
        inline_boilerplate = self._some(
            advert=0.4, signup=0.2, sidebar=0.3, notice=0.2
        ) * (self._style != _BARE)
        passages = [
            paragraph,
            section,
            f"{paragraph}<ul>{items}</ul>",
            paragraph + inline_boilerplate,
        ]
        return self._draw.choices(passages, [12, 2, 1, 2])[0]

    def _article(self) -> str:
        heading_tag = self._draw.choice(["h1"] * 7 + ["h2", "h2", None])
        title_template = self._draw.choice(["{}"] * 9 + ["<a href=/>{}</a>"])
        title = (
            f"<{heading_tag}>{title_template.format(_MAIN_MARK + self._words(1, 16))}</{heading_tag}>"
            if heading_tag
            else ""
        )
        body = "".join(
            self._passage() for _ in range(self._draw.choice([1, 1, 2, 3, 5, 9]))
        )
        content = title + body + self._links(14) * (self._draw.random() < 0.2)
        if self._style != _SEMANTIC and self._draw.random() < 0.4:
            return content
        element = (
            self._draw.choice(["article", "main"])
            if self._style == _SEMANTIC
            else "div"
        )
        return f"<div{self._odd_name()}><{element}{self._odd_name()}>{content}</{element}></div>"

    def page(self) -> str:
        if self._draw.random() < 0.15:
            return self._article()
        leading_boilerplate = self._some(
            notice=0.2, masthead=0.4, menu=0.9, sidebar=0.1, advert=0.4
        )
        trailing_boilerplate = self._some(
            advert=0.2, comments=0.3, sidebar=0.3, signup=0.2, menu=0.2, footer=0.9
        )
        noise_block = f"<div>{self._remark(2, 60)}</div>" * (
            self._style == _SEMANTIC and self._draw.random() < 0.5
        )
        return self._draw.choice(["{0}{1}{2}{3}", "{0}{2}{1}{3}"]).format(
            leading_boilerplate, noise_block, self._article(), trailing_boilerplate
        )


def generate_labelled_pages(
    n_synthetic: int, first_seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` for each handwritten page, followed by ``n_synthetic`` generated pages."""
    handwritten_pages = (
        (files(__package__) / "examples" / "pages.html")
        .read_text("utf-8")
        .split(_PAGE_BREAK)[1:]
    )
    for page in (
        *handwritten_pages,
        *(_PageBuilder(first_seed + n).page() for n in range(n_synthetic)),
    ):
        main_blocks = [
            block[1:]
            for block in extract_text_blocks(page)[0]
            if block.startswith(_MAIN_MARK)
        ]
        yield page.replace(_MAIN_MARK, ""), "\n".join(main_blocks)
