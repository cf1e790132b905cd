"""Generate labelled training pages when no hand-labelled data is available.

There are two complementary sources. Corpus pages that use ``<article>`` or ``<main>`` are weakly
labelled from their markup and reflect the corpus's conventions. Synthetic pages, whose main text is
known by construction, cover the cases that markup misses: plain ``<div>`` layouts, meaningless or
misleading class names, and adverts and comments within the article. They use filler text, as no
feature depends on the vocabulary.
"""

import random

from shoptrail.llm.extraction.dom import parse_blocks
from shoptrail.llm.extraction.features import BlockTree

# Maps each page region to its semantic tag and commonly used class names.
_REGIONS = {
    "article": ("article", "post entry story article-wrap content main-content"),
    "body": ("div", "entry-content post-body article-body story-text prose"),
    "main": ("main", "main content primary col-8"),
    "heading": ("header", "entry-header post-title headline"),
    "byline": ("div", "byline post-meta"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget-area side rail"),
    "links": ("aside", "related related-posts share social tags recommended"),
    "advert": ("div", "ad ad-slot advert banner sponsored promo"),
    "notice": ("div", "cookie-notice consent alert notice modal"),
    "form": ("form", "newsletter search-box login subscribe"),
    "comments": ("section", "comments comments-area discussion responses"),
    "comment": ("article", "comment comment-body reply"),
    "footer": ("footer", "footer site-footer colophon legal"),
}
# Per-site sampling weights for region markup: semantic tag, descriptive class name, or neither.
_STYLE_WEIGHTS = ((9, 3, 0), (1, 9, 0), (3, 3, 1), (0, 0, 1))
_FILLER_WORDS = [
    a + b * length for a in "bcdfgk" for b in "lmpqxz" for length in range(1, 9)
]
_WRAPPER_NAMES = (
    "page container row inner layout wrap grid site has-sidebar sidebar-left".split()
)


def main_text_by_markup(html: str) -> str | None:
    """Return the ``<article>`` or ``<main>`` text without boilerplate or comments, or None."""
    tree = BlockTree(parse_blocks(html))
    article = tree.core(tree.story(tree.title()))
    while article and tree.blocks[article].tag not in ("article", "main"):
        article = tree.blocks[article].parent
    if not article or tree.comment_marks[article]:
        return None
    article_lcas = tree.meeting_points(article)
    return "\n".join(
        block.text
        for idx, block in enumerate(tree.blocks)
        if block.text
        and article_lcas[idx] == article
        and (tree.marks[idx] == tree.marks[article] or block.tag == "h1")
    )


class _SyntheticPageBuilder:
    """Generates one random page and records its ground-truth main text."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style_weights = self._random.choice(_STYLE_WEIGHTS)
        self.main_lines = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self, max_sentences: int) -> str:
        punctuation = "." if self._chance(0.9) else "!"
        num_sentences = self._random.randint(1, self._random.randint(1, max_sentences))
        return " ".join(self._words(1, 20) + punctuation for _ in range(num_sentences))

    def _several(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, *factories) -> str:
        return "".join(factory() for factory in factories if self._chance(probability))

    def _region(self, kind: str, inner_html: str) -> str:
        tag, class_names = _REGIONS[kind]
        (style,) = self._random.choices(
            ("semantic", "named", "opaque"), self._style_weights
        )
        if style == "opaque" and kind in ("article", "footer") and self._chance(0.15):
            return f"<br>{inner_html}<br>"
        class_name = (
            self._words(1, 1)
            if style == "opaque"
            else self._random.choice(class_names.split())
        )
        has_class = (
            style == "named"
            or self._chance(0.5)
            or style == "semantic"
            and tag == "div"
        )
        tag = tag if style == "semantic" or kind == "form" else "div"
        attribute = f' class="{class_name}"' if has_class else ""
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def _link(self) -> str:
        return f"<a href='/'>{self._words(1, self._random.choice((1, 3, 9)))}</a>"

    def _link_list(self) -> str:
        if self._chance(0.3):
            return self._several(lambda: f"{self._link()} | ", 2, 7)
        return f"<ul>{self._several(lambda: f'<li>{self._link()}</li>', 2, 7)}</ul>"

    def _blurb(self) -> str:
        text = self._prose(4) if self._chance(0.75) else self._words(1, 6)
        text += self._maybe(0.3, self._link)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _label(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{self._words(1, 3)}</h{level}>"

    def _menu(self) -> str:
        return self._region("menu", self._link_list())

    def _links(self) -> str:
        return self._region("links", self._maybe(0.6, self._label) + self._link_list())

    def _advert(self) -> str:
        return self._region("advert", self._blurb())

    def _notice(self) -> str:
        return self._region("notice", self._blurb())

    def _form(self) -> str:
        field = f"<label>{self._words(1, 5)}</label><input>"
        return self._region("form", self._maybe(0.5, self._label, self._blurb) + field)

    def _header(self) -> str:
        tag = self._random.choice(("div", "div", "h1", "h2"))
        site_name = (
            f"<{tag}>{self._link() if self._chance(0.6) else self._words(1, 3)}</{tag}>"
        )
        return self._region(
            "header", site_name + self._maybe(0.5, self._blurb, self._menu)
        )

    def _teaser(self) -> str:
        tag = self._random.choice(("div", "div", "article"))
        return f"<{tag}><h3>{self._link()}</h3>{self._blurb()}</{tag}>"

    def _sidebar(self) -> str:
        factories = (
            self._label,
            self._blurb,
            self._blurb,
            self._teaser,
            self._teaser,
            self._advert,
        )
        return self._region(
            "sidebar", self._maybe(0.5, *factories) + self._maybe(0.7, self._link_list)
        )

    def _footer(self) -> str:
        extras = self._maybe(0.4, self._link_list, self._blurb)
        return self._region("footer", extras + self._blurb())

    def _comments(self) -> str:
        template = self._region("comment", "{}") if self._chance(0.7) else "<li>{}</li>"
        has_author = self._chance(0.8)
        has_reply = self._chance(0.5)

        def build_comment() -> str:
            author = f"<div><b>{self._words(1, 4)}</b></div>" if has_author else ""
            text = self._several(lambda: f"<p>{self._prose(6)}</p>", 1, 2)
            return template.format(author + text + (self._link() if has_reply else ""))

        inner_html = self._maybe(0.7, self._label) + self._several(build_comment, 1, 7)
        return self._region("comments", inner_html + self._maybe(0.3, self._form))

    def _main(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        first, _, rest = text.partition(" ")
        if rest and self._chance(0.2):
            text = f"<a href='/'>{first}</a> <em>{rest}</em>"
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._several(
                lambda: self._main(tag, self._words(1, max_words)), 2, 4
            )

        def build_paragraphs() -> str:
            return self._several(
                lambda: self._main(paragraph_tag, self._prose(9)), 1, 3
            )

        factories = (
            lambda: self._main(self._random.choice(("h2", "h3")), self._words(1, 8)),
            lambda: f"<ul>{build_items('li', 15)}</ul>",
            lambda: f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4)}</tr></table>",
            lambda: f"<blockquote>{self._main('p', self._prose(3))}</blockquote>",
            lambda: self._main(
                self._random.choice(("pre", "blockquote")), self._prose(3)
            ),
            lambda: f"<figure><img>{self._main('figcaption', self._prose(1))}</figure>",
            lambda: f"<section>{self._main('h2', self._words(1, 8))}{build_paragraphs()}</section>",
            lambda: f"<p>{self._several(lambda: self._main('br', self._prose(5)), 1, 2)}</p>",
            self._advert,
            self._random.choice((self._advert, self._links, self._form, self._notice)),
        )
        return self._maybe(0.45, self._random.choice(factories)) + build_paragraphs()

    def _article(self, has_comments: bool) -> str:
        title_tag = "h1" if self._chance(0.85) else "h2"
        title = self._main(title_tag, self._words(1, 12)) if self._chance(0.9) else ""
        if title and self._chance(0.3):
            title += self._region(
                "byline", self._words(1, 4) + self._maybe(0.6, self._link)
            )
        if title and self._chance(0.25):
            title = self._region("heading", title)
        (paragraph_tag,) = self._random.choices(("p", "div", "br"), (8, 1, 1))
        max_passages = self._random.choice((0, 2, 4, 6))

        def build_body() -> str:
            first_paragraph = self._main(paragraph_tag, self._prose(9))
            return first_paragraph + self._several(
                lambda: self._passage(paragraph_tag), 0, max_passages
            )

        template = self._region("body", "{}") if self._chance(0.4) else "{}"
        body = template.format(build_body())
        if self._chance(0.15):
            body += self._maybe(0.7, self._advert) + template.format(build_body())
        trailing_html = self._maybe(0.15, self._links, self._footer)
        trailing_html += self._maybe(has_comments, self._comments)
        return self._region("article", title + body + trailing_html)

    def _wrap(self, inner_html: str) -> str:
        for _ in range(self._random.choice((0, 0, 0, 0, 0, 1, 1, 1, 2, 3, 8))):
            inner_html = (
                f'<div class="{self._random.choice(_WRAPPER_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def page(self) -> str:
        comment_position = self._random.choice(
            ("none", "none", "inside", "after", "after")
        )
        if self._chance(0.02):
            tag = self._random.choice(("p", "br"))
            text = self._several(lambda: self._main(tag, self._prose(9)), 1, 2)
            return self._wrap(text.removesuffix("<br>"))
        article = (
            self._article(comment_position == "inside") if self._chance(0.96) else ""
        )
        main_column = self._maybe(0.2, self._menu, self._advert) + article
        main_column += self._maybe(0.2, self._links)
        main_column += self._maybe(comment_position == "after", self._comments)
        columns = [
            self._region("main", main_column) if self._chance(0.5) else main_column
        ]
        columns.insert(self._random.randint(0, 1), self._maybe(0.6, self._sidebar))
        top = self._maybe(0.25, self._notice) + self._maybe(
            0.65, self._header, self._menu
        )
        top += self._maybe(0.3, self._advert)
        bottom = self._maybe(0.2, self._form) + self._maybe(0.85, self._footer)
        layouts = (
            top + self._wrap("".join(columns)) + bottom,
            f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>",
            main_column,
        )
        (body,) = self._random.choices(layouts, (16, 2, bool(article)))
        body = self._wrap(body) + self._maybe(0.2, self._notice)
        return f"<form>{body}</form>" if self._chance(0.04) else body


def composed_page(seed: int) -> dict[str, str]:
    """Generate a synthetic page's ``html`` and ``main_text`` deterministically from ``seed``."""
    builder = _SyntheticPageBuilder(seed)
    return {"html": builder.page(), "main_text": "\n".join(builder.main_lines)}
