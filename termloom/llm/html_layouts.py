"""Synthetic training pages for the block labeller: random layouts whose main text is known by construction.

Crawled pages can only be labelled when their markup identifies the article. Synthetic pages cover
the other cases: sections identified only by a class name, sections identified only by position and
structure, and ads, forms and comments inside the article. All sections draw from the same
vocabulary, so the labeller learns layout rather than topic or language.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from html import escape

from termloom.llm.html_blocks import SECTION_KEYWORDS, Block, parse_blocks

# Sentinel prefixed to each main text block and stripped after the page is parsed.
MAIN_TEXT_MARKER = "\ue000"
MIN_VOCABULARY = 2_000

SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
    "form": "form",
}
LAYOUT_WORDS = "block box col container grid inner item layout left page panel right row wrap wrapper".split()
# Boilerplate phrases for the sections around an article.
SECTION_PHRASES = {
    "footer": (
        "&copy; All rights reserved.",
        "Copyright",
        "Privacy policy",
        "Terms of use",
        "Powered by",
    ),
    "related": (
        "Related articles",
        "Read more",
        "Most popular",
        "You may also like",
        "See also",
    ),
    "notice": (
        "We use cookies",
        "This site uses cookies to improve your experience.",
        "Accept",
        "Please enable",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now", "Special offer"),
    "form": (
        "Subscribe to our newsletter",
        "Sign up",
        "Your email",
        "Search",
        "Log in",
    ),
    "comments": (
        "Comments",
        "Reply",
        "wrote:",
        "says:",
        "Posted by",
        "days ago",
        "Leave a comment",
    ),
    "byline": ("Share this", "By", "Tags:", "Follow us", "Published on"),
}


def pad_vocabulary(words: Sequence[str], rng: random.Random) -> list[str]:
    """Pad a small vocabulary with random words so the labeller does not treat all unseen words as boilerplate."""
    lengths = (rng.randint(1, 9) for _ in range(MIN_VOCABULARY - len(words)))
    return [
        *words,
        *("".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths),
    ]


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks with their main text labels."""
    blocks = parse_blocks(_PageGenerator(words, rng).page())
    labels = [MAIN_TEXT_MARKER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], labels


class _PageGenerator:
    """Generates one page in a random style: paragraph length and rates of landmark tags and semantic class names."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._tag_rate, self._name_rate = rng.choice(
            [(1, 1), (1, 1), (1, 0), (0.5, 0.7), (0, 1), (0, 0), (0, 0)]
        )
        self._filler_rate = rng.choice([0, 0.5, 1])
        self._paragraph_words = rng.choice(
            [12, 40, 80, 200] if self._tag_rate == 1 else [40, 80, 200]
        )
        self._paragraph_tag = "div" if self._chance(0.1) else "p"

    def page(self) -> str:
        above = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.7, self._menu),
            (0.4, self._advert),
        )
        below = self._some(
            (0.3, self._related),
            (0.25, self._advert),
            (0.5, self._comments),
            (0.2, self._form),
        )
        article = self._article() if self._chance(0.96) else ""
        column = (
            self._some((0.1, self._menu), (0.1, self._advert), (0.05, self._notice))
            + article
        )
        column, below = (column + below, "") if self._chance(0.5) else (column, below)
        if self._chance(0.5):
            column = self._box("content", column, tag="main")
        columns = [self._sidebar() for _ in range(self._rng.choice([0, 0, 1, 1, 2]))]
        columns.insert(self._rng.randint(0, len(columns)), column)
        if not self._tag_rate and self._chance(0.15):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        else:
            middle = self._wrapped("".join(columns))
        footer = self._some((0.9, self._footer)) + self._some((0.15, self._notice))
        body = self._wrapped(above + middle + below + footer)
        if self._chance(0.06):
            start_tag = self._rng.choice(
                [
                    "form",
                    "div class=has-sidebar",
                    "div class=with-ads",
                    "div class=nav-closed",
                ]
            )
            body = f"<{start_tag}>{body}"
        return body

    def _article(self) -> str:
        n_parts = self._rng.choice(
            [1, 2, 3, 4, 6, 8, 12, 20]
            if self._tag_rate == 1
            else [2, 3, 4, 6, 8, 12, 20]
        )
        parts = [self._paragraph(), *(self._article_part() for _ in range(n_parts - 1))]
        if len(parts) > 3 and self._chance(0.2):
            split_index, tag = self._rng.randrange(1, len(parts)), (
                "section" if self._tag_rate else "div"
            )
            parts = [
                f"<{tag}>{''.join(half)}</{tag}>"
                for half in (parts[:split_index], parts[split_index:])
            ]
            parts.insert(1, self._some((0.5 * self._name_rate, self._advert)))
        body = (
            self._box("content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )

        title = (
            self._main(self._rng.choice(["h1", "h1", "h1", "h2"]), 12)
            if self._chance(0.85)
            else ""
        )
        header = title + self._some((0.3 * self._name_rate, self._byline))
        if header and self._chance(0.2):
            header = self._box("header", header)
        rate = self._name_rate
        footer = self._some(
            (0.2 * rate, self._byline),
            (0.15 * rate, self._comments),
            (0.1 * rate, self._footer),
        )
        if self._chance(0.08):
            return title + self._box("content", body + footer, tag="article")
        if self._chance(0.06):
            return header + body
        tag = "article" if self._chance(0.7) else self._rng.choice(["main", "section"])
        return self._box("content", header + body + footer, tag)

    def _article_part(self) -> str:
        rate = self._name_rate
        generator_weights = {
            self._paragraph: 24,
            lambda: self._main(self._rng.choice(["h2", "h2", "h3", "h4"]), 8)
            + self._paragraph(): 3,
            lambda: self._nested(
                self._rng.choice(["ul", "ol"]), lambda: self._main("li", 14), 6
            ): 1.5,
            lambda: self._nested(
                "dl", lambda: self._main("dt", 3) + self._main("dd", 20), 3
            ): 0.3,
            lambda: self._nested("blockquote", self._paragraph, 2): 0.6,
            lambda: self._main(self._rng.choice(["blockquote", "pre"]), 50): 1,
            lambda: f"<pre><code>{MAIN_TEXT_MARKER}{self._text(30)}</code></pre>": 0.3,
            lambda: f"<figure><img>{self._main('figcaption', 14)}</figure>": 0.5,
            self._table: 0.6,
            self._advert: 1.5 * rate,
            self._notice: 0.4 * rate,
            self._form: 0.5,
            self._related: 0.6,
            lambda: self._box("sidebar", self._prose("related", 40)): 0.6
            * max(rate, self._tag_rate),
        }
        return self._rng.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def _paragraph(self) -> str:
        tag = self._paragraph_tag
        text = MAIN_TEXT_MARKER + self._sentence(self._paragraph_words)
        while self._chance(0.25):
            inline_tag = self._rng.choice(["a", "a", "a", "b", "em", "code", "span"])
            text += (
                f" <{inline_tag}>{self._text(5)}</{inline_tag}> {self._sentence(12)}"
            )
        if self._chance(0.15):
            inline_tag = self._rng.choice(
                ["b", "b", "strong", "em", "i", "span", "font"]
            )
            text = f"<{inline_tag}>{text}</{inline_tag}>"
        return (
            f"<{tag}{self._filler_name() if self._chance(0.15) else ''}>{text}</{tag}>"
        )

    def _table(self) -> str:
        n_columns = self._rng.randint(2, 3)
        cell_tags = [
            "th" if self._chance(0.6) else "td",
            *["td"] * self._rng.randint(1, 3),
        ]
        rows = "".join(
            "<tr>" + "".join(self._main(cell_tag, 4) for _ in range(n_columns))
            for cell_tag in cell_tags
        )
        return f"<table>{'<tbody>' * self._chance(0.5)}{rows}</table>"

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        tag = self._rng.choice(["div", "p", "span", "a", "h1", "h2"])
        extras = self._some(
            (0.4, lambda: self._prose("header", 14)),
            (0.5, self._menu),
            (0.15, self._form),
        )
        return self._box("header", f"<{tag}>{self._text(4)}</{tag}>{extras}")

    def _footer(self) -> str:
        generators = (
            lambda: self._prose("footer", 20),
            lambda: self._prose("footer", 70),
        )
        return self._box(
            "footer",
            self._some(
                (1, generators[0]), (0.3, generators[1]), (0.4, lambda: self._links(3))
            ),
        )

    def _sidebar(self) -> str:
        def generate_about() -> str:
            return self._heading("related") + "".join(
                self._prose("sidebar", 60) for _ in range(self._count(2))
            )

        widgets = self._some(
            (0.5, generate_about),
            (0.6, self._related),
            (0.25, self._advert),
            (0.15, self._form),
        )
        return self._box("sidebar", widgets)

    def _related(self) -> str:
        def generate_teaser() -> str:
            tag = "article" if self._chance(0.3 * self._tag_rate) else "div"
            return f"<{tag}><h3><a>{self._text(8)}</a></h3>{self._prose('sidebar', 30)}</{tag}>"

        listing = (
            self._nested("div", generate_teaser, 3)
            if self._chance(0.3)
            else self._links(9)
        )
        return self._box("related", self._heading("related") + listing)

    def _notice(self) -> str:
        action = self._rng.choice(["", "<button>Accept</button>", "<a>Learn more</a>"])
        return self._box("notice", self._prose("notice", 50) + action)

    def _advert(self) -> str:
        ad_text = self._prose("advert", 40)
        return self._box(
            "advert", f"<a>{ad_text}</a>" if self._chance(0.3) else ad_text
        )

    def _form(self) -> str:
        fields = f"<label>{self._stock('form', 6)}</label><input><button>{self._stock('form', 2)}</button>"
        return self._box(
            "form", self._some((0.5, lambda: self._prose("form", 30))) + fields
        )

    def _byline(self) -> str:
        return self._box(
            "byline", self._links(2) if self._chance(0.4) else self._prose("byline", 8)
        )

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._tag_rate else "div"]
        )
        class_attr = (
            ' class="comment"'
            if self._chance(0.8 * self._name_rate)
            else self._filler_name()
        )
        author_template = self._rng.choice(
            [
                "",
                "<b>{}</b>",
                "<span>{}</span>",
                "<h4>{}</h4>",
                "<p><a>{}</a></p>",
                "<p>{}",
            ]
        )
        body_template = self._rng.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<div>{}</div>",
                '<div class="text"><p>{}</div>',
                " {}",
            ]
        )
        reply_link = self._rng.choice(["", "", "<a>Reply</a>"])
        max_words = self._rng.choice([20, 50, 120])

        def generate_comment() -> str:
            content = author_template.format(
                self._stock("comments", 3)
            ) + body_template.format(self._sentence(max_words))
            return f"<{tag}{class_attr}>{content}{reply_link}</{tag}>"

        thread = (
            self._nested("ol", generate_comment, 7)
            if tag == "li"
            else "".join(generate_comment() for _ in range(self._count(7)))
        )
        container_tag = self._rng.choice(["section", "div"])
        return self._box(
            "comments",
            self._heading("comments") + thread + self._some((0.3, self._form)),
            container_tag,
        )

    def _box(self, section: str, content: str, tag: str | None = None) -> str:
        """Wrap content in a page section marked by a landmark tag, a semantic class name, both or neither."""
        tag = (
            (tag or SECTION_TAGS.get(section, "div"))
            if self._chance(self._tag_rate)
            else "div"
        )
        if self._chance(self._name_rate * (1 if tag in ("div", "section") else 0.4)):
            prefix = self._rng.choice(
                [
                    *[""] * 4,
                    "site-",
                    "post-",
                    "main-",
                    "top-",
                    f"{self._made_up_name()} ",
                ]
            )
            class_attr = (
                f' class="{prefix}{self._rng.choice(SECTION_KEYWORDS[section])}"'
            )
        else:
            class_attr = self._filler_name()
        return f"<{tag}{class_attr}>{self._wrapped(content, 0.15)}</{tag}>"

    def _wrapped(self, content: str, rate: float = 0.35) -> str:
        while self._chance(rate):
            content = f"<div{self._filler_name()}>{content}</div>"
        return content

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(max_words)}</a>" for _ in range(self._count(8))]
        template = self._rng.choice(
            [
                "<li>{}</li>",
                "<li>{}</li>",
                "<li>{}",
                "{} ",
                "{} | ",
                "<div>{}</div>",
                "<p>{}</p>",
            ]
        )
        listing = "".join(map(template.format, links))
        return f"<ul>{listing}</ul>" if template.startswith("<li>") else listing

    def _heading(self, section: str) -> str:
        tag = self._rng.choice(["h2", "h3", "h3", "h4", "div"])
        return f"<{tag}>{self._stock(section, 3)}</{tag}>" if self._chance(0.6) else ""

    def _prose(self, section: str, max_words: int) -> str:
        return self._rng.choice(
            ["{}", "{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<span>{}</span>"]
        ).format(self._stock(section, max_words) + "." * self._chance(0.7))

    def _main(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{MAIN_TEXT_MARKER}{self._text(max_words)}{'.' * self._chance(0.2)}</{tag}>"

    def _nested(
        self, tag: str, generate_item: Callable[[], str], max_items: int
    ) -> str:
        return f"<{tag}>{''.join(generate_item() for _ in range(self._count(max_items)))}</{tag}>"

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Sample each ``(probability, generator)`` independently and join the output, occasionally shuffled."""
        parts = [
            generate() for probability, generate in options if self._chance(probability)
        ]
        return "".join(
            self._rng.sample(parts, len(parts)) if self._chance(0.3) else parts
        )

    def _stock(self, section: str, max_words: int) -> str:
        if section in SECTION_PHRASES and self._chance(0.4):
            return f"{self._rng.choice(SECTION_PHRASES[section])} {self._text(max_words) if self._chance(0.7) else ''}"
        return self._text(max_words)

    def _sentence(self, max_words: int) -> str:
        return self._text(max_words) + "." * self._chance(0.85)

    def _text(self, max_words: int) -> str:
        return escape(
            " ".join(self._rng.choices(self._words, k=self._count(max_words)))
        )

    def _filler_name(self) -> str:
        return (
            f' class="{self._made_up_name()}"'
            if self._chance(self._filler_rate)
            else ""
        )

    def _made_up_name(self) -> str:
        if self._chance(0.4):
            return self._rng.choice(LAYOUT_WORDS)
        return "".join(self._rng.sample(string.ascii_lowercase, 4))

    def _count(self, max_count: int) -> int:
        return self._rng.randint(1, max_count)

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
