"""Generate synthetic training pages with known main text from random combinations of common site components.

Weakly labelled crawl pages generalize poorly to sites without semantic markup. Synthetic pages identify components
with semantic tags, common or random names, or nothing at all, and some names are deliberately misleading. The text
is filler, since features depend only on lengths, punctuation and markup.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

from claimlens.llm.extraction.names import NAME_CUES, TOPIC_WORDS

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "heading": "header",
    "closing": "footer",
    "side": "aside",
}


class _SyntheticPageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choices(("tags", "names", "bare"), (4, 4, 2))[0]
        self._paragraph_words = self._random.choice(
            (6, 25, 60, 120, 250) if self._style != "bare" else (60, 120, 250)
        )
        self._paragraph_name = self._coinage() * self._maybe(0.4)
        self.main: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int, letter: str = "x") -> str:
        count = self._random.randint(min_words, max_words)
        suffixes = self._random.choices(
            ("", ",", "."), (self._random.choice((6, 14, 60)), 1, 1), k=count
        )
        return " ".join(
            letter * self._random.randint(2, 9) + suffix for suffix in suffixes
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._maybe(0.3):
            return self._some(
                lambda: self._link(max_words) + self._random.choice((" ", " | ")), 2, 8
            )
        return (
            f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}</li>', 2, 8)}</ul>"
        )

    def _note(self, max_words: int = 25) -> str:
        text = self._words(2, max_words) + (
            f" {self._link()}" if self._maybe(0.4) else ""
        )
        return text if self._maybe(0.4) else f"<p>{text}</p>"

    def _coinage(self) -> str:
        return "".join(self._random.choices(ascii_lowercase, k=5))

    def _topic(self) -> str:
        """Return an ambiguous id or class attribute that could name a site component or a section topic."""
        words = [self._random.choice(sorted(TOPIC_WORDS)), self._coinage()]
        return (
            f'id="{words[0]}"'
            if self._maybe(0.3)
            else f'{self._random.choice(("id", "class"))}="{"-".join(words)}"'
        )

    def _inset(self) -> str:
        class_name = self._random.choice(
            NAME_CUES[
                self._random.choice(("advert", "advert", "side", "notice"))
            ].split()
        )
        return f'<span class="{class_name}">{self._link(8) if self._maybe(0.3) else self._words(1, 16)}</span>'

    def _part(self, cue: str, inner_html: str, recognizable: bool = False) -> str:
        """Render a site component. If `recognizable` by position or structure, it may get an uninformative name."""
        if recognizable and self._style != "bare" and self._maybe(0.25):
            attribute = (
                self._topic() if self._maybe(0.5) else f'class="{self._coinage()}"'
            )
            return f"<div {attribute}>{inner_html}</div>"
        if self._style == "tags" and cue in _SEMANTIC_TAGS and self._maybe(0.85):
            return f"<{_SEMANTIC_TAGS[cue]}>{inner_html}</{_SEMANTIC_TAGS[cue]}>"
        class_name = (
            self._random.choice(NAME_CUES[cue].split()) if self._style != "bare" else ""
        )
        tag = (
            "p"
            if "<" not in inner_html and class_name and self._maybe(0.2)
            else self._random.choice(("div", "div", "section"))
        )
        return f'<{tag} class="{class_name} {self._coinage() * self._maybe(0.3)}">{inner_html}</{tag}>'

    def _main_text(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words, "m").split()
        self.main.append(" ".join(words))
        for index in self._random.sample(
            range(len(words)), len(words) // self._random.choice((6, 20, 500, 500))
        ):
            words[index] = self._random.choice(
                ('<a href="#">{}</a>', "<b>{}</b>")
            ).format(words[index])
        if self._style != "bare" and max_words > 16 and self._maybe(0.04):
            words.insert(self._random.randint(0, len(words)), self._inset())
        return " ".join(words)

    def _source(self, tag: str) -> str:
        return f'<{tag}><a href="#">{self._main_text(2, 12)}</a></{tag}>'

    def _main_block(self, paragraph_tag: str) -> str:
        weights = {
            "prose": 24,
            "line": 4,
            "h2": 3,
            "list": 2,
            "quote": 1,
            "table": 1,
            "figure": 1,
        }
        weights["sources"] = 2 * (self._style != "bare" and len(self.main) > 1)
        match self._random.choices(list(weights), list(weights.values()))[0]:
            case "sources" if self._maybe(0.5):
                return self._source("p")
            case "sources":
                return f"<ul>{self._some(lambda: self._source('li'), 1, 4)}</ul>"
            case "prose":
                text = self._main_text(
                    1 + self._paragraph_words // 6, self._paragraph_words
                )
                return f'<{paragraph_tag} class="{self._paragraph_name}">{text}</{paragraph_tag}>'
            case "line":
                return self._random.choice(
                    ("<p>{}</p>", "<pre>{}</pre>", "{}<hr>")
                ).format(self._main_text(1, 9))
            case "h2":
                return f"<h2>{self._main_text(1, 9)}</h2>"
            case "list":
                return f"<ul>{self._some(lambda: f'<li>{self._main_text(1, 16)}</li>', 2, 6)}</ul>"
            case "quote":
                return f"<blockquote><p>{self._main_text(4, 50)}</p></blockquote>"
            case "table":
                rows = [
                    self._some(lambda: f"<td>{self._main_text(1, 5)}</td>", 2, 3)
                    for _ in range(3)
                ]
                return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return (
            f"<figure><img><figcaption>{self._main_text(3, 14)}</figcaption></figure>"
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article") if self._style == "tags" else ("div", "li")
        )
        body_template = self._random.choice(
            ("<p>{}</p>", '<div class="text">{}</div>', "{}")
        )
        max_words = 30 if self._style == "bare" else self._random.choice((20, 60, 200))

        has_author = self._maybe(0.7)

        def make_comment() -> str:
            author = (
                f"<div>{self._link() if self._maybe(0.5) else self._words(1, 4)}</div>"
                * has_author
            )
            return f"<{tag}>{author}{body_template.format(self._words(3, max_words))}</{tag}>"

        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6)
        return self._part(
            "comments",
            heading + self._some(make_comment, 1 + has_author, 7),
            recognizable=has_author,
        )

    def _extra(self, in_article: bool = False) -> str:
        match self._random.choice(("advert", "notice", "side", "navigation", "form")):
            case "form":
                return f"<form>{self._note(14)}<label>{self._words(1, 3)}</label><input></form>"
            case "side":
                prose = self._some(
                    lambda: self._note(25 if self._style == "bare" else 90), 0, 2
                )
                links = (
                    self._links(9) if self._style == "bare" or self._maybe(0.7) else ""
                )
                return self._part(
                    "side",
                    f"<h3>{self._words(1, 3)}</h3>{prose}{links}",
                    bool(links) and not prose,
                )
            case "navigation":
                return self._part("navigation", self._links(), recognizable=True)
            case "advert" if in_article and self._maybe(0.4):
                return f"<hr>{self._inset()}<hr>"
            case cue:
                return self._part(
                    cue,
                    self._note(25 if self._style == "bare" else 60),
                    recognizable=not in_article,
                )

    def _article(self) -> str:
        title = f"<h1>{self._main_text(1, 12)}</h1>" if self._maybe(0.85) else ""
        if self._maybe(0.25):
            wrappers = {
                "tags": "<header>{}</header>",
                "names": '<div class="post-header">{}</div>',
            }
            title = wrappers.get(self._style, "<div>{}</div>").format(title)
        paragraph_tag = self._random.choice(("p", "p", "p", "div"))
        boilerplate_rate = self._random.choice((0, 0.2))

        def make_passage() -> str:
            boilerplate = (
                self._extra(in_article=True)
                if self._style != "bare"
                else f"<div>{self._links(8)}</div>"
            )
            return self._main_block(paragraph_tag) + boilerplate * self._maybe(
                boilerplate_rate
            )

        def make_section() -> str:
            if self._maybe(0.5):
                return f"<section>{self._some(make_passage, 1, 5)}</section>"
            return f"<section {self._topic()}><h2>{self._main_text(1, 6)}</h2>{self._some(make_passage, 1, 5)}</section>"

        if self._maybe(0.2):
            body = self._some(make_section, 2, 4)
        else:
            body = self._some(
                make_passage,
                3 if self._style == "bare" else 1,
                self._random.choice((3, 8, 25)),
            )
            body += self._some(make_section, 0, 2 * self._maybe(0.2))
        if self._maybe(0.3):
            body = self._part("content", body)
        inner_html = (
            title
            + body
            + (self._comments() if self._style != "bare" and self._maybe(0.15) else "")
        )
        if self._style != "tags":
            return (
                self._part("content", inner_html)
                if self._maybe(0.8)
                else f"<div>{inner_html}</div>"
            )
        return self._random.choice(
            ("<article>{}</article>", "<article>{}</article>", "<main>{}</main>")
        ).format(inner_html)

    def page(self) -> str:
        if self._maybe(0.06):
            return (
                self._some(lambda: self._main_block("p"), 1, 5)
                if self._maybe(0.7)
                else self._main_text(1, 30)
            )
        main_column = (
            self._article()
            + self._some(self._extra, 0, 1)
            + (self._comments() if self._maybe(0.45) else "")
        )
        if self._maybe(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if main_column.startswith("<article")
                else f"<div>{main_column}</div>"
            )
        columns = [
            self._some(self._extra, 0, 1),
            main_column,
            self._some(self._extra, 0, 2),
        ]
        if self._maybe(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        elif self._maybe(0.4):
            use_misleading_class = (
                self._style != "bare" and "<h1>" in main_column and self._maybe(0.4)
            )
            class_name = (
                self._random.choice(("has-sidebar", "content")) * use_misleading_class
            )
            columns = [f'<div class="{class_name}">', *columns, "</div>"]

        logo_template = self._random.choice(
            ("<div>{}</div>", "<h1>{}</h1>" if self._style != "bare" else "{}")
        )
        masthead = (
            logo_template.format(self._link())
            + self._note(10) * self._maybe(0.4)
            + self._links() * self._maybe(0.5)
        )
        header_parts = [
            self._part("heading", masthead),
            self._part("navigation", self._links()),
            self._extra(),
        ]
        footer_parts = [
            self._part("closing", self._note() + self._links() * self._maybe(0.5)),
            self._extra(),
        ]
        for parts in (header_parts, footer_parts):
            parts.append(
                f"<div>{self._note(20)}</div>"
                * (self._style != "names" and self._maybe(0.4))
            )
            parts[:] = [part for part in parts if self._maybe(0.7)]
        body = "".join([*header_parts, *columns, *footer_parts])
        return self._random.choices(
            ("{}", "<div>{}</div>", "<form>{}</form>"), (12, 7, 1)
        )[0].format(body)


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _SyntheticPageGenerator(seed)
    return generator.page(), "\n".join(generator.main)
