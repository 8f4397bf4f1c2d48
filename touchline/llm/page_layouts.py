"""Generate synthetic training pages by placing an unlabelled crawl's passages in common layouts.

Each layout is sampled at random. Its sections are marked by semantic tags, by class names or not at
all. Main content and boilerplate use the same passages, so only structure distinguishes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from touchline.llm.dom_features import KEYWORD_GROUPS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "article",
}
# Per site style: the probability of marking a section with a semantic tag, else with a class name.
_STYLES = [(0, 0), (0, 0), (0, 1), (0.5, 0.8), (0.5, 1), (1, 0), (1, 1), (1, 1)]
_PARAGRAPH_TEMPLATES = ["<p>{}</p>"] * 4 + [
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
]


class SyntheticPage:
    """A randomly generated page, with its markup in ``html`` and main text blocks in ``main``."""

    def __init__(self, passages: Sequence[str], seed: int) -> None:
        self._passages = passages
        self._random = Random(seed)
        self._pick = self._random.choice
        self._tagging, self._naming = self._pick(_STYLES)
        self.main: list[str] = []
        self.html = self._page()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _any_of(self, probability: float, *renderers: Callable[[], str]) -> str:
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self._chance(probability))

    def _words(self, max_words: int) -> str:
        words = self._pick(self._passages).split()
        return escape(" ".join(words[: self._random.randint(1, max_words)]))

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a> '

    def _blurb(self, max_words: int) -> str:
        return self._pick(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(max_words)
        )

    def _box(self, role: str, inner_html: str, tag: str | None = None) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self._tagging):
            tag = tag or _SEMANTIC_TAGS[role]
            use_keyword = self._chance(0.3)
        else:
            tag = self._pick(["div", "div", "section"])
            use_keyword = self._chance(self._naming)
        class_name = (
            self._pick(KEYWORD_GROUPS[role])
            if use_keyword
            else self._pick(["", f"x{self._random.random()}"])
        )
        if use_keyword and self._chance(0.15):
            class_name = f"{self._pick(KEYWORD_GROUPS['content'])}-{class_name}"
        inner_html = f"<div>{inner_html}</div>" if self._chance(0.15) else inner_html
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _heading(self) -> str:
        return self._some(lambda: f"<h3>{self._words(4)}</h3>", 0, 1)

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            inline_links = self._some(lambda: self._link(max_words), 1, 8)
            return self._pick([inline_links, f"<p>{inline_links}</p>"])
        return (
            f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}</li>', 1, 7)}</ul>"
        )

    def _menu(self) -> str:
        links = self._links(2)
        return links if links.startswith("<p>") else self._box("menu", links)

    def _header(self) -> str:
        site_name = self._pick([self._link(), self._words(4)])
        logo = self._pick(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(site_name)
        return self._box(
            "header", logo + self._any_of(0.5, lambda: self._blurb(20), self._menu)
        )

    def _footer(self) -> str:
        text = self._some(lambda: self._blurb(50), 1, 2)
        return self._box("footer", text + self._any_of(0.4, lambda: self._links(3)))

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = self._pick(["div", "div", "article"])
            return f"<{tag}><h4>{self._link(8)}</h4>{self._blurb(40)}</{tag}>"

        renderers = [lambda: self._links(10), render_teaser, lambda: self._blurb(120)]
        widgets = self._some(self._pick(renderers), 1, 3) + self._any_of(
            0.2, *renderers
        )
        return self._box("sidebar", self._heading() + widgets)

    def _notice(self) -> str:
        buttons = self._any_of(0.5, self._link, lambda: "<button>OK</button>")
        return self._box("notice", self._blurb(70) + buttons)

    def _advert(self) -> str:
        return self._box(
            "advert", self._blurb(40) + self._any_of(0.3, self._link, lambda: "<img>")
        )

    def _form(self) -> str:
        fields = self._some(lambda: f"<label>{self._words(3)}</label><input>", 1, 3)
        return self._box(
            "form", self._any_of(0.5, self._heading, lambda: self._blurb(30)) + fields
        )

    def _social(self) -> str:
        return self._box(
            "social", self._any_of(0.4, lambda: self._words(3)) + self._links(1)
        )

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        class_names = (
            ("comment", "text") if self._chance(0.6 * self._naming) else ("box", "box")
        )
        author_template = self._pick(["", "<b>{}</b>", '<div><a href="/">{}</a></div>'])
        body_template = self._pick(
            ["{}", "<p>{}</p>", f'<div class="{class_names[1]}"><p>{{}}</p></div>']
        )

        def render_comment() -> str:
            inner_html = author_template.format(self._words(2)) + body_template.format(
                self._words(200)
            )
            return f'<{tag} class="{class_names[0]}">{inner_html}</{tag}>'

        thread = self._some(render_comment, 1, self._pick([3, 12]))
        return self._box(
            "comments", self._heading() + thread + self._any_of(0.3, self._form)
        )

    def _main_block(self, template: str, max_words: int | None = None) -> str:
        words = self._pick(self._passages).split()[:max_words]
        self.main.append(" ".join(words))
        words = list(map(escape, words))
        if len(words) > 5 and self._chance(0.3):
            markup = self._pick(['<a href="/">{}</a>', "<b>{}</b>"])
            n_marked = self._random.randint(1, len(words) // 3)
            for i in self._random.sample(range(len(words)), n_marked):
                words[i] = markup.format(words[i])
        return template.format(" ".join(words))

    def _article_part(self, paragraph_template: str) -> str:
        def render_items(template: str, max_words: int) -> str:
            return self._some(lambda: self._main_block(template, max_words), 2, 4)

        def render_subheading() -> str:
            return self._main_block("<h2>{}</h2>", 6)

        def render_table_row() -> str:
            return "<tr>" + render_items("<td>{}</td>", self._pick([3, 9])) + "</tr>"

        if self._chance(0.7):
            return self._main_block(
                paragraph_template, self._pick([None, None, None, 1, 3, 12])
            )
        content_renderers = [
            render_subheading,
            lambda: self._main_block(
                self._pick(["<blockquote>{}</blockquote>", "<pre>{}</pre>"])
            ),
            lambda: self._main_block("<blockquote><p>{}</p></blockquote>"),
            lambda: self._main_block(
                "<figure><img><figcaption>{}</figcaption></figure>", 12
            ),
            lambda: "<ul>" + render_items("<li>{}</li>", self._pick([3, 40])) + "</ul>",
            lambda: f"<table>{self._some(render_table_row, 1, 3)}</table>",
            lambda: f"<section>{render_subheading()}{render_items(paragraph_template, 200)}</section>",
        ]
        boilerplate_renderers = [
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
        ]
        return self._pick(
            content_renderers + boilerplate_renderers * (self._naming == 1)
        )()

    def _instalments(self, first_section: str, paragraph_template: str) -> str:
        """Render an article split across same-class containers, with boilerplate between them."""
        container_template = (
            f'<div class="{self._pick(KEYWORD_GROUPS["content"])}">{{}}</div>'
        )

        def render_next_section() -> str:
            boilerplate = self._any_of(
                0.8, self._pick([self._advert, self._sidebar, self._form])
            )
            return boilerplate + container_template.format(
                self._some(lambda: self._article_part(paragraph_template), 1, 5)
            )

        return container_template.format(first_section) + self._some(
            render_next_section, 1, 3
        )

    def _article(self) -> str:
        title_template = self._pick(["<h1>{}</h1>"] * 3 + ["<h2>{}</h2>"])
        title = self._any_of(
            0.85, lambda: self._main_block(title_template, self._random.randint(1, 14))
        )
        title += self._any_of(0.2, self._social)
        if title and "h1" in title_template and self._chance(0.15):
            title = self._box("header", title)
        paragraph_template = self._pick(_PARAGRAPH_TEMPLATES)
        body = self._main_block(paragraph_template, self._pick([None, None, None, 5]))
        body += self._some(
            lambda: self._article_part(paragraph_template), 0, self._pick([2, 8, 30])
        )
        if self._naming == 1 and self._chance(0.12):
            return self._instalments(title + body, paragraph_template)
        if self._chance(0.2):
            body = self._box("content", body, "section")
        boilerplate_renderers = (
            self._social,
            self._sidebar,
            self._comments,
            self._footer,
        )
        boilerplate = self._any_of(0.15 * self._naming, *boilerplate_renderers)
        if self._chance(0.1):
            return title + self._box("content", body + boilerplate)
        article = title + body + boilerplate
        omit_container = paragraph_template == _PARAGRAPH_TEMPLATES[0] and self._chance(
            0.2
        )
        return article if omit_container else self._box("content", article)

    def _page(self) -> str:
        main_column = (
            self._any_of(0.15, self._menu, self._advert, self._notice) + self._article()
        )
        main_column += self._any_of(0.3, self._comments) + self._any_of(
            0.15, self._sidebar, self._form
        )
        main_column = self._pick(
            [
                main_column,
                f"<div>{main_column}</div>",
                self._box("content", main_column, "main"),
            ]
        )
        columns = [
            self._any_of(0.2, self._sidebar),
            main_column,
            self._any_of(0.3, self._sidebar),
        ]
        top = self._any_of(0.6, self._header, self._menu)
        top += self._any_of(0.3, self._notice, self._advert)
        bottom = self._any_of(0.15, self._advert, self._notice) + self._any_of(
            0.9, self._footer
        )
        table_layout = "<table><tr><td>{}<tr><td>{}<td>{}<td>{}<tr><td>{}</table>"
        layout = self._random.choices(
            ["{}{}{}{}{}", "{}<div>{}{}{}</div>{}", table_layout], [6, 3, 1]
        )[0]
        page = layout.format(
            top, *columns, self._blurb(30) if layout == table_layout else bottom
        )
        wrappers = [
            "{}",
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="with-sidebar">{}</div>',
        ]
        wrappers.append('<div class="content">{}</div>')
        return self._random.choices(wrappers, [20, 8, 1, 1, 1])[0].format(page)
