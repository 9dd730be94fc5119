"""Synthetic labelled pages in common web layouts, built from filler words.

They provide training data for tags that may be missing from a user's own labelled pages.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_LAYOUTS = (
    "<div>{menu}</div><div>{line}</div><article>{content}</article><div>{teasers}</div><div><p>{prose}</p></div>",
    "<header>{menu}</header><p>{line}</p><main><article>{content}</article><div>{teasers}</div></main><p>{line}</p>",
    "<div>{links}</div><div class='content'>{content}</div><section><h3>{title}</h3>{remarks}</section>",
    "<main>{links}{content}{menu}</main>",
    "<nav>{menu}</nav><main><article>{content}</article><section><h3>{title}</h3>{remarks}</section></main>",
    "<div><div>{title}</div>{menu}</div><div><div>{content}</div><div>{teasers}</div></div><div>{line} {links}</div>",
    "<div><p>{line}</p></div><div>{links}</div><div>{content}</div><div>{teasers}</div><div><p>{line}</p></div>",
    "<div>{menu}</div><div>{line}</div>{content}<div><div>{line}</div></div>",
    "<div><p>{prose}</p></div><div>{menu}</div>{content}<div>{teasers}</div><div><p>{prose}</p></div>",
    "<p>{line}</p><nav>{menu}</nav>{content}<footer>{links}</footer><p>{line}</p>",
    "<table><tr><td>{links}</td></tr><tr><td>{menu}</td><td>{content}</td><td>{teasers}</td></tr></table>{links}",
)


def layout_examples(count: int = 330) -> Iterator[tuple[str, str]]:
    """Yield a deterministic sequence of (html, main text) pairs."""
    for seed in range(count):
        yield _PageGenerator(seed).fill(_LAYOUTS[seed % len(_LAYOUTS)])


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._main = []

    def fill(self, layout: str) -> tuple[str, str]:
        html = layout.format(
            content=self._content(
                is_marked="article>" in layout or "'content'" in layout
            ),
            title=self._words(1, 3),
            line=self._words(3, 12),
            prose=self._words(20, 60),
            menu=f"<ul>{self._links('<li>{}</li>', 2)}</ul>",
            links=self._links("{} ", 2),
            teasers=f"<h3>{self._words(1, 3)}</h3><ul>{self._links('<li>{}</li>', 9)}</ul>",
            remarks="".join(
                f"<div><b>{self._words(1, 2)}</b><p>{self._words(5, 40)}</p></div>"
                for _ in range(3)
            ),
        )
        return f"<html><body>{html}</body></html>", "\n".join(self._main)

    def _content(self, is_marked: bool) -> str:
        """Generate a heading and random sections. Content marked as an article may be short and have nested containers."""
        builders = [
            lambda: self._block("p", 15, 90),
            lambda: self._block("p", 1, 3),
            lambda: f"<p><b>{self._kept(self._words(1, 8))}</b><br></p>",
            lambda: self._block("h2", 1, 6) + self._linked_paragraph(),
            lambda: f"<blockquote>{self._block('p', 3, 30)}</blockquote>",
            lambda: f"<ul>{''.join(self._block('li', 1, 9) for _ in range(3))}</ul>",
            lambda: f"<table><tr>{''.join(self._block('td', 1, 4) for _ in range(4))}</tr></table>",
            lambda: f"<div class='ad'>{self._words(4, 12)}</div>{self._block('p', 2, 40)}",
        ]
        html = self._block("h1", 1, 9) + self._random.choice(
            ["", "", "<div class='share'></div>"]
        )
        if is_marked:
            builders.append(lambda: f"<section>{self._block('div', 2, 20)}</section>")
            builders.append(lambda: f"<div><div>{self._block('p', 2, 20)}</div></div>")
            builders.append(
                lambda: f"<div><a href='/'>{self._words(3, 9)}</a></div>{self._block('p', 9, 40)}"
            )
        else:
            tag = self._random.choice(["p", "p", "p", "div"])
            html += (
                self._block("p", 10, 60)
                + self._block(tag, 30, 90)
                + self._block(tag, 30, 90)
            )
            html += self._block("p", 20, 60)
        return html + "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(1, 6))
        )

    def _linked_paragraph(self) -> str:
        before = self._words(3, 20)
        link = self._words(1, 4)
        after = self._words(3, 20)
        self._kept(f"{before} {link} {after}")
        return f"<p>{before} <a href='/'>{link}</a> {after}</p>"

    def _links(self, template: str, max_words: int) -> str:
        links = (
            f"<a href='/'>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(3, 8))
        )
        return "".join(map(template.format, links))

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self._kept(self._words(min_words, max_words))}</{tag}>"

    def _kept(self, text: str) -> str:
        self._main.append(text)
        return text

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._random.randrange(10**6)}"
            for _ in range(self._random.randint(min_words, max_words))
        )
