"""Generate labelled pages for an unlabelled crawl by rendering article text in common layouts.

The boilerplate around the article is filled with the same kind of text, so a model must learn from
page structure and cannot classify every long paragraph as main text.
"""

import random
from collections.abc import Sequence
from html import escape

from curbcast.llm.block_features import CUE_PHRASES
from curbcast.llm.html_blocks import PART_KEYWORDS

# The semantic HTML tag for each page part that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Truncate filler paragraphs to this length, since no feature distinguishes longer ones.
_FILLER_CHARS = 1000

# (wrapper template, block tag) pairs for lists, quotations, code, tables and figures.
_NESTED_BLOCK_TEMPLATES = (
    ("<ul>{}</ul>", "li"),
    ("<ol>{}</ol>", "li"),
    ("<dl>{}</dl>", "dd"),
    ("<blockquote>{}</blockquote>", "p"),
    ("{}", "blockquote"),
    ("{}", "pre"),
    ("<table><tr>{}</tr></table>", "td"),
    ("<figure>{}</figure>", "figcaption"),
)


class SyntheticPage:
    """A randomly generated page. ``article`` lists the main text blocks in its ``html``."""

    def __init__(self, paragraphs: Sequence[str], seed: str):
        self._random = random.Random(seed)
        self._serial = 0
        self._paragraphs = [
            text[:_FILLER_CHARS] for text in self._random.choices(paragraphs, k=50)
        ]
        self._semantic = self._chance(0.5)
        self._clutter, self._naming = self._pick(0.3, 1, 1, 1), self._pick(
            0, 0.8, 0.9, 1
        )
        self.article: list[str] = []
        self.html = self._fragment() if self._chance(0.1) else self._page()

    def _fragment(self) -> str:
        """Render a main text fragment without any surrounding boilerplate."""
        blocks = self._blocks(
            3, self._pick("p", "p", "div", "body"), self._pick(4, None), main=True
        )
        return self._pick(
            blocks, blocks, self._wrap(blocks, "", self._pick("article", "div"))
        )

    def _page(self) -> str:
        top = self._some(notice=0.3, header=0.7, menu=0.7, advert=0.4)
        middle = "".join(
            self._random.sample([self._main(), self._some(sidebar=0.6)], 2)
        )
        if self._chance(0.5):
            middle = self._wrap(middle, self._pick("", "", "content"))
        bottom = self._some(comments=0.3, advert=0.3, form=0.2)
        bottom += self._some(
            footer=0.75, notice=0.2
        ) or self._copyright() * self._chance(0.6)
        return f"<html><body>{top}{middle}{bottom}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)

    def _text(self, max_words: int | None = None) -> str:
        """Return the start of a random paragraph, prefixed with a counter to keep blocks unique."""
        self._serial += 1
        n_words = max_words and self._random.randint(1, max_words)
        words = self._pick(*self._paragraphs).split()[:n_words]
        return " ".join([str(self._serial), *words])

    def _block(
        self, tag: str, max_words: int | None = None, linked=False, main=False
    ) -> str:
        text = self._text(max_words)
        if main:
            self.article.append(text)
        link_end = (
            len(text)
            if linked
            else self._random.randrange(len(text)) * self._chance(0.15)
        )
        return (
            f"<{tag}><a>{escape(text[:link_end])}</a>{escape(text[link_end:])}</{tag}>"
        )

    def _blocks(
        self, max_blocks: int, tag: str, max_words: int | None = None, **flags: bool
    ) -> str:
        n_blocks = self._random.randint(1, max_blocks)
        return "".join(self._block(tag, max_words, **flags) for _ in range(n_blocks))

    def _copyright(self) -> str:
        return f"<p>© {escape(self._text(6))}</p>"

    def _wrap(
        self, inner_html: str, part: str, tag: str = "div", surely: bool = False
    ) -> str:
        """Wrap HTML in ``tag``, adding a CSS class for ``part`` at random or if ``surely``."""
        has_class = part and (surely or self._chance(self._naming))
        class_name = self._pick(*PART_KEYWORDS[part].split()) if has_class else ""
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _some(self, *, within: bool = False, **probabilities: float) -> str:
        """Render random boilerplate, always marked by tag or class if ``within`` the article."""
        parts = [
            part
            for part, prob in probabilities.items()
            if self._chance(prob * self._clutter)
        ]
        markup = ""
        for part in self._random.sample(parts, len(parts)):
            if self._semantic and part in _SEMANTIC_TAGS and self._chance(0.85):
                markup += self._wrap(self._furniture(part), "", _SEMANTIC_TAGS[part])
            elif part == "menu" and not within and self._chance(0.3):
                markup += self._furniture(part)
            else:
                tag = self._pick("div", "div", "div", "section")
                markup += self._wrap(self._furniture(part), part, tag, surely=within)
        return markup

    def _furniture(self, part: str) -> str:
        text_tag = self._pick("p", "p", "div")
        heading_tag = self._pick("h2", "h3", "h4")
        links = f"<ul>{self._blocks(6, 'li', 7, linked=True)}</ul>"
        if part == "menu":
            return self._pick(links, self._block("div", 8, linked=True))
        if part == "header":
            site_name = self._block(
                self._pick("h1", "div", "p"), 3, linked=self._chance(0.5)
            )
            return (
                site_name
                + self._block(text_tag, 12) * self._chance(0.5)
                + links * self._chance(0.4)
            )
        cue = self._pick(*CUE_PHRASES[part])
        heading = self._pick(
            "", self._block(heading_tag, 3), f"<{heading_tag}>{cue}</{heading_tag}>"
        )
        if part == "comments":
            return heading + self._comments(text_tag)
        if part == "sidebar":
            return heading + self._pick(
                links, self._blocks(2, text_tag), links + self._block(text_tag)
            )
        if part == "footer":
            notice = self._pick("", self._copyright())
            return self._pick(links, self._blocks(2, text_tag), cue) + notice
        blurb = self._blocks(
            2, text_tag, self._pick(6, 25, None), linked=self._chance(0.25)
        )
        return self._pick("", f"<p>{cue}</p>") + blurb

    def _comments(self, text_tag: str) -> str:
        tag = self._pick("div", "div", "li", "article" if self._semantic else "div")
        part = self._pick("comments", "comments", "content", "")
        has_author = self._chance(0.5)
        return "".join(
            self._wrap(
                self._block("div", 3) * has_author + self._blocks(2, text_tag),
                part,
                tag,
            )
            for _ in range(self._random.randint(1, 5))
        )

    def _main(self) -> str:
        header = ""
        if self._chance(0.85):
            header += self._block("h1" if self._chance(0.85) else "h2", 12, main=True)
        header += self._some(within=True, extras=0.3)
        tag = self._pick("article", "article", "main") if self._semantic else "div"
        tag = "td" if self._chance(0.08) else tag
        body = self._body(may_be_tiny=bool(self.article) or self._semantic)
        if self._chance(0.2):
            main = header + self._pick(body, body, self._wrap(body, "content", tag))
        else:
            header = (
                f"<header>{header}</header>"
                if self._semantic and self._chance(0.3)
                else header
            )
            main = self._wrap(header + body, self._pick("", "content", "content"), tag)
        main += self._some(comments=0.3, sidebar=0.2, advert=0.2)
        return (
            f"<main>{main}</main>" if tag == "article" and self._chance(0.4) else main
        )

    def _body(self, may_be_tiny: bool) -> str:
        text_tag = "p" if self._chance(0.85) else "div"
        if may_be_tiny and self._chance(0.15):
            return self._block(text_tag, 4, main=True)
        body = "".join(
            self._section(text_tag) for _ in range(self._pick(1, 1, 2, 3, 5))
        )
        if self._chance(0.3):
            body = self._wrap(body, self._pick("", "content", "content"))
        trailing_probs = {
            "extras": 0.25,
            "sidebar": 0.15,
            "comments": 0.15,
            "footer": 0.1,
            "menu": 0.1,
        }
        return body + self._some(within=True, **trailing_probs)

    def _section(self, text_tag: str) -> str:
        section = ""
        if self._chance(0.3):
            section += self._block(self._pick("h2", "h2", "h3", "h4"), 8, main=True)
        section += self._blocks(4, text_tag, main=True)
        if self._chance(0.4):
            template, tag = self._pick(*_NESTED_BLOCK_TEMPLATES)
            section += template.format(
                self._blocks(4, tag, self._pick(3, 20), main=True)
            )
        section += self._some(
            within=True, advert=0.15, sidebar=0.1, form=0.05, notice=0.05
        )
        return f"<section>{section}</section>" if self._chance(0.15) else section
