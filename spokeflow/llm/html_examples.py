"""Hand-labelled HTML templates used to generate the block classifier's default training data.

``{main 5-80}`` expands to 5 to 80 words of main text, and ``{other 1-3}`` to boilerplate words.
Block features do not depend on the specific words, so the label itself is used as filler text.
"""

from __future__ import annotations

import random
import re

MAIN = "main"

_MENU = "<ul>" + '<li><a href="/">{other 1-3}</a></li>' * 3 + "</ul>"
_TEASERS = "<ul>" + '<li><a href="/">{other 4-14}</a></li>' * 2 + "</ul>"
_LINK_BAR = "<div>" + '<a href="/">{other 1-2}</a> | ' * 5 + "</div>"

_HEADLINES = ("<h1>{main 1-12}</h1>", '<h1><a href="/">{main 2-12}</a></h1>')
_PARAGRAPHS = (
    "<p>{main 20-60}</p>",
    "<p>{main 40-250}</p>",
    '<p>{main 15-40} <a href="/">{main 1-6}</a> {main 1-30}</p>',
)
_SHORT_TEXT = (
    "<p>{main 1-4}</p>",
    "<p>{main 3-20}</p>",
    "<h2>{main 1-7}</h2><p>{main 10-90}</p>",
    '<p>{main 2-5} <a href="/">{main 1-5}</a></p>',
    "<ul><li>{main 1-8}</li><li>{main 1-8}</li></ul>",
)
_MARKED_BOILERPLATE = (
    "<header><h1>{other 1-4}</h1></header>",
    f"<nav>{_MENU}</nav>",
    '<div class="cookie-notice">{other 15-70}</div>',
    '<div class="ad">{other 2-40}</div>',
    "<form><p>{other 4-30}</p></form>",
    "<aside><h2>{other 1-3}</h2><p>{other 10-80}</p></aside>",
    '<ol id="comments"><li>{other 5-150}</li><li>{other 20-120}</li></ol>',
    "<footer>{other 3-50}</footer>",
)
_UNMARKED_BOILERPLATE = (
    f"<div>{{other 1-6}}</div>{_MENU}",
    f"{_MENU}<div>{{other 1-8}}</div>{_LINK_BAR}",
    f"<h3>{{other 1-3}}</h3>{_TEASERS}",
    f"{_LINK_BAR}<div>{{other 2-14}}</div>",
    f"{_MENU}<div>{{other 2-14}}</div>",
)
# This boilerplate can only be distinguished from main text on pages with article markup.
_TEXT_HEAVY_BOILERPLATE = (
    "<div>{other 1-60}</div>",
    "<h3>{other 1-3}</h3><p>{other 5-150}</p>",
)


def _generate_page(rng: random.Random) -> str:
    def sample_templates(templates: tuple[str, ...], max_count: int) -> str:
        return "".join(rng.choices(templates, k=rng.randint(0, max_count)))

    boilerplate = _MARKED_BOILERPLATE + _UNMARKED_BOILERPLATE * 2
    text_templates = (_PARAGRAPHS + _SHORT_TEXT) * 3
    if rng.random() < 0.5:
        boilerplate += _TEXT_HEAVY_BOILERPLATE * 3
        article_body = sample_templates(
            (*text_templates, *_MARKED_BOILERPLATE[3:6], _TEASERS), 10
        )
        article = f"<article>{sample_templates(_HEADLINES, 1)}{article_body}</article>"
    else:
        article = sample_templates(_HEADLINES, 1) + sample_templates(
            text_templates, 5
        ).join(rng.choices(_PARAGRAPHS, k=2))
    return sample_templates(boilerplate, 3) + article + sample_templates(boilerplate, 3)


def generate_example_pages(count: int = 400) -> list[str]:
    """Generate synthetic pages from a fixed seed; about half have an ``<article>`` element."""
    rng = random.Random(0)

    def expand_placeholder(match: re.Match) -> str:
        return " ".join([match[1]] * rng.randint(int(match[2]), int(match[3])))

    return [
        re.sub(r"\{(\w+) (\d+)-(\d+)\}", expand_placeholder, _generate_page(rng))
        for _ in range(count)
    ]
