"""Tests for HTML text extraction. All pages, notices and reader comments here are synthetic."""

import html
import random
import re

import pytest

from spokeflow.llm import queries
from spokeflow.llm.html_blocks import FEATURES, IN_ARTICLE, text_blocks
from spokeflow.llm.html_text import (
    build_example_blocks,
    extract_main_text,
    fit_block_tree,
)
from tests.helpers import bag, make_df
from tests.llm.corpus import generate_text, read_rows

FIRST, SECOND, NOISE = (generate_text(random.Random(seed), 45) for seed in range(3))
STORY = f"<h1>Big news</h1><p>{FIRST}<p>{SECOND}"
STORY_TEXT = f"Big news\n\n{FIRST}\n\n{SECOND}"
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
PAGES = {
    f"""<header><h1>Site</h1>{MENU}</header><div id=cookieBanner>{NOISE}</div>
    <main><article>{STORY}<div class="ad-slot">{NOISE}</div><p>The end.</article>
    <ol class=comments><li><article>{NOISE}</article></ol></main>
    <aside>{NOISE}</aside><footer>{NOISE}""": f"{STORY_TEXT}\n\nThe end.",
    f"{MENU}<div>{STORY}</div>{MENU}<div>All rights reserved</div>": STORY_TEXT,
    f"<form><div class=with-sidebar>{MENU}<article>{STORY}</article></div></form>": STORY_TEXT,
    f"<article><header><h1>Big news</h1></header><p class=notice>{NOISE}<p>Yes": "Big news\n\nYes",
    """<title>T</title><article><script>s = "<p>no</p>"</script><style>p {}</style><!-- <p>no -->
    <p> a&amp;b&nbsp;&#233;\n <b>bo</b>ld<br>line <span hidden>no</span><button>no</button>
    &lt;p&gt; <a href=x>link</a>""": "a&b é bold line <p> link",
    "<article>" + "<div><b>" * 5000 + "deep": "deep",
    "<article>" + f"<p>{FIRST}" * 5000: "\n\n".join([FIRST] * 5000),
    "<article><p>1 < 2</b></i><![odd]></p><p class=": "1 < 2",
    f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
    f"<article>&#{'9' * 5000}; R&D": "\N{REPLACEMENT CHARACTER} R&D",
    FIRST: FIRST,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_example_blocks(spark))


def test_block_features_include_adjacent_blocks():
    _, (text, *features), _ = text_blocks(
        "<p><a href=/>ab</a> cd<main><h2>x y z</main><p>one"
    )
    assert text == "x y z"
    assert dict(zip(FEATURES, features)) == {
        "words": 3,
        "link_density": 0,
        "previous_words": 2,
        "previous_link_density": 0.5,
        "next_words": 1,
        "next_link_density": 0,
        "is_heading": 1,
        "zone": IN_ARTICLE,
    }


def test_extracts_main_text_from_unseen_page_layouts(spark, tree):
    rows = [(page, "old", 1) for page in PAGES] * 2
    pages = make_df(spark, rows, "html string, text string, words int")
    extracted = bag(extract_main_text(pages, tree))
    assert {page: text for page, text, _ in extracted} == PAGES
    assert set(extracted.values()) == {2}


def test_decision_tree_learns_custom_labels(spark):
    blocks = build_example_blocks(spark)
    heading_tree = fit_block_tree(blocks.withColumn("is_main", blocks.is_heading == 1))
    pages = make_df(spark, [(STORY,)], "html string")
    assert bag(extract_main_text(pages, heading_tree), "text") == {("Big news",): 1}


def test_empty_input_returns_no_rows(spark, tree):
    assert not bag(extract_main_text(make_df(spark, [], "html string"), tree))


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    expected = dict.fromkeys(map(build_expected_row, read_rows(sample_dir, "pages")), 1)
    assert bag(queries.page_main_texts(spark, sample_dir)) == expected
