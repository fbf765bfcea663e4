"""Tests for main text extraction on synthetic HTML pages outside the decision tree's training set."""

from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from swathkit.llm.decision_tree import Split, fit_tree, predict
from swathkit.llm.example_pages import generate_labelled_pages
from swathkit.llm.frames import create_local_df
from swathkit.llm.html_blocks import FEATURES, extract_text_blocks
from swathkit.llm.html_text import (
    load_example_pages,
    extract_main_text,
    train_block_tree,
)
from tests.llm.corpus import make_text

FIRST = make_text(1, 45)
SECOND = make_text(2, 30)
OTHER = make_text(3, 40)
LINKS_HTML = "".join(
    f'<div><a href="/{n}">{make_text(n, n)}</a></div>' for n in (1, 2, 12, 1)
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MAIN_TEXT = f"A title\n{FIRST}\nShort.\n{SECOND}"
EXPECTED_TEXT_BY_HTML = {
    f"<header>{OTHER}</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>": MAIN_TEXT,
    f"<div>{OTHER}</div><main>{ARTICLE_HTML}<div class='adBox'>{OTHER}</div>{LINKS_HTML}<form>{OTHER}</form></main>": MAIN_TEXT,
    f"<article>{ARTICLE_HTML}<ol id=comments><li><article><p>{OTHER}</article></ol></article>": MAIN_TEXT,
    f"<body class='has-sidebar'><form><div class=menu>Home</div><article>{ARTICLE_HTML}</article></form>": MAIN_TEXT,
    f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<div>All rights reserved</div>": MAIN_TEXT,
    f"<div class='cookie-bar'>{OTHER}</div>{LINKS_HTML}{ARTICLE_HTML}<aside>{OTHER}</aside>": MAIN_TEXT,
    f"{LINKS_HTML}{ARTICLE_HTML}<article><a href=next>Read on</a></article><article>Teaser</article>": MAIN_TEXT,
    f"<article><h1><a href=self>A title</a></h1>{FIRST}</article>": f"A title\n{FIRST}",
    "<article><p class=notice>Closed today<p>One<p><b>Two<br>lines<p>cut o": "One\nTwo lines\ncut o",
    "<article>" + "<div>deep" * 50_000: "\n".join(["deep"] * 50_000),
    f"<div class='content has-sidebar'><article class='post tag-social'><h2>A</h2><p>{FIRST}</article>": f"A\n{FIRST}",
    f"<article>{ARTICLE_HTML}<section id=social-history><h2 id=related-work>More</h2><p>{OTHER}</section></article>": (
        f"{MAIN_TEXT}\nMore\n{OTHER}"
    ),
    f"<article><div><h1>A</h1><p>Lead</div><div><p>{FIRST}</div></article><p>{OTHER}": f"A\nLead\n{FIRST}",
    LINKS_HTML: "",
    "": "",
    None: "",
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a&amp;lt;b &#233;&#x41;&nbsp;&copy \n c<i>d</i></p>e",
            ["a&lt;b éA © cd", "e"],
        ),
        (
            "<title>no</title><SCRIPT>'</p>'<!--</script >a<style>p{}</style><!-- <p>no -->b",
            ["ab"],
        ),
        (
            "<p title='1 > 0'>1 < 2 <3</p></div></p><img alt=\">\">a<hr>b",
            ["1 < 2 <3", "a", "b"],
        ),
        (
            "<p hidden>no</p><p style='display: none'>no</p><svg/>yes<select><option>no</select>",
            ["yes"],
        ),
        (
            "<p>a<span class=ad><span>no</span>no</span> b<i style=display:none>no<p>c<i class=reply>d",
            ["a b", "cd"],
        ),
        (
            "a&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;<p x='" + "<a " * 50_000,
            ["a�A"],
        ),
    ],
    ids=["references", "scripts", "stray markup", "hidden", "inline", "endless"],
)
def test_blocks_contain_only_visible_text(page, blocks):
    assert extract_text_blocks(page)[0] == blocks


def test_block_features_include_neighbor_word_counts_and_link_densities():
    _, features = extract_text_blocks(
        "<p><a href=x>one two</a><p>one <a href=x>two</a> three four<p><a name=x>one</a>"
    )
    assert features[1][:6] == (4, 0.25, 2, 1, 1, 0)


def test_tree_splits_on_most_informative_feature_first():
    features = np.array([(n % 2, n % 3, n // 2) for n in range(20)], float)
    labels = (features[:, 2] > 4) | (features[:, 2] > 2) & (features[:, 0] == 1)
    tree = fit_tree(features, labels, max_depth=5, min_leaf=2)
    assert isinstance(tree, Split) and (tree.feature, tree.threshold, tree.above) == (
        2,
        4.5,
        True,
    )
    assert (predict(tree, features) == labels).all()


def test_held_out_accuracy_depends_on_word_count_and_link_density_features(spark):
    tree = train_block_tree(load_example_pages(spark))
    held_out = list(generate_labelled_pages(300, first_seed=10_000))[-300:]
    pages = [(*extract_text_blocks(page), main_text) for page, main_text in held_out]

    def exact_match_rate(feature_mask: list[bool]) -> float:
        predicted_blocks = (
            compress(blocks, predict(tree, np.array(features) * feature_mask))
            for blocks, features, _ in pages
        )
        return np.mean(
            [
                "\n".join(blocks) == main_text
                for blocks, (*_, main_text) in zip(predicted_blocks, pages)
            ]
        )

    assert exact_match_rate([True] * len(FEATURES)) > 0.8
    assert (
        exact_match_rate(
            [not name.startswith(("words", "link_density")) for name in FEATURES]
        )
        < 0.6
    )


def test_extracts_article_with_and_without_semantic_markup(spark):
    tree = train_block_tree(load_example_pages(spark))
    pages_df = (
        create_local_df(spark, zip([*EXPECTED_TEXT_BY_HTML] * 2), "html string")
        .withColumn("text", F.lit("own"))
        .coalesce(2)
    )
    assert [row.text for row in extract_main_text(pages_df, tree).collect()] == [
        *EXPECTED_TEXT_BY_HTML.values()
    ] * 2
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_empty_training_set_keeps_every_block(spark):
    assert train_block_tree(load_example_pages(spark).limit(0)) is True
