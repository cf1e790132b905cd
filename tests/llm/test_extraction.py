"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import lit

from shoptrail.llm.corpus import PAGE_SCHEMA, read_pages
from shoptrail.llm.extraction.dom import parse_blocks
from shoptrail.llm.extraction.labels import composed_page
from shoptrail.llm.extraction.main_text import (
    decode,
    extract_main_text,
    predict_main_texts,
)
from shoptrail.llm.extraction.model import (
    BlockModel,
    build_labelled_blocks,
    train_block_model,
    build_training_pages,
)
from tests.llm.support import prose
from tests.support import assert_rows, create_dataframe

ARTICLE = [
    "Rivers run low",
    *[prose(seed, 2 + seed).replace("\n", " ") for seed in range(3)],
]
PARTS = {
    "title": ARTICLE[0],
    "body": "".join(f"<p>{line}</p>" for line in ARTICLE[1:]),
    "lines": "<br><br>".join(ARTICLE[1:]),
    "links": "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "About us")
    ),
    "short": prose(10, 1),
    "long": prose(11, 14),
}
LAYOUTS = {
    "blog": """<header><h1><a href=/>A blog</a></h1><p>{short}</p></header>
        <nav><ul>{links}</ul></nav>
        <main><article><header><h1>{title}</h1></header>{body}<footer>{short}</footer></article>
        <section id=comments><h2>2 comments</h2><article><p>{long}</article><article><p>{long}
        </article></section></main><aside><p>{long}</aside><footer><p>{short}</footer>""",
    "classes": """<div id=top><ul class=menu>{links}</ul></div><div class=cookieBanner>{short}
        <button>OK</button></div><div class="wrap with-sidebar"><div class=story><h1>{title}</h1>
        <div class=ad-box><p>{short}</div>{body}<div class=share><ul>{links}</ul></div></div>
        <div class=sidebar><h3>About</h3><p>{long}</div></div><div id=footer>{short}</div>""",
    "nameless": """<div class=x1><ul>{links}</ul></div><div class=x2><div class=x3><h1>{title}</h1>
        {body}</div><div class=x4><h3>More</h3><ul>{links}</ul></div></div>
        <div class=x5><h3>Talk</h3>
        <div class=x6><b>ann</b><p>{short}</div><div class=x6><b>bo</b><p>{long}</div></div>
        <div class=x7>{short}</div>""",
    "table": """<form><table><tr><td colspan=2><a href=/>Home</a> | <a href=/a>News</a><tr><td>
        <ul>{links}</ul><td><h2>{title}</h2>{lines}<tr><td>Copyright 1999</table></form>""",
    "inside": """<article><h1>{title}</h1><aside>{short}</aside>{body}<form><p>{short}</p>
        <label>Mail</label><input></form>
        <div class=comments><div class=comment><p>{long}</div></div>
        </article>""",
    "bare": "<h1>{title}</h1>{body}",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_block_model(build_training_pages(read_pages(spark, small_dir)))


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p><b>one<br><p>t<i>w</i>o \n too</p>tail", ["one", "two too", "tail"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>a",
            ["a"],
        ),
        ("&amp;lt; &copy; &#x1F600; &nope; 1 < 2", ["&lt; © 😀 &nope; 1 < 2"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul></div></p>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p hidden>x<p>a<span style='display: none'><span>y</span>z</span>b", ["ab"]),
        (
            "<div>a<noscript><div>x</div></noscript>b</div><p>cut <a href='",
            ["ab", "cut"],
        ),
        ("<![if x]><![bogus[ y ]]><?php z ?><p>a", ["a"]),
    ],
)
def test_parsing(page, lines):
    assert [block.text for block in parse_blocks(page) if block.text] == lines


def test_decode_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(100):
        parents = [0, *[rng.randrange(node) for node in range(1, 8)]]
        log_odds = [rng.uniform(-2, 2) for _ in parents]
        valid_labellings = [
            list(labels)
            for labels in itertools.product([False, True], repeat=len(parents))
            if all(
                labels[parent] >= labels[node] for node, parent in enumerate(parents)
            )
        ]
        assert decode(parents, log_odds) == max(
            valid_labellings, key=lambda labels: np.dot(labels, log_odds)
        )


def test_exported_trees_match_spark_gbt_scores(spark):
    pages = create_dataframe(
        spark, map(composed_page, range(10)), "html string, main_text string"
    )
    blocks = build_labelled_blocks(pages.coalesce(1))
    gbt_model = GBTClassifier(maxIter=2, maxDepth=4, minInstancesPerNode=20).fit(blocks)
    scored = gbt_model.transform(blocks).collect()
    actual = BlockModel.of(gbt_model).log_odds(
        np.array([row.features.toArray() for row in scored])
    )
    probabilities = np.array([row.probability.toArray() for row in scored])
    assert actual == pytest.approx(np.log(probabilities[:, 1] / probabilities[:, 0]))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, name):
    assert (
        predict_main_texts(model, [LAYOUTS[name].format(**PARTS)])[0].split("\n")
        == ARTICLE
    )


def test_precision_and_recall_on_unseen_synthetic_pages(model):
    pages = [composed_page(seed) for seed in range(10**6, 10**6 + 300)]
    correct_chars = predicted_chars = expected_chars = 0
    for page, text in zip(
        pages, predict_main_texts(model, [page["html"] for page in pages])
    ):
        main_lines = page["main_text"].split("\n")
        correct_chars += sum(
            len(line) for line in text.split("\n") if line in main_lines
        )
        predicted_chars += len(text.replace("\n", ""))
        expected_chars += len(page["main_text"].replace("\n", ""))
    assert (
        correct_chars / predicted_chars > 0.97 and correct_chars / expected_chars > 0.97
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir, model):
    pages = read_pages(spark, medium_dir)
    expected = []
    for page_id, url, page in pages.collect():
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows(extract_main_text(pages, model), expected)


def test_edge_case_pages(spark, model):
    line = ARTICLE[1]
    expected_by_html = {
        None: "",
        "": "",
        "<nav><ul>{links}</ul></nav><footer>{short}</footer>".format(**PARTS): "",
        line: line,
        "<div>" * 5000 + f"<p>{line}": line,
        f"<article>{f'<p>{line}' * 5000}": "\n".join([line] * 5000),
    }
    pages = create_dataframe(
        spark, [(None, None, page) for page in expected_by_html] * 2, PAGE_SCHEMA
    )
    actual = extract_main_text(
        pages.withColumns({"text": lit(1), "n_chars": lit("x")}), model
    )
    assert_rows(
        actual,
        [(None, None, text, len(text)) for text in expected_by_html.values()] * 2,
    )
    assert extract_main_text(pages.limit(0), model).collect() == []
