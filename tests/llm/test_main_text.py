"""Tests for main text extraction: exact inference, held-out pages and malformed HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from drawlake.llm.dom import Forest
from drawlake.llm.main_text import (
    WRAPPER,
    edge_marginals,
    extract_main_text,
    label_plain_articles,
    train_tree_model,
)
from drawlake.llm.tables import read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, random_line


def labelled_pages(spark, seed, count):
    """Generate pages whose article and comment paragraphs can be distinguished only by their DOM ancestors."""
    rng, rows = random.Random(seed), []

    def generate_blocks():
        return [
            random_line(rng, rng.choice([1, 30, 80])) for _ in range(rng.randint(1, 6))
        ]

    for _ in range(count):
        article = generate_blocks()
        comments = generate_blocks()
        regions = [
            f'<div class="story"><div><p>{"<p>".join(article)}</div></div>',
            f'<div id="readerComments"><div><p>{"<p>".join(comments)}</div></div>',
            f'<ul><li><a href="/">{random_line(rng, 2)}</a><li><a href="/">{random_line(rng, 1)}</a></ul>',
            f"<footer>{random_line(rng, 20)}</footer>",
        ]
        selected = regions[:1] + rng.sample(regions[1:], rng.randint(0, 3))
        rows.append(
            (
                f"<html><body>{''.join(rng.sample(selected, len(selected)))}</body></html>",
                "\n".join(article),
            )
        )
    return spark.createDataFrame(
        [*rows, (None, "x"), ("<p>x", None)], "html string, main_text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_tree_model(labelled_pages(spark, 1, 120))


def test_message_passing_marginals_match_brute_force():
    forest = Forest.parse(["<div>a<p>b</p></div><p>c", ""])
    num_nodes = len(forest.parents)
    potentials = np.random.default_rng(0).normal(size=(num_nodes, 3, 3))
    expected = np.zeros((num_nodes, 3, 3))
    for states in product(range(3), repeat=num_nodes):
        edges = (
            np.arange(num_nodes),
            np.array([*states, WRAPPER])[forest.parents],
            states,
        )
        expected[edges] += np.exp(potentials[edges].sum())
    assert edge_marginals(forest, potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_separates_articles_from_comments_on_held_out_pages(spark, model):
    extracted = extract_main_text(
        labelled_pages(spark, 2, 100).dropna(), model
    ).collect()
    assert [(row.text, row.n_chars) for row in extracted] == [
        (row.main_text, len(row.main_text)) for row in extracted
    ]


def test_model_trained_on_markup_labels_generalizes_to_unseen_pages(spark, test_data):
    pages = read_corpus(spark, str(test_data / "sf0.01"), "pages")
    model = train_tree_model(label_plain_articles(pages.filter("page_id % 2 = 0")))
    extracted = extract_main_text(
        label_plain_articles(pages.filter("page_id % 2 = 1")), model
    ).collect()
    assert len(extracted) > 100 and all(row.text == row.main_text for row in extracted)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#x1F600;&eacute; </p>", ["a bc &lt; 😀é"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<p><b>one<br><p>two</i></span></div><li>three<li>four",
            ["one", "two", "three", "four"],
        ),
        ("a<svg><text>b</text></svg> c<noscript><p>d</noscript>", ["a c"]),
        ('<p title="a>b">1 < 2</p><p>cut <a hre', ["1 < 2", "cut"]),
        ("<![bogus]><?pi?><SVG/><P CLASS=a>x<!-- open", ["x"]),
        pytest.param(
            f"&#{'9' * 5000};" + "<a b='" * 100_000,
            ["\N{REPLACEMENT CHARACTER}"],
            id="hostile",
        ),
    ],
)
def test_parses_blocks_from_malformed_and_edge_case_html(html, blocks):
    assert list(filter(None, Forest.parse([html]).texts)) == blocks


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    lines = [random_line(random.Random(n), 30) for n in range(5000)]
    large_page = f'<html><body><div class="story"><div><p>{"<p>".join(lines)}'
    pages = spark.createDataFrame(
        [
            (html,)
            for html in [*EDGE_CASE_TEXTS, "<div>" * 3000, large_page, large_page]
        ],
        "html string",
    )
    extracted = extract_main_text(
        pages.withColumns({"TEXT": lit(1), "fields": lit(2)}), model
    )
    texts = [row.text for row in extracted.collect()]
    assert extracted.columns == ["html", "fields", "text", "n_chars"]
    assert texts[:3] + texts[-3:] == [
        "",
        "",
        "",
        "",
        "\n".join(lines),
        "\n".join(lines),
    ]
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_untrained_model_keeps_all_visible_text(spark):
    pages = spark.createDataFrame(
        [("<nav>a</nav><p>b", "b")], "html string, main_text string"
    )
    assert (
        extract_main_text(pages, train_tree_model(pages.limit(0))).first().text
        == "a\nb"
    )
