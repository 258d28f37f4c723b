"""Tests that the block labeller extracts the main text from unseen pages. All pages are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import (
    extract_main_text,
    fit_block_labeller,
    infer_markup_labels,
)
from tallyhouse.llm.lstm import BidirectionalLstm
from tallyhouse.llm.markup import parse_leaf_blocks
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support.rows import values

HTML_TEMPLATES = [
    "<header>{short}</header><nav>{menu}</nav><main><article>{article}</article><aside>{prose}</aside></main>",
    '<div id="topNav">{menu}</div><div class="post-content">{article}</div><div class="comments">{prose}{prose}</div>',
    "<div class=cookie-notice>{prose}</div><article>{article}<div class=ad>{prose}</div><form>{short}</form></article>",
    "<p>{short}</p><article>{article}</article><section><h3>{short}</h3>{prose}</section><footer>{prose}</footer>",
    '<div class="menu">{menu}</div><table><tr><td class="sidebar">{prose}<td>{article}</table><p class=footer>{short}',
]
NON_SEMANTIC_TEMPLATE = "<div>{menu}</div><div>{article}</div><div>{menu}</div>"


def page(rng: Random, template: str) -> tuple[str, str]:
    """Generate a random page and return its HTML and expected main text."""

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{rng.randrange(500)}" for _ in range(rng.randint(min_words, max_words))
        )

    paragraphs = [f"{generate_text(15, 80)}." for _ in range(rng.randint(2, 8))]
    menu = "".join(
        f'<li><a href="/">{generate_text(1, 2)}</a>' for _ in range(rng.randint(3, 7))
    )
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    parts = {
        "short": generate_text(2, 6),
        "menu": f"<ul>{menu}</ul>",
        "prose": f"<p>{generate_text(10, 40)}.</p>",
        "article": article,
    }
    return template.format(**parts), " ".join(paragraphs)


def pages(spark, html_pages):
    return table(spark, "page_id long, html string", enumerate(html_pages))


def compute_extraction_accuracy(
    spark, labeller, examples: list[tuple[str, str]]
) -> float:
    extracted = values(
        extract_main_text(pages(spark, [html for html, _ in examples]), labeller),
        "page_id",
        "text",
    )
    return np.mean(
        [
            text == expected
            for (_, text), (_, expected) in zip(extracted, examples, strict=True)
        ]
    )


@pytest.fixture(scope="module")
def labeller(spark) -> BidirectionalLstm:
    rng = Random(1)
    return fit_block_labeller(
        pages(
            spark,
            [None, "", *(page(rng, template)[0] for template in HTML_TEMPLATES * 40)],
        )
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b> &amp;lt;&nbsp;\n c<br>d<p>e", ["ab &lt; c d", "e"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<!-->d',
            ["acd"],
        ),
        (
            "<p title=\"a>b\" id='c>'>1 < 2 <3</p><hr>x</div></i>y<!-- open",
            ["1 < 2 <3", "x", "y"],
        ),
        ("<p>it's <a href=x/>fine</a></p><p class=", ["it's fine"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + '<a b="' * 50_000, ["deep"]),
    ],
    ids=["inline", "hidden", "broken", "cut off", "hostile"],
)
def test_parses_html_into_leaf_blocks(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "html",
    [
        "<header>site</header><article class=has-comments><header>title</header><p>a<button>like</button>b</article>c",
        "<form><p>notice<main><article><h1>title</h1>a<hr>b</article><p>a reader's remark</main></form>",
        "<div><p>notice</div><h1>title</h1><div><p>a<p><a href=/>more</a><p>b</div><div><div><p>remark</div></div>",
    ],
)
def test_infers_main_content_labels_from_markup_or_layout(html):
    blocks = parse_leaf_blocks(html)
    assert [
        block.text
        for block, is_main in zip(blocks, infer_markup_labels(blocks))
        if is_main
    ] == ["title", "a", "b"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalLstm(3, hidden=2, dtype=np.float64)
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.integers(2, size=8)

    def compute_loss() -> float:
        return -np.mean(np.log(np.abs(1 - labels - network.predict(inputs, lengths))))

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_lstm_context_is_bidirectional_and_isolated_per_sequence():
    network = BidirectionalLstm(2, dtype=np.float64)
    inputs = np.zeros((7, 2))
    lengths = np.array([2, 3, 2])
    baseline = network.predict(inputs, lengths)
    inputs[3] = 1
    assert list(network.predict(inputs, lengths) != baseline) == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_extracts_unseen_pages_with_or_without_semantic_markup(spark, labeller):
    rng = Random(2)
    assert (
        compute_extraction_accuracy(
            spark, labeller, [page(rng, template) for template in HTML_TEMPLATES * 20]
        )
        >= 0.98
    )
    assert (
        compute_extraction_accuracy(
            spark, labeller, [page(rng, NON_SEMANTIC_TEMPLATE) for _ in range(50)]
        )
        >= 0.9
    )


def test_extraction_handles_edge_cases(spark, labeller):
    long_html = (
        "<nav>menu</nav><article>" + "<p>one more paragraph.</p>" * 5000 + "</article>"
    )
    input_df = with_clashing_columns(
        pages(spark, [None, "", "<script>x", long_html, long_html]), "text", "key"
    )
    extracted = values(extract_main_text(input_df, labeller), "page_id", "text", "key")
    assert [text for _, text, _ in extracted] == [
        "",
        "",
        "",
        *[" ".join(["one more paragraph."] * 5000)] * 2,
    ]

    untrained = fit_block_labeller(pages(spark, []))
    assert extract_main_text(pages(spark, []), untrained).collect() == []
    assert values(
        extract_main_text(pages(spark, ["<nav>a</nav>b"]), untrained), "text"
    ) == ["a b"]


def test_query_extracts_all_sample_articles_and_labeller_generalizes_to_other_layouts(
    spark, data_root
):
    def extract_article(html: str) -> str:
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>",
                    " ",
                    re.search("<article>.*</article>", html, re.DOTALL)[0],
                )
            ).split()
        )

    data_dir = data_root / "sf0.1"
    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_sample_rows(data_dir, "pages")
    )
    assert (
        values(queries.page_main_texts(spark, str(data_dir)), "page_id", "text")
        == expected
    )

    rng = Random(3)
    labeller = fit_block_labeller(
        queries.read_corpus_table(spark, str(data_dir), "pages")
    )
    assert (
        compute_extraction_accuracy(
            spark, labeller, [page(rng, template) for template in HTML_TEMPLATES * 20]
        )
        >= 0.95
    )
