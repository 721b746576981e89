import random
from itertools import product

import numpy as np
import pytest

from riskflow.llm.crf import Crf, fit_crf, compute_marginals
from riskflow.llm.html_blocks import extract_leaf_blocks
from riskflow.llm.main_text import extract_main_text, fit_extractor
from tests.llm.corpus import generate_words, with_conflicting_columns


def made_up_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    texts = (
        " ".join(generate_words(100 * seed + i, rng.randint(2, 40))) for i in range(100)
    )
    lines = [next(texts) for _ in range(rng.randint(1, 6))]
    templates = [
        "<nav><a href=/>{}</a></nav>",
        "<div class='ad'>{}</div>",
        "<div id=userComments><p>{}</p></div>",
    ]
    before, inside, after = (
        "".join(template.format(next(texts)) for template in rng.sample(templates, k))
        for k in (2, 1, 2)
    )
    body = "".join(f"<p>{line}</p>{inside * (i == 1)}" for i, line in enumerate(lines))
    return (
        f"<html><body>{before}<article>{body}</article>{after}</body></html>",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(made_up_page, range(150)), (None, None)]
    return fit_extractor(
        spark.createDataFrame(pages, "html string, text string"), sample_size=120
    )


def collect_main_text(spark, model, pages: list) -> list[str]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(html, 1) for html in pages], "html string, text int")
    )
    return [row.text for row in extract_main_text(pages_df, model).collect()]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>f &amp;&nbsp;&#233; &lt;g&gt; &amp",
            ["a bc d e", "f & é <g> &"],
        ),
        (
            "<head><title>t</title><style>p{}</style><body><script>'</p>'</script>a<!-- b -->c",
            ["ac"],
        ),
        ("<div>a<p>b</p>c</div></span><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>x</div>c",
            ["ab", "c"],
        ),
        ("<![bogus]>a<![CDATA[x]]> 1 < 2", ["a 1 < 2"]),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c", "d"]),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
    ],
)
def test_splits_html_into_visible_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    sequences = np.array(list(product([0, 1], repeat=7)))
    weights = np.exp(
        sequences @ emissions
        + transitions[sequences[:, :-1], sequences[:, 1:]].sum(axis=1)
    )
    assert (
        Crf({}, transitions.tolist()).decode(emissions.tolist())
        == sequences[weights.argmax()].tolist()
    )

    marginals, transition_counts = compute_marginals(
        np.append(emissions, [3, 3])[:, None], transitions, np.arange(9)[:, None] < 7
    )
    assert marginals[:7, 0] == pytest.approx(weights @ sequences / weights.sum())
    assert transition_counts[1, 1] == pytest.approx(
        weights @ (sequences[:, 1:] & sequences[:, :-1]).sum(axis=1) / weights.sum()
    )


def test_transitions_determine_labels_for_blocks_without_features():
    crf = fit_crf(
        [([["start"], [], []], [True] * 3), ([["menu"], [], []], [False] * 3)] * 10
    )
    assert crf.decode([crf.evidence(["start"]), 0, 0]) == [True] * 3
    assert crf.decode([crf.evidence(["menu"]), 0, 0]) == [False] * 3


def test_extracts_articles_from_held_out_pages(spark, model):
    pages, articles = zip(*map(made_up_page, range(1000, 1100)))
    assert collect_main_text(spark, model, pages) == list(articles)


def test_handles_edge_case_pages(spark, model):
    html, article = made_up_page(7)
    lines = [" ".join(generate_words(i, 12)) for i in range(20_000)]
    long_html = "<html><body><article><p>" + "<p>".join(lines)
    nested_html = html.replace("<body>", "<body>" + "<span>" * 30_000)
    actual = collect_main_text(
        spark, model, [None, "", "<script>unclosed", html, html, nested_html, long_html]
    )
    assert actual == ["", "", "", article, article, article, "\n".join(lines)]


def test_handles_empty_input_and_empty_training_set(spark):
    untrained_model = fit_extractor(
        spark.createDataFrame([], "html string, text string")
    )
    assert collect_main_text(spark, untrained_model, []) == []
    assert collect_main_text(spark, untrained_model, ["<p>text"]) == [""]
