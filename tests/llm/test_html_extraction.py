import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.example_pages import compose_page
from skytally.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    fit_on_pages,
    predict_main_texts,
)
from skytally.llm.html_tree import parse_page
from skytally.llm.tree_field import STATES, WRAPPER, Forest, TreeCRF
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, table

# Synthetic test pages, with layouts written independently of the training layouts.
TITLE = "The river floods the lower town"
ARTICLE_PARAGRAPHS = [
    "After three days of rain the river left its bed on Monday and covered the market square.",
    "Nobody was hurt.",
    "The council expects the water to fall by Friday, when the cleaning of the cellars can begin.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/me>About</a></ul>"
READER_COMMENT = "I have lived here for forty years and have never seen anything like it, believe me. "
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Gazette</a></h1><nav>{LINKS}</nav></header><main><article>
        <h1>{TITLE}</h1>{BODY}</article><aside><p>{READER_COMMENT}</p></aside></main>
        <footer><p>Printed in the valley since 1890.</p></footer>""",
    "named": f"""<div id=cookie-bar><p>This site stores cookies on your device.</p></div>
        <div class=mainMenu>{LINKS}</div><div class="wrap with-sidebar"><div class=post>
        <h1>{TITLE}</h1><div class=entry-content>{BODY}</div></div>
        <div class=sidebar><p>{READER_COMMENT}</p></div></div>""",
    "nameless": f"""<div>{LINKS}</div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>Elsewhere</h3>{LINKS}</div></div><div>&copy; 2024 Gazette</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{"<br><br>".join(ARTICLE_PARAGRAPHS)}</table>
        <center>&copy; 1999 Gazette</center>""",
    "long comments": f"""<article><h1>{TITLE}</h1>{BODY}<section id=comments><h2>Comments</h2>
        {f"<article class=comment><b>Kim</b><p>{READER_COMMENT * 4}</p></article>" * 5}
        </section></article>""",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}<div class=ad-slot>Boots at half price,
        this week only.</div><p>{ARTICLE_PARAGRAPHS[1]}
        <form><p>Get the news by mail.</p><button>Go</button></form>
        <p>{ARTICLE_PARAGRAPHS[2]}<div class=share><a href=/a>Post</a> <a href=/b>Mail</a></div></article>""",
    "page builder": f"""<nav>{LINKS}</nav><div><div class="widget widget-heading"><h1>{TITLE}</h1>
        </div><div class="widget widget-text-editor">{BODY}</div></div><footer>Gazette</footer>""",
    "site name first": f"""<div id=header><h1>Gazette</h1><p>News from the valley</p></div>
        <nav>{LINKS}</nav><div class=post><h2>{TITLE}</h2>{BODY}</div><footer>Gazette</footer>""",
    "styling classes": f"""<nav>{LINKS}</nav><article class=border-bottom><h1>{TITLE}</h1>
        <p class=padding-top>{ARTICLE_PARAGRAPHS[0]}<p class=margin-bottom>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</article>""",
    "link targets": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}
        <h2 id=legal-questions>{ARTICLE_PARAGRAPHS[1]}</h2><p>{ARTICLE_PARAGRAPHS[2]}</article>""",
    "open link target": f"<nav>{LINKS}</nav><div><a name=top><h1>{TITLE}</h1>{BODY}</div>",
    "headline above the columns": f"""<nav>{LINKS}</nav><div class=hero><h1>{TITLE}</h1></div>
        <div class=row><div class=entry-content>{BODY}</div>
        <div class=sidebar>{LINKS}<p>{READER_COMMENT}</p></div></div>""",
    "divided": f"""<nav>{LINKS}</nav><div class=story><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}
        </div><div class=ad>Boots at half price.</div><div class=story><p>{ARTICLE_PARAGRAPHS[2]}</div>""",
    "table with a name row": f"""<table><tr><td colspan=2>Valley Gazette<tr><td>{LINKS}<td>
        <h1>{TITLE}</h1>{"<br><br>".join(ARTICLE_PARAGRAPHS)}<tr><td colspan=2>&copy; 1999 Gazette</table>""",
    "names run together": f"""<div id=maincontent><h1>{TITLE}</h1>{BODY}<div class=adbox>
        <p>Boots at half price.</p></div><div class=usercomments><p>{READER_COMMENT}</p></div></div>""",
    "advert in an inline element": f"""<article><h1>{TITLE}</h1><ins class=advert><div>
        <p>Boots at half price, this week only.</p></div></ins>{BODY}</article>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model():
    return fit_on_pages([compose_page(seed) for seed in range(2000)])


def parse_text_blocks(html):
    return [text for text in parse_page(html).texts if text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ]


@pytest.mark.parametrize(
    ("heading", "is_content"),
    [("Side effects", True), ("Binary search", True), ("Reader comments", False)],
)
def test_heading_slug_id_does_not_imply_boilerplate(model, heading, is_content):
    slug = heading.lower().replace(" ", "-")
    section = f"<section id={slug}><h2>{heading}</h2><p>{READER_COMMENT}</p></section>"
    (text,) = predict_main_texts(
        [f"<nav>{LINKS}</nav><main><h1>{TITLE}</h1>{BODY}{section}</main>"], model
    )
    assert text.split("\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
        *[heading, READER_COMMENT.strip()] * is_content,
    ]


def test_keeps_ambiguous_article_and_returns_empty_text_without_article(model):
    template = f"<nav>{LINKS}</nav><div class=ad>Boots.</div>{{}}<footer>&copy; Gazette</footer>"
    lines = [
        "All rights reserved.",
        "All rights reserved.",
        (READER_COMMENT * 6).strip(),
    ]
    article = "<article><h1>{}</h1><p>{}<p>{}</article>".format(*lines)
    assert predict_main_texts(
        [template.format(article), template.format("")], model
    ) == ["\n".join(lines), ""]


def test_held_out_accuracy(model):
    htmls, expected = zip(*map(compose_page, range(5000, 5300)))
    predicted = predict_main_texts(htmls, model)
    pairs = [
        (set(a.split("\n")), set(b.split("\n"))) for a, b in zip(predicted, expected)
    ]
    assert sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs) > 0.97


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 3, 0])
    forest = Forest(parents, np.array([0, 1, 2, 2, 3, 1]), rng.integers(0, 7, (6, 2)))
    crf = TreeCRF(rng.normal(size=(7, 3, 3)))
    scores = crf.potentials(forest)
    expected = np.zeros((6, 3, 3))
    for states in itertools.product(STATES, repeat=6):
        edges = np.arange(6), [WRAPPER, *np.take(states, parents[1:])], states
        expected[edges] += np.exp(scores[edges].sum())
    assert crf.edge_marginals(forest) == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &eacute;&#x1F600; <p>1 < 2",
            ["a bc &lt; é😀", "1 < 2"],
        ),
        ('<script>x = "</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c', ["ac"]),
        (
            '<p title="a > b">c</p><p hidden>d</p><i style="display: none">e</i>f',
            ["c", "f"],
        ),
        (
            "<b><p>a</b>b</p><select><option>c</select><p>d<script>never closed",
            ["ab", "d"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_text_blocks(html, expected):
    assert parse_text_blocks(html) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ p a li h1 td div <!-- --> " = & x title'.split() + [" "]
        )
    )
)
def test_handles_malformed_html(model, tokens):
    html = "".join(tokens)
    (text,) = predict_main_texts([html], model)
    assert set(text.splitlines()) <= set(parse_text_blocks(html))


def test_handles_null_empty_long_and_deeply_nested_pages(spark, model):
    long_html = f"<nav>{LINKS}</nav><article>{BODY * 10_000}</article>"
    nested_html = "<div>" * 3000 + LAYOUTS["semantic"]
    rows = [
        (1, None),
        (2, ""),
        (3, long_html),
        (None, nested_html),
        (None, nested_html),
    ]
    pages = with_clashing_columns(table(spark, rows, "page_id BIGINT, html STRING"))
    extracted = extract_main_text(pages.withColumn("text", pages.page_id), model)
    assert extracted.columns == [*pages.columns, "text"]
    assert collect_sorted_rows(extracted.select("page_id", "text")) == [
        *[(None, "\n".join([TITLE, *ARTICLE_PARAGRAPHS]))] * 2,
        (1, ""),
        (2, ""),
        (3, "\n".join(ARTICLE_PARAGRAPHS * 10_000)),
    ]
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_training_labels_determine_extracted_content(spark):
    template = "<article><p>{0} a</p></article><aside><p>{0} b</p></aside>"
    rows = [(template.format(n), f"{n} b") for n in range(64)]
    labelled = table(
        spark, [*rows, (None, "x"), ("x", None)], "html STRING, text STRING"
    )
    assert predict_main_texts([rows[0][0]], fit_content_model(labelled)) == ["0 b"]
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(labelled.limit(0))
