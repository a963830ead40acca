"""Test main-text extraction on layouts not seen during training. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.dom import Page
from tallyhouse.llm.extraction import ContentModel, extract_main_text
from tallyhouse.llm.page_features import build_page_tree
from tallyhouse.llm.starter_pages import generate_page, generate_synthetic_pages
from tests.builders import values
from tests.llm.builders import prose, with_clashing_columns

LAYOUTS = {
    "blog": """
        <header><h1><a href="/">{short}</a></h1><p>{short}</p><nav>{links}</nav></header>
        <div id="cookieBanner">{other}<button>OK</button></div>
        <main><article><header><h1>{title}</h1></header><p>{one}</p>
        <div class="ad-slot">{other}</div><blockquote>{two}</blockquote><p>{three}</p>
        <footer>{short}</footer></article>
        <section id="comments"><h2>{short}</h2><article><p>{other}</p><p>{other}</p></article>
        <form><label>{short}</label><textarea>{other}</textarea></form></section></main>
        <aside><p>{other}</p></aside><footer>{other}</footer>""",
    "named blocks": """
        <body class="single has-sidebar"><div id="top-menu">{links}</div><div class="wrap">
        <div class="left sidebar"><p>{other}</p><p>{other}</p></div>
        <div class="story"><h1>{title}</h1><div class="story-body"><p>{one}<p>{two}
        <ul><li>{three}</ul></div><div class="reader-comments"><p>{other}</p></div></div></div>""",
    "nameless blocks": """
        <div class="x1"><div>{links}</div></div><div class="x2">{other}</div>
        <div class="x3"><div class="x4"><h1>{title}</h1><div>{one}</div><div>{two}</div>
        <div>{three}</div></div><div class="x5"><h3>{short}</h3><p>{other}</p>{links}</div></div>
        <div class="x6"><div><b>{short}</b><p>{other} {other}</p></div>
        <div><p>{other}</p></div></div><div class="x7">{short} {links}</div>""",
    "table": """
        <table><tr><td colspan=2>{links}<tr><td>{links}<br>{short}
        <td><h2>{title}</h2>{one}<br><br>{two}<p>{three}<tr><td>{short}</table>""",
    "no headline": """
        <div>{links}</div><div><p>{title} {one}</p><p>{two}</p><p>{three}</p></div>
        <div>{short}</div>""",
    "no container": """
        <body><nav>{links}</nav><h1>{title}</h1><p>{one}<p>{two}<p>{three}<footer>{other}""",
    "sections": """
        <div role="navigation">{links}</div><div role="main"><h1>{title}</h1><section><p>{one}</p>
        </section><aside>{other}</aside><section><div><p>{two}</p></div></section><pre>{three}</pre>
        </div><div role="contentinfo">{other}</div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return ContentModel.fit(generate_synthetic_pages(spark))


def render_page(layout, seed):
    """Render a page in the given layout and return its HTML and expected main text."""
    rng = random.Random(seed)
    word_counts = {
        "title": 6,
        "one": 70,
        "two": 40,
        "three": 3,
        "other": 45,
        "short": 3,
    }
    texts = {name: prose(rng, n_words) for name, n_words in word_counts.items()}
    links = " | ".join(f'<a href="/{n}">{prose(rng, 1)}</a>' for n in range(5))
    return LAYOUTS[layout].format(**texts, links=links), " ".join(
        list(texts.values())[:4]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    page, expected = render_page(layout, seed=1)
    assert model.main_texts([page]) == [expected]


def test_accuracy_on_held_out_pages(model):
    correct_chars = total_chars = 0
    for page_index in range(300):
        page = Page.parse(generate_page(f"held out/{page_index}"))
        mask = model.field.marginals(build_page_tree(page)) >= model.threshold
        correct_chars += sum(
            len(x.text)
            for x, keep in zip(page.nodes, mask, strict=True)
            if keep == x.is_content
        )
        total_chars += sum(len(node.text) for node in page.nodes)
    assert correct_chars / total_chars > 0.98


def test_handles_edge_case_pages(spark, model):
    long_text = prose(random.Random(2), 100_000)
    cases = {
        None: "",
        "": "",
        "just\n text": "just text",
        "<p>a&amp;b &lt;i&gt; &#x1F381;<b>bold</b>er<br>next": "a&b <i> 🎁bolder next",
        '<title>t</title><p>a<script>"</p>"</script>b<!-- <p>c --><style>p{}</style>': "ab",
        '<p>shown<span hidden>not</span><![odd]> too</p></div></p><a href="cut': "shown too",
        "<nav><a href=x>only a menu</a></nav>": "",
        f"<article><p>{long_text}": long_text,
        "<div>" * 5000 + "deep down": "deep down",
    }
    pages_df = with_clashing_columns(
        create_literal_df(spark, zip([*cases, ""]), "html STRING")
    )
    actual = values(
        extract_main_text(pages_df.selectExpr("*", "1 AS text"), model),
        "html",
        "text",
        "n_chars",
    )
    assert {page: text for page, text, _ in actual} == cases
    assert [length for *_, length in actual] == [len(text) for _, text, _ in actual]
    assert len(actual) == len(cases) + 1
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="labelled pages"):
        ContentModel.fit(pages_df.limit(0))


def test_extracts_article_text_from_sample_data(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert values(queries.main_texts(spark, medium_data)) == sorted(expected)
