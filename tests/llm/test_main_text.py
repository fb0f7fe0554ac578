"""Tests for main-text extraction on synthetic and sample pages, with inference checked by brute-force enumeration."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.helpers import create_df, records, collect_sorted
from tests.llm.corpora import generate_text
from vocalog.llm import dom, main_text, page_examples, queries
from vocalog.sources.tables import read_table

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 35)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{k}">Section {k}</a>' for k in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article></main><aside><p>{OTHER}</aside>",
    "furniture inside": (
        f'<article>{ARTICLE_HTML}<div class="adSlot"><p>{OTHER}</p></div><form><p>Join us<input></p></form>'
        f'<section id="comments"><h2>Replies</h2><article><p>{OTHER} {OTHER}</p></article></section></article>'
    ),
    "named": (
        f'<div id="menu">{MENU_HTML}</div><div class="post-content">{ARTICLE_HTML}</div>'
        f'<div class="cookie-notice"><p>{OTHER}</p></div><div class="comment"><p>{OTHER}</p></div>'
    ),
    "unnamed": f'<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href="/">Imprint</a> 2020</div>',
    "framed": f'<form><div class="with-sidebar"><article>{ARTICLE_HTML}</article><nav>{MENU_HTML}</nav></div></form>',
}
TWO_PARAGRAPHS_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
MISLEADING_LAYOUTS = {
    f'<div class="content has-sidebar">{TWO_PARAGRAPHS_HTML}</div>': "",
    f'<article class="post has-comments"><h2>Title</h2>{TWO_PARAGRAPHS_HTML}</article>': "Title\n",
    f'<form><div id="content">{TWO_PARAGRAPHS_HTML}</div></form>': "",
    f'<article class="post tag-social-media"><h1>Title</h1>{TWO_PARAGRAPHS_HTML}</article>': "Title\n",
    f'<article><h1>Title</h1><div class="builder-widget-container">{TWO_PARAGRAPHS_HTML}</div></article>': "Title\n",
    f'<main><article>{TWO_PARAGRAPHS_HTML}</article><section id="discussion"><p>{OTHER}</section><div><a>Buy now</a></div></main>': "",
    f'<main><article><h1>Title</h1>{TWO_PARAGRAPHS_HTML}</article><section id="talk"><p>{OTHER}</section></main>': "Title\n",
    f'<article><h1>Title</h1>{TWO_PARAGRAPHS_HTML}</article><div id="comments">{f"<p>{OTHER}" * 200}</div>': "Title\n",
}


@pytest.fixture(scope="module")
def weights(spark, tables):
    return main_text.fit_extractor(
        page_examples.generate_synthetic_pages(read_table(spark, tables, "pages"))
    )


@pytest.fixture(scope="module")
def extract(spark, weights):
    def extract_texts(sources, weights=weights):
        rows = [(k, None, source, "own", "own") for k, source in enumerate(sources)]
        pages = create_df(
            spark,
            "page_id long, url string, html string, text string, main string",
            rows,
        )
        extracted = collect_sorted(main_text.extract_main_text(pages, weights))
        assert all(n_chars == len(text) for *_, text, n_chars in extracted)
        return [text for *_, text, _ in extracted]

    return extract_texts


def test_extracts_articles_from_sample_pages(spark, tables):
    def extract_article(source):
        blocks = re.search("<article>(.*)</article>", source, re.DOTALL)[1].split("<p>")
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = sorted(
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in records(tables, "pages")
    )
    assert (
        collect_sorted(queries.page_texts(spark, tables), "page_id", "url", "text")
        == expected
    )


def test_generalizes_to_unseen_layouts(extract):
    expected_text = f"The title\n{FIRST}\nYes.\n{SECOND}"
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, expected_text
    )


def test_extracts_only_article_despite_misleading_or_unknown_markup(extract):
    for header, footer in [
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", "<footer>All of 2020</footer>"),
    ]:
        actual = extract(f"{header}{source}{footer}" for source in MISLEADING_LAYOUTS)
        assert actual == [
            f"{title}{FIRST}\n{SECOND}" for title in MISLEADING_LAYOUTS.values()
        ]


def test_trained_model_beats_prior_and_rule_baseline_on_held_out_pages(extract):
    def extract_by_landmarks(source):
        nodes = dom.parse(source)
        in_landmark = {
            k
            for start, node in enumerate(nodes)
            if node.landmark
            for k in range(start, node.end)
        }
        boilerplate = {
            k
            for start, node in enumerate(nodes)
            if node.sign
            for k in range(start, node.end)
        }
        return "\n".join(
            node.text
            for k, node in enumerate(nodes)
            if node.text and k in in_landmark - boilerplate
        )

    sources, labels = zip(
        *(
            page_examples.generate_page(generate_text(seed).split(), seed)
            for seed in range(400)
        )
    )
    results = (
        extract(sources),
        extract(sources, main_text.PRIOR_WEIGHTS),
        map(extract_by_landmarks, sources),
    )
    trained_acc, prior_acc, rule_acc = (
        np.mean([pred == label for pred, label in zip(preds, labels)])
        for preds in results
    )
    assert trained_acc > max(0.7, prior_acc + 0.1, rule_acc + 0.1)


def test_handles_edge_case_pages(extract):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "<article><p>a &amp;lt; b&#233;&nbsp;😀<br>c<b>d</b>\n e<p><a href=x>link</a><li>x<li>y": (
            "a &lt; bé 😀 cd e\nlink\nx\ny"
        ),
        '<article>a<script>"</p>"</script><!-- b --><style>c</style><i hidden>d</i>e<div>f</div>g': "ae\nf\ng",
        "</p></div><![odd]><article><p>1 < 2</b></p></article><p": "1 < 2",
        f"<ARTICLE title='a>b'><svg/>a&#{'0' * 5000}66;&#{'9' * 5000};<script>c": "aB\ufffd",
        "<article>a" + '<a b="' * 100_000: "a",
        "<article>a" + "<!--" * 100_000: "a",
        "<article>" + "<div>" * 3000 + "deep": "deep",
        "<article>" + f"<p>{FIRST}" * 3000: "\n".join([FIRST] * 3000),
    }
    assert extract([*cases, *cases]) == [*cases.values()] * 2
    assert extract([]) == []


def test_training_labels_override_prior(spark, extract):
    """Train on a synthetic crawl in which the link text is labelled as the main text."""
    sources = [
        f'<div><p>{generate_text(k, 20)}</p></div><div><a href="/">{generate_text(100 + k, 20)}</a></div>'
        for k in range(1, 41)
    ]
    train_df = create_df(
        spark,
        "html string, main_text string",
        zip(sources, (generate_text(k, 20) for k in range(101, 140))),
    )
    assert extract(sources[-1:], main_text.fit_extractor(train_df, epochs=200)) == [
        generate_text(140, 20)
    ]
    assert main_text.fit_extractor(train_df.limit(0)) is main_text.PRIOR_WEIGHTS


def test_marginals_match_brute_force_enumeration():
    forest = main_text.Forest.of(
        [dom.parse("<div>a<p>bb</p></div><nav><a>c</a></nav>"), dom.parse("<h1>d</h1>")]
    )
    weights = np.random.default_rng(0).normal(size=main_text.PRIOR_WEIGHTS.shape)
    states = np.array(list(product([False, True], repeat=len(forest.parents))))
    parent_states = states[:, forest.parents]
    events = np.stack([states, states & ~parent_states], axis=1)
    likelihoods = np.exp((events * (weights @ forest.features.T)).sum(axis=(1, 2)))
    assert main_text.compute_marginals(weights, forest) == pytest.approx(
        np.average(events, axis=0, weights=likelihoods)
    )
