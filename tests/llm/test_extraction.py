"""All pages in these tests are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.llm import queries
from claimlens.llm.extraction import Training, extract_main_text, fit_extractor
from claimlens.llm.extraction.boosting import fit_boosted_trees
from claimlens.llm.extraction.dom import Forest
from claimlens.llm.extraction.extractor import decode_tree
from claimlens.llm.extraction.layouts import compose_page
from claimlens.llm.frames import read
from tests.compare import sorted_values
from tests.llm.samples import prose, with_clashing_columns
from tests.llm.sites import MISLEADING_MARKUP, SITE_TEMPLATES, filled, wrap_in_article

BLOCKS = [
    "A title",
    prose(1, 70) + ".",
    "Short.",
    prose(2, 45) + ".",
    "Item one",
    "Item two",
    prose(3, 90) + ".",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(*BLOCKS)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">All news</a><li><a href="/c">Contact</a></ul>'
BOILERPLATE = f"<p>{prose(4, 60)}.</p><p>{prose(5, 30)}.</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article></main><aside>{BOILERPLATE}</aside>"
    "<footer>All rights reserved.</footer>",
    f'<div id="cookieBanner"><p>{prose(6, 30)}</p></div><div class="top-menu">{MENU}</div>'
    f'<div class="post-content">{ARTICLE}</div><div id="comments"><h2>Comments</h2>{BOILERPLATE * 4}</div>',
    f'<article>{ARTICLE}<div class="ad-slot">Buy now</div><section class="comments"><article>{BOILERPLATE}</article>'
    "</section><form><p>Leave a reply</p></form></article>",
    f'<form id="page"><div class="layout with-sidebar"><div>{ARTICLE}</div><div class="sidebar">{BOILERPLATE}</div></form>',
    f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Copyright by the owners of this site</table>",
    f'<div class="x1">{MENU}</div><div class="x2">{ARTICLE}</div><div class="x3"><a href="/i">Imprint</a> 2024</div>',
    f'<nav>{MENU}</nav>{ARTICLE}<div role="contentinfo">{prose(7, 20)}</div>',
    ARTICLE,
]


@pytest.fixture(scope="module")
def extract(spark):
    """Return a text extraction function whose model was trained without any corpus pages."""
    model = fit_extractor(spark.createDataFrame([], "html string"))

    def extract_texts(pages):
        df = with_clashing_columns(
            spark.createDataFrame(enumerate(pages), "page_id bigint, html string"),
            "text",
        )
        return [
            text
            for _, text in sorted_values(
                extract_main_text(df, model), "page_id", "text"
            )
        ]

    return extract_texts


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sorted_values(read(spark, sample_dir, "pages")):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sorted_values(queries.page_texts(spark, sample_dir)) == expected


def test_hand_written_layouts(extract):
    assert extract(LAYOUTS) == ["\n".join(BLOCKS)] * len(LAYOUTS)


@pytest.mark.parametrize("container", ["article", "main"])
def test_handles_misleading_markup_within_article(extract, container):
    pages, expected_texts = zip(
        *(
            filled(wrap_in_article(container, markup))
            for markup in MISLEADING_MARKUP.values()
        )
    )
    assert dict(zip(MISLEADING_MARKUP, extract(pages))) == dict(
        zip(MISLEADING_MARKUP, expected_texts)
    )


def test_extracts_exact_text_from_most_realistic_site_templates(extract):
    pages, expected_texts = zip(*map(filled, SITE_TEMPLATES.values()))
    mismatches = [
        name
        for name, text, expected in zip(SITE_TEMPLATES, extract(pages), expected_texts)
        if text != expected
    ]
    assert len(mismatches) <= 1, mismatches


def test_accuracy_on_held_out_synthetic_layouts(extract):
    pages, expected_texts = zip(*map(compose_page, range(10**6, 10**6 + 400)))
    extracted = extract(pages)
    # Synthetic pages use the letter m for main text and x for boilerplate.
    true_positives, false_positives = (
        "".join(extracted).count(letter) for letter in "mx"
    )
    assert (
        true_positives > 0.99 * "".join(expected_texts).count("m")
        and false_positives < 0.01 * true_positives
    )
    assert sum(
        text == expected for text, expected in zip(extracted, expected_texts)
    ) > 0.9 * len(pages)


def test_handles_empty_malformed_and_very_large_pages(extract):
    lines = [prose(seed, 20) + "." for seed in range(10_000)]
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE}"
    pages = [
        None,
        "",
        "<script>x",
        f"<nav>{MENU}</nav>",
        "<article><p>" + "<p>".join(lines),
        nested_page,
        nested_page,
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        "\n".join(lines),
        *["\n".join(BLOCKS)] * 2,
    ]
    assert extract([]) == []


def test_model_learns_from_labelled_pages(spark):
    rows = [
        (f"<div>{prose(n, 50)}</div><aside>{prose(-n, 9)}</aside>", prose(-n, 9))
        for n in range(1, 40)
    ]
    pages = spark.createDataFrame(rows, "html string, main_text string")
    model = fit_extractor(
        pages, pages, Training(sampled_pages=20, composed_pages=0, trees=10)
    )
    assert extract_main_text(pages, model).filter("text <> main_text").count() == 0


def test_model_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_labelled_page(seed):
        blocks = [
            f'<p class="wheat">{prose(seed, 30)}</p>',
            f'<p class="chaff">{prose(1000 + seed, 30)}</p>',
        ]
        return "".join(blocks[:: 1 if seed % 2 else -1]), prose(seed, 30)

    train_df = spark.createDataFrame(
        map(make_labelled_page, range(40)), "html string, main_text string"
    )
    test_df = spark.createDataFrame(
        map(make_labelled_page, range(40, 80)), train_df.schema
    )
    model = fit_extractor(
        train_df.limit(0), train_df, Training(composed_pages=0, trees=10)
    )
    assert extract_main_text(test_df, model).filter("text <> main_text").count() == 0


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p> a\n b<br>c<b>d</b>&nbsp;&amp;lt; &#233;&#x41;</p>",
            ["a b cd &lt; \xe9A"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p hidden>h<p>x',
            ["x"],
        ),
        ("<div>a<p>b</p>c<hr>d</span></div></div>e", ["a", "b", "c", "d", "e"]),
        ("<b><p>a</b>b</p><p><b>c<br><p>1 < 2", ["ab", "c", "1 < 2"]),
        ('<p>a<![odd[ b ]]>c<span style="display: none">d</span><a href="cut', ["ac"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks(page, blocks):
    assert list(filter(None, Forest([page]).texts)) == blocks


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div><x-y>a</x-y> b <x-y>c</x-y>d</div>e", "a b cd\ne"),
        ("<x-title>a</x-title><x-body>b<p>c</x-body>d", "a\nb\nc\nd"),
        (
            '<p>a<i class="ad">b</i> <i class="ad">c</i>d<p><i class="ad">e<p>f',
            "ab cd\ne\nf",
        ),
    ],
)
def test_inline_nodes_do_not_break_lines(page, text):
    forest = Forest([page])
    assert forest.text_of(0, [True] * len(forest.tags)) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <svg> </svg> <x-y/> <x-ad> </x-ad> <! < & a".split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = Forest(["".join(fragments)] * 2)
    for node, parent in enumerate(forest.parents):
        assert parent <= node < forest.ends[node] <= forest.ends[parent]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), min_size=1, max_size=8)
)
def test_decode_tree_finds_highest_scoring_consistent_mask(nodes):
    parents = [draw % (node + 1) for node, (draw, _) in enumerate(nodes)]
    scores = np.array([score for _, score in nodes], float)

    def is_consistent(mask):
        return all(mask[parent] for selected, parent in zip(mask, parents) if selected)

    valid_masks = filter(
        is_consistent, itertools.product((False, True), repeat=len(nodes))
    )
    decoded = decode_tree(parents, scores)
    assert is_consistent(decoded) and scores @ decoded == max(
        scores @ mask for mask in valid_masks
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((3, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_boosted_trees(
        features[:, :5000].copy(), labels[:5000], trees=20, depth=3, seed=0
    )
    assert np.mean((model.log_odds(features[:, 5000:]) > 0) == labels[5000:]) > 0.95
