"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import functools
import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeloom.llm.html_extraction import extract_main_text, infer_wrappers
from hazeloom.llm.queries import main_text
from hazeloom.llm.tables import PAGES
from hazeloom.llm.union_free import align, fold, from_written, written
from hazeloom.sources.inline import create_small_df
from tests.helpers import column, collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    RARE_WORDS,
    generate_text,
    with_conflicting_columns,
)

SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        '<aside>{teaser}</aside><div class="adSlot">{teaser}</div><form><label>Mail</label></form></article>'
        '<section id="comments">{comments}</section></main><footer>{teaser}</footer>'
    ),
    "named": (
        '<div class="page has-sidebar"><div class="cookie-notice">We use cookies.</div><div class="post post-{no}">'
        '<h1>{title}</h1><div class="entry">{body}</div></div><div class="sidebar">{teaser}</div></div>'
    ),
    "opaque": (
        '<div class="qa">{menu}</div><div class="qb"><div class="qc"><h1>{title}</h1>{body}'
        '<div class="qd">Tell a friend.</div></div><div class="qe">{comments}</div></div><div class="qf">{teaser}</div>'
    ),
    "tables": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}</table><center>Since 1999</center>",
    "numbered": '<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}</div><div class="c3">{comments}',
    "flagged": '<div class="row with-sidebar"><div><h2>{title}</h2>{body}</div><div id="sidebar">{teaser}</div></div>',
    "lead": '<div><h1>{title}</h1><div class="lead">{lead}</div><div class="rest">{rest}</div></div>{menu}',
    "bare": "{menu}<h1>{title}</h1>{body}<div>Printed from our site.</div>",
    "title apart": '<div class="qa"><h1>{title}</h1><span>{no} views</span></div><div class="qb">{body}</div>{menu}',
}


def page(rng, site, page_id):
    """Generate a page from the site's template and return its HTML and expected article text."""

    def generate_words(count):
        return " ".join(generate_text(rng, count).split())

    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    title = generate_words(5)
    blocks = [generate_words(rng.randrange(20, 60)) for _ in range(rng.randrange(2, 8))]
    links = "".join(
        f'<li><a href="/?a>b">{generate_words(1)}</a>'
        for _ in range(rng.randrange(3, 7))
    )
    lead, *rest = (rng.choice(block_templates).format(block) for block in blocks)
    parts = {
        "menu": f"<ul>{links}</ul>",
        "body": "".join([lead, *rest]),
        "lead": lead,
        "rest": "".join(rest),
        "comments": "".join(
            f"<div><h4>{generate_words(1)}</h4><p>{generate_words(50)}</p></div>"
            for _ in range(rng.randrange(9))
        ),
    }
    return SITE_TEMPLATES[site].format(
        title=title, teaser=generate_words(12), no=page_id, **parts
    ), " ".join([title, *blocks])


@pytest.fixture(scope="module")
def crawl(spark):
    rng = Random(0)
    sites = [site for site in SITE_TEMPLATES for _ in range(25)]
    html_docs, articles = zip(*(page(rng, site, i) for i, site in enumerate(sites)))
    rows = [
        (i, f"https://{site.replace(' ', '')}.example/{i}", html_docs[i])
        for i, site in enumerate(sites)
    ]
    return create_small_df(spark, rows, PAGES.ddl), list(articles)


def extract_texts(spark, *html_docs, url=None):
    pages_df = create_small_df(
        spark,
        [(page_id, url, markup) for page_id, markup in enumerate(html_docs)],
        PAGES.ddl,
    )
    return column(
        extract_main_text(with_conflicting_columns(pages_df)), "text", "page_id"
    )


@pytest.mark.parametrize(
    ("streams", "expected"),
    [
        (["h1 p", "h1 p p p"], "<h1> ( <p> )+"),
        (["h1 img p", "h1 p"], "<h1> <img>? <p>"),
        (["h2 dt dd dt dd", "h2 dt dd", "h2 dt dd hr"], "<h2> ( <dt> <dd> )+ <hr>?"),
        (["h1 p ul", "h1 ul p"], "<h1> ( <ul>? <p>? )+"),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(streams, expected):
    assert (
        written(functools.reduce(align, (fold(stream.split()) for stream in streams)))
        == expected
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abcde", max_size=7), min_size=1, max_size=5))
def test_inferred_expression_matches_all_input_streams(streams):
    expression = functools.reduce(align, map(fold, streams))
    assert from_written(written(expression)) == expression
    pattern = re.sub("[<> ]", "", written(expression))
    assert all(re.fullmatch(pattern, stream) for stream in streams)
    assert sorted(re.findall("[a-e]", pattern)) == sorted(set("".join(streams)))


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000_000, -1], ids=["broadcast", "salted"]
)
def test_extracts_articles_from_all_site_templates(spark, crawl, broadcast_bytes):
    pages_df, articles = crawl
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    extracted_df = extract_main_text(
        session.createDataFrame(pages_df.toArrow()), broadcast_bytes=broadcast_bytes
    )
    assert column(extracted_df, "text", "page_id") == articles


@pytest.mark.parametrize(
    ("max_places", "broadcast_bytes"),
    [(1, 10_000_000), (5, -1)],
    ids=["broadcast", "salted"],
)
def test_extracted_text_is_independent_of_max_places(
    spark, crawl, max_places, broadcast_bytes
):
    pages_df, articles = crawl
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    edge_cases = [
        (-3, None, "<p>No host"),
        (-2, "https://opaque.example", None),
        (-1, "https://small.example", ""),
    ]
    input_df = session.createDataFrame(
        pages_df.union(pages_df)
        .union(create_small_df(spark, edge_cases, PAGES.ddl))
        .toArrow()
    )
    extracted_df = extract_main_text(
        input_df, max_places=max_places, broadcast_bytes=broadcast_bytes
    )
    assert column(extracted_df, "text", "page_id") == [
        "No host",
        "",
        "",
        *(text for text in articles for _ in range(2)),
    ]


def test_removes_boilerplate_from_rare_templates_on_large_host(spark):
    rng, rows, articles = Random(0), [], []
    for page_id in range(450):
        title, body = (" ".join(generate_text(rng, count).split()) for count in (5, 40))
        markup = f'<div class="q{RARE_WORDS[page_id // 2]}"><h1>{title}</h1><p>{body}<div class="qd">Tell a friend.</div>'
        rows.append((page_id, f"https://large.example/{page_id}", markup))
        articles.append(f"{title} {body}")
    pages_df = create_small_df(spark, rows, PAGES.ddl)
    wrappers_df = infer_wrappers(pages_df)
    assert wrappers_df.count() > 1_500
    texts = column(extract_main_text(pages_df, wrappers_df), "text", "page_id")
    assert (
        sum(text != article for text, article in zip(texts, articles, strict=True)) == 0
    )


def test_wrappers_are_independent_of_partitioning_and_generalize_to_unseen_pages(crawl):
    pages_df, articles = crawl
    train_df = pages_df.where("page_id % 2 = 0")
    wrappers_df = infer_wrappers(train_df)
    assert collect_sorted_tuples(wrappers_df) == collect_sorted_tuples(
        infer_wrappers(train_df.repartition(3))
    )
    assert collect_sorted_tuples(
        wrappers_df.where("host = 'opaque.example' AND path = '/div.qa/ul'"),
        "expression",
    ) == [("( <li> )+",)]
    assert (
        column(extract_main_text(pages_df, wrappers_df), "text", "page_id") == articles
    )


def test_decodes_html_entities_and_strips_only_markup(spark):
    assert extract_texts(
        spark,
        '<title>No</title><script>var t="</p>";</script><p>A &amp;lt; b&#233;\n\t c<!-- <p>no --><i>d</i>e<br>f</p>',
        "<ARTICLE><P>1 < 2 &c &#x1F32B;<p hidden>No<p>Same<p>Same</b></div><style>p{}",
        "Just text",
        "<p>Cut <a href='x",
    ) == ["A &lt; bé cde f", "1 < 2 &c \U0001f32b Same Same", "Just text", "Cut"]


@pytest.mark.parametrize("count", [2, 12])
def test_duplicate_articles_are_not_treated_as_boilerplate(spark, count):
    markup = "<nav>Home</nav><h1>Title</h1><p>The only article.</p>"
    assert (
        extract_texts(spark, *[markup] * count, url="http://copies.example")
        == ["Title The only article."] * count
    )


def test_returns_text_for_every_edge_case_page(spark):
    html_docs = [
        None,
        "",
        "<div></div>",
        f"<p>{LONG_TEXT}",
        "<div>" * 5_000 + "Deep",
        "<" * 9_999,
        f"&#{'9' * 5_000};",
    ]
    expected = ["", "", "", " ".join(LONG_TEXT.split()), "Deep", "<" * 9_999, "�"]
    assert (
        extract_texts(spark, *html_docs, url="http://odd.example")
        == extract_texts(spark, *html_docs, url="no url")
        == expected
    )
    assert extract_texts(spark) == []


def test_extracts_articles_from_sample_pages(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(main_text(spark, medium_data)) == sorted(expected)
