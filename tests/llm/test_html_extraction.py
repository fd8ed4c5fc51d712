"""Tests that article text is extracted exactly from synthetic site templates."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.llm.corpus import replace_random_words, random_text
from tests.support import collect_sorted_rows
from tickbell.llm import queries
from tickbell.llm.html_extraction import extract_main_text
from tickbell.llm.wrappers import extract_articles

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div>
        <footer>{noise}</footer></article><section id=comments><article>{chatter}</article>
        </section></main><aside>{noise}</aside><form><label>Name</label><input></form>""",
    "anonymous": """<div>Welcome to our site</div><div>{links}</div><div><div><h1>{title}</h1>
        {body}<p>Please tell your friends about us.</p></div>
        <div>We have been here since 1999.</div></div><div>Copyright {noise}</div>""",
    "obscure names": """<div class="x1">{links}</div>{banner}<div class="wrap has-sidebar">
        <div class="qa"><h1>{title}</h1><div class="qb">{body}</div><div class="qc">Print this</div>
        </div><div class="qd"><div class="qe">{noise}</div><div class="qe">{noise} too</div></div>
        </div>""",
    "table in a form": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>All rights reserved</table></form>""",
    "detached headline": """<div class="qa"><h1>{title}</h1></div><div class="qb">{body}</div>
        <div class="qc">{noise}</div>""",
}


def make_page(rng, template):
    blocks = [
        random_text(rng, 5),
        *(random_text(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 6))),
    ]
    page = template.format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="".join(
            f'<a href="/{n}">{random_text(rng, 2)}</a> '
            for n in range(rng.randint(2, 5))
        ),
        noise=random_text(rng, 4),
        chatter=random_text(rng, 400),
        banner=rng.choice(["", '<div class="zz">Closed on Mondays</div>']),
    )
    return f"<html><head><title>{blocks[0]}</title></head><body>{page}", "\n".join(
        blocks
    )


def test_matches_reference_on_sample_data(spark, larger_dir):
    expected = []
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_articles(spark, larger_dir)) == sorted(
        expected
    )


def test_removes_per_host_templates_for_small_and_large_hosts(spark, rng):
    sites = [
        (n, template) for n, template in enumerate(TEMPLATES.values()) for _ in range(8)
    ]
    sites += [(1, TEMPLATES["anonymous"])] * 400
    generated = [
        (f"https://WWW.site{n}.example/{rng.random()}", *make_page(rng, t))
        for n, t in sites
    ]
    pages = spark.createDataFrame(
        [(i, *page[:2]) for i, page in enumerate(generated)], PAGE_SCHEMA
    )
    expected = [(i, url, text) for i, (url, _, text) in enumerate(generated)]
    assert collect_sorted_rows(extract_main_text(pages)) == expected


def test_handles_multiple_templates_per_host(rng):
    names = ["semantic", "obscure names", "table in a form"] * 6
    pages, texts = zip(*(make_page(rng, TEMPLATES[name]) for name in names))
    assert extract_articles(pages) == list(texts)


@pytest.mark.parametrize("name", ["semantic", "detached headline"])
def test_duplicate_articles_are_not_treated_as_boilerplate(rng, name):
    page, text = make_page(rng, TEMPLATES[name])
    other_page, other_text = make_page(rng, TEMPLATES[name])
    assert extract_articles([page]) == [text]
    assert extract_articles([page] * 20 + [other_page]) == [text] * 20 + [other_text]


def test_near_duplicate_articles_keep_shared_blocks(rng):
    shared_blocks = [random_text(rng, 5), random_text(rng, 8)]
    long_text = random_text(rng, 300)
    texts = [
        [*shared_blocks, replace_random_words(rng, long_text, 5)] for _ in range(30)
    ]
    pages = ["<article><h1>{}</h1><p>{}<p>{}".format(*blocks) for blocks in texts]
    assert extract_articles(pages) == list(map("\n".join, texts))


@pytest.mark.parametrize(
    "n_parts", [[2, 3, 40], [40, 2, 3], [300, 2, 500], [40, 50, 60]]
)
@pytest.mark.parametrize("lead", ["<p>", '<p class="qn">'])
def test_removes_boilerplate_regardless_of_page_length(rng, n_parts, lead):
    """Only position distinguishes the boilerplate from a lead paragraph with the same CSS class."""
    pages, texts = [], []
    for n in n_parts:
        blocks = [random_text(rng, 12) for _ in range(2 + 2 * n)]
        body = (
            "<h1>{}</h1>" + lead + "{}</p>" + "<blockquote>{}</blockquote><p>{}</p>" * n
        )
        pages.append(
            f'<div>{body.format(*blocks)}<p class="qn">Tell your friends.</p></div>'
        )
        texts.append("\n".join(blocks))
    assert extract_articles(pages) == texts


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; simple &#233;&euro; 1 < 2", "plain & simple é€ 1 < 2"),
        (
            "<p>un<b>bro</b>ken\n\t <i>words<p>next<br>line</b></div>",
            "unbroken words\nnext\nline",
        ),
        (
            '<p title="a > b">x<!-- <p>no -->y<script>"</p>"</script><style>p{}</style>z',
            "xyz",
        ),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button><svg/>g", "aeg"),
        (
            "<article><p>a<ul><li>b<li>c <a href=/>d</a></ul>e</article>f",
            "a\nb\nc d\ne",
        ),
        ("<P>kept<SCRIPT>never closed <p>gone", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off <a href='x", "cut off"),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_markup(page, text):
    assert extract_articles([page]) == [text]


def test_handles_edge_case_and_long_pages_conflicting_columns_and_empty_input(spark):
    blocks = [f"block {n}" for n in range(30_000)]
    long_page = "<article>" + "".join(
        f"<div>{a}</div><p>{b}" for a, b in zip(blocks[::2], blocks[1::2])
    )
    rows = [
        (None, None, "<p>a"),
        (1, "", None),
        (2, "no url", ""),
        *[(3, "x", "<p>b")] * 2,
    ]
    pages = spark.createDataFrame(
        [*rows, (4, "http://long.example", long_page)], PAGE_SCHEMA
    )
    actual = extract_main_text(corpus.with_clashes(pages, "text", "host"))
    assert [row[2] for row in collect_sorted_rows(actual)] == [
        "a",
        "",
        "",
        "b",
        "b",
        "\n".join(blocks),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
