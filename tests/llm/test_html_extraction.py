"""Tests for HTML main content extraction. All pages and reader comments here are synthetic."""

import html
import re
import time
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfready.llm import dom, jobs, joins
from shelfready.llm.html_extraction import extract
from shelfready.llm.page_blocks import aligned_page, article
from tests.llm.support import corpus, generate_text, stored
from tests.support import bag

SCHEMA = "page_id long, url string, html string"

FORESTS = st.recursive(
    st.just([]),
    lambda forests: st.lists(
        st.tuples(st.sampled_from(["div", "nav"]), forests), max_size=4
    ),
    max_leaves=15,
)

# Templates that wrap a headline, a long paragraph and a short paragraph in ambiguous markup.
ARTICLES = {
    "tagged": '<article class="post tag-cookies"><h2>{}</h2><p>{}<p>{}</article>',
    "styled": '<h1>{}</h1><div class="entry-content no-sidebar"><p>{}<p>{}</div>',
    "section": '<article><h1>{}</h1><p>{}<section id="related-work"><p>{}</section></article>',
    "heading": '<article><h1>{}</h1><p>{}<h2 id="social-impact">{}</h2></article>',
    "anchor": '<article><h1>{}</h1><p>{}<h2 id="cookies">{}</h2></article>',
    "regions": "<main><h1>{}</h1><div class=body>{}</div><div class=conclusion>{}</div></main>",
    "inner": "<main><div class=body><h1>{}</h1>{}</div><div class=conclusion>{}</div></main>",
    "advert": '<article><h1>{}</h1><p>{} <span class="ad">Buy {n}!</span><p>{}</article>',
    "comment": "<div class=box><h1>{}</h1><p>{}<p>{}</div><div class=box><p>{said}</div>",
    "linked": "<div><h2><a href=/{n}>{}</a></h2><p>{}<p>{}</div>",
    "retitled": "<div><h1>{}</h1><p>{}<p>{}</div>",
    "versions": "<div><h1>{}</h1><p>{}<p>{}<h3>Read {n} times</h3></div>",
    "versions-untitled": "<div><p>{}<p>{}<p>{}<h3>Read {n} times</h3></div>",
}


def extract_single_page(page):
    """Extract the main text of a page as if it were the only page on its host."""
    tree = dom.parse(page)
    return article(*aligned_page(tree, dom.shape(tree))[:3], set(), {})


def extract_article_blocks(page):
    """Return the text of a sample page's single ``article`` element, one block per line."""
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", part))
        for part in re.split("<p>", inner_html)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def make_non_semantic_page(n):
    """Return a page without semantic markup and its expected article text."""
    blocks = [
        f"Story {n}",
        *(generate_text(f"{n} {k}", 4 + 9 * (n % 4)) for k in range(1 + n % 3)),
    ]
    if n % 3 == 0:
        blocks.append("A third of all stories end with this line.")
    paragraphs = "".join(f"<p>{block}" for block in blocks[1:])
    comments = "".join(
        f"<div class=k4><p>{generate_text(f'c{n} {k}', 12)}</div>" for k in range(n % 5)
    )
    page = f"""
        {"<div><p>We are closed on Sunday.</div>" * (n % 2)}
        <div><div><a href=/>Home</a> <a href=/{n}>Section {n}</a></div><div>The Daily</div></div>
        <div><div><h1>{blocks[0]}</h1><div class=k1>Buy product number {n % 3} today!</div>
            {paragraphs}<p>Tell your friends about us.
            <ul class=k2><li><a href=/x>{generate_text(f"link {n}", 5)}</a></ul></div>
        <div class=k3>{comments}</div></div>
        <div><p>{generate_text("the long small print", 150)}</div>"""
    return page, "\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p>a&amp;b &lt;i&gt; &eacute;&#233;&#xE9; \n\t c&nbsp;d", "a&b <i> ééé c d"),
        (
            "<P>un<b>bro</B>ken<br>next<p><b>open<p>x</i></div></p>",
            "unbroken next\nopen\nx",
        ),
        (
            '<script>t = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            '<p title="a > b">yes<span hidden>n<span>o</span>no</span><button>no</button>',
            "yes",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>f",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<header>no</header><article><header><h1>a</h1></header>b<footer>no", "a\nb"),
        (
            "<form class=has-sidebar><h1>a</h1><p>text</p><aside>no</aside></form>",
            "a\ntext",
        ),
        (
            "<p>yes</p><div id=readerComments><article><p>a longer no</article></div>",
            "yes",
        ),
        ("<article><h1>a</h1></article><article><h2>a long teaser</h2></article>", "a"),
        (
            "<h1>a</h1><section>b</section><h2>c</h2><section>longest</section>",
            "a\nb\nc\nlongest",
        ),
        (
            "<article><h2>a</h2><div>longest</div><div class=end>b</div></article>",
            "a\nlongest\nb",
        ),
        (
            "<div>no</div><h2><a href=/>a</a></h2><div class=text>longest</div>",
            "a\nlongest",
        ),
        ("<div class=with-sidebar><main>yes</main></div>", "yes"),
        ("<p hidden>no<p>a<ul><li>b<ul hidden><li>no</ul></ul>", "a\nb"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="overlong numbers"
        ),
        ("<p>cut <a href='off", "cut"),
        ("<div class=a>tie</div><div class=b>TIE</div>", "tie"),
        (
            "<nav>no</nav><div class=cookie-notice>no</div><footer><h2>no</h2></footer>",
            "",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<main><h1>a</h1><div>longest</div><div class=c>no</div><div class=c>no",
            "a\nlongest",
        ),
        ("<section><h1>a</h1>longest</section><section>b</section>", "a\nlongest\nb"),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_single_page(page) == text


@pytest.mark.parametrize(
    "part", ["<div>", "<b>", "<", "<a x='", "</p>", "<!--", "<script ", "<div>x</div>"]
)
def test_pathological_markup_does_not_hang_or_overflow(part):
    start = time.process_time()
    page = f"<p>kept</p>{part * 30_000}"
    tree = dom.parse(page)
    assert aligned_page(tree, dom.shape(tree))[0][0] == "kept"
    assert time.process_time() - start < 5


def test_match_layout_preserves_order_and_prefers_larger_subtree():
    template = dom.shape(
        dom.parse("<div></div><div><section></section></div><nav></nav>")
    )
    page = dom.parse("<nav></nav><div><section></section></div>")
    matched = [
        (page.elements[n].tag, pos)
        for n, pos in dom.match_layout(page, template).items()
    ]
    assert matched == [("div", 1), ("section", 0)]


def brute_force_max_matching(left, right):
    """Return the maximum matching size of two forests by trying all root combinations."""
    return max(
        sum(
            1 + brute_force_max_matching(a[1], b[1])
            for a, b in zip(left_roots, right_roots)
            if a[0] == b[0]
        )
        for size in range(min(len(left), len(right)) + 1)
        for left_roots, right_roots in product(
            combinations(left, size), combinations(right, size)
        )
    )


def render_html(forest):
    return "".join(
        f"<{tag}>{render_html(children)}</{tag}>" for tag, children in forest
    )


@settings(max_examples=400, deadline=None)
@given(FORESTS, FORESTS)
def test_match_layout_returns_valid_maximum_matching(page_forest, template_forest):
    page = dom.parse(render_html(page_forest))
    positions = dom.match_layout(
        page, dom.shape(dom.parse(render_html(template_forest)))
    )
    assert len(positions) == brute_force_max_matching(page_forest, template_forest)
    template_children = {0: template_forest}
    last_pos_by_parent = {}
    for n, pos in sorted(positions.items()):
        element = page.elements[n]
        tag, template_children[n] = template_children[element.parent][pos]
        assert tag == element.tag and pos > last_pos_by_parent.get(element.parent, -1)
        last_pos_by_parent[element.parent] = pos


def test_extracts_full_articles_regardless_of_host_and_dom_size(spark):
    layouts = {
        "flat": "{}",
        "deep": "<div>" * 1000 + "{}",
        "wide": "<div class=a></div><div class=b></div>" * 50
        + "{}"
        + "<div class=a></div>" * 100,
    }
    cases = []
    for name, layout, n_pages in product(ARTICLES, layouts, (1, 2, 3, 50)):
        for n in range(n_pages):
            story = 0 if name.startswith("versions") else n
            parts = (
                f"Story {story}",
                generate_text(story, 40),
                generate_text(f"end {story}", 5),
            )
            if name == "retitled":
                parts = parts[0], generate_text(0, 40), "The end."
            body = ARTICLES[name].format(
                *parts, n=n, said=generate_text(f"said {n}", 9)
            )
            page = layouts[layout].format(
                f"<nav><a>Home</a></nav>{body}<footer>Us</footer>"
            )
            text = "\n".join(
                [*parts, *[f"Read {n} times"] * name.startswith("versions")]
            )
            cases.append(
                (len(cases), f"//{name}.{layout}.{n_pages}.test/{n}", page, text)
            )
    result = extract(
        corpus(spark, [case[:3] for case in cases], SCHEMA, n_partitions=8)
    )
    assert bag(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_wrapper_induction_overrides_markup_and_distinguishes_similar_siblings(spark):
    layouts_by_host = {
        "mistagged": "<aside><h1>{}</h1><p>{}</aside><div>{small_print}</div>",
        "misnamed": "<title>{0}</title><div class=promo><h2>{0}</h2><p>{1}</div><p>{small_print}",
        "headed": "<header><h1>{}</h1></header><div>{}</div><div class=z>{small_print}</div>",
        "titled": "<title>{0}</title><div><h1>The Daily</h1></div><div><p>{0}<p>{1}</div>",
        "crowded": "<div></div>" * 200
        + "<h1>{}</h1><div>{}</div><div>{small_print}</div>",
    }
    cases = []
    for (host, layout), n in product(layouts_by_host.items(), range(2)):
        parts = f"Story {n}", generate_text(n, 20)
        page = layout.format(*parts, small_print=generate_text("small print", 90))
        cases.append((n, f"//{host}.test/", page, "\n".join(parts)))
    result = extract(corpus(spark, [case[:3] for case in cases], SCHEMA))
    assert bag(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_page_texts_job_returns_article_text(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    texts = [
        (p["page_id"], p["url"], extract_article_blocks(p["html"]))
        for p in stored(data_dir, "pages")
    ]
    assert bag(jobs.page_texts(spark, data_dir)) == Counter(
        (*row, len(row[2])) for row in texts
    )


def test_wrapper_induction_extracts_articles_without_semantic_tags(
    spark, large_sample_dir
):
    pages = stored(large_sample_dir, "pages")
    (host, _), *_ = Counter(page["url"].split("/")[2] for page in pages).most_common()
    pages = [page for page in pages if page["url"].split("/")[2] == host]
    semantic_tags = re.compile('<(/?)(?:nav|article|footer|div class="ad")>')
    rows = [
        (page["page_id"], page["url"], semantic_tags.sub(r"<\1div>", page["html"]))
        for page in pages
    ]
    expected = Counter(
        (page["page_id"], extract_article_blocks(page["html"])) for page in pages
    )
    assert bag(extract(corpus(spark, rows, SCHEMA)), "page_id", "text") == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_removes_boilerplate_and_keeps_duplicate_and_edge_case_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text("long", 200_000)
    cases = [
        *(
            (n, f"https://News.test:80/{n}", *make_non_semantic_page(n))
            for n in range(40)
        ),
        *[(7, "http://news.test/7", *make_non_semantic_page(7))] * 30,
        *(
            (n, f"//copies.test/{n}", "<h1>Same</h1><p>story", "Same\nstory")
            for n in range(50, 60)
        ),
        (60, None, "<p>no address", "no address"),
        (None, "not an address", f"<p>{long_text}", long_text),
        (62, "http://news.test/null", None, ""),
        (63, "http://news.test/empty", "", ""),
    ]
    result = extract(corpus(spark, [case[:3] for case in cases], SCHEMA))
    assert bag(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_detects_boilerplate_per_non_semantic_layout_within_host(spark):
    cases = []
    for n in range(48):
        name = ("red", "green", "blue", "grey")[n % 4]
        title, text = f"Story {n}", generate_text(n, 3 if n < 4 else 60)
        page = f"""<div class={name}-text><h1>{title}</h1><p>{text}<p>More {name} news daily.</div>
            <div class={name}-said><p>{generate_text(f"said {n}", 12)}</div>
            <div class={name}-end><p>{generate_text(name, 150)}</div>"""
        cases.append((n, f"//news.test/{n}", page, f"{title}\n{text}"))
    # When only near-duplicates use a layout, their shared article must not count as boilerplate.
    for n in range(50, 56):
        text = generate_text("copied", 40)
        page = f"<div class=rare><h1>Copied</h1><p>{text}<h3>Edition {n}</h3></div>"
        cases.append((n, f"//news.test/{n}", page, f"Copied\n{text}\nEdition {n}"))
    result = extract(corpus(spark, [case[:3] for case in cases], SCHEMA))
    assert bag(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
