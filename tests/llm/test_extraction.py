"""All pages in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm import queries
from linemill.llm.extraction import extract_articles
from linemill.llm.html_tokens import Text, parse_page
from linemill.llm.tables import SCHEMAS, table
from linemill.llm.wrappers import Wrapper
from tests.llm.corpus import generate_words, text_of, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}
        </h1></header>{body}<div class="ad-box">{advert}</div><aside>{advert}</aside><section
        id="comments"><article><p>{advert}</article></section></article></main><footer>{advert}""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{menu}</div><h1>{title}</h1>
        <div class="text">{body}<form>Your mail <input></form></div><div class="comments">{comments}
        </div><div class="cookie-notice">{advert}</div></div></form>""",
    "obscure": """<div class="a1">{menu}</div><div class="b">{terms}</div><div class="c"><h1>{title}
        </h1>{body}<p>Thanks for reading!</p><div class="d">{menu}</div></div><div class="e">
        {comments}</div><div class="f">{advert}</div>""",
    "numbered": """<div class="x c1"><p>{advert}</div><div class="c2 post-{number}"><h1>{title}
        </h1>{body}</div><div class="x c3">{comments}</div><div class="x c4">{terms}</div>""",
    "bare": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1><div>{body}</div></div>
        <div><h3>Your turn</h3>{comments}</div><div>{terms}</div>""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>{terms}""",
    "lesser": """<div>{menu}</div><div class="a"><h2>{title}</h2><div class="b">{body}</div></div>
        <div class="c">{terms}</div>""",
    "captioned": """<div class="a"><h1>{title}</h1><div class="b"><small>Advertisement</small><p>
        {advert}</div>{body}<div class="c"><h3>{number} Comments</h3>{comments}</div></div>""",
    "described": """<div class="layout with-sidebar"><article class="post tag-social"><h2>{title}
        </h2>{body}</article><div class="sidebar">{advert}</div></div><div>{terms}</div>""",
    "flat": """<h1>{title}</h1><div class="a">{body}</div><div class="b">{terms}</div>""",
}
ELEMENTS = st.recursive(
    st.sampled_from(["x", "<p>y</p>", "<h2>z</h2>"]),
    lambda inner: st.builds(
        "<div class={}>{}</div>".format,
        st.sampled_from("ab"),
        st.lists(inner).map("".join),
    ),
    max_leaves=6,
)


def stream(token) -> str:
    if isinstance(token, Text):
        return "#text"
    tag, name, _ = token.label
    return f"<{tag}{name}>{''.join(map(stream, token.children))}</{tag}>"


def induce_page_wrapper(sources) -> Wrapper:
    first, *others = (Wrapper.of_page(parse_page(source)) for source in sources)
    for other in others:
        first.align(Wrapper.from_json(other.to_json()))
    return first


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    def make_text(salt, count):
        return text_of(generate_words(f"{seed} {salt}", count))

    title = make_text("title", 5)
    blocks = [make_text(n, 10 + 7 * n) for n in range(1 + seed % 6)]
    templates = (
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<p>\n <b>{}</b>",
        "<ul><li>{}</ul>",
        "<p>{}</p>",
    )
    source = LAYOUTS[layout].format(
        title=title,
        number=1000 + seed,
        body="".join(templates[n % 5].format(block) for n, block in enumerate(blocks)),
        menu=f"<ul>{''.join(f'<li><a href=/>{make_text(-n, 2)}</a>' for n in range(1, 6))}</ul>",
        advert=make_text("advert", 12),
        terms=f"<p>{text_of(generate_words('terms', 70))}</p>",
        comments="".join(
            f"<div><h4>me</h4><p>{make_text(n / 7, 60)}</div>" for n in range(seed % 4)
        ),
    )
    return source, "\n".join([title, *blocks])


def run_extraction(spark, rows):
    pages = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["pages"]).repartition(3)
    )
    return extract_articles(pages).select("page_id", "text", "n_chars")


def test_alignment_generalizes_mismatches_to_slots_optionals_and_repeats():
    pages = [
        "<h1>A</h1><ul><li>1</ul><p>end",
        "<h1>B</h1><h2>b</h2><ul><li>2<li>3</ul><p>end",
    ]
    wrapper = induce_page_wrapper(pages)
    expected = "<body><h1>#text</h1>(<h2>#text</h2>)?<ul>(<li>#text</li>)+</ul><p>#text</p></body>"
    assert wrapper.expression() == expected
    assert [wrapper.children[n].children[0].fixed for n in (0, 3)] == [set(), {"end"}]


@given(st.lists(st.lists(ELEMENTS, max_size=3).map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_aligned_pages(sources):
    expression = induce_page_wrapper(sources).expression()
    assert "|" not in expression
    assert all(
        re.fullmatch(expression, stream(parse_page(source))) for source in sources
    )


@pytest.mark.usefixtures("either_join")
def test_extracts_articles_from_all_layouts(spark):
    pages = [
        (layout, *generate_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(12)
    ]
    rows = [
        (n, f"https://{layout}.example/{n}", page)
        for n, (layout, page, _) in enumerate(pages)
    ]
    expected = [(n, text, len(text)) for n, (_, _, text) in enumerate(pages)]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_single_page_host_prefers_text_with_heading_over_longer_boilerplate(spark):
    # The "obscure" layout's closing line can only be detected as boilerplate by comparing pages.
    layouts = [layout for layout in LAYOUTS if layout != "obscure"]
    pages = [generate_page(layout, seed) for layout in layouts for seed in range(1, 6)]
    title, lead, body = (text_of(generate_words(count, count)) for count in (5, 12, 90))
    page_with_lead = (
        f"<div><div class=a><h1>{title}</h1><p>{lead}</div><div class=b><p>{body}"
    )
    pages.append((page_with_lead, f"{title}\n{lead}\n{body}"))
    rows = [(n, f"https://host{n}.example/", page) for n, (page, _) in enumerate(pages)]
    expected = [(n, text, len(text)) for n, (_, text) in enumerate(pages)]
    assert_same_rows(run_extraction(spark, rows), expected)


@pytest.mark.usefixtures("either_join")
def test_host_template_tolerates_per_page_ids_and_oversized_page(spark):
    pages = []
    for host, tag, count in (
        ("a", "<h1", 2500),
        ("b", '<div class="c"', 600),
        ("c", None, 12),
    ):
        for seed in range(count):
            page, text = generate_page("obscure", seed)
            pages.append(
                (host, page.replace(tag, f"{tag} id=c{seed}") if tag else page, text)
            )
        page, text = generate_page("obscure", count)
        lines = [f"line {n}" for n in range(3000)]
        extra_html = "".join(
            f"<p class=k{n}>{line}</p>" for n, line in enumerate(lines)
        )
        large_page = page.replace("<p>Thanks", f"{extra_html}<p>Thanks")
        pages += [
            (host, large_page, "\n".join([text, *lines])),
            (host, *generate_page("tables", 3)),
        ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(pages)
    ]
    expected = [(n, text, len(text)) for n, (_, _, text) in enumerate(pages)]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_removes_long_boilerplate_but_preserves_duplicate_articles(spark):
    notice, pages = text_of(generate_words("notice", 900)), []
    for seed in range(8):
        title = text_of(generate_words(f"title {seed}", 5))
        body = text_of(generate_words(f"body {seed}", 30))
        prefix, text = f"<div class=a><h1>{title}</h1><p>{body}</p>", f"{title}\n{body}"
        pages += [
            ("inside", f"{prefix}<p>{notice}</p></div>", text),
            ("beside", f"{prefix}</div><div class=b><p>{notice}</p></div>", text),
            ("untitled", f"<div class=a><p>{body}<p>{notice}", body),
            (
                "copies",
                f"<div><h1>Same</h1><p>{notice}<p>{body}",
                f"Same\n{notice}\n{body}",
            ),
            ("retitled", f"<div><h1>{title}</h1><p>{notice}", f"{title}\n{notice}"),
        ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(pages)
    ]
    expected = [(n, text, len(text)) for n, (_, _, text) in enumerate(pages)]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain &lt;text&gt; &amp;amp; 1 < 2&#x1F600;": "plain <text> &amp; 1 < 2😀",
        "<p title='a>b'>in<i>li</i>ne\n\t end<br>next": "inline end\nnext",
        "<p>kept<script>'</p>'</script><!-- <p>never closed": "kept",
        "<p>seen<span hidden>unseen</span></p></div></p><p>too <svg/>it": "seen\ntoo it",
        "<div><h2>Comments</h2><h1>in code</h1></div>": "Comments\nin code",
        f"<div><p>Sponsored<p>{'long' * 99}</div>": f"Sponsored\n{'long' * 99}",
        "<div>" * 5000 + "deep": "deep",
        "<p>many" * 20_000: "\n".join(["many"] * 20_000),
        "<p>&#" + "9" * 5000 + ";" + "<a " * 50_000: "\ufffd",
        "".join(f"<p class={word}>w" for word in generate_words(0, 4000)): "\n".join(
            "w" * 4000
        ),
    }
    rows, expected = [], []
    for page_id, (page, text) in enumerate(cases.items()):
        for url in (None, "no address", *[f"http://copies{page_id}.example/"] * 4):
            rows.append((page_id, url, page))
            expected.append((page_id, text, len(text)))
    assert_same_rows(run_extraction(spark, rows), expected)
    assert run_extraction(spark, []).count() == 0


def test_query_extracts_articles_from_sample_data(spark, data_dir):
    corpus_dir, expected = str(data_dir / "sf0.1"), []
    for page_id, url, page in collect_rows(table(spark, corpus_dir, "pages")):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, corpus_dir), expected)
