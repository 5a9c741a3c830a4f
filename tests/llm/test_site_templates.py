"""Tests for main text extraction from web pages. All sites, pages and comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spatewatch.llm.html_page import Page
from spatewatch.llm.site_templates import extract_host, with_main_text
from tests.llm.corpora import collect_sorted, generate_text, with_extra_columns
from tests.support import make_df

HTML_FRAGMENTS = "<p> </p> <li> <b> </b> <div> </div> <article> <nav> <script> <![ <!-- < & &# x".split()


def extract_text_by_markup(html):
    page = Page(html)
    return page.text(page.layout()[1])


def extract_main_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_extra_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    return [row.text for row in collect_sorted(with_main_text(pages_df), "page_id")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c\n\t d<p>&#x1F600;&eacute;", "a &lt; bc d\n😀é"),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- c -->a',
            "a",
        ),
        ("<ul><li>a<li>b<br>c</ul><table><tr><td>d<td>e</table>", "a\nb\nc\nd\ne"),
        ("<header>h</header><p>a <span class=ad>buy</span>b</p><form>f</form>", "a b"),
        ("<p hidden>a<p style='display: none'>b<p>c", "c"),
        ("<p>a<noscript><div>turn on scripts</div></noscript>b", "ab"),
        (
            "<A title='1 > 0' href=/x/>a</A> < b<svg/> c<script src=x />!<i class='",
            "a < b c!",
        ),
        ("x<main><div id=cookie-notice>n</div><p>a</p><aside>s</aside></main>y", "a"),
        ("<article><header><h1>t</h1></header>a<footer>f</footer></article>", "t\na"),
        (
            "<p>a</p><div id=comments><article>a much longer comment</article></div>",
            "a",
        ),
        ("<form><div class=nav-open><article><h1>t</h1></article></div></form>", "t"),
        ("<div class='post has-sidebar'>a</div></div></p>b", "a\nb"),
        ("<div>" * 5000 + "deep &#" + "0" * 5000 + "65;", "deep A"),
    ],
    ids=range(13),
)
def test_extracts_text_using_markup_only(html, text):
    assert extract_text_by_markup(html) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_text_by_markup("".join(fragments))
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


def test_extract_host_handles_varied_url_formats(spark):
    urls = [
        "HTTPS://me@A.example:8080/x?y",
        "a.example/x",
        "//a.example#z",
        "/x",
        "",
        None,
    ]
    host_rows = (
        make_df(spark, zip(urls), "url string").select(extract_host("url")).collect()
    )
    assert [row[0] for row in host_rows] == ["a.example"] * 3 + [None] * 3


def test_removes_unmarked_boilerplate_only_on_host_where_it_repeats(
    spark, tight_limits
):
    def make_html(n):
        menu = (
            f"<div><a href='/{n}'>Home</a> <a>News</a></div><div>Teaser {n % 2}</div>"
        )
        quote = "<p>As was said before.</p>" * (n < 4)
        return f"{menu}<div><p>{generate_text(n, 30)}</p>{quote}<p>Subscribe now!</p></div>"

    pages = [(f"https://a.example/{n}", make_html(n)) for n in range(10)]
    texts = extract_main_texts(
        spark, [*pages, ("https://b.example/", make_html(9)), (None, make_html(9))]
    )
    assert texts[:10] == [
        generate_text(n, 30) + "\nAs was said before." * (n < 4) for n in range(10)
    ]
    assert (
        texts[10:]
        == [f"Home News\nTeaser 1\n{generate_text(9, 30)}\nSubscribe now!"] * 2
    )


def test_removes_article_notice_only_in_section_where_it_repeats(spark):
    def make_page(n, section, has_notice):
        html = f"<article><p>{generate_text(n, 30)}</p>{'<p>Odds may change.</p>' * has_notice}</article>"
        return f"https://a.example:8080/{section}/{n}?from=/x/", html

    pages = [make_page(n, "sport", True) for n in range(10)]
    pages += [make_page(n, "news", n == 10) for n in range(10, 20)]
    expected = [
        generate_text(n, 30) + "\nOdds may change." * (n == 10) for n in range(20)
    ]
    assert extract_main_texts(spark, pages) == expected


def test_removes_menu_repeated_on_small_fraction_of_large_host(spark, tight_limits):
    def make_html(n):
        return (
            "<div>Chess Go Bridge</div>" * (n < 3)
            + f"<div><p>{generate_text(n, 30)}</p></div>"
        )

    pages = [(f"https://a.example/{n % 3}/{n}", make_html(n)) for n in range(400)]
    assert extract_main_texts(spark, pages) == [
        generate_text(n, 30) for n in range(400)
    ]


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    duplicate_pages = [
        (
            f"http://a.example/?visit={n}",
            f"<script>id={n}</script><p>first</p><p>second</p>",
        )
        for n in range(12)
    ]
    assert extract_main_texts(spark, duplicate_pages) == ["first\nsecond"] * 12
