"""Tests for main text extraction from synthetic HTML pages."""

import random

import pytest
from pyspark.sql.functions import lit

from loglantern.llm.html_blocks import parse_page
from loglantern.llm.html_extraction import extract_main_text
from loglantern.llm.tables import SCHEMAS
from loglantern.session import create_small_df
from tests.comparison import assert_rows

LONG_TEXT = "Words that go on and on. " * 8


def make_blog_page(post_id: int, article_text: str, teaser: str) -> str:
    return (
        '<body class="has-sidebar"><div id="wrap">'
        f'<div class="post post-{post_id} tag-{"x" * post_id}"><p>{article_text}</div>'
        f'<div class="box"><p>{teaser}</p></div><div class="list"><a href="/">{LONG_TEXT}</a></div></div>'
    )


def test_host_consensus_selects_article_over_longer_teaser(spark):
    pages = [
        (
            n,
            f"https://user@Blog.Example:80/{n}",
            make_blog_page(n, f"{LONG_TEXT}{n}", "More"),
        )
        for n in range(5)
    ]
    short_post = make_blog_page(77, "Brief.", LONG_TEXT)
    pages += [
        (5, "http://blog.example/5", short_post),
        (6, "http://elsewhere.example/", short_post),
    ]
    pages += [(7, "http://blog.example/7", "<main>Another layout</main>")]
    result_df = extract_main_text(create_small_df(spark, pages, SCHEMAS["pages"]))
    expected = [(n, f"{LONG_TEXT}{n}", True) for n in range(5)]
    expected += [
        (5, "Brief.", True),
        (6, LONG_TEXT.strip(), False),
        (7, "Another layout", False),
    ]
    assert_rows(result_df.drop("url"), expected)


def test_removes_boilerplate_and_keeps_article_text(spark):
    boilerplate = (
        f"<header>{LONG_TEXT}</header><nav><ul><li>{LONG_TEXT}</ul></nav><aside><article>{LONG_TEXT}</article></aside>"
        f'<div class="cookieNotice">{LONG_TEXT}</div><div id="comments"><div class="body">{LONG_TEXT}</div></div>'
        f'<div role="navigation">{LONG_TEXT}</div><form>{LONG_TEXT}</form><footer>{LONG_TEXT}</footer>'
    )
    inner_html = '<div class="ad-slot">Buy</div><p class="share">Share<p>c'
    inner_html += "<span hidden>x<span>y</span>z</span><button>Go</button>"
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "Bare  text, 1 < 2": "Bare text, 1 < 2",
        f"<title>T</title>{boilerplate}<article><header><h1>A title</h1></header><p>and its text</article>": (
            "A title and its text"
        ),
        f"<ARTICLE><p>a<BR>b</p>{inner_html}<ul><li>{LONG_TEXT}<li>d</ul></ARTICLE>": f"a b c {LONG_TEXT}d",
        "<article>un<b>bro</b>ken <a href='a>b'>link</a><!-- <p>no --><script>'</p>'</script>!": "unbroken link!",
        "<article>&lt;p&gt; &amp;amp; &#x1F642;&eacute;\n\t&nbsp;x</div></span></article>": "<p> &amp; 🙂é x",
        "<form><div><p>The whole page is a form.</p></div></form>": "The whole page is a form.",
        "<article>cut off<a href='": "cut off",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>many</p>" * 60_000: " ".join(["many"] * 60_000),
    }
    urls = [None, "not a url", *(f"http://host{i}.example/" for i in range(len(cases)))]
    pages = [(i or None, urls[i], markup) for i, markup in enumerate(cases)] * 2
    pages_df = create_small_df(spark, pages, SCHEMAS["pages"])
    pages_df = pages_df.withColumns(dict.fromkeys(["host", "text", "winners"], lit(1)))
    assert_rows(
        extract_main_text(pages_df).drop("by_consensus"),
        [(*page[:2], cases[page[2]]) for page in pages],
    )


def test_extracts_full_article_from_common_layouts(spark):
    body = LONG_TEXT.strip()
    menu = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/s">Sport</a>'
    cases = {
        f"<article><h1>Title</h1><div><div><p>{body}</div></div></article>": f"Title {body}",
        f'<div class="post"><h1>Title</h1><div class="entry"><p>{body}</div></div>': f"Title {body}",
        f"<div><h1>Site</h1><div><h2>Title</h2><p>{body}</div></div>": f"Title {body}",
        f'<div><h1><a href="/">Site</a></h1><div><p>{body}</div></div>': body,
        f'<main class="sidebar-left"><p>{body}</main>': body,
        f'<article class="post comments-open"><p>{body}<article class="comment">First!</article></article>': body,
        f'<article><h2 id="cookie-dough">Dough</h2><p>{body}<h2 class="share">Share</h2></article>': f"Dough {body}",
        '<article><pre>x = 1 <span class="comment"># why</span></pre></article>': "x = 1 # why",
        f'<table><tr><td class="menu"><p>Home<td>{body}</table>': body,
        f'<header><nav><a href="/">Site<main><p>{body}</main>': body,
        f'<div class="a1">{menu}</div><p>{body}': body,
        f"<article><p>{body}<div>{menu}</div></article>": f"{body} Home | News | Sport",
        f'<article><a name="top"><p>{body}</article><div>A teaser</div>': body,
        f'<div><a href="/">Left open</div><div>{body}</div>': body,
    }
    pages_df = create_small_df(
        spark, [(i, None, markup) for i, markup in enumerate(cases)], SCHEMAS["pages"]
    )
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(cases.values())
    )


def test_headline_distinguishes_article_from_generic_containers(spark):
    body = LONG_TEXT.strip()
    noise_text = "A reader writes at length. " * 4
    article = f"<h1>Title</h1><p>{body}</p>"
    comments = f'<div class="c7"><p>{noise_text}</div>' * 3
    entry = f'<div class="entry"><p>{body}</div>'
    title_body_pages = [
        f'<div><div class="b">{article}</div><div class="c">{comments}</div></div>',
        f'<main><div class="s"><h3>About</h3>{noise_text}</div><div class="b">{article}</div></main>',
        f"<main><article>{article}</article><section>{comments * 3}</section></main>",
        f"<article>{article}<section><h2>3 Comments</h2>{comments}</section></article>",
        f'<article>{article}<p aria-label="Advertisement">Buy<div itemprop="comment">{noise_text}</div></article>',
        f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>{body}</main>",
        f'<div><header class="entry-header"><h1>Title</h1></header>{entry}</div>',
    ]
    cases = dict.fromkeys(title_body_pages, f"Title {body}") | {
        f"<div><h1>Title</h1><p>Lead.</p>{entry}</div>": f"Title Lead. {body}",
        f'<div><div class="top"><h1>Title</h1><p>Lead.</div>{entry}</div>': f"Title Lead. {body}",
        f'<div><h1>Site</h1><div class="left">About us</div>{entry}</div>': body,
        f'<div><div class="part">{article}</div><div class="part">{body}</div></div>': f"Title {body} {body}",
        f"<article>{article}<div><h2>Comments on it</h2>Few.</div></article>": f"Title {body} Comments on it Few.",
    }
    pages_df = create_small_df(
        spark, [(i, None, markup) for i, markup in enumerate(cases)], SCHEMAS["pages"]
    )
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(cases.values())
    )


def test_random_markup_yields_subsequence_of_input_words(spark):
    rng = random.Random(1)
    tags = [
        "div",
        "p",
        "td",
        "li",
        "main",
        "nav",
        "article",
        "pre",
        "h1",
        "br",
        'a href="/"',
        'span class="ad"',
    ]
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag.split()[0]}>" for tag in tags),
        *[" {} "] * 12,
    ]
    html_docs = [
        "".join(rng.choice(fragments).format(i) for i in range(40)) for _ in range(2000)
    ]
    pages = [
        (i, f"http://host{i % 7}.example/", markup)
        for i, markup in enumerate(html_docs)
    ]
    result_rows = extract_main_text(
        create_small_df(spark, pages, SCHEMAS["pages"])
    ).collect()
    assert len(result_rows) == len(pages)
    for row in result_rows:
        words = row.text.split()
        assert words == [
            word
            for word in html_docs[row.page_id].split()
            if word.isdigit() and word in words
        ]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script ", "<script></script ", "</x>", "&#9", "9"],
)
def test_parses_pathological_markup_without_hanging(piece):
    assert parse_page("start &#" + piece * 100_000).blocks[0].text.startswith("start")
