"""Test diff-based main text extraction on pages with known article text. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslake.llm import extraction
from oddslake.llm.alignment import lcs_mask
from oddslake.llm.extraction import extract_main_text
from oddslake.llm.markup import extract_lines
from oddslake.llm.queries import page_texts
from tests.llm.made_up import pages, random_text, sample_rows
from tests.support.results import assert_same_rows, rows, sample_folder


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + (left[i] == right[j]),
            lcs_lengths[i, j + 1],
            lcs_lengths[i + 1, j],
        )
    mask = lcs_mask(np.array(left, int), np.array(right, int))
    right_iter = iter(right)
    assert mask.sum() == lcs_lengths[-1, -1] and all(
        value in right_iter for value in np.array(left, int)[mask]
    )


EXTRACTION_CASES = {
    "<P>a\n <B>b</b>c<BR>d &amp; &lt;e&gt;&nbsp; &#x1F600;&#233;<p>1 < 2": "a bc|d & <e> 😀é|1 < 2",
    "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>x --><p title='>x'>a</p>": "a",
    "<script src='x'/><svg><title>x</title></svg>a<button>x</button> b<p hidden>x</p><noscript><p>x</noscript>": "a b",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td class=ad>x<td>e</table>": "a|b|c|d|e",
    "<header>x</header><nav>x</nav><p>a</p><aside>x</aside><form>x</form><div id=cookieBar>x</div><footer>x": "a",
    "<nav-bar>a</nav-bar><div class='has-sidebar download'>b</div>": "a|b",
    "<nav><a href=/>x</a><p>first</p><p>second</p>": "first|second",
    "<form><div>x</div><article><h1>title</h1><p>a</p></article></form>": "title|a",
    "<p>x<article><header><h1>t</h1></header><p>a<div class=share>x</div><p><a href=/>b</a></article>": "t|a|b",
    "<h1>title</h1><p>x</p><div class=entry-content><p>the story</p></div>": "title|the story",
    "<article><h1>t</h1><p>a</p></article><section id=comments><article>x x x x<p>x</article></section>": "t|a",
    "<div><a href=/>Home</a> | <a href=/b>About</a></div><div>see <a href=/>this</a> too</div>": "see this too",
    "<div id=main><header>x</header><div class=post><header><h1>t</h1></header>story</div><p>x</div>": "t|story",
    "<iframe src=x><p hidden>x<p>a<div><button>b</div>": "a|b",
    "<p>a</p><a href='x": "a",
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A�",
    "<nav>x</nav>": "",
}


@pytest.mark.parametrize("html", EXTRACTION_CASES, ids=range(len(EXTRACTION_CASES)))
def test_extract_lines_returns_candidate_article_lines(html):
    assert "|".join(line.text for line in extract_lines(html)) == EXTRACTION_CASES[html]


@pytest.mark.parametrize(
    "part", "<p|<div>x|</b>|<a b='|<!--|<script |<nav><b>x|<|&#|<h1>x".split("|")
)
def test_malformed_html_avoids_stack_overflow_and_quadratic_time(part):
    assert extract_lines(f"<p>kept</p>{part * 40_000}")[0].text == "kept"


def make_non_semantic_page(site, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    first_div, *other_divs = (f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>{site} home</div>{first_div}<div>{site} offer</div>{''.join(other_divs)}<div>{site} imprint</div>"


@pytest.mark.parametrize(
    ("slice_pages", "use_markup"), [(512, True), (1, True), (5, False)]
)
def test_removes_host_and_section_boilerplate_regardless_of_slice_size(
    spark, monkeypatch, slice_pages, use_markup
):
    monkeypatch.setattr(extraction, "_SLICE_PAGES", slice_pages)
    page_counts = {
        "big.test/news": 150,
        "big.test/shop": 40,
        "big.test/wiki": 2,
        "b.test/news": 2,
        "c.test": 3,
    }
    page_rows, expected = [], []
    for page_id, site in enumerate(
        site for site, count in page_counts.items() for _ in range(count)
    ):
        article = [random_text(10 * page_id + n, 12) for n in range(1 + page_id % 4)]
        url = ("http://{}/{}", "HTTPS://reader@{}/{}?a=/#top")[page_id % 2].format(
            site, page_id
        )
        page_rows.append((page_id, url, make_non_semantic_page(site, *article)))
        expected.append((page_id, url, "\n".join(article)))
    random.Random(0).shuffle(page_rows)
    assert_same_rows(
        extract_main_text(pages(spark, page_rows), use_markup=use_markup), expected
    )


def test_preserves_duplicate_articles_and_quotes_and_handles_edge_cases(spark):
    story = random_text(1, 30)
    quote = random_text(2, 8)
    notice = random_text(3, 99)

    def make_semantic_page(title, body):
        return f"<article><h1>{title}</h1><p>{body}</p><p>{quote}</p><div>Print this</div></article>"

    def make_container_page(n):
        return f"<div>Site</div><div><p>{random_text(n, 40)}</p><p>{random_text(-n - 9, 30)}</p></div><div>Advert {n}</div>"

    cases = [
        *(
            (f"//copies.test/a{n}", make_non_semantic_page("s", story), story)
            for n in range(40)
        ),
        (
            "//copies.test/a7?print",
            make_non_semantic_page("s", story, "update"),
            f"{story}\nupdate",
        ),
        (
            "//copies.test/b",
            make_non_semantic_page("s", random_text(4, 20)),
            random_text(4, 20),
        ),
        *(
            (
                f"//marked.test/{n}",
                make_semantic_page(n, random_text(n, 20)),
                f"{n}\n{random_text(n, 20)}\n{quote}",
            )
            for n in range(3)
        ),
        *(
            (f"//brief.test/{n}", f"<p>{n}</p><p>{notice}</p>", str(n))
            for n in range(3)
        ),
        *(
            (
                f"//boxed.test/{n}",
                make_container_page(n),
                f"{random_text(n, 40)}\n{random_text(-n - 9, 30)}",
            )
            for n in range(3)
        ),
        *(
            (
                "//same.test/",
                make_non_semantic_page("s", random_text(n, 9)),
                random_text(n, 9),
            )
            for n in range(3)
        ),
        (
            "//alone.test/",
            make_non_semantic_page("s", "a"),
            "s home\na\ns offer\ns imprint",
        ),
        *((None, f"<p>x</p><p>{n}{n}</p>", f"x\n{n}{n}") for n in range(2)),
        *(("//copies.test/", html, "") for html in (None, "", "<p> </p>")),
    ]
    cases_with_ids = [(page_id or None, *case) for page_id, case in enumerate(cases)]
    cases_with_ids += cases_with_ids[40:43]
    actual_df = extract_main_text(pages(spark, [row[:3] for row in cases_with_ids]))
    assert_same_rows(
        actual_df, [(page_id, url, text) for page_id, url, _, text in cases_with_ids]
    )
    assert rows(extract_main_text(pages(spark, []))) == []


def test_aligns_long_pages_without_truncation(spark):
    articles = [[f"line {n} of the page {page}" for n in range(6000)] for page in "ab"]
    page_rows = [
        (
            page_id,
            f"//long.test/{page_id}",
            "".join(f"<p>{line}<p>rule {n % 7}" for n, line in enumerate(lines)),
        )
        for page_id, lines in enumerate(articles)
    ]
    assert_same_rows(
        extract_main_text(pages(spark, page_rows)).select("text"),
        [("\n".join(lines),) for lines in articles],
    )


def test_query_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page_id, url, html in sample_rows("sf0.1", "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_folder("sf0.1")), expected)
