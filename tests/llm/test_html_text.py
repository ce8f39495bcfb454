"""Test main text extraction with and without semantic markup. All pages here are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_prose
from tillwatch.llm import queries
from tillwatch.llm.html_text import extract_page_text

PAGES_SCHEMA = "page_id long, url string, html string"

A, B, C = (generate_prose(n, 60, line_words=99) for n in range(3))
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))

CASES = {
    "marked article among furniture": (
        f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><div id=cookieBar>{C}</div>"
        f"<main><article><header><h1>Title</h1><p>By someone</p></header><p>{A}</p>"
        f"<div class='ad-slot'><p>{C}</p></div><p>Yes.</p><form><p>{C}</p></form><h2>Part</h2>"
        f"<ul><li>one<li>two</ul><p>{B}</p><section class=comments><article>{C}</article></section>"
        f"</article><p>{C}</p></main><aside>{C}</aside><footer>{C}</footer>",
        ["Title", A, "Yes.", "Part", "one", "two", B],
    ),
    "no markup hints": (
        f"<div><div>Site name</div><ul>{MENU}</ul><div>Today only</div></div>"
        f"<div><h1>Title</h1><div>{A}</div><div>Yes.</div><div>{B}</div><div>The end.</div></div>"
        f"<div><div>{KEYWORDS}</div><ul>{MENU}</ul></div><div>© The site</div>",
        ["Title", A, "Yes.", B, "The end."],
    ),
    "prose outside the titled part": (
        f"<div class=c1><h1>Title</h1><p>{A}<div>Advertisement</div><p>{B}</div><div><p>{C}</div>",
        ["Title", A, B],
    ),
    "an article in parts of one kind": (
        f"<div class=c1><h1>Title</h1><p>{A}<p>{B}</div><div class=c1><p>{C}</div>",
        ["Title", A, B, C],
    ),
    "short blocks follow their neighbours": (
        f"<ul>{MENU}</ul><div>between menus</div><ul>{MENU}</ul>"
        f"<div>{A}</div><div>between prose</div><div>{B}</div><ul>{MENU}</ul><div>last</div>",
        [A, "between prose", B],
    ),
    "comments under a heading": (
        f"<div><p>{A}</p></div><div><h3>2 Comments</h3><div><p>{B}</p></div><p>{C}</p></div>",
        [A],
    ),
    "wrappers named after furniture": (
        f"<form><div class='has-sidebar'><div><h1>Title</h1><p>{A}<p>{B}</div>"
        f"<div class=sidebar><p>{C}</div></div></form>",
        ["Title", A, B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{MENU}</ul><td>{A}<br><br>{B}<br>more<tr><td>© Us</table>",
        [A, f"{B} more"],
    ),
    "links and their heading inside an article": (
        f"<article><p>{A} <a href=x>a link</a>.</p><h3>More</h3><ul>{MENU}</ul></article>",
        [f"{A} a link."],
    ),
    "references, white space and unseen content": (
        "<title>t</title><style>p{}</style><article><p> a&amp;b\n\t&lt;p&gt;&#233;&#x41;&nbsp;"
        "<b>bo</b>ld<script>x='</p>'</script><!-- <p>no --> <span hidden>no</span>end</article>",
        ["a&b <p>éA bold end"],
    ),
    "a language without stop words": (
        f"<ul>{MENU}</ul><div><p>{'漢字' * 50}</p><p>字</p></div>",
        ["漢字" * 50, "字"],
    ),
    "a linked title and an endless reference": (
        f"<article><h1><a href=x>Title</a></h1><p>&#{'9' * 5000};</article>",
        ["Title", "\ufffd"],
    ),
    "quoted brackets and capitals": (
        "<ARTICLE><P TITLE='a>b' data-x=it's>1 < 2<svg/> <3<DIV CLASS=AD>no</DIV></ARTICLE>",
        ["1 < 2 <3"],
    ),
    "tags that never end": (f"<p>{A}" + "<a b='" * 50_000, [A]),
    "no article": (
        f"<nav><ul>{MENU}</ul></nav><p>Not found</p><footer>{A}</footer>",
        [],
    ),
    "broken and deep": ("</p></div><![x[ y ]]>" + "<div><b>" * 5000 + f"{A}</i>", [A]),
}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(name):
    page, expected_blocks = CASES[name]
    assert extract_page_text(page) == "\n".join(expected_blocks)


def test_extracts_articles_from_supplied_pages(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    result = queries.page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in result} == expected


def test_handles_edge_case_rows(spark, folder_of):
    long_text = "\n".join([A] * 3000)
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<article>😀 é</article>")] * 2
    rows.append((3, "u", f"<p>{A}" * 3000))
    result = queries.page_texts(spark, folder_of(rows, "pages", PAGES_SCHEMA))
    expected = [(1, None, "", 0), (2, "u", "", 0), (None, "u", "😀 é", 3)] * 2
    assert result.dtypes[2:] == [("text", "string"), ("n_chars", "bigint")]
    assert Counter(result.collect()) == Counter(
        [*expected, (3, "u", long_text, len(long_text))]
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        queries.page_texts(spark, folder_of([], "pages", PAGES_SCHEMA)).collect() == []
    )
