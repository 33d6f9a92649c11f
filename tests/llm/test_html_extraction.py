import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    sample_rows,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF
from wattline.llm import queries
from wattline.llm.html_blocks import CHROME, parse_blocks
from wattline.llm.html_extraction import BoilerplateConfig, extract_main_text
from wattline.llm.suffix_array import repeat_counts, suffix_array

SHARD_SIZES = pytest.mark.parametrize(
    "shard_bytes", [2 << 20, 40_000, 1], ids=["one shard", "several", "one per page"]
)


def run_extraction(
    spark, rows, config: BoilerplateConfig = BoilerplateConfig()
) -> dict:
    return collect_by_id(
        extract_main_text(
            with_conflicting_columns(table(spark, "pages", rows)), config
        ),
        "text",
    )


def make_unmarked_page(site: str, *paragraphs: str) -> str:
    """Build a synthetic page with no semantic markup to identify its boilerplate."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>{random_sentence(site, 12)}</div><div>{body}<p>{random_sentence([site], 9)}</div><div>{random_sentence({site}, 90)}</div>"


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 3)), max_size=40),
    st.integers(1, 4),
)
def test_suffix_array_and_repeat_counts_match_brute_force(token_doc_pairs, length):
    tokens = [token for token, _ in token_doc_pairs]
    doc_ids = [doc_id for _, doc_id in token_doc_pairs]
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )
    ngrams = [tokens[i : i + length] for i in range(len(tokens) - length + 1)]
    doc_counts = [
        len({doc_id for other, doc_id in zip(ngrams, doc_ids) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(doc_counts[max(i - length + 1, 0) : i + 1], default=1)
        for i in range(len(tokens))
    ]
    assert (
        repeat_counts(np.array(tokens, int), np.array(doc_ids, int), length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<title>t</title><script>a='</p>b'</script><p>A &amp;lt;\n <b>B</b>c<br>d<p>&#233;",
            ["A &lt; Bc d", "é"],
        ),
        (
            "<nav>x</nav><div>y</div><article><h1>A</h1><p><b>B<br><p>C</article><footer>z",
            ["A", "B", "C"],
        ),
        (
            "<article><header><h1>A</h1><p>x</header>B<aside>y</aside><div id=comments><article>z</article>",
            ["A", "B"],
        ),
        (
            "<form><div class='has-sidebar'><main><p>A <span class=ad>x</span>B<form>y</form></main></div>",
            ["A B"],
        ),
        (
            "<ul><li><a href=/>x</a><li><a href=/>y</a></ul><p>See <a href=/>A</a> here<p hidden>z",
            ["See A here"],
        ),
        (
            "<div>x</div><div><div><h1>A</h1></div><div>Long story</div></div><div><p>y</div>",
            ["A", "Long story"],
        ),
        (
            "<div><h1>A</h1><p>Lead</div><div>Long story</div>",
            ["A", "Lead", "Long story"],
        ),
        (
            "<form><div class='page with-sidebar'><p>A<div class=sidebar>x</div></div></form>",
            ["A"],
        ),
        (
            "<![odd[x]]><table><tr><td>A<td>B<tr><td class=sideMenu>x</table></i></div><!-- y -->C",
            ["A", "B", "C"],
        ),
    ],
)
def test_parse_blocks_identifies_content_from_markup(page, blocks):
    assert [
        block.text for block in parse_blocks(page) if block.role != CHROME
    ] == blocks


@SHARD_SIZES
def test_removes_text_repeated_within_host_without_markup_hints(
    spark, configure, shard_bytes
):
    configure(NO_BROADCAST_CONF)
    articles = {
        page_id: [random_sentence(page_id), random_sentence(-page_id)]
        for page_id in range(1, 121)
    }
    for page_id in (1, 2):
        articles[page_id].insert(1, random_sentence("a quotation"))
    articles[121] = articles[3]
    rows = [
        (
            i,
            f"https://{'WWW.' * (i % 2)}big.example/{i}",
            make_unmarked_page("big", *paragraphs),
        )
        for i, paragraphs in articles.items()
    ]
    articles |= {
        200: [random_sentence(200)],
        201: [random_sentence(201)],
        300: [random_sentence("big", 12)],
    }
    rows += [
        (
            i,
            "http://small.example:80",
            f"<div>{random_sentence('top', 8)}</div><div>{random_sentence(i)}",
        )
        for i in (200, 201)
    ]
    rows += [(300, "http://other.example", f"<p>{random_sentence('big', 12)}")]
    result = run_extraction(spark, rows, BoilerplateConfig(shard_bytes=shard_bytes))
    assert result == {
        page_id: " ".join(paragraphs) for page_id, paragraphs in articles.items()
    }


@SHARD_SIZES
def test_removes_template_but_keeps_content_shared_by_near_duplicates(
    spark, shard_bytes
):
    boilerplate = random_sentence("stamp", 8)
    body = random_sentence("story", 80)
    rows = [
        (
            i,
            "http://a.example",
            f"<article><p>{random_sentence(i)}<p>{boilerplate}</article>",
        )
        for i in range(8)
    ]
    rows += [
        (i, "http://b.example", f"<article><p>{body}<p>Update {i}</article>")
        for i in range(10, 18)
    ]
    result = run_extraction(spark, rows, BoilerplateConfig(shard_bytes=shard_bytes))
    assert result == {
        i: random_sentence(i) if i < 10 else f"{body} Update {i}" for i, _, _ in rows
    }


def notice(page_id: int) -> str:
    return f"{random_sentence('notice', 10)} {page_id} {random_sentence('more notice', 10)}"


@SHARD_SIZES
def test_removes_notice_with_varying_token_from_articles_on_large_pages(
    spark, shard_bytes
):
    padding = f"<script>{'x' * 10_000}</script>"
    rows = [
        (
            i,
            "http://a.example",
            f"{padding}<article><p>{random_sentence(i)}<p>{notice(i)}</article>",
        )
        for i in range(30)
    ]
    assert run_extraction(spark, rows, BoilerplateConfig(shard_bytes=shard_bytes)) == {
        i: random_sentence(i) for i in range(30)
    }


@SHARD_SIZES
def test_removes_infrequent_unmarked_notice_with_varying_token(spark, shard_bytes):
    pages = [
        f"<div><p>{random_sentence(i, 200)}</div>" + f"<div>{notice(i)}</div>" * (i < 2)
        for i in range(100)
    ]
    rows = [(i, "http://a.example", page) for i, page in enumerate(pages)]
    assert run_extraction(spark, rows, BoilerplateConfig(shard_bytes=shard_bytes)) == {
        i: random_sentence(i, 200) for i in range(100)
    }


def test_results_are_independent_of_shard_size(spark):
    rng = random.Random(7)
    rows = [(-1, "http://a.example", None), (-2, "http://a.example", "<p>x")]
    for i in range(100):
        notices = "".join(
            f"<div>{random_sentence([n], 12)} {i}</div>"
            for n in range(12)
            if rng.random() < 0.14 + n / 100
        )
        for copy in range(rng.choice([1, 1, 3])):
            menu = f"<nav>{random_sentence([rng.randrange(30)], 12)}</nav>"
            rows.append(
                (
                    3 * i + copy,
                    "http://a.example",
                    f"{menu}<div><p>{random_sentence(i, 40)}</div>{notices}",
                )
            )
    pages = table(spark, "pages", rows)
    unsharded, *sharded = (
        collect_by_id(
            extract_main_text(
                pages, BoilerplateConfig(loose_share=0.25, shard_bytes=size)
            )
        )
        for size in (2 << 20, 40_000, 12_000, 1)
    )
    assert all(result == unsharded for result in sharded)
    assert (
        0
        < sum(
            any(random_sentence([n], 12) in row.text for row in unsharded.values())
            for n in range(12)
        )
        < 12
    )


def test_pages_are_parsed_once(spark, tiny_dir):
    result = queries.page_texts(spark, tiny_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("MapInArrow") == 1


def test_edge_case_rows(spark):
    long_text = random_sentence("long", 400_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no address", "<nav>x</nav>"),
        (None, None, "plain  text"),
    ]
    rows += [(5, "http://a.example", f"<p>{random_sentence(5)}")] * 2 + [
        (6, "http://b.example", "<div>" * 5000 + long_text)
    ]
    assert run_extraction(spark, rows) == {
        1: "",
        2: "",
        3: "",
        None: "plain text",
        5: random_sentence(5),
        6: long_text,
    }
    assert (
        extract_main_text(table(spark, "pages", rows[:1] * 2)).collect()
        == [(1, None, "", 0, 0)] * 2
    )
    assert run_extraction(spark, []) == {}


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    articles = {
        row["page_id"]: re.split("</?article>", row["html"])[1]
        for row in sample_rows(sample_dir, "pages")
    }
    expected = {
        i: " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for i, article in articles.items()
    }
    result = collect_by_id(queries.page_texts(spark, sample_dir))
    assert {i: (row.text, row.n_chars) for i, row in result.items()} == {
        i: (t, len(t)) for i, t in expected.items()
    }


def test_parses_entire_page_with_many_unclosed_inline_tags():
    blocks = parse_blocks(
        "".join(f"<font><p>Line {number}</p>" for number in range(30_000))
    )
    assert [block.text for block in blocks] == [
        f"Line {number}" for number in range(30_000)
    ]
