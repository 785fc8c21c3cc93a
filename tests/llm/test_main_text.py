from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, md5, regexp_count, regexp_extract, regexp_replace

from regweave.llm.corpus import read_table
from regweave.llm.html_blocks import read_blocks
from regweave.llm.main_text import BoilerplateRules, extract_main_text
from regweave.llm.suffix_array import SuffixArray
from tests.llm.texts import generate_prose, with_clashing_columns
from tests.support import data_folder, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"

# These pages are synthetic test data.
MARKUP_CASES = {
    "<title>T</title><script>a='</p><p>'</script><p>A &amp;\n <b>B</b>&#33;<br>C<!-- <p>x -->": [
        "A & B!",
        "C",
    ],
    "<header>h</header><nav>n</nav><p>lead<article><header><h1>T</header><p>A<aside>s</aside>B"
    "<form>f</form><div id=comments><article>c</article></div></article><footer>f": [
        "T",
        "A",
        "B",
    ],
    "<div class='has-sidebar'><div class='x sidebar'>s</div><p class=ad>buy<p title='>'>A < B": [
        "A < B"
    ],
    "<ul><li><a href=/>Home</a><li><a>News</a></ul><p>See <a>this</a> for more<p hidden>x": [
        "See this for more"
    ],
    "<form><p>search</p><main><p>A</p></main></form><p>elsewhere": ["A"],
    "<div class=a>x</div><div class=b><h1>T</h1><p>The story</p></div><div class=c>Buy</div>"
    "<div class=b>End</div><div class=d><div class=b>Hi": ["T", "The story", "End"],
    "<p>x<article class='post comments-open'>Story</article>": ["Story"],
    "<p>x<div class='page nav-open'><article>Story</article></div><div class=my-nav>n": [
        "Story"
    ],
    "<p>x<form><form>search</form><article>Story</article></form>": ["Story"],
    "<article><section id=side-effects>A</section><section id=related-work>B</section>"
    "<pre>c <span class=hljs-comment># d</span></pre><div class=share-bar>e": [
        "A",
        "B",
        "c # d",
    ],
    "<main><p>The story of the day</main><article>Next: other story": [
        "The story of the day"
    ],
    "<h1>T</h1><p>Story<article>Next: other story</article>": [
        "T",
        "Story",
        "Next: other story",
    ],
    "plain &lt;text&gt; <b": ["plain <text>"],
}


@pytest.mark.parametrize("page", MARKUP_CASES)
def test_markup_rules(page):
    assert list(compress(*read_blocks(page)[:2])) == MARKUP_CASES[page]


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=25), max_size=5), st.integers(1, 6)
)
@settings(deadline=None, max_examples=300, database=None)
def test_suffix_array_repeats_match_brute_force(pages, min_length):
    suffixes = [
        (page[pos:], n) for n, page in enumerate(pages) for pos in range(len(page))
    ]
    words, page_ids = (
        np.array([(suffix[0], n) for suffix, n in suffixes], np.int64).reshape(-1, 2).T
    )
    suffix_array = SuffixArray(words, page_ids)
    ordered = [suffixes[pos] for pos in suffix_array.order]
    assert ordered == sorted(suffixes)
    assert list(suffix_array.common[1:]) == [
        len(commonprefix([a[0], b[0]])) for a, b in pairwise(ordered)
    ]
    by_prefix = groupby(
        (entry for entry in ordered if len(entry[0]) >= min_length),
        lambda entry: entry[0][:min_length],
    )
    groups = [tuple(zip(*group)) for _, group in by_prefix]
    actual = [
        (suffixes[pos][0][:n], n_pages)
        for pos, n, n_pages in zip(*suffix_array.repeats(min_length))
    ]
    assert actual == [
        (commonprefix(texts), len(set(group_page_ids)))
        for texts, group_page_ids in groups
    ]


def test_extracts_full_text_of_tagged_articles(spark):
    pages_df = read_table(spark, data_folder("sf0.1"), "pages")
    articles_df = pages_df.withColumn(
        "html", regexp_extract("html", "(?s)<article>.*</article>", 0)
    )
    article_rows = collect_sorted(articles_df, "page_id", "html")
    expected = [
        (page_id, "\n".join(read_blocks(html).texts)) for page_id, html in article_rows
    ]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


def test_removes_repeated_menus_without_semantic_markup(spark):
    pages_df = read_table(spark, data_folder("sf0.1"), "pages")
    menu = regexp_extract("html", "(?s)<nav>.*</nav>", 0)
    has_long_menu = regexp_count(menu, lit("[^>]</a>")) >= BoilerplateRules.phrase_words
    pages_df = (
        pages_df.where(has_long_menu).withColumn("url", md5(menu)).where("url < '4'")
    )
    stripped = regexp_replace(
        "html", '(?s)<div class="ad">.*?</div>|</?a( [^>]*)?>|<footer>.*', ""
    )
    stripped = pages_df.withColumn(
        "html", regexp_replace(stripped, "<(/?)(nav|article|h1)>", "<$1div>")
    )
    page_texts = [
        " ".join(read_blocks(html).texts)
        for (html,) in collect_sorted(stripped, "html")
    ]
    columns = "page_id", "text", "n_repeated_blocks"
    tagged, untagged = (
        collect_sorted(extract_main_text(df), *columns) for df in (pages_df, stripped)
    )
    assert np.mean([n_repeated > 0 for *_, n_repeated in tagged]) > 0.99
    # The articles also share some lines, which are removed as boilerplate without an <article> tag.
    for (_, article, _), (_, actual, _) in zip(tagged, untagged):
        assert set(actual.splitlines()) <= set(article.splitlines())
        removed_lines = set(article.splitlines()) - set(actual.splitlines())
        assert all(
            sum(line in page_text for page_text in page_texts) >= 3
            for line in removed_lines
        )


def test_keeps_article_duplicated_across_urls(spark):
    articles = [generate_prose(max(k, 2)) for k in range(20)]
    html = "<div>{}</div><div>{}</div><div>Seen {} times</div>"
    pages = [
        (k, f"a.test/{k}", html.format(generate_prose(99, 20), articles[k], k))
        for k in range(20)
    ]
    actual = collect_sorted(
        extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual == [
        (k, f"{article}\nSeen {k} times") for k, article in enumerate(articles)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1500])
def test_removes_untagged_boilerplate_regardless_of_shard_size(
    spark, shard_bytes, as_if_large
):
    notice = generate_prose(900, 12)
    teaser = generate_prose(901, 15)
    quote = generate_prose(902, 20)
    pages, expected = [], []

    def add_page(host, blocks, expected_blocks, wrapper="div"):
        html = "".join(f"<p>{block}</p>" for block in blocks)
        pages.append(
            (
                len(pages),
                f"https://{host}/{len(pages)}",
                f"<{wrapper}>{html}</{wrapper}>",
            )
        )
        expected.append((len(expected), "\n".join(expected_blocks)))

    for k in range(30):
        content = [
            generate_prose(k, 30),
            *[quote] * (k < 2),
            generate_prose(k + 100, 20),
        ]
        add_page("big.test", [notice, *content, *[teaser] * (k % 3 == 0)], content)
    for k in range(6):
        content = [generate_prose(k + 200, 50), *[quote] * (k < 3)]
        add_page("marked.test", [*content, notice], content, "article")
        add_page(
            "copies.test",
            [notice, generate_prose(300 + k // 3)],
            [generate_prose(300 + k // 3)],
        )
    add_page(
        "alone.test",
        [notice, generate_prose(400), notice],
        [notice, generate_prose(400), notice],
    )
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA)
    result_df = extract_main_text(pages_df, BoilerplateRules(shard_bytes=shard_bytes))
    assert collect_sorted(result_df, "page_id", "text") == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_removes_long_notice_repeated_on_small_fraction_of_host_pages(
    spark, shard_bytes
):
    notice = generate_prose(900, 40)
    rare_notice = generate_prose(901, 40)
    short_phrase = generate_prose(902, 10)
    article = generate_prose(903)
    address = [
        generate_prose(904, 10),
        generate_prose(905, 10),
        generate_prose(906, 10),
    ]
    pages, expected = [], []

    def add_page(blocks, expected_blocks, wrapper="div", host="big.test"):
        html = "".join(f"<p>{block}</p>" for block in blocks)
        pages.append(
            (
                len(pages),
                f"https://{host}/{len(pages)}",
                f"<{wrapper}>{html}</{wrapper}>",
            )
        )
        expected.append((len(expected), "\n".join(expected_blocks)))

    for k in range(20):
        content = [generate_prose(1000 + 10 * k + n, 50) for n in range(5)]
        add_page([content[0], f"{notice} Number {k}"], [content[0]])
        add_page([*address, content[1]], [content[1]])
        add_page([content[2], short_phrase], [content[2], short_phrase])
        add_page([content[3], notice], [content[3], notice], "article")
        add_page(
            [content[4], rare_notice],
            [content[4], rare_notice],
            host="big.test" if k else "other.test",
        )
        add_page([f"Day {k}", article], [f"Day {k}", article])
    for k in range(400):
        add_page([generate_prose(k, 20)], [generate_prose(k, 20)])
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA)
    result_df = extract_main_text(pages_df, BoilerplateRules(shard_bytes=shard_bytes))
    assert collect_sorted(result_df, "page_id", "text") == expected


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_prose(1, 100_000)
    pages = [(1, None, None), (2, "?", ""), (None, "a.test", long_text)]
    pages += [(3, "a.test", generate_prose(3))] * 4
    pages_df = with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    expected = [(1, None, ""), (2, "?", ""), *pages[3:], pages[2]]
    assert (
        collect_sorted(extract_main_text(pages_df), "page_id", "url", "text")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
