import html
import random
import re

import pytest

from tarmac.llm import queries
from tarmac.llm.dom import align_trees, outline
from tarmac.llm.wrappers import extract_main_text, induce_wrappers
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("plain 1 < 2 text", ["plain 1 < 2 text"]),
        (
            "<P>a\n <b>b</b>c &amp;lt; &#233;&nbsp;d<p>e<br>f",
            ["a bc &lt; é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style>a',
            ["a"],
        ),
        (
            "<p title=\"a > b\" data-x=it's>c</p><p>it's</p><script>never closed",
            ["c", "it's"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="top-ad x">no</div><div id="comments"><article>no</article></div>a',
            ["a"],
        ),
        ('<div class="has-sidebar lead">a<span hidden>no</span> b</div>', ["a b"]),
        (
            "<div>no</div><article><header><h1>a</h1></header><p>b</article>no",
            ["a", "b"],
        ),
        ("<form><div>no</div><main><p>a</p></main></form>", ["a"]),
        (
            '<ul><li><a href="/">no</a><li>see <a href="/">it</a> here</ul>',
            ["see it here"],
        ),
        ('<b><p class="promo">no</b> no<p>a</i></div>b', ["ab"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><svg/>d", ["a", "b", "c", "d"]),
    ],
)
def test_outline_extracts_text_blocks_without_boilerplate(page, blocks):
    assert [text for _, text in outline(page).blocks] == blocks


def test_tree_alignment_matches_subtrees_after_inserted_element():
    body = "<div><h1>t</h1><p>a</p><p>b</p></div><div>end</div>"
    template = outline(body)
    page = outline(f"<div>extra</div>{body}")
    slots = align_trees(page.shape, template.shape)
    assert [slots[node] for node, _ in page.blocks] == ["0/div", "2", "3", "3", "4"]
    assert align_trees(template.shape, template.shape) == ["0", "1", "2", "3", "4"]


def test_extracts_full_article_split_across_containers(spark):
    rng = random.Random(2)
    layouts = [
        ("<main><div><p>{}</div><div><p>{}</div></main>", [60, 40]),
        ("<div><p>{}</div><div><p>{}</div>", [90, 10]),
        ("<div><p>{}</div><div><div><p>{}</div></div><div>{}</div>", [90, 10, 5]),
        ("<div><h1>{}</h1><div><p>{}</div><p>{}</div><p>{}", [10, 90, 10, 10]),
        ("<div><p>{}</div><div><p>{}</div><div><p>{}</div>", [40, 30, 30]),
        ("<section><p>{}</section><section><p>{}</section>", [90, 10]),
        ("<article><div><p>{}</div><p>{}</article>", [90, 10]),
    ]
    rows, expected = [], []
    for host, (layout, sizes) in enumerate(layouts):
        for i in range(3):
            url = f"http://host{host}.example/{i}"
            parts = [generate_text(rng, size) for size in sizes]
            rows.append((i, url, layout.format(*parts)))
            expected.append((i, url, "\n".join(parts)))
    assert_same_rows(extract_main_text(table(spark, SCHEMA, rows)), expected)


def make_non_semantic_page(
    article: list[str], extra_html: str = "", last_line: str = ""
) -> str:
    """Build a page with no semantic markup to distinguish the article from the template."""
    paragraphs = "".join(f"<p>{line}</p>" for line in [*article[1:], last_line])
    return (
        f"<div><h2>The Daily Example</h2></div>{extra_html}<div><h1>{article[0]}</h1>{paragraphs}</div>"
        "<div><p>All rights reserved.</p><p>Made in Exampleton.</p></div>"
    )


@pytest.mark.parametrize("marked", [True, False])
def test_drops_constant_nodes_and_keeps_variable_slots_unless_marked_as_boilerplate(
    spark, marked
):
    ad_attr, comment_attr = (
        (' class="advert"', ' class="comment"') if marked else ("", "")
    )
    rng = random.Random(1)
    cases = []

    def generate_article() -> list[str]:
        return [generate_text(rng, 8) for _ in range(rng.randint(2, 6))]

    for i in range(30):
        lines = generate_article() + ["A saying that many articles quote."] * (
            i % 3 == 0
        )
        ads = [generate_text(rng, 5)] * (i % 4 == 0)
        comments = [generate_text(rng, 12) for _ in range(i % 3)]
        ads_html = "".join(f"<div{ad_attr}>{ad}</div>" for ad in ads)
        comments_html = "".join(
            f"<div{comment_attr}><p>{comment}</p></div>" for comment in comments
        )
        page = f"{make_non_semantic_page(lines, ads_html, 'Follow us!')}<div>{comments_html}</div>"
        lines = lines if marked else [*ads, *lines, *comments]
        cases.append(
            (f"https://{'LARGE' if i % 2 else 'large'}.example/{i}", page, lines)
        )
    for lines in (generate_article() for _ in range(3)):
        cases.append(("http://small.example/", make_non_semantic_page(lines), lines))
    lines = generate_article()
    all_lines = [
        "The Daily Example",
        *lines,
        "All rights reserved.",
        "Made in Exampleton.",
    ]
    cases += [("http://copies.example/", make_non_semantic_page(lines), all_lines)] * 12

    pages_df = table(
        spark, SCHEMA, [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    )
    wrappers = induce_wrappers(pages_df)
    expected = [(i, url, "\n".join(lines)) for i, (url, _, lines) in enumerate(cases)]
    assert_same_rows(extract_main_text(pages_df, wrappers), expected)

    unseen_df = table(
        spark,
        SCHEMA,
        [(0, "http://small.example/new", make_non_semantic_page(["a", "b"]))],
    )
    assert extract_main_text(unseen_df, wrappers).first().text == "a\nb"


def test_extraction_handles_edge_case_rows(spark):
    numbers = list(map(str, range(20_000)))
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((3, "http://a.example/", "<nav>only a menu</nav>"), ""),
        (
            (4, "http://a.example/", "".join(f"<div>{n}" for n in numbers)),
            "\n".join(numbers),
        ),
        (
            (5, "http://a.example/", "".join(f"<div>{n}</div>" for n in numbers)),
            "\n".join(numbers),
        ),
        (
            (6, "http://b.example/", "<b>" * 50_000 + "long " * 400_000),
            "long " * 399_999 + "long",
        ),
        ((None, None, "<p>repeated"), "repeated"),
        ((None, None, "<p>repeated"), "repeated"),
        *(((i, "no host", f"<h1>same</h1><p>{i}"), f"same\n{i}") for i in range(7, 12)),
    ]
    pages_df = table(spark, SCHEMA, [row for row, _ in cases])
    pages_df = with_clashing_columns(
        pages_df, "host shape blocks template outline row text"
    )
    result_df = extract_main_text(pages_df).select("page_id", "host", "text")
    assert_same_rows(result_df, [(row[0], "clash", text) for row, text in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, SCHEMA, [])).collect() == []


def test_main_texts_returns_article_for_each_sample_page(spark, sample_folder):
    def build_expected_row(page: dict) -> tuple:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(f).split()) for f in fragments if f.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_sample_rows(sample_folder, "pages"))
    assert_same_rows(queries.main_texts(spark, sample_folder), expected)
