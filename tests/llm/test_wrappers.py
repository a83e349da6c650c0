"""Tests for HTML parsing, DOM tree alignment and main text extraction. All sites are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridloom.llm.dom import parse_page
from gridloom.llm.tree_matching import Tree, align
from gridloom.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.plain import random_words
from tests.support import assert_rows_equal, create_df, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LEGAL_BOILERPLATE = (
    "All of this is subject to terms that are far longer than any story. " * 12
)

# Layout placeholders: {title}, {body} for paragraphs, and {x} for text that must not be extracted.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>{x}</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{x}</div>
        <section id=comments><article><p>{x}</p></article></section></article></main>
        <aside><p>{x}</p></aside><form><p>{x}</p></form><footer>{x}</footer>""",
    "opaque": f"""<div class=a1><a href=/>Home</a> | <a href=/b>More</a></div><div class=b2>{{x}}
        </div><div class=c3><div class=d4><h1>{{title}}</h1>{{body}}<p>Tell your friends!</p></div>
        <div class=e5><div class=f6><p>{{x}}</p></div><div class=f6><p>{{x}}</p></div></div></div>
        <div class=g7><p>{LEGAL_BOILERPLATE}</p></div>""",
    "bare": f"<div>{{x}}</div><div><h1>{{title}}</h1></div><div>{{body}}</div><div>{LEGAL_BOILERPLATE}</div>",
    "table": """<table><tr><td><a href=/>{x}</a><td><h2>{title}</h2>{body}<td>{x}
        <tr><td colspan=3>Since 1998</table>""",
    "wrapped": """<form><div class="page with-sidebar"><div id=sidebar>{x}</div><div class=text>
        <h1>{title}</h1><section>{body}</section></div></div></form>""",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page in the given layout and its expected main text."""
    title, *paragraphs = (
        " ".join(random_words(rng, 25)) for _ in range(rng.randint(3, 6))
    )
    html = layout.replace("{title}", title).replace(
        "{body}", "<p>" + "</p>\n<p>".join(paragraphs)
    )
    while "{x}" in html:
        html = html.replace("{x}", " ".join(random_words(rng, rng.randint(5, 30))), 1)
    banner = rng.choice(["", "<div><h3>We bake biscuits</h3></div>"])
    return f"<title>Site</title>{banner}{html}", "\n\n".join([title, *paragraphs])


def generate_site(
    rng: random.Random, host: str, layout_names: list[str]
) -> list[tuple[str, str, str]]:
    return [
        (f"https://{host}/{n}", *generate_page(rng, LAYOUTS[name]))
        for n, name in enumerate(layout_names)
    ]


def assert_extracts(spark, pages: list[tuple], **options) -> None:
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    assert_rows_equal(extract_main_text(pages_df.repartition(3), **options), expected)


@pytest.mark.usefixtures("as_if_large")
def test_extracts_articles_from_all_layouts_and_mixed_layout_host(spark):
    rng = random.Random(1)
    pages = [
        page
        for name in LAYOUTS
        for page in generate_site(rng, f"{name}.test", [name] * 6)
    ]
    assert_extracts(
        spark,
        pages + generate_site(rng, "busy.test", ["opaque"] * 400 + ["bare"] * 200),
    )


def test_removing_long_boilerplate_requires_other_pages_from_same_host(spark):
    rng = random.Random(2)
    *training_pages, (url, html, text) = generate_site(
        rng, "Bare.test:8080", ["bare"] * 4
    )
    single_page_text = (
        extract_main_text(create_df(spark, PAGES_SCHEMA, [(0, url, html)])).first().text
    )
    assert LEGAL_BOILERPLATE.strip() in single_page_text

    wrappers_df = induce_wrappers(
        create_df(spark, PAGES_SCHEMA, [(0, *page[:2]) for page in training_pages * 2])
    )
    assert rows(wrappers_df, "host", "n_pages") == [("bare.test", 3)]
    assert_extracts(spark, [(url, html, text)], wrappers=wrappers_df)


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(3)
    duplicated_page, *other_pages = generate_site(rng, "copies.test", ["opaque"] * 3)
    ((url, html, text),) = generate_site(rng, "versions.test", ["semantic"])
    end_marker = '<div class="share-bar">'
    revisions = [
        (
            url,
            html.replace(end_marker, f"<p>Update {n}{end_marker}"),
            f"{text}\n\nUpdate {n}",
        )
        for n in range(3)
    ]
    assert_extracts(spark, [duplicated_page] * 30 + other_pages + revisions)


def test_extracts_full_article_split_across_sibling_containers(spark):
    pages = []
    for n in range(3):
        parts = "".join(
            f"<div class=part><p>Part {k} of story {n}.</div>" for k in range(n + 2)
        )
        html = f"""<div class=col-8><div class=post-header><h1>Story {n}</h1></div>{parts}
            <div class=ad>Buy {n}</div><div class=part><h2>End {n}</h2></div></div>
            <div class=col-4><p>Also {n}</div>"""
        blocks = [
            f"Story {n}",
            *(f"Part {k} of story {n}." for k in range(n + 2)),
            f"End {n}",
        ]
        pages.append(("http://parts.test/", html, "\n\n".join(blocks)))
    assert_extracts(spark, pages)


def test_parses_and_aligns_deeply_nested_pages(spark):
    rng = random.Random(5)
    pages = [
        (
            f"https://{name}.{tag}.test/",
            *generate_page(rng, f"<{tag}>" * 3000 + LAYOUTS[name]),
        )
        for tag in ("div", "font")
        for name in ["semantic", "opaque"] * 4
    ]
    assert_extracts(spark, pages)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(["wörd 😀"] * 200_000)
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "http://a.test/", "<nav>Only a menu</nav><script>x</script>", ""),
        (4, None, "Just text", "Just text"),
        (4, None, "Just text", "Just text"),
        (None, "no address", "<p>Just text<p>And more", "Just text\n\nAnd more"),
        (5, "http://b.test/", f"<p>{long_text}", long_text),
        (6, "http://b.test/", "<div>" * 5000 + "Deep", "Deep"),
    ]
    for num_siblings in (3000, 3001):
        sibling_texts = [f"{num_siblings}.{i}" for i in range(num_siblings)]
        cases.append(
            (
                7,
                "//c.test",
                "<div>" + "</div><div>".join(sibling_texts),
                "\n\n".join(sibling_texts),
            )
        )
    colliding_columns = {name: lit("x") for name in ("text", "host", "tree", "n_chars")}
    pages_df = create_df(spark, PAGES_SCHEMA, cases).withColumns(colliding_columns)
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(extract_main_text(pages_df), expected)
    assert rows(extract_main_text(pages_df.limit(0))) == []


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>&amp;&nbsp;&lt;c&gt; &#233;&#x41; &amp;lt; &copy 1 < 2",
            ["& <c> éA &lt; © 1 < 2"],
        ),
        (
            "<p>un<b>bro</b>ken<br>line<br> <br>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<ul><li>one<li>two <a href=x>2</a><li><a href=y>a menu</a></ul>",
            ["one", "two 2"],
        ),
        (
            "<p><b>open<p>a<span class=ad>buy</span><i hidden>x</i>b</i></div>c",
            ["open", "ab", "c"],
        ),
        (
            "<b><div>one</b> block</div><pre>x <i class=comment># y</i>",
            ["one block", "x # y"],
        ),
        ("<nav>menu<article><h1>Unclosed</h1>", ["menu", "Unclosed"]),
        ("<svg/><p>cut off <a href='x", ["cut off"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(9),
)
def test_parses_html_leniently(html, texts):
    assert parse_page(html).texts == texts


HTML_FRAGMENTS = [
    "<",
    "</",
    ">",
    "/>",
    " ",
    "x",
    "=",
    '"',
    "&",
    "#",
    "<!--",
    "-->",
    " class=ad",
    " href",
]
HTML_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div a b li td nav h1 br svg".split()
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join))
def test_arbitrary_html_parses_to_tree_in_document_order(html):
    page = parse_page(html)
    tree = Tree(page.tree)
    assert all(node in tree.subtree(tree.parents[node]) for node in range(1, len(tree)))
    assert all(tree.labels[leaf].startswith("#") for leaf in page.leaves)


def test_alignment_size_matches_reference_recurrence():
    rng = random.Random(4)

    def generate_tree() -> Tree:
        lines, path = ["-1 root"], [0]
        for node in range(1, rng.randint(2, 30)):
            del path[rng.randint(1, len(path)) :]
            lines.append(f"{path[-1]} {rng.choice('ab')}")
            path.append(node)
        return Tree("\n".join(lines))

    def count_max_matches(left: Tree, right: Tree) -> int:
        @cache
        def match_forests(left_nodes: tuple, right_nodes: tuple) -> int:
            if not (left_nodes and right_nodes):
                return 0
            a, b = left_nodes[0], right_nodes[0]
            child_matches = match_forests(
                tuple(left.children[a]), tuple(right.children[b])
            )
            paired_score = (left.labels[a] == right.labels[b]) * (
                1 + child_matches
            ) + match_forests(left_nodes[1:], right_nodes[1:])
            return max(
                paired_score,
                match_forests(left_nodes[1:], right_nodes),
                match_forests(left_nodes, right_nodes[1:]),
            )

        return match_forests((0,), (0,))

    for _ in range(200):
        left, right = generate_tree(), generate_tree()
        alignment = align(left, right)
        assert (
            len(alignment)
            == len(set(alignment.values()))
            == count_max_matches(left, right)
        )
        assert [alignment[node] for node in sorted(alignment)] == sorted(
            alignment.values()
        )
        for left_node, right_node in list(alignment.items())[1:]:
            assert left.labels[left_node] == right.labels[right_node]
            assert alignment[left.parents[left_node]] == right.parents[right_node]
