from __future__ import annotations

import html
import random
import re

import pytest

from foliolake.llm.html_extraction import extract_articles, learn_templates
from foliolake.llm.html_templates import extract_main_text
from foliolake.llm.html_tokens import Page
from foliolake.llm.queries import page_articles
from foliolake.runtime import create_local_df
from tests.llm.support import collect_by_key, generate_words, with_conflicting_columns
from tests.support import data_dir, read_input_rows, collect_tuples

# This layout has no semantic tags or class names, so the article can only be identified by comparing pages.
NON_SEMANTIC_LAYOUT = """<body><div class="a"><h1>The Daily Made-Up</h1><a href="/">Home</a> <a href="/x">{word}</a></div>
    <div class="b"><div class="c"><h1>{title}</h1><p>Printed copies are for members only.</p>{first}
    <div class="d">{advert}</div>{rest}<div class="e">{comments}</div></div><div class="f">{about}</div></div>
    <div class="g">Page made in {word} seconds</div>"""
SEMANTIC_LAYOUT = """<head><title>{title}</title></head><form><div class="page has-sidebar"><header><h1>Site</h1></header>
    <div id="cookie-notice">{about}</div><main><article><header><h1>{title}</h1></header>{first}
    <div class="ad">{advert}</div><div class="text">{rest}</div><form>Subscribe {word}</form><p hidden>{word}</p>
    </article><section class="comments">{comments}</section></main><aside>{about}</aside></div></form>"""


def generate_site_pages(layout, n_pages, seed):
    """Yield ``(html, expected_text)`` pairs for pages with the given layout."""
    rng = random.Random(seed)

    def random_text(n_words):
        return " ".join(generate_words(rng, n_words))

    about = random_text(400)
    adverts = [random_text(8), random_text(8)]
    for _ in range(n_pages):
        title, paragraphs = random_text(5), [
            random_text(40) for _ in range(rng.randint(2, 6))
        ]
        comment_template = (
            '<div class="h"><div class="i">{}</div><div class="j">{}</div></div>'
        )
        comments = "".join(
            comment_template.format(random_text(1), random_text(30))
            for _ in range(rng.randint(0, 8))
        )
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        fields = {
            "first": first,
            "rest": "".join(rest),
            "comments": comments,
            "advert": rng.choice(adverts),
        }
        yield layout.format(
            title=title, word=random_text(1), about=about, **fields
        ), "\n\n".join([title, *paragraphs])


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def test_extracts_articles_for_each_host(spark):
    duplicate_page = next(generate_site_pages(SEMANTIC_LAYOUT, 1, 4))
    hosts = [
        generate_site_pages(NON_SEMANTIC_LAYOUT, 40, 1),
        generate_site_pages(SEMANTIC_LAYOUT, 40, 2),
        generate_site_pages(SEMANTIC_LAYOUT, 2, 3),
        [duplicate_page] * 10,
    ]
    samples = [
        (f"https://host{number}.example/page", *page)
        for number, pages in enumerate(hosts)
        for page in pages
    ]
    samples.append(("https://host0.example/other-layout", "<p>Gone.</p>", "Gone."))
    result_df = extract_articles(
        make_pages_df(
            spark,
            [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)],
        )
    )
    assert [text for _, _, text in sorted(collect_tuples(result_df))] == [
        text for _, _, text in samples
    ]


def make_single_host_df(spark, samples):
    return make_pages_df(
        spark,
        [
            (page_id, "https://host.example/", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )


def prefix_css_classes(layout, prefix, names="a-g"):
    return re.sub(f'class="([{names}])"', rf'class="{prefix}\1"', layout)


@pytest.mark.parametrize(
    "layouts",
    [
        [(NON_SEMANTIC_LAYOUT, 40), (SEMANTIC_LAYOUT, 1000)],
        [
            (prefix_css_classes(NON_SEMANTIC_LAYOUT, "z" * number), 20)
            for number in range(30)
        ],
        [
            (NON_SEMANTIC_LAYOUT, 40),
            (
                prefix_css_classes(NON_SEMANTIC_LAYOUT, "z", "adefg").replace(
                    "Printed", "Signed"
                ),
                1000,
            ),
        ],
    ],
    ids=["rare layout", "only rare layouts", "same article box"],
)
def test_learns_template_for_each_layout_of_a_host(spark, layouts):
    samples = [
        page
        for seed, (layout, n_pages) in enumerate(layouts, 1)
        for page in generate_site_pages(layout, n_pages, seed)
    ]
    actual = sorted(
        collect_tuples(extract_articles(make_single_host_df(spark, samples)))
    )
    assert (
        sum(row[2] != text for row, (_, text) in zip(actual, samples, strict=True)) == 0
    )


def test_learned_templates_apply_to_new_pages_with_extra_elements(spark):
    templates = learn_templates(
        make_single_host_df(spark, generate_site_pages(NON_SEMANTIC_LAYOUT, 40, 1))
    )
    samples = [
        *generate_site_pages(NON_SEMANTIC_LAYOUT, 2, 2),
        *generate_site_pages(NON_SEMANTIC_LAYOUT + '<div class="k">New</div>', 2, 3),
    ]
    result_df = extract_articles(make_single_host_df(spark, samples), templates)
    assert [text for _, _, text in sorted(collect_tuples(result_df))] == [
        text for _, text in samples
    ]


def test_crawled_page_text_matches_article_element(spark):
    actual = collect_by_key(page_articles(spark, data_dir("sf0.1")), "page_id")
    for page in read_input_rows(data_dir("sf0.1"), "pages"):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        expected = "\n\n".join(filter(None, cleaned))
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (expected, len(expected))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#x1F600;\n <B>c</B>d<br>e<p>f",
            "a &lt; b 😀 cd e\n\nf",
        ),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2</p></div>',
            "1 < 2",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><!-- open",
            "a\n\nb\n\nc\n\nd",
        ),
        ("no markup &#" + "9" * 5000 + ";<p", "no markup �"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=["inline", "not text", "unclosed", "broken", "deep", "no article"],
)
def test_parses_markup_leniently(markup, text):
    assert extract_main_text(Page(1, markup), None) == text


def test_handles_nulls_long_pages_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    numbers = list(map(str, range(50_000)))
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (3, None, "<p>".join(numbers)),
        *[(None, "not a url", "<p>x")] * 6,
    ]
    pages = with_conflicting_columns(make_pages_df(spark, rows), "text", "host")
    texts = sorted(text for (text,) in collect_tuples(extract_articles(pages), "text"))
    assert texts == ["", "", "\n\n".join(numbers), *"xxxxxx"]
    assert collect_tuples(extract_articles(pages.limit(0))) == []
