"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import html as entities
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formbook.llm.layouts import Template
from formbook.llm.markup import Page
from formbook.llm.outlines import outline
from formbook.llm.queries import read_corpus
from formbook.llm.slots import main_text
from formbook.llm.templates import infer_templates, extract_main_text
from tests.llm.corpora import to_multiset, prose, with_clashing_columns

NOTICE = (
    "By reading on you agree to all that this long and constant notice has to say. "
    * 12
)

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main class='with-sidebar'><article>"
        "<header><h1>{title}</h1></header>{first}<div class='ad'>{advert}</div>{rest}"
        "<section id='comments'>{comments}</section></article></main><aside>{teaser}</aside>"
        "<footer>{notice}</footer>"
    ),
    "boxes": (
        "<div class=q1>{menu}</div><div class=q2>{notice}</div><div class=q3>{advert}</div>"
        "<div class=q4><h2>{title}</h2><div class=q5>{first}<p>Follow us for more.</p>"
        "<div class=q6><div>Paid content</div><div class=q7>{advert}</div></div>{rest}</div></div>"
        "<div class=q8>{comments}</div><div class=q9><p>{teaser}</div>"
    ),
    "comments-inside": "<div class=a>{menu}<h1>{title}</h1>{first}{rest}{comments}</div>{notice}",
    "notice-inside": "<div class=a><h1>{title}</h1>{first}<div>{notice}</div>{rest}</div>{advert}",
    "tables": (
        "<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{first}{rest}"
        "<td class=r>{teaser}<tr><td>{notice}</table>"
    ),
}


def build_page(rng, layout: str, paragraphs: list[str]) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    title = prose(rng, 6)
    html_paragraphs = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    links = (f"<li><a href='/'>{prose(rng, 2)}</a>" for _ in range(rng.randint(3, 9)))
    comments = (
        f"<div class=k><div class=u>{prose(rng, 3)}</div><div class=v>{prose(rng, 30)}</div></div>"
        for _ in range(rng.randrange(9))
    )
    html = LAYOUTS[layout].format(
        title=title,
        first=html_paragraphs[0],
        rest="".join(html_paragraphs[1:]),
        menu=f"<ul>{''.join(links)}</ul>",
        comments="".join(comments),
        advert=prose(rng, 15),
        teaser=prose(rng, 25),
        notice=NOTICE,
    )
    return html, "\n".join([title, *paragraphs])


def extract_text_by_markup(html: str) -> str:
    return main_text(Page(outline(html)), Template([]))


def table(spark, rows: list[tuple]):
    schema = "page_id long, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_templates_extract_article_without_semantic_markup(spark, rng):
    rows = []
    expected = Counter()
    shared_paragraph = prose(rng, 12)
    for layout in LAYOUTS:
        for i in range(30):
            paragraphs = [
                prose(rng, rng.randint(20, 80)) for _ in range(rng.randint(1, 6))
            ]
            paragraphs += [shared_paragraph] * (i % 3 == 0)
            html, article = build_page(
                rng, layout, ["Just this."] if i == 1 else paragraphs
            )
            url = f"https://{layout.upper() if i % 2 else layout}.example:80/{i}"
            expected[len(rows), url, article] += 1
            rows.append((len(rows), url, html))
    assert to_multiset(extract_main_text(table(spark, rows))) == expected
    assert (
        to_multiset(extract_main_text(table(spark, rows), broadcast_bytes=0))
        == expected
    )

    markup_only = Counter(
        (n, url, extract_text_by_markup(html)) for n, url, html in rows
    )
    assert all("semantic" not in url.lower() for _, url, _ in markup_only - expected)
    assert (markup_only - expected).total() > 40

    holdout_df = extract_main_text(
        table(spark, rows[31:32]), infer_templates(table(spark, rows[32:]))
    )
    assert to_multiset(holdout_df) <= expected


def test_handles_edge_case_rows_and_host_with_only_duplicate_pages(spark, rng):
    long_text = prose(rng, 200_000)
    cases = [
        *[(1, "http://copies.example/", "<nav>x</nav><p>The same.</p>", "The same.")]
        * 6,
        (2, None, "<p>No address.", "No address."),
        (None, "not a URL", "Bare text", "Bare text"),
        (3, "http://a.example", None, ""),
        (4, "http://a.example", "", ""),
        (5, "http://a.example", "<div>" * 5000 + long_text, long_text),
    ]
    actual_df = extract_main_text(table(spark, [case[:3] for case in cases]))
    assert to_multiset(actual_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_each_page_is_read_once(spark, rng):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(html: str) -> str:
        read_count.add(1)
        return html

    rows = [
        (n, "http://a.example/", build_page(rng, "boxes", [prose(rng, 30)])[0])
        for n in range(9)
    ]
    extract_main_text(
        table(spark, rows).withColumn("html", count_reads("html"))
    ).collect()
    assert read_count.value == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&euro; </p><p> </p><p>d",
            "a bc &lt; é €\nd",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><p>a<!-- c -->b",
            "ab",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>two</p><ul><li>x<li>y</ul>",
            "T\none\ntwo\nx\ny",
        ),
        ("<div class=ad>Buy</div><article></article><footer>Us</footer>", ""),
        (
            "<form><h1>T</h1><p>A page inside a form.</p></form>",
            "T\nA page inside a form.",
        ),
        (
            "<div><p>a</p><form><p>Name<input></form><p hidden>x</p><p>b<button>Go</div>",
            "a\nb",
        ),
        ("<div class=a>tie</div><div class=b>eit</div>", "tie"),
        ("<p>1 < 2 <![odd]></span></div>still", "1 < 2 still"),
        (
            "<h1>T</h1><div><div class=l>Ad.</div><div class=m>Some text.",
            "T\nSome text.",
        ),
        (
            "<article><p>Some text.</p><section><h2>Comments</h2><p>Hi!</article>",
            "Some text.",
        ),
        pytest.param(
            f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;", "a\ufffdbA", id="long references"
        ),
    ],
)
def test_extracts_text_without_template(html, text):
    assert extract_text_by_markup(html) == text


def test_rejects_out_of_order_or_overlapping_equivalence_classes():
    def build_class(*tokens: int) -> dict:
        return {
            "pages": 9,
            "count": 9,
            "members": [{"token": n, "prose": 1} for n in tokens],
        }

    template = Template(
        [build_class(1, 2, 3), build_class(10, 11), build_class(20, 21)]
    )
    assert set(template.nested([1, 10, 20, 21, 11, 10, 11, 2, 99, 3])) == {
        1,
        2,
        3,
        10,
        11,
        20,
        21,
    }
    assert set(template.nested([1, 10, 2, 11, 21, 20, 3])) == {1, 2, 3}


PAGE_TEMPLATE = (
    "<nav><a href='/'>Home</a></nav><div class=z1>Made up daily since long ago.</div>{article}"
    "<div class=z2>{advert}</div><footer>All rights reserved.</footer>"
)
# Articles with content that resembles boilerplate. Every block must be extracted.
MISLEADING_LAYOUTS = {
    "category": "<article class='post category-social'><h2>{}</h2><p>{}</p><p>{}</p></article>",
    "state": "<article><h1>{}</h1><div class='entry-content has-sidebar'><p>{}<p>{}</article>",
    "slug": (
        "<article><h1>{}</h1><section id=intro><p>{}</p></section>"
        "<section id=related-work><h2>Related work</h2><p>{}</p></section></article>"
    ),
    "linked": "<article><h1>{}</h1><p>{}</p><h2><a href='#a'>{}</a></h2><p>{}</p></article>",
    "recipe": (
        "<article><h1>{}</h1><h2>Ingredients</h2><ul><li>salt<li>{}</ul>"
        "<h2>Method</h2><p>{}</p></article>"
    ),
    "sections": (
        "<div class=w><div class=x><h1>{}</h1></div><div class=y><p>{}</p></div>"
        "<div class=z><p><b>Findings</b></p><p>{}</p></div></div>"
    ),
    "untagged": "<div class=w><div class=x>{}</div><div class=y><p>{}</p><p>{}</p></div></div>",
    "header": "<div class=w><header><h1>{}</h1></header><div class=y><p>{}</p></div></div>",
    "steps": (
        "<article><h1>{}</h1><p>{}</p><div class=step><h3>{}</h3><p>{}</p></div>"
        "<div class=step><h3>{}</h3><p>{}</p></div></article>"
    ),
    "table": (
        "<div class=w><h1>{}</h1><p>{}</p><table><tr><th>Name<th>Open<tr><td>{}<td>yes</table>"
        "<p><a href='/more'>{}</a></p></div>"
    ),
    "topic": "<article><h1>{}</h1><p>{}</p><div class=share-prices><p>{}</div><p>{}</article>",
    "anchor": (
        "<article><h1>{}</h1><section id=hull><p>{}</section><section id=navigation>"
        "<h2>Navigation</h2><p>{}</section><section id=crew><p>{}</section></article>"
    ),
    "quote": "<article><h1>{}</h1><p>{}<blockquote><p>{}<footer>{}</blockquote><p>{}</article>",
    "cells": "<article><h1>{}</h1><p>{}<table><tr><td>{}<td class=comment>{}</table></article>",
}
# Boilerplate to inject into an article, as (between paragraphs, after the last paragraph).
BOILERPLATE_ELEMENTS = {
    "invisible": ("<div style='Display: none'><p>{}</p></div>", ""),
    "inline": ("<span class='wide ad'>{}</span>", ""),
    "promotion": ("<div class=promo-card><h3>{}</h3><p>{}</p></div>", ""),
    "sharing": ("<div class=share-tools><p><a href='/'>{}</a></p></div>", ""),
    "policy": (
        "",
        "<div class=cookie-policy><p>We count every crumb that you leave.</p></div>",
    ),
    "listed": ("", "<h3>2 Comments</h3><ol><li><b>Ann</b><p>{}<li><b>Bo</b><p>{}</ol>"),
    "unsigned": (
        "",
        "<div class=k><h3>1 response</h3><div class=c><p>{}</p></div></div>",
    ),
    "teasers": ("", "</article><article><h3><a href='/'>{}</a></h3><p>{}</p>" * 2),
}


def build_templated_page(rng, layout: str, num_words: int = 30) -> tuple[str, str]:
    """Fill the layout with a title and sentences, and return the page HTML and article text."""
    article = layout.format(
        prose(rng, 5), *(f"{prose(rng, num_words)}." for _ in range(5))
    )
    blocks = re.split("<[^>]*>", re.sub("</?[ab]( [^>]*)?>", "", article))
    html = PAGE_TEMPLATE.format(article=article, advert=prose(rng, 12))
    return html, "\n".join(filter(None, blocks))


def assert_articles(spark, pages: list[tuple[str, str, str]]) -> None:
    rows = [
        (n, f"http://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    actual = sorted(extract_main_text(table(spark, rows)).collect())
    assert [(host, row.text) for (host, *_), row in zip(pages, actual)] == [
        page[::2] for page in pages
    ]


def test_extracts_full_article_regardless_of_host_size(spark, rng):
    sizes = (1, 2, 3, 4, 30)
    hosts = [
        (name, size)
        for name in MISLEADING_LAYOUTS
        for size in sizes
        for _ in range(size)
    ]
    assert_articles(
        spark,
        [
            (f"{name}{size}", *build_templated_page(rng, MISLEADING_LAYOUTS[name]))
            for name, size in hosts
        ],
    )


def test_removes_boilerplate_regardless_of_host_size(spark, rng):
    def build_page_with_boilerplate(name: str) -> tuple[str, str]:
        html, article = build_templated_page(
            rng, "<article><h1>{}</h1><p>{}</p><p>{}</p></article>"
        )
        between, after = (
            snippet.format(*(prose(rng, 20) for _ in range(4)))
            for snippet in BOILERPLATE_ELEMENTS[name]
        )
        html = html.replace("</p><p>", f"</p>{between}<p>")
        return html.replace("</article>", f"{after}</article>"), article

    hosts = [
        (name, size)
        for name in BOILERPLATE_ELEMENTS
        for size in (1, 3, 30)
        for _ in range(size)
    ]
    assert_articles(
        spark,
        [(f"{name}{size}", *build_page_with_boilerplate(name)) for name, size in hosts],
    )


def test_infers_article_slot_per_layout_within_host(spark, rng):
    story = "<div class=story><h1>{}</h1><p>{}</p><p>{}</p></div>"
    brief = "<div class=brief><h1>{}</h1><div class=text>{}</div></div>"
    rare = "<table><tr><td><h2>{}</h2><pre>{}</pre></table>"
    pages = []
    for num_stories, num_briefs in ((32, 8), (32, 3), (8, 32), (120, 1)):
        layouts = (
            [(story, 400)] * num_stories + [(brief, 8)] * num_briefs + [(rare, 20)]
        )
        pages += [
            (f"h{num_stories}-{num_briefs}", *build_templated_page(rng, *layout))
            for layout in layouts
        ]
    # A page with no article slot yields empty text, even if it has other variable content.
    assert_articles(spark, [*pages, ("h32-8", *build_templated_page(rng, ""))])


def test_template_overrides_misleading_class_names_and_tags(spark, rng):
    layouts = (
        "<div class=w><h2>{}</h2><div class=sidebar><p>{}</p><p>{}</p></div></div>",
        "<aside><h1>{}</h1><p>{}</p><p>{}</p></aside>",
        "<article><h1>{}</h1><p>{}<div class=cookie-recipe><h2>{}</h2><p>{}</div></article>",
    )
    pages = [
        (f"h{i}", *build_templated_page(rng, layout))
        for i, layout in enumerate(layouts)
        for _ in range(5)
    ]
    assert_articles(spark, pages)


def test_preserves_duplicate_articles_and_removes_rotating_ads(spark, rng):
    layout = "<div class=w><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p></div>"
    html, article = build_templated_page(rng, layout)
    title = article.splitlines()[0]
    near_duplicates = [
        ("twins", html.replace(title, t), article.replace(title, t))
        for t in (title, "T")
    ]
    ads = [f"</p><div class=v><p>{prose(rng, 12)}.</p></div><p>" for _ in range(3)]
    pages = [build_templated_page(rng, layout) for _ in range(20)] + [
        (html, article)
    ] * 10
    pages_with_ads = [
        ("ads", page.replace("</p><p>", rng.choice(ads), 1), text)
        for page, text in pages
    ]
    assert_articles(spark, [*near_duplicates, *pages_with_ads])


def test_equivalence_classes_match_grouping_by_occurrence_vector(spark, rng):
    layouts = rng.choices(list(LAYOUTS), k=40)
    pages = [
        build_page(rng, layout, [prose(rng, 2) for _ in range(rng.randint(1, 4))])[0]
        for layout in layouts
    ]
    token_counts = [Counter(Page(outline(html)).tokens) for html in pages]
    expected = defaultdict(set)
    for token in set().union(*token_counts):
        vector = tuple(counts[token] for counts in token_counts)
        if sum(map(bool, vector)) > 1:
            expected[vector].add(token)
    rows = [(n, "http://one.example/", html) for n, html in enumerate(pages)]
    classes = json.loads(infer_templates(table(spark, rows)).first().template)
    actual = Counter(
        frozenset(member["token"] for member in eq_class["members"])
        for eq_class in classes
    )
    assert actual == Counter(map(frozenset, expected.values()))


def test_extracts_corpus_pages_without_semantic_tags_or_class_names(spark, medium_dir):
    def obfuscate_markup(html: str) -> str:
        html = re.sub(
            "<(nav|article|footer)>",
            lambda match: f"<div class=k{len(match[1])}>",
            html,
        )
        return re.sub("</(nav|article|footer)>", "</div>", html).replace(
            'class="ad"', "class=k1"
        )

    def extract_expected_text(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        block_words = (
            entities.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = read_corpus(spark, medium_dir, "pages").collect()
    actual_df = extract_main_text(
        table(spark, [(n, url, obfuscate_markup(html)) for n, url, html in pages])
    )
    assert to_multiset(actual_df) == Counter(
        (n, url, extract_expected_text(html)) for n, url, html in pages
    )
