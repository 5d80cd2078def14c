"""Tests for main-text extraction. The pages, hosts and reader comments here are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest

from cohortspark.llm import extraction
from cohortspark.llm.extraction import (
    BoilerplateConfig,
    extract_main_text,
    extract_host_texts,
)
from cohortspark.llm.queries import page_main_text
from cohortspark.llm.tables import SCHEMAS
from cohortspark.operators.staging import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_other_columns,
    collect_sorted_by_id,
    random_text,
    read_input_table,
    with_clashing_columns,
)


def make_article(seed: int) -> list[str]:
    quoted = (
        ["A line that every third article of the host quotes."] if seed % 3 == 0 else []
    )
    return [
        f"Title {seed}",
        random_text(seed, 60),
        *quoted,
        "Yes.",
        random_text(5_000 + seed, 40),
        *quoted,
    ]


def make_unmarked_page(seed: int, host: int = 0) -> str:
    """Build a page without semantic markup, so its boilerplate can only be detected by repetition."""
    title, *paragraphs = make_article(seed)
    return (
        f"<div><div>{random_text(9_000 + host, 12)}</div></div><div><div>{random_text(9_100 + seed % 4, 9)}</div></div>"
        f"<div><h1>{title}</h1>{''.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}<div>Pass it on</div></div>"
        f"<div><p>{random_text(9_200 + host, 150)}</p>"
        f"<p>This page was built for you in {seed} milliseconds by the web team.</p></div>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;\n\t c &lt;p&gt;", "a &amp; b é c <p>"),
        (
            "<P>un<b>believ</B>able<br>next<p>one<li>two<li>three</ul>four",
            "unbelievable next one two three four",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<p>kept<svg/> too<script>never closed", "kept too"),
        ("<p>cut off <a href='x", "cut off"),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><p>Text</p><form>Send</form><footer>End</footer>",
            "Text",
        ),
        (
            "<p>Notice<article><header><h1>Title</h1><p>By me</header><p>Text<aside>Ad</aside></article>",
            "Title Text",
        ),
        (
            "<article>Text</article><div id=comments><article>First!</article></div>",
            "Text",
        ),
        (
            '<body class="menu-open"><div class="has-sidebar"><p>Text<div class="top_ad x">Buy</div>',
            "Text",
        ),
        (
            "<ul><li><a>One</a><li><a>Two</a></ul><p>Text with <a>a link</a> inside",
            "Text with a link inside",
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a " * 50_000, "deep"),
        (
            "<form>Search<article><p>Text<form>Send</form></article>Log in</form>",
            "Text",
        ),
        (
            '<div class="sidebar-left">Links<main><p>Text<nav>Next</nav></main></div>',
            "Text",
        ),
        (
            '<p>Notice<article class="post tag-social category-ads"><p>Text</article>',
            "Text",
        ),
        (
            '<article><p hidden>A<p style="color:red; display: none">B<p title="a hidden gem">Text</article>',
            "Text",
        ),
        (
            '<article><p>Text<div class="commentList">First!</div><div id="AdSlot">Buy</div></article>',
            "Text",
        ),
        (
            '<article><p title="a class=ad">Text<p hidden="until-found">too</article>',
            "Text too",
        ),
        (
            '<div class="content-sidebar-wrap"><article>Text</article><div class="sidebar">More</div></div>',
            "Text",
        ),
        (
            '<div class="content-sidebar-wrap"><p>Text<div class="sidebar-content">More</div></div>',
            "Text",
        ),
        (
            '<p>Notice<div class="widget"><article><h1>Title</h1><p>Text</article></div>',
            "Title Text",
        ),
        ('<p>Text<div id="comments"><article>First!</article></div>', "Text"),
        ('<article class="post comments-open">Text</article>', "Text"),
        (
            '<article><section id="related-work">A</section><h2 id="social-impact">B</h2><h2 id="cookies">C',
            "A B C",
        ),
        (
            '<article><p>Text<div class="share-this"><a>Mail it</a></div><div class="partner-ad">Buy</div>',
            "Text",
        ),
        (
            '<p>A <span class="ad">Buy <span>this</span> now</span>B <ins class="advert">Buy</ins>C',
            "A B C",
        ),
        ('<div>A <ins class="advert"><div>Buy</div></ins>B</div>', "A B"),
        (
            '<p>A <span hidden>never closed<p>B <img class="ad"><span class="comment"># C</span>',
            "A B # C",
        ),
        (
            "<article><p>The text</article><article><p>A reader's longer response</article>",
            "The text",
        ),
        (
            "<article>Teaser</article><article><h1>Title</h1><p>Text<article>Response</article></article>",
            "Title Text",
        ),
        ('<div class="ad">Buy</div><article></article>', ""),
        (
            "<div>Buy</div><div><h1>Title</h1><p>The text<ul><li>A</ul></div><div><p>First!</div>",
            "Title The text A",
        ),
    ],
    ids=range(31),
)
def test_extracts_main_text_from_single_page(page, expected):
    assert extract_host_texts([page], BoilerplateConfig()) == [expected]


def test_detects_boilerplate_by_repetition_for_small_and_split_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "INDEX_BYTES", 150_000)
    rows = [
        (i, f"https://Host{i // 300}.example:80/{i}", make_unmarked_page(i, i // 300))
        for i in range(312)
    ]
    duplicates = [
        (400 + i, "http://host1.example/again", make_unmarked_page(301, 1))
        for i in range(20)
    ]
    actual = collect_sorted_by_id(
        extract_main_text(
            create_small_dataframe(spark, rows + duplicates, SCHEMAS["pages"])
        ),
        "page_id",
    )
    assert [row["text"] for row in actual] == [
        " ".join(make_article(i)) for i in [*range(312), *[301] * 20]
    ]


@pytest.mark.parametrize("index_bytes", [extraction.INDEX_BYTES, 100_000, 20_000])
def test_thresholds_apply_per_host_regardless_of_partitioning(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(extraction, "INDEX_BYTES", index_bytes)

    def make_shared_blocks(n: int, *percents: float) -> list[str]:
        return [
            random_text(9_000 + percent, 10) for percent in percents if n < 4 * percent
        ]

    def wrap_in_article(*blocks: str) -> str:
        return f"<article><p>{'<p>'.join(blocks)}</article>"

    cases = []
    for n in range(400):
        body = random_text(n, 60)
        unmarked_html = "".join(
            f"<div><div>{block}</div></div>"
            for block in make_shared_blocks(n, 4.75, 5, 10)
        )
        article_case = (
            "marked",
            wrap_in_article(body, *make_shared_blocks(n, 75, 84.75, 85, 90)),
            [body, *make_shared_blocks(n, 75, 84.75)],
        )
        version_blocks = [
            random_text(8_000, 60),
            f"Version {n}",
            random_text(n, 4_000 if n == 0 else 3),
        ]
        # Counting the duplicates of page 0 would push two blocks over their thresholds.
        cases += [
            article_case,
            (
                "loose",
                f"<div><p>{body}</div>{unmarked_html}",
                [body, *make_shared_blocks(n, 4.75)],
            ),
        ] * (1 if n else 30)
        cases += [
            ("versions", wrap_in_article(*version_blocks), version_blocks),
            ("plain", body, [body]),
            ("blank", None, []),
        ]
    rows = [
        (i, f"http://{host}.example/{i}", page)
        for i, (host, page, _) in enumerate(cases)
    ]
    pages = with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMAS["pages"]).repartition(5)
    )
    actual = collect_sorted_by_id(extract_main_text(pages), "page_id")
    assert [row["text"] for row in actual] == [
        " ".join(expected_blocks) for *_, expected_blocks in cases
    ]
    assert_preserves_other_columns(actual, [])


def test_removes_only_template_text_inside_article_element():
    notice = "<p>Please share this story with all your friends.</p>"
    pages = [
        f"<article><p>{'<p>'.join(make_article(seed))}{notice}</article>"
        for seed in range(12)
    ]
    assert extract_host_texts(pages, BoilerplateConfig()) == [
        " ".join(make_article(seed)) for seed in range(12)
    ]


def test_removes_blocks_with_ambiguous_class_or_id_only_if_repeated():
    teaser = (
        f'<div class="related-reading"><h3>Read on</h3><p>{random_text(99, 12)}</div>'
    )
    pages = [
        f'<div class="content-sidebar-wrap"><article><p>{random_text(n, 40)}<section id="related-work"><h2>Related work</h2>'
        f"<p>{random_text(-n, 40)}</section>{teaser * (n < 4)}</article></div>"
        for n in range(1, 21)
    ]
    assert extract_host_texts(pages, BoilerplateConfig()) == [
        f"{random_text(n, 40)} Related work {random_text(-n, 40)}" for n in range(1, 21)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_boilerplate_removal_matches_brute_force_ngram_counting(seed):
    rng = random.Random(seed)
    config = BoilerplateConfig(repeated_share=0.2, template_share=0.5)

    def make_block() -> tuple[bool, list[str]]:
        words = random_text(rng.choice([1, 1, 1, 2, 2, 3, 4]), 12).split()[
            rng.randrange(4) :
        ]
        return (
            rng.random() < 0.5,
            words + random_text(rng.random(), rng.randrange(10)).split(),
        )

    def get_ngrams(page: list[tuple]) -> list[tuple]:
        tokens = [token for _, words in page for token in ("<p>", *words, "</>")]
        return list(zip(*(tokens[shift:] for shift in range(config.min_tokens))))

    pages = [
        [(False, random_text(-n, 99).split()), *(make_block() for _ in range(3))]
        for n in range(40)
    ]
    page_counts = Counter(ngram for page in pages for ngram in set(get_ngrams(page)))
    expected = []
    for page in pages:
        shares, offset, kept_words = (
            [page_counts[ngram] / len(pages) for ngram in get_ngrams(page)],
            1,
            [],
        )
        for is_ambiguous, words in page:
            max_shares = [
                max(shares[max(i - config.min_tokens + 1, 0) : i + 1])
                for i in range(offset, offset + len(words))
            ]
            n_covered = sum(
                share
                >= (config.repeated_share if is_ambiguous else config.template_share)
                for share in max_shares
            )
            offset, kept_words = offset + len(words) + 2, kept_words + words * (
                n_covered < 0.6 * len(words)
            )
        expected.append(" ".join(kept_words))
    tags = {False: "<p>", True: '<p class="social-note">'}
    html_pages = [
        "<article>"
        + "".join(tags[is_ambiguous] + " ".join(words) for is_ambiguous, words in page)
        for page in pages
    ]
    assert extract_host_texts(html_pages, config) == expected


def test_keeps_single_word_title_between_template_blocks():
    pages = [
        f"<nav>{random_text(1, 9)}</nav><article><h1>T{n}</h1><p>{random_text(2, 9)}<p>{random_text(n, 90)}"
        for n in range(3, 15)
    ]
    assert extract_host_texts(pages, BoilerplateConfig()) == [
        f"T{n} {random_text(n, 90)}" for n in range(3, 15)
    ]


def test_near_duplicate_articles_are_not_treated_as_template():
    texts = [f"{random_text(1, 200)} <p>Version {number}" for number in range(12)]
    actual = extract_host_texts(
        [f"<article><p>{text}</article>" for text in texts], BoilerplateConfig()
    )
    assert actual == [text.replace("<p>", "") for text in texts]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = random_text(1, 400_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no address", f"<p>{long_text}"),
        *[(4, "http://a/", "é😀")] * 2,
    ]
    pages = with_clashing_columns(
        create_small_dataframe(
            spark, [*rows, (None, "http://b/", "<nav>x")], SCHEMAS["pages"]
        )
    )
    actual = collect_sorted_by_id(
        extract_main_text(pages.selectExpr("*", "1 AS text", "'many' AS n_chars")),
        "page_id",
    )
    expected = ["", "", long_text, "é😀", "é😀", ""]
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected
    ]
    assert_preserves_other_columns(actual, [])
    assert (
        collect_sorted_by_id(extract_main_text(pages.filter("false")), "page_id") == []
    )


def extract_article_text(page: str) -> str:
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        ).split()
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    pages = read_input_table(data_root / "sf0.1", "pages").to_pylist()
    for page, row in zip(
        pages,
        collect_sorted_by_id(
            page_main_text(spark, str(data_root / "sf0.1")), "page_id"
        ),
        strict=True,
    ):
        text = extract_article_text(page["html"])
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_extracts_most_sample_articles_without_semantic_tags_or_classes(
    spark, data_root
):
    pages = read_input_table(data_root / "sf0.1", "pages").to_pylist()
    classless_html = [re.sub(' class="[^"]*"', "", page["html"]) for page in pages]
    unmarked_html = [
        re.sub("<(/?)(article|aside|footer|header|main|nav)>", r"<\1div>", markup)
        for markup in classless_html
    ]
    pages_df = create_small_dataframe(
        spark,
        [
            (page["page_id"], page["url"], markup)
            for page, markup in zip(pages, unmarked_html)
        ],
        SCHEMAS["pages"],
    )
    actual = [
        row["text"]
        for row in collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    ]
    assert sum(
        text == extract_article_text(page["html"]) for text, page in zip(actual, pages)
    ) > 0.9 * len(pages)
