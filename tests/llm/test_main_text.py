"""Test main text extraction on synthetic pages, none of which are in the tree's training set."""

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from shirestats.llm.html_blocks import split_blocks
from shirestats.llm.main_text import (
    FEATURES,
    BlockTree,
    fit_block_tree,
    load_labelled_pages,
)
from tests.llm.corpus import get_executed_plan, generate_text, table

SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>{short}</h1></header><nav>{links}</nav><article>{main}</article>
        <aside><p>{long}</p></aside><footer>{long}</footer>""",
    "named": """<div id="topMenu">{links}</div><div class="cookie-bar">{long}</div>
        <div class="post-body has-comments">{main}<div class="ad ad-wide">{long}</div></div>
        <div class="comments"><article><p>{long}</p><p>{long}</p></article></div>""",
    "wrapped": """<form><div class="sidebar-layout"><div>{links}</div><main>{main}</main>
        <div class="sidebar">{long}</div></div></form>""",
    "unmarked": "<div>{links}</div><div>{short}</div><div>{main}</div><div>{links}</div>{short}",
    "table": "<table><tr><td>{links}<td>{main}<td>{short}</table>",
    "long comments": """<div class="right-sidebar">{main}</div>
        <div class="comments"><p>{long} {long}<p>{long} {long}<p>{long} {long}</div>""",
    "longer names": '<article><div class="subscriber-content shareholder-letter">{main}</article>',
    "section": '<article><section id="discussion">{main}</section></article><footer>{long}',
    "teaser": "<main>{main}</main><article><p>{short}</p></article>",
    "last": "<nav>{links}</nav><article>{main}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_labelled_pages(spark))


def extract_texts(spark, tree, pages) -> list[str]:
    extracted = tree.extract(
        table(spark, [(i, None, html) for i, html in enumerate(pages)], SCHEMA)
    )
    assert "Exchange" not in get_executed_plan(extracted)
    extracted = sorted(extracted.collect())
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in extracted]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_held_out_layouts(spark, tree, layout):
    rng, pages, articles = random.Random(1), [], []
    for _ in range(30):
        word_counts = [
            rng.randint(1, 9),
            rng.randint(60, 200),
            *rng.choices([1, 3, 12, 60], k=3),
            25,
        ]
        title, *paragraphs = (generate_text(rng, n_words) for n_words in word_counts)
        fragments = {
            "main": f"<h1>{title}</h1>"
            + "".join(f"<p>{text}</p>" for text in paragraphs),
            "links": "".join(
                f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(5)
            ),
            "short": generate_text(rng, rng.randint(2, 9)),
            "long": generate_text(rng, rng.randint(1, 120)),
        }
        pages.append(LAYOUTS[layout].format(**fragments))
        articles.append(" ".join([title, *paragraphs]))
    assert extract_texts(spark, tree, pages) == articles


def compute_reference_features(blocks: list[tuple], index: int) -> dict[str, float]:
    (
        _,
        n_words,
        link_density,
        style,
        content_mark,
        boilerplate,
        zone_share,
        container_share,
    ) = blocks[index]
    previous_block = blocks[max(index - 1, 0)]
    next_block = blocks[min(index + 1, len(blocks) - 1)]
    return {
        "words": n_words,
        "link_density": link_density,
        "previous_words": previous_block[1],
        "previous_link_density": previous_block[2],
        "next_words": next_block[1],
        "next_link_density": next_block[2],
        "is_title": int(style == "title"),
        "is_paragraph": int(style == "paragraph"),
        "content_mark": content_mark,
        "furniture": boilerplate,
        "standing": int(
            10 * zone_share * (1 if content_mark else container_share) + 0.5
        )
        / 10,
    }


def test_compiled_rule_matches_tree_predictions_on_reference_features(
    spark, monkeypatch
):
    fitted_models = []
    original_fit = DecisionTreeClassifier.fit
    monkeypatch.setattr(
        DecisionTreeClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    tree = fit_block_tree(load_labelled_pages(spark))
    rng = random.Random(2)
    tags = "p p p h1 li div /div nav /nav article /article main /a".split() + [
        'a href="/"'
    ]
    pages = [
        "".join(
            f"<{t}>{generate_text(rng, rng.choice([0, 2, 9, 70]))} "
            for t in rng.choices(tags, k=9)
        )
        for _ in range(60)
    ]

    def predict_main_text(blocks: list[tuple]) -> str:
        feature_rows = (
            compute_reference_features(blocks, index) for index in range(len(blocks))
        )
        predictions = (
            fitted_models[0].predict(Vectors.dense([*map(row.get, FEATURES)]))
            for row in feature_rows
        )
        return " ".join(
            text for (text, *_), is_main in zip(blocks, predictions) if is_main
        )

    assert extract_texts(spark, tree, pages) == [
        predict_main_text(split_blocks(page)) for page in pages
    ]


def test_handles_empty_duplicate_and_very_long_pages(spark, tree):
    paragraph = "one two three four five six seven eight nine ten."
    long_page = "<div>" * 5_000 + "<article>" + f"<p>{paragraph}" * 20_000
    pages = [
        None,
        "",
        "<html><script>x</script>",
        "<nav>menu</nav>",
        long_page,
        long_page,
    ]
    assert (
        extract_texts(spark, tree, pages)
        == [""] * 4 + [" ".join([paragraph] * 20_000)] * 2
    )
    assert extract_texts(spark, tree, []) == []


def test_keeps_article_title_and_headings_regardless_of_class_or_id(spark, tree):
    pages = [
        '<article><header><h1>Title</h1>by me</header><h2 id="related-work">More</h2><p>Text.',
        '<article><h1 class="entry-header">Title</h1><h2>More</h2><p>Text.',
    ]
    assert extract_texts(spark, tree, pages) == ["Title More Text."] * 2


def test_keeps_short_articles_inside_wrapper_elements(spark, tree):
    texts = [generate_text(random.Random(n), n) for n in (8, 39, 40)]
    wrappers = ('<div class="sidebar-layout">', "<form>")
    pages = [
        f"{wrapper}<h1>Title</h1><p>{text}" for wrapper in wrappers for text in texts
    ]
    assert extract_texts(spark, tree, pages) == [f"Title {text}" for text in texts] * 2


def test_blocks_are_filtered_only_by_the_tree(spark):
    page = '<nav>Menu</nav><div class="ad">Buy</div><article>Text</article><footer>End'
    assert extract_texts(spark, BlockTree("true"), [page]) == ["Menu Buy Text End"]


def test_tree_learns_from_supplied_labels(spark):
    pages = [
        ("<p>short one</p><p>" + "long " * n + "</p>", "short one")
        for n in range(20, 30)
    ]
    short_block_tree = fit_block_tree(
        table(spark, [*pages, (None, None)], "html string, main_text string")
    )
    assert extract_texts(
        spark, short_block_tree, ["<p>keep me</p><p>" + "drop " * 25]
    ) == ["keep me"]
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(table(spark, [], "html string, main_text string"))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a&amp;b &lt;i&gt;&nbsp; &#x1F600;&eacute;\n\t c</p>", ["a&b <i> 😀é c"]),
        (
            "<p>in<b>line</b><br>next<p>unclosed<div>box",
            ["inline next", "unclosed", "box"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c -->y',
            ["y"],
        ),
        ('<p title="a>b">1 < 2</p></div></span>tail', ["1 < 2", "tail"]),
        (
            '<p>a<span hidden>x</span></p><div style="display: none"><p>y</div>b',
            ["a", "b"],
        ),
        ("<![weird]>x &#" + "9" * 5_000 + "; &#0000000065;", ["x � A"]),
    ],
    ids=["references", "unclosed", "unread", "stray", "hidden", "hostile"],
)
def test_splits_html_into_text_blocks(html, blocks):
    assert [text for text, *_ in split_blocks(html)] == blocks


def test_link_density_counts_characters():
    assert split_blocks('<p>ab <a href="/">cd ef</a> gh')[0][:3] == (
        "ab cd ef gh",
        4,
        0.5,
    )
