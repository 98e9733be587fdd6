"""Extract the main text of web pages by classifying blocks with a decision tree.

Each page is flattened into blocks, and the tree classifies every block. The features are the word
counts and link densities of the block and its neighbours (Kohlschütter, Fankhauser and Nejdl, 2010),
plus markup hints about its role in the page. The tree is trained with Spark ML and applied as a
single SQL expression over a page's blocks, so pages are never shuffled.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns
from shirestats.llm.batches import map_texts
from shirestats.llm.html_blocks import ALL_HINTS, BLOCK_TYPE, split_blocks
from shirestats.operators.panels import union_by_name
from shirestats.storage.workspace import checkpoint

# SQL expressions over block ``b`` at index ``i`` of ``blocks``. A missing neighbour defaults to ``b``.
FEATURES = {
    "words": "b.n_words",
    "link_density": "b.link_density",
    "previous_words": "coalesce(get(blocks, i - 1), b).n_words",
    "previous_link_density": "coalesce(get(blocks, i - 1), b).link_density",
    "next_words": "coalesce(get(blocks, i + 1), b).n_words",
    "next_link_density": "coalesce(get(blocks, i + 1), b).link_density",
    "is_title": "int(b.style = 'title')",
    "is_paragraph": "int(b.style = 'paragraph')",
    "content_mark": "b.content_mark",
    "furniture": "b.furniture",
    # Containers inside marked content only affect layout; elsewhere they are the only signal.
    "standing": "round(b.zone_share * IF(b.content_mark > 0, 1, b.box_share), 1)",
}
_MAIN_TEXT_MARKER = "✓"
# Splits with a lower gain only overfit a few blocks of a small training set.
_MIN_INFO_GAIN = 0.01


@dataclass(frozen=True)
class BlockTree:
    """A fitted tree. ``rule`` is the SQL predicate over :data:`FEATURES` for keeping a block."""

    rule: str

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each row.

        Character references are decoded, whitespace within a block is collapsed to one space, and
        the retained blocks are joined in order with a space. A null or empty page, or one without
        main text, yields an empty string. Duplicate rows are preserved; empty input yields no rows.
        """
        main_blocks_expr = f"filter(blocks, (b, i) -> {self.rule})"
        return (
            _with_blocks(pages.select("page_id", "url", "html"))
            .selectExpr(
                "page_id", "url", f"array_join({main_blocks_expr}.text, ' ') AS text"
            )
            .selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")
        )


def fit_block_tree(
    labelled_pages: DataFrame, max_pages: int = 1_000, max_depth: int = 6
) -> BlockTree:
    """Train on at most ``max_pages`` rows of ``html`` and ``main_text`` (one block per line).

    The training data is augmented with a copy of each page without content hints, and another
    without boilerplate hints as well, so that the tree generalises to pages with no useful markup.
    A null ``main_text`` means that no block is main text. Raises ``ValueError`` if the sampled
    pages contain no blocks at all.
    """
    sample = labelled_pages.select("html", "main_text").orderBy(
        *named_columns(draw="xxhash64(html, main_text)")
    )
    sample = checkpoint(sample.limit(max_pages))
    features_sql = ", ".join(f"double({expr})" for expr in FEATURES.values())
    label_expr = "int(array_contains(lines, b.text))"
    example_expr = f"struct(array({features_sql}) AS values, {label_expr} AS label)"
    training_df = checkpoint(
        union_by_name(_with_blocks(sample, hints) for hints in range(ALL_HINTS + 1))
        .selectExpr("blocks", r"split(coalesce(main_text, ''), '\n') AS lines")
        .selectExpr(f"inline(transform(blocks, (b, i) -> {example_expr}))")
        .select(array_to_vector("values").alias("features"), "label")
    )
    if training_df.isEmpty():
        raise ValueError("the labelled pages hold no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=4, minInfoGain=_MIN_INFO_GAIN, seed=0
    )
    return BlockTree(_node_to_sql(classifier.fit(training_df)._java_obj.rootNode()))


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of hand-labelled pages for :func:`fit_block_tree`."""
    resource = resources.files(__package__).joinpath("labelled_pages.html")
    rows = []
    for html in resource.read_text(encoding="utf-8").split("<!-- page -->")[1:]:
        main_blocks = (
            text for text, *_ in split_blocks(html) if _MAIN_TEXT_MARKER in text
        )
        rows.append({"html": html, "main_text": "\n".join(main_blocks)})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _with_blocks(pages: DataFrame, hints: int = ALL_HINTS) -> DataFrame:
    def parse_blocks(html_batch: pa.Array) -> dict[str, Iterable]:
        return {
            "blocks": [split_blocks(html, hints) for html in html_batch.to_pylist()]
        }

    return map_texts(pages, parse_blocks, f"blocks array<{BLOCK_TYPE}>", column="html")


def _node_to_sql(node) -> str:
    """Convert a Spark ML decision tree node to a SQL expression."""
    if not node.numDescendants():
        return str(node.prediction() == 1).lower()
    feature = list(FEATURES.values())[node.split().featureIndex()]
    left_sql = _node_to_sql(node.leftChild())
    right_sql = _node_to_sql(node.rightChild())
    return (
        f"IF({feature} <= {literal(node.split().threshold())}, {left_sql}, {right_sql})"
    )
