"""Source catalog search, and parsing of labels and place names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns, rows_of
from shirestats.functions.text import (
    contains_ignore_case,
    extract_county_name,
    split_item,
    split_text,
)
from shirestats.sources.inputs import Inputs

LABEL_SEPARATOR = "!!"
LABEL_LEVELS = 9


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("GDP",),
    codes: Sequence[str] = ("S1501",),
) -> DataFrame:
    """Return one row per catalog entry and matching search term.

    ``keywords`` match substrings of labels, ignoring case; ``codes`` match substrings of entry
    codes and are case-sensitive.
    """
    predicates = [
        (keyword, contains_ignore_case("entry_label", keyword)) for keyword in keywords
    ]
    predicates += [(code, f"contains(entry_code, {literal(code)})") for code in codes]
    if not predicates:
        raise ValueError("give at least one keyword or code")
    matches_expr = rows_of(
        {"search_term": literal(term), "matches": predicate}
        for term, predicate in predicates
    )
    return (
        Inputs(spark, data_dir)["source_catalog"]
        .selectExpr(f"inline({matches_expr})", "entry_code", "dataset", "entry_label")
        .where("matches")
        .drop("matches")
    )


def catalog_label_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each education variable's label into nine hierarchy level columns for browsing."""
    level_exprs = {f"label{i + 1}": f"get(levels, {i})" for i in range(LABEL_LEVELS)}
    return (
        Inputs(spark, data_dir)["source_catalog"]
        .where("dataset = 'survey'")
        .select("*", *named_columns(levels=split_text("entry_label", LABEL_SEPARATOR)))
        .select(
            "entry_code",
            "entry_label",
            *named_columns(**level_exprs, n_levels="array_size(levels)"),
        )
    )


def split_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each place's distinct names in the education estimates into county and state."""
    place_names = Inputs(spark, data_dir)["survey_estimates"].select(
        "geoid", "place_name"
    )
    name_parts = named_columns(
        county_piece=extract_county_name("place_name"),
        state_piece=split_item("place_name", ",", 1),
        has_extra=f"{split_item('place_name', ',', 2)} IS NOT NULL",
    )
    return (
        place_names.where("place_name IS NOT NULL").distinct().select("*", *name_parts)
    )
