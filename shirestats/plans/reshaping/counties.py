"""County tables for downstream jobs and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirestats.functions.dates import year_start
from shirestats.functions.expressions import code_to_label, named_columns
from shirestats.operators.figures import get_latest_fetch
from shirestats.operators.joins import salted_join
from shirestats.operators.ordering import with_row_number
from shirestats.operators.panels import union_with_tag, unpivot_to_facts
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    count_counties_per_district,
    filter_listed_counties,
    with_abbreviation,
    with_district,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import EDUCATION_VARIABLES
from shirestats.sources.inputs import Inputs
from shirestats.sources.schemas import EDUCATION_LOG
from shirestats.storage.csv_files import read_csv, write_csv
from shirestats.storage.tables import Table
from shirestats.storage.workspace import resolve_output_dir

# Maps each exported column to its header, in output order.
EXPORT_HEADERS = {
    "row_no": "Row",
    "state_abbr": "State",
    "date": "date",
    "fips": "FIPS",
    "geo_name": "County",
    "cl_unit": "Measure",
    "data_value": "GDP in thousands",
}


def county_district_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every listed county with its district, district size and district abbreviation."""
    inputs = Inputs(spark, data_dir)
    counties = with_abbreviation(with_district(inputs["counties"], inputs), inputs)
    assignments = salted_join(
        counties, count_counties_per_district(inputs), DISTRICT_KEYS, spread_by=["fips"]
    ).select(
        "fips",
        "county_name",
        "state_abbr",
        "district",
        "entry_id",
        "district_size",
        "abbreviation",
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/county_district_assignment"
    )
    return table.overwrite(assignments)


def county_facts_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the latest values from all four sources to one long-format table, partitioned by source.

    Amounts are left as published: population remains in thousands and nulls are preserved.
    """
    inputs = Inputs(spark, data_dir)
    aliases = {code: alias for alias, code in EDUCATION_VARIABLES.items()}
    estimates = get_latest_fetch(
        measures.read_education_log(inputs, settings.survey_years),
        EDUCATION_LOG.figure,
        ["estimate"],
    )
    employment = measures.total_employment(inputs, settings.employment_years)
    gdp = measures.area_gdp(inputs, settings.gdp_years)
    area_facts = {
        "survey": estimates.selectExpr(
            "geoid AS fips",
            f"{code_to_label('variable_code', aliases)} AS measure",
            f"{year_start('data_year')} AS date",
            "estimate AS amount",
            "fetched_at",
        ),
        "employment": unpivot_to_facts(
            employment, "fips", ["annual_avg_emplvl"], keep=["fetched_at"]
        ),
        "regional": unpivot_to_facts(gdp, "fips", ["gdp"], keep=["fetched_at"]),
    }
    sources = {
        source: filter_listed_counties(facts, inputs)
        for source, facts in area_facts.items()
    }
    sources["series"] = measures.read_county_series_history(inputs, settings).drop(
        "state_abbr"
    )
    facts = union_with_tag(sources, "source").select(
        "fips", "source", "measure", "date", "amount", "fetched_at"
    )
    table_path = f"{resolve_output_dir(spark, output_dir)}/county_facts_long"
    return Table(spark, table_path, partition_by=["source"]).overwrite(facts)


def county_gdp_sorted_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export county GDP as numbered CSV rows sorted by name and date, and return the rows read back.

    Rows are globally sorted across part files in filename order, so no single task has to write
    the whole export.
    """
    inputs = Inputs(spark, data_dir)
    latest_gdp = get_latest_fetch(
        measures.read_gdp_log(inputs, settings.gdp_years),
        ["geo_fips", "time_period"],
        ["geo_name", "cl_unit", "data_value"],
    )
    county_gdp = (
        latest_gdp.select(
            "*", *named_columns(fips="geo_fips", date=year_start("time_period"))
        )
        .join(inputs["counties"], "fips")
        .select(*(name for name in EXPORT_HEADERS if name != "row_no"))
    )
    numbered = with_row_number(
        county_gdp, [F.asc_nulls_last("geo_name"), "date", "fips"], "row_no"
    )
    export_df = numbered.select(*EXPORT_HEADERS).toDF(*EXPORT_HEADERS.values())

    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/county_gdp_sorted_export"
    )
    parquet_dir = table.new_subfolder()
    csv_dir = table.new_subfolder()
    export_df.write.parquet(table.folder.locate(parquet_dir))
    write_csv(export_df, table.folder.locate(csv_dir))
    table.commit([parquet_dir], export_df.schema, companions={"csv": csv_dir})
    return read_csv(spark, table.companion("csv"), export_df.schema).toDF(
        *EXPORT_HEADERS
    )
