"""Employment by ownership and industry. These jobs scan most of the largest table."""

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.arithmetic import safe_divide, strict_sum
from shirestats.functions.expressions import literal, named_columns, is_in, rows_of
from shirestats.operators.changes import FIVE_YEAR_LAG, Change, with_changes
from shirestats.operators.figures import latest_value
from shirestats.operators.joins import salted_join
from shirestats.plans.shared.geography import (
    DISTRICT_KEYS,
    count_counties_per_district,
    in_districts,
    filter_listed_counties,
)
from shirestats.plans.shared.measures import (
    EMPLOYMENT_SLICE_KEYS,
    IS_PRIVATE_SECTOR,
    read_latest_employment,
)
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.codes import ALL_INDUSTRIES, NATION_AREA, PRIVATE_OWNERSHIP
from shirestats.sources.inputs import Inputs

# 2**14 buckets give a standard error of about 0.8 percent in an HLL sketch of at most 16 KB.
SKETCH_BITS = 14


def industry_employment_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute five-year employment change by area, ownership and industry, with the national change."""
    changes_df = with_changes(
        _get_employment_by_year(Inputs(spark, data_dir), settings.employment_years),
        ["fips", "own_code", "industry_code"],
        [Change("change_5yr", "annual_avg_emplvl", FIVE_YEAR_LAG, base="lag_5yr")],
        order="data_year",
    )
    national_df = changes_df.where(f"fips = {literal(NATION_AREA)}").select(
        *EMPLOYMENT_SLICE_KEYS, *named_columns(nation_change_5yr="change_5yr")
    )
    return salted_join(
        changes_df, national_df, EMPLOYMENT_SLICE_KEYS, spread_by=["fips"]
    ).selectExpr(
        "fips AS area_fips",
        *EMPLOYMENT_SLICE_KEYS,
        "annual_avg_emplvl",
        "lag_5yr",
        "change_5yr",
        "nation_change_5yr",
    )


def county_location_quotients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Divide each sector's share of county private jobs by its national share, for the last year.

    A quotient well above 1 indicates a sector that the county depends on. Suppressed sectors are
    excluded, but the remaining shares still use the published total as their denominator.
    """
    inputs = Inputs(spark, data_dir)
    is_total = f"industry_code = {literal(ALL_INDUSTRIES)}"
    total_jobs_expr = (
        f"max(CASE WHEN {is_total} THEN jobs END) OVER (PARTITION BY fips)"
    )
    employment_filter = (
        f"own_code = {PRIVATE_OWNERSHIP} AND data_year = {settings.last_year}"
    )
    shares_df = (
        read_latest_employment(inputs, employment_filter)
        .selectExpr("fips", "industry_code", "annual_avg_emplvl AS jobs")
        .select(
            "*",
            *named_columns(
                county_share_pct=safe_divide("100D * jobs", total_jobs_expr)
            ),
        )
        .where(f"NOT {is_total} AND jobs IS NOT NULL")
    )
    national_df = shares_df.where(f"fips = {literal(NATION_AREA)}").select(
        "industry_code", *named_columns(nation_share_pct="county_share_pct")
    )
    quotient_cols = named_columns(
        location_quotient=safe_divide("county_share_pct", "nation_share_pct")
    )
    joined_df = salted_join(
        filter_listed_counties(shares_df, inputs),
        national_df,
        ["industry_code"],
        spread_by=["fips"],
    )
    return joined_df.select(*shares_df.columns, "nation_share_pct", *quotient_cols)


def district_partial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate district employment by ownership, industry and year, with completeness counts.

    ``partial_total`` skips suppressed counties; ``strict_total`` is null if there are any.
    """
    inputs = Inputs(spark, data_dir)
    agg_cols = named_columns(
        n_reported="count(annual_avg_emplvl)",
        n_null="count_if(annual_avg_emplvl IS NULL)",
        partial_total="sum(annual_avg_emplvl)",
        strict_total=strict_sum("annual_avg_emplvl"),
    )
    return (
        read_latest_employment(inputs)
        .transform(in_districts, inputs)
        .groupBy(*DISTRICT_KEYS, *EMPLOYMENT_SLICE_KEYS)
        .agg(*agg_cols)
        .join(count_counties_per_district(inputs), DISTRICT_KEYS)
        .selectExpr(
            *DISTRICT_KEYS,
            *EMPLOYMENT_SLICE_KEYS,
            "n_reported",
            "n_null",
            "district_size - n_reported - n_null AS n_absent",
            "partial_total",
            "strict_total",
        )
    )


def district_top_industries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top_n: int = 3,
) -> DataFrame:
    """Return each district's ``top_n`` private sectors by job gain over the last five years.

    Only counties with employment in both the start and end years are included, so a suppressed
    value is not counted as a job loss.
    """
    inputs = Inputs(spark, data_dir)
    start_col = f"jobs_{settings.last_year - FIVE_YEAR_LAG}"
    end_col = f"jobs_{settings.last_year}"
    agg_exprs = {
        "n_counties": "count(1)",
        start_col: "sum(first_jobs)",
        end_col: "sum(last_jobs)",
        "job_gain": "sum(last_jobs) - sum(first_jobs)",
    }
    rank_expr = f"""row_number() OVER (
        PARTITION BY {", ".join(DISTRICT_KEYS)} ORDER BY job_gain DESC, industry_code)"""
    return (
        get_sector_start_end_jobs(inputs, settings)
        .transform(in_districts, inputs)
        .groupBy(*DISTRICT_KEYS, "industry_code")
        .agg(*named_columns(**agg_exprs))
        .select(
            *DISTRICT_KEYS, *named_columns(place=rank_expr), "industry_code", *agg_exprs
        )
        .where(f"place <= {top_n}")
    )


def district_shift_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each district's five-year private job gain into three additive shift-share effects.

    ``national_effect`` is the gain expected at the overall national growth rate, ``industry_effect``
    is the additional gain from the district's industry mix, and ``local_effect`` is the residual:
    how its sectors performed relative to the same sectors nationwide. Sectors without a national
    growth rate are excluded.
    """
    inputs = Inputs(spark, data_dir)
    sector_jobs_df = get_sector_start_end_jobs(inputs, settings)
    national_df = sector_jobs_df.where(
        f"fips = {literal(NATION_AREA)} AND first_jobs > 0"
    )
    sector_rates_df = national_df.select(
        "industry_code", *named_columns(sector_rate="last_jobs / first_jobs - 1")
    )
    overall_rate = national_df.selectExpr(
        "sum(last_jobs) / sum(first_jobs) - 1"
    ).scalar()
    counties_df = in_districts(sector_jobs_df, inputs)
    agg_cols = named_columns(
        base_jobs="sum(first_jobs)",
        job_gain="sum(last_jobs) - sum(first_jobs)",
        expected_gain="sum(first_jobs * sector_rate)",
    )
    return (
        salted_join(counties_df, sector_rates_df, ["industry_code"], ["fips"], "inner")
        .groupBy(*DISTRICT_KEYS)
        .agg(*agg_cols)
        .withColumn("overall_rate", overall_rate)
        .selectExpr(
            *DISTRICT_KEYS,
            "base_jobs",
            "job_gain",
            "base_jobs * overall_rate AS national_effect",
            "expected_gain - base_jobs * overall_rate AS industry_effect",
            "job_gain - expected_gain AS local_effect",
        )
    )


def get_sector_start_end_jobs(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return ``first_jobs`` and ``last_jobs`` for each area and private sector that has both."""
    year_by_col = {
        "first_jobs": settings.last_year - FIVE_YEAR_LAG,
        "last_jobs": settings.last_year,
    }
    agg_exprs = {
        name: latest_value("annual_avg_emplvl", f"data_year = {year}")
        for name, year in year_by_col.items()
    }
    return (
        inputs["area_employment"]
        .where(f"{IS_PRIVATE_SECTOR} AND {is_in('data_year', year_by_col.values())}")
        .groupBy(*named_columns(fips="area_fips"), "industry_code")
        .agg(*named_columns(**agg_exprs))
        .where("first_jobs IS NOT NULL AND last_jobs IS NOT NULL")
    )


def approx_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct areas reporting each industry, per year and over ``all`` years.

    A single scan builds one HyperLogLog sketch per industry and year, so only sketches are shuffled.
    """
    yearly_sketches_df = (
        Inputs(spark, data_dir)["area_employment"]
        .where("annual_avg_emplvl IS NOT NULL")
        .groupBy("industry_code", "data_year")
        .agg(
            *named_columns(
                n_rows="count(1)",
                areas=f"hll_sketch_agg(xxhash64(area_fips), {SKETCH_BITS})",
            )
        )
    )
    return (
        yearly_sketches_df.selectExpr(
            "*", "explode(array(string(data_year), 'all')) AS period"
        )
        .groupBy("industry_code", "period")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                approx_areas="hll_sketch_estimate(hll_union_agg(areas))",
            )
        )
    )


def _get_employment_by_year(inputs: Inputs, years: range) -> DataFrame:
    """Return the latest employment level per year, partitioned by area, ownership and industry.

    A single aggregation selects the latest fetch for every year, so a downstream window over the
    same keys needs no additional shuffle.
    """
    agg_exprs, row_exprs = {}, []
    for year in years:
        agg_exprs[f"jobs_{year}"] = latest_value(
            "annual_avg_emplvl", f"data_year = {year}"
        )
        agg_exprs[f"has_{year}"] = f"max(data_year = {year})"
        year_fields = {"annual_avg_emplvl": f"jobs_{year}", "present": f"has_{year}"}
        row_exprs.append({"data_year": literal(year), **year_fields})
    return (
        inputs["area_employment"]
        .where(is_in("data_year", years))
        .groupBy(*named_columns(fips="area_fips"), "own_code", "industry_code")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(
            "fips", "own_code", "industry_code", f"inline({rows_of(row_exprs)})"
        )
        .where("present")
        .drop("present")
    )
