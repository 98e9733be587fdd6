"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from shirestats import Inputs
from shirestats.jobs import JOBS
from shirestats.operators.bloom import apply_bloom_filter
from shirestats.operators.conflicts import ConflictObserver
from shirestats.operators.joins import salted_join, selective_salted_join
from shirestats.plans.loading.feeds import FEEDS
from shirestats.plans.marts.catalog import MARTS
from shirestats.plans.marts.county import build_county_panel, with_county_metrics
from shirestats.plans.marts.facts import store_county_facts
from shirestats.plans.quality.figures import profile_load_log
from shirestats.plans.shared import measures
from shirestats.plans.shared.geography import with_geography
from shirestats.settings import DEFAULT_SETTINGS
from shirestats.sources.responses import JSON_LAYOUTS
from shirestats.sources.schemas import LOAD_LOGS
from tests.compare import assert_same_rows
from tests.folders import fetch_timestamp, year_start, write_tables

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def describe_executed_operators(df) -> list[str]:
    """Execute the DataFrame and describe each final plan operator; reused exchanges appear once."""
    return [node.simpleString(1_000) for node in get_executed_operators(df)]


def get_executed_operators(df) -> list:
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() != "ReusedExchange":
            nodes.append(node)
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
    return nodes


def find_file_scans(nodes: list[str], table: str) -> list[str]:
    return [
        node
        for node in nodes
        if node.startswith("FileScan") and f"/{table}.parquet" in node
    ]


@pytest.fixture(autouse=True)
def full_descriptions(settings_of, like_a_cluster):
    with settings_of({"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "name, n_windows", [("county", 2), ("state", 1), ("national", 1)]
)
def test_mart_pushes_down_filters_and_scans_and_repartitions_once(
    spark, sample_dir, name, n_windows
):
    nodes = describe_executed_operators(
        MARTS[name].build(Inputs(spark, sample_dir).watched_by(ConflictObserver()))
    )
    pushed_filters = {
        "series_observations": "GreaterThanOrEqual(obs_date,2000-01-01)",
        "area_employment": "EqualTo(industry_code,10)",
        "survey_estimates": "In(variable_code",
        "regional_accounts": "EqualTo(line_code,CAGDP2-1)",
        "national_accounts": "EqualTo(table_code,T10105)",
    }
    for table in pushed_filters.keys() & set(MARTS[name].tables):
        (scan,) = find_file_scans(nodes, table)
        assert pushed_filters[table] in scan
        assert not re.search("wkly_wage|moe|place_name|geo_name", scan)
    assert sum("REPARTITION_BY_COL" in node for node in nodes) == 1
    assert sum(node.startswith("Window") for node in nodes) == n_windows
    assert not any(
        UNSCALABLE_OPERATORS.search(node) or "SinglePartition" in node for node in nodes
    )


@pytest.mark.parametrize(
    "name",
    [
        "county_gdp_per_capita",
        "county_unemployment_as_of",
        "crosswalk_name_suggestions",
        "employment_code_range",
        "industry_employment_change",
        "self_align_employment",
    ],
)
def test_complex_joins_are_planned_as_partitioned_equi_joins(spark, sample_dir, name):
    for node in describe_executed_operators(JOBS[name](spark, sample_dir)):
        assert not UNSCALABLE_OPERATORS.search(node)
        assert not node.startswith(("BroadcastExchange", "Exchange SinglePartition"))


@pytest.mark.parametrize("threshold, broadcast", [("10m", True), ("1k", False)])
def test_geography_is_broadcast_only_below_threshold(
    spark, sample_dir, settings_of, threshold, broadcast
):
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        nodes = describe_executed_operators(
            JOBS["district_gdp_growth"](spark, sample_dir)
        )
    (join,) = (node for node in nodes if "Join [fips" in node)
    assert (join.startswith("BroadcastHashJoin") and "BuildRight" in join) == broadcast


@pytest.mark.parametrize(
    "limit, kind", [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_only_for_large_partitions(
    spark, awkward_dir, settings_of, monkeypatch, limit, kind
):
    monkeypatch.setattr("shirestats.operators.sizes.MAX_BROADCAST_BYTES", limit)
    inputs = Inputs(spark, awkward_dir)
    with settings_of({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}):
        incomes_df = measures.read_county_incomes(inputs, 2010).drop("state_abbr")
        nodes = describe_executed_operators(with_geography(incomes_df, inputs))
    joins = [node for node in nodes if re.search(r"Join \[(fips|series_id)", node)]
    assert [join.split()[0] for join in joins] == [kind, kind]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_payload_is_parsed_once_without_shuffle(spark, sample_dir, feed):
    plan = "\n".join(
        describe_executed_operators(
            feed.parse(Inputs(spark, sample_dir)["saved_responses"])
        )
    )
    # Two of a JSON feed's three from_json calls are fallbacks, run only if the first one fails.
    parse_counts = plan.count("from_json("), plan.count("split(replace(payload")
    assert parse_counts == ((3, 0) if feed.name in JSON_LAYOUTS else (0, 1))
    assert f"EqualTo(feed,{feed.name})" in plan
    assert "Exchange" not in plan and not UNSCALABLE_OPERATORS.search(plan)


def test_aqe_can_split_skewed_partitions_of_salted_join(spark, settings_of):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "greatest(id, 59900) AS g", "id"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("g").count(), ["g"], ["id"], salts=2
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings_of(low_skew_thresholds):
        assert any(
            "skew=true" in node for node in describe_executed_operators(joined_df)
        )


def test_state_mart_filters_out_counties_before_aggregating(
    spark, sample_dir, settings_of
):
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        nodes = describe_executed_operators(
            MARTS["state"].build(Inputs(spark, sample_dir))
        )
    for table in ("area_employment", "regional_accounts"):
        nodes_above_scan = reversed(
            nodes[: nodes.index(*find_file_scans(nodes, table))]
        )
        assert "LeftSemi" in next(
            node for node in nodes_above_scan if re.search("Join|Aggregate", node)
        )


@pytest.mark.parametrize(
    "name, never_by",
    [
        ("annual_series_average", "_groupingexpression"),
        ("industry_employment_change", "data_year"),
    ],
)
def test_large_logs_are_not_shuffled_for_intermediate_steps(
    spark, sample_dir, name, never_by
):
    nodes = describe_executed_operators(JOBS[name](spark, sample_dir))
    shuffles = [
        node for node in nodes if node.startswith("Exchange") and "_salt" not in node
    ]
    assert len(shuffles) <= 3 and not any(never_by in node for node in shuffles)


def test_key_audit_shuffles_each_log_once(spark, sample_dir):
    nodes = describe_executed_operators(JOBS["source_key_audit"](spark, sample_dir))
    shuffles = [
        node
        for node in nodes
        if node.startswith("Exchange") and "table_name" not in node
    ]
    assert len(shuffles) == len(LOAD_LOGS)


@pytest.mark.parametrize("log", LOAD_LOGS[:2], ids=lambda log: log.table)
def test_key_audit_partitions_hot_keys_by_fetch_time(spark, sample_dir, log):
    log_df = Inputs(spark, sample_dir)[log.table]
    max_rows_per_key = (
        log_df.groupBy(log.figure[0]).count().agg({"count": "max"}).first()[0]
    )
    profile_df = profile_load_log(log_df, log, limit=max_rows_per_key - 1)
    assert any(
        re.match("Exchange.*fetched_at", node)
        for node in describe_executed_operators(profile_df)
    )
    assert Counter(profile_df.collect()) == Counter(
        profile_load_log(log_df, log).collect()
    )


@pytest.mark.parametrize(
    "name", ["county_district_assignment", "series_request_manifest"]
)
def test_joins_without_hot_keys_are_not_salted(spark, sample_dir, name):
    assert not any(
        "_salt" in node
        for node in describe_executed_operators(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_selective_salted_join_spreads_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(3_000).selectExpr("greatest(id, 2000) AS g", "id")
    lookup_df = spark.range(2_500).selectExpr("id AS g", "-id AS label")
    joined_df = selective_salted_join(
        skewed_df, lookup_df, ["g"], ["id"], skewed_df, how, limit=100
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "g", how).collect()
    )
    partition_counts = Counter(
        joined_df.selectExpr("spark_partition_id()", "label < 0").collect()
    )
    assert max(partition_counts.values()) < 1_000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_unmatched_series_are_filtered_before_shuffle(
    spark, tmp_path, settings_of, threshold
):
    data_dir = write_tables(
        tmp_path,
        counties=[(str(fips), "Elm", "AA") for fips in range(50)],
        series_observations=[
            (f"MHIAA{i}A052NCEN", year_start(2020), 1, fetch_timestamp(1))
            for i in range(1000)
        ],
    )
    with settings_of({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        nodes = get_executed_operators(
            measures.read_county_incomes(Inputs(spark, data_dir), 2010)
        )
    (shuffle,) = (
        node for node in nodes if re.match("Exchange.*obs_date", node.simpleString(99))
    )
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == 50


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 7) AS k")
    keys_df = spark.range(2_000).selectExpr("int(nullif(id, 7)) AS k")
    retained_keys = {
        row.k for row in apply_bloom_filter(df, keys_df, ["k"], 2_000).collect()
    }
    assert (
        retained_keys >= {None, *range(2_000)} - {7} and len(retained_keys) < 2_000 + 60
    )


def test_bucketed_facts_avoid_shuffle_and_are_cached_per_source(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("shirestats.plans.marts.facts.MOST_COUNTIES_PER_BUCKET", 60)
    inputs = Inputs(spark, sample_dir)

    def build_metrics(facts_df):
        panel_df = with_geography(
            build_county_panel(inputs, DEFAULT_SETTINGS, facts_df), inputs
        )
        return with_county_metrics(panel_df, DEFAULT_SETTINGS)

    stored_df = store_county_facts(inputs, output_dir, DEFAULT_SETTINGS)
    nodes = get_executed_operators(build_metrics(stored_df))
    assert any(
        "SelectedBucketsCount: 4 out of 4" in node.simpleString(1_000) for node in nodes
    )
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    assert shuffles and not any(
        "county_facts" in node.treeString() for node in shuffles
    )
    assert_same_rows(build_metrics(stored_df), build_metrics(None))

    updated_df = store_county_facts(
        inputs, output_dir, replace(DEFAULT_SETTINGS, gdp_from=2019)
    )
    assert len(set(updated_df.inputFiles()) - set(stored_df.inputFiles())) == 4


@pytest.mark.parametrize("key", ["obs_date", "geoid"])
def test_conflict_check_on_large_log_adds_no_shuffle(spark, awkward_dir, key):
    inputs = Inputs(spark, awkward_dir).watched_by(ConflictObserver())
    nodes = get_executed_operators(build_county_panel(inputs, DEFAULT_SETTINGS))
    shuffle_outputs = [
        node.output().toString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert sum(key in columns for columns in shuffle_outputs) == 1
