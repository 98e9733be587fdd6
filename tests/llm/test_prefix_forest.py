import numpy as np
import pyarrow as pa
import pytest

from shirestats.llm import prefix_forest
from shirestats.llm.prefix_forest import (
    ForestConfig,
    PrefixForest,
    find_nearest_neighbours,
)
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    "spread_of_lengths, values_per_task",
    [(0, 16_000), (0.7, 16_000), (0, 4_000), (0.7, 4_000)],
    ids=["equal lengths", "unequal lengths", "equal, two waves", "unequal, two waves"],
)
def test_recall_against_brute_force_over_many_shards(
    spark, spread_of_lengths, values_per_task
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 24))
    scales = rng.lognormal(0, spread_of_lengths, 3_000) / np.linalg.norm(points, axis=1)
    points = (points * scales[:, None]).astype(np.float32).astype(float)
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    config = ForestConfig(n_trees=32, values_per_task=values_per_task)
    neighbours_pdf = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, config
    ).toPandas()

    hits = 0
    for query_id, rows in neighbours_pdf.sort_values("rank").groupby("query_id"):
        exact_scores = points @ points[query_id]
        exact_scores[query_id] = -np.inf
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            exact_scores[rows.vec_id], rel=1e-12
        )
        hits += np.isin(rows.vec_id, np.argsort(-exact_scores)[:10]).sum()
    assert hits / 6_000 >= 0.9


def test_search_visits_few_rows_on_clustered_data():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = PrefixForest(points, ForestConfig())
    visited = set()
    original_ascend = forest._ascend
    forest._ascend = lambda probes: (
        (d, visited.update(rows) or rows) for d, rows in original_ascend(probes)
    )
    ((rows, _),) = forest.search(points[:1], np.array([0]), 10)
    assert set(rows) < set(range(1, 50)) and len(visited) < 200


def test_score_threshold_stops_search_early_and_keeps_qualifying_rows():
    points = np.random.default_rng(2).normal(size=(10_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = PrefixForest(points, ForestConfig())
    visited = set()
    original_ascend = forest._ascend
    forest._ascend = lambda probes: (
        (d, visited.update(rows) or rows) for d, rows in original_ascend(probes)
    )
    ((rows, _),) = forest.search(points[7:8], np.array([-1]), 10, floors=[0.9])
    assert rows.tolist() == [7] and len(visited) < 200


def test_forest_is_built_once_and_high_norm_outlier_does_not_widen_search(monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (5_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[-1] = 10 * points[0]

    def make_batch(ids: np.ndarray, is_query: bool) -> pa.RecordBatch:
        norms = np.linalg.norm(points[ids], axis=1)
        columns = {"vec_id": ids, "embedding": list(points[ids]), "length": norms}
        constants = {"width": 32, "asks": is_query, "floor": -np.inf}
        columns |= {name: np.full(len(ids), value) for name, value in constants.items()}
        return pa.record_batch(columns | {"band": np.rint(2 * np.log2(norms))})

    forest_sizes = []
    visited = set()
    original_init = PrefixForest.__init__
    original_ascend = PrefixForest._ascend
    monkeypatch.setattr(
        PrefixForest,
        "__init__",
        lambda self, *args: forest_sizes.append(len(args[0]))
        or original_init(self, *args),
    )
    monkeypatch.setattr(
        PrefixForest,
        "_ascend",
        lambda *args: ((d, visited.update(r) or r) for d, r in original_ascend(*args)),
    )
    batches = [
        make_batch(np.arange(5_000), False),
        *(make_batch(np.array([i]), True) for i in range(3)),
    ]
    results = list(prefix_forest._search_shard(batches, 10, ForestConfig()))
    assert forest_sizes == [1, 4_999] and len(visited) < 300
    assert [batch["vec_id"][0].as_py() for batch in results] == [4_999] * 3


def test_shards_below_query_score_threshold_are_pruned(spark):
    rows = [(i, [(8.0, 1.0, 0.125)[i % 3]]) for i in range(60)]
    vectors_df = prefix_forest._prepare_vectors(table(spark, rows, SCHEMA))
    layout = prefix_forest._ShardLayout(
        vectors_df, ForestConfig(n_trees=1, values_per_task=10)
    )
    query_rows = [(threshold, 2.0) for threshold in (None, -1.0, 0.25, 2.0, 16.0, 40.0)]
    queries_df = spark.createDataFrame(query_rows, "floor double, length double")
    last_shards = [
        shard for (shard,) in queries_df.selectExpr(layout.last_shard()).collect()
    ]
    assert last_shards == [5, 5, 5, 3, 1, None]


def test_query_batching_does_not_change_results(spark):
    points = np.random.default_rng(4).normal(size=(300, 8))
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    unbatched, batched = (
        sorted(find_nearest_neighbours(vectors_df, vectors_df, 3, config).collect())
        for config in (ForestConfig(), ForestConfig(queries_per_task=110))
    )
    assert len(unbatched) == 900 and batched == unbatched


def test_handles_ties_duplicates_mixed_dimensions_and_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (5, [2.0, 1.0]), (4, [-3.0, 0.0])] + [
        (3, [2.0, -1.0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        (6, [1.0]),
        (7, [-2.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 6"), k=20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 4, -3),
        (7, 1, 6, -2),
    ]


@pytest.mark.parametrize(
    "values_per_task", [20_000, 1_000], ids=["one wave", "three waves"]
)
def test_identical_vectors_break_ties_by_smallest_id(spark, values_per_task):
    vectors_df = table(spark, [(i, [0.1, 0.7, -0.3]) for i in range(1_000)], SCHEMA)
    config = ForestConfig(values_per_task=values_per_task)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), 4, config
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df, 3).collect() == []
