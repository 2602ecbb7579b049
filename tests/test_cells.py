"""Test that shared models trained on aggregated cells match Spark ML models trained on raw rows."""

from dataclasses import asdict
from datetime import date
from unittest.mock import Mock
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from panelcast.domain import FEATURES
from panelcast.models import cell_trees, cells, validation
from panelcast.models.boosting import TreeSettings, fit, holdout_score, staged_scores
from panelcast.models.training import TrainingSet, with_feature_vector
from panelcast.operators.features import with_brand_features, with_calendar_features
from panelcast.sources.folders import materialize

FEATURE_SUBSET = ["brand", "dow", "sale_quantity"]
SMALL_TREE_SETTINGS = TreeSettings(trees=3)
CUTOFF = date(2015, 1, 10)


@pytest.fixture(scope="module")
def rows(spark, source):
    """Build two weeks of synthetic office data with more distinct sales values than bins."""
    df = spark.range(14000).selectExpr(
        "int(id % 10) + 1 AS brand",
        "date_add(DATE '2015-01-01', int(id DIV 10 % 14)) AS date_t",
        "1 AS dow_diff",
        "double(pmod(hash(id DIV 10), 900)) AS sale_quantity",
        "brand * sale_quantity / 30 + 20 * weekday(date_t) + pmod(hash(id), 40) AS cnt",
    )
    return materialize(
        with_brand_features(with_calendar_features(df, source()("work_calendar")))
    )


@pytest.fixture
def summed(monkeypatch):
    """Return a list that records each aggregation of rows into cells."""
    calls = []
    original_sum_blocks = cells.Cells._sum_blocks

    def spy_sum_blocks(self, thresholds):
        calls.append(self)
        return original_sum_blocks(self, thresholds)

    monkeypatch.setattr(cells.Cells, "_sum_blocks", spy_sum_blocks)
    return calls


def test_trees_match_spark_ml(rows):
    train = TrainingSet(rows, FEATURE_SUBSET, slots_per_block=6000)
    estimator = GBTRegressor(
        featuresCol="vector", labelCol="cnt", maxBins=cells.MAX_BINS
    )
    reference_model = estimator.setParams(maxDepth=3, maxIter=3, stepSize=0.2).fit(
        with_feature_vector(rows, FEATURE_SUBSET)
    )
    model = fit(train, SMALL_TREE_SETTINGS)
    predictions_pdf = (
        reference_model.transform(
            with_feature_vector(model.predict(rows), FEATURE_SUBSET)
        )
        .drop("vector")
        .toPandas()
    )
    assert train.cells.tasks > 1
    assert list(predictions_pdf.cnt_p) == pytest.approx(
        list(predictions_pdf.prediction), rel=1e-9
    )
    importances = model.trees.featureImportances.toArray()
    assert importances == pytest.approx(
        reference_model.featureImportances.toArray(), rel=1e-9
    )
    expected_mse = ((predictions_pdf.cnt - predictions_pdf.prediction) ** 2).mean()
    assert holdout_score(train, train, SMALL_TREE_SETTINGS).mse == pytest.approx(
        expected_mse, rel=1e-9
    )


def test_more_offices_in_same_bins_do_not_increase_task_count(spark, rows):
    base_train = TrainingSet(rows, FEATURE_SUBSET, slots_per_block=6000)
    replicated_train = TrainingSet(
        rows.crossJoin(spark.range(8)), FEATURE_SUBSET, slots_per_block=6000
    )
    assert base_train.cells.tasks == replicated_train.cells.tasks
    base_score, replicated_score = (
        holdout_score(train, train, SMALL_TREE_SETTINGS)
        for train in (base_train, replicated_train)
    )
    assert (replicated_score.rows, replicated_score.mse) == (
        8 * base_score.rows,
        pytest.approx(base_score.mse),
    )


def test_bins_stay_balanced_when_cardinality_exceeds_collect_limit(spark, monkeypatch):
    monkeypatch.setattr(cells, "_MAX_RUNS", 3840)
    df = spark.range(38400).selectExpr("id * id AS a", "id % 2 AS b", "0 AS cnt")
    high_cardinality_thresholds, binary_thresholds = TrainingSet(
        df, ["a", "b"]
    ).cells.thresholds
    assert set(
        np.bincount(np.searchsorted(high_cardinality_thresholds, np.arange(38400) ** 2))
    ) == {100}
    assert list(binary_thresholds) == [0.5]


def test_multi_block_fit_matches_single_block_over_many_iterations(rows, monkeypatch):
    monkeypatch.setattr(cells, "_LINEAGE", 2)
    single_block_mse, multi_block_mse = (
        [stage.mse for stage in staged_scores(train, train, TreeSettings(2, 18))]
        for train in (
            TrainingSet(rows, FEATURE_SUBSET),
            TrainingSet(rows, FEATURE_SUBSET, slots_per_block=9000),
        )
    )
    assert multi_block_mse == pytest.approx(single_block_mse, rel=1e-9)


def test_ablations_reuse_train_and_holdout_cells(rows, summed):
    assert (
        validation.ablate_features(
            rows, cutoff=CUTOFF, settings=SMALL_TREE_SETTINGS
        ).count()
        == 4
    )
    assert len(summed) == 2


def test_forward_selection_reuses_train_and_holdout_cells(rows, summed):
    selected, _ = validation.select_forward(
        rows, ["brand"], FEATURE_SUBSET[::-1], CUTOFF, SMALL_TREE_SETTINGS
    )
    assert selected == ["brand", "sale_quantity", "dow"] and len(summed) == 2


def test_small_brand_group_uses_fewer_tasks(rows):
    train = TrainingSet(rows, list(FEATURES), slots_per_block=9000)
    assert train.where(rows.brand == 5).cells.tasks < train.cells.tasks


def test_single_block_job_count_does_not_grow_with_tree_count(spark, rows):
    train = TrainingSet.of(rows, FEATURE_SUBSET)
    sc = spark.sparkContext
    job_group = uuid4().hex
    holdout_score(train, train, SMALL_TREE_SETTINGS)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        score = holdout_score(train, train, TreeSettings(5, 100, 0.1, 0.7, 0.65))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert score.r2 > 0.9 and len(sc.statusTracker().getJobIdsForGroup(job_group)) < 10


def count_spark_jobs(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_multi_block_job_count_does_not_grow_with_tree_count(spark, rows):
    train = TrainingSet(rows, FEATURE_SUBSET, slots_per_block=9000)
    holdout_score(train, train, SMALL_TREE_SETTINGS)
    assert train.cells.tasks > 1
    assert (
        count_spark_jobs(spark, lambda: holdout_score(train, train, TreeSettings()))
        < 10
    )


def test_distributed_fit_matches_single_task_fit_with_subsampling(rows, monkeypatch):
    train = TrainingSet(rows, FEATURE_SUBSET, slots_per_block=9000)
    settings = TreeSettings(2, 10, 0.3, 0.7)
    single_task_mse = [stage.mse for stage in staged_scores(train, train, settings)]
    monkeypatch.setattr(cells, "_LINEAGE", 2)
    monkeypatch.setattr(cells, "_SLOTS_PER_FIT", 9000)
    assert train.cells.tasks_per_fit == train.cells.tasks > 1
    assert [
        stage.mse for stage in staged_scores(train, train, settings)
    ] == single_task_mse


def test_scoring_another_depth_does_not_rescan_input(spark, rows):
    train = TrainingSet.of(rows.where("brand IN (4, 10)"), FEATURE_SUBSET)
    holdout_score(train, train, SMALL_TREE_SETTINGS)
    assert (
        count_spark_jobs(spark, lambda: holdout_score(train, train, TreeSettings(4, 3)))
        <= 2
    )


def test_brands_and_dates_are_aggregated_before_exploding_features(rows):
    grouped_cells = TrainingSet(rows, list(FEATURES)).cells
    assert (
        grouped_cells._values("brand").count(),
        grouped_cells._values("calendar").count(),
    ) == (10 * 6, 14 * 11)
    column_mapping = {name: f"plain_{name}" for name in FEATURES}
    ungrouped_cells = TrainingSet(
        rows.withColumnsRenamed(column_mapping), list(column_mapping.values())
    ).cells
    assert [*map(list, grouped_cells.thresholds)] == [
        *map(list, ungrouped_cells.thresholds)
    ]


def test_cells_are_sampled_once_per_tree(monkeypatch):
    counts = np.ones((2, 50), int)
    values = [np.arange(2.0), np.arange(50.0)]
    sums = np.random.default_rng(1).normal(size=counts.shape)
    thresholds = [feature_values[:-1] for feature_values in values]
    sums_of_squares = (sums**2).sum(axis=0)
    block = cell_trees.build_block(
        0, values, [False, True], thresholds, counts, sums, sums_of_squares
    )
    monkeypatch.setattr(
        cell_trees, "_drawn", sample_spy := Mock(wraps=cell_trees._drawn)
    )
    options = asdict(TreeSettings(5, 3, 0.1, 0.7))
    assert (
        len(cell_trees.boost_blocks([block], [2, 50], [0, 1], options))
        == sample_spy.call_count
        == 3
    )
