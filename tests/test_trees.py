"""Tests that gradient boosting with shared data passes matches MLlib in far fewer Spark jobs."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)

from foliomill.domain import PREDICTORS, BoostingConfig
from foliomill.models import trees
from foliomill.models.boosting import Ensembles, predictor_array
from tests.compare import as_pandas

BOOSTING_TERMS = BoostingConfig(trees=6, learning_rate=0.2)


def make_examples(spark, n_rows: int, seed: int = 0):
    """Generate noisy labels with one low-cardinality, one often-null and one constant predictor."""
    exprs = [f"rand({100 * seed + i})" for i in range(len(PREDICTORS))]
    exprs[1:4] = "double(id % 3)", f"if(id % 4 = 0, NULL, {exprs[2]})", "7D"
    first, second, third = PREDICTORS[:3]
    return (
        spark.range(0, n_rows, 1, 1)
        .selectExpr(
            "id", *[f"{expr} AS {name}" for expr, name in zip(exprs, PREDICTORS)]
        )
        .selectExpr(
            "*",
            f"{first} * {second} + coalesce({third}, 2) + randn({seed - 1}) AS label",
        )
    )


def with_feature_vector(df):
    return df.withColumn("features", array_to_vector(predictor_array()))


def collect_predictions(ensembles: Ensembles, name: str, df) -> np.ndarray:
    return (
        as_pandas(ensembles.predict(df, {name: "output"}))
        .sort_values("id")
        .output.to_numpy()
    )


@pytest.mark.parametrize("terms", [BOOSTING_TERMS, replace(BOOSTING_TERMS, leaves=1)])
def test_predictions_match_mllib(spark, terms):
    datasets = {
        str(n): make_examples(spark, n, seed) for seed, n in enumerate((1, 50, 3_000))
    }
    ensembles = Ensembles.fit(spark, datasets, ["id"], terms)
    test_df = make_examples(spark, 500, 9)
    estimator = GBTRegressor(
        maxIter=terms.trees,
        stepSize=terms.learning_rate,
        maxDepth=terms.depth,
        minInstancesPerNode=terms.min_leaf_rows,
        maxBins=trees.MAX_BINS,
    )
    for name, train_df in datasets.items():
        model = estimator.fit(with_feature_vector(train_df))
        expected = as_pandas(
            model.transform(with_feature_vector(test_df)).select("prediction")
        ).prediction
        np.testing.assert_allclose(
            collect_predictions(ensembles, name, test_df), expected, atol=1e-12
        )


def test_extra_tree_adds_at_most_one_job_per_level_across_ensembles(spark):
    datasets = {str(seed): make_examples(spark, 500, seed) for seed in range(3)}
    sc = spark.sparkContext

    def count_jobs(n_trees: int) -> int:
        job_group = f"boosting {n_trees} trees"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            Ensembles.fit(
                spark, datasets, ["id"], replace(BOOSTING_TERMS, trees=n_trees)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(7) - count_jobs(1) <= 6 * BOOSTING_TERMS.depth


def count_fit_jobs(spark, datasets: dict, n_trees: int) -> int:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        ensembles = Ensembles.fit(
            spark, datasets, ["id"], replace(BOOSTING_TERMS, trees=n_trees)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [model.getNumTrees for model in ensembles.models.values()] == [
        n_trees
    ] * len(datasets)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_single_partition_ensembles_fit_four_trees_per_job(spark):
    datasets = {str(seed): make_examples(spark, 500, seed) for seed in range(2)}
    assert count_fit_jobs(spark, datasets, 9) - count_fit_jobs(spark, datasets, 1) == 2


def test_large_ensemble_is_partitioned_and_shares_data_passes(spark):
    datasets = {
        "large": make_examples(spark, 2 * trees.MIN_ROWS_PER_TASK),
        "small": make_examples(spark, 500, 1),
    }
    assert (
        count_fit_jobs(spark, datasets, 3) - count_fit_jobs(spark, datasets, 1)
        == 2 * BOOSTING_TERMS.depth
    )


def test_partitioning_histogram_subtraction_and_checkpointing_preserve_predictions(
    spark, monkeypatch
):
    datasets = {
        "large": make_examples(spark, 45_000),
        "small": make_examples(spark, 2_000, 1),
    }
    monkeypatch.setattr(trees, "MIN_ROWS_TO_SUBTRACT", 10**9)
    baseline = Ensembles.fit(spark, datasets, ["id"], BOOSTING_TERMS)
    monkeypatch.setattr(trees, "MIN_ROWS_TO_SUBTRACT", 1)
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(trees, "ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr(trees, "MAX_FAN_IN", 3)
    monkeypatch.setattr(trees, "TREES_PER_CHECKPOINT", trees.CACHE_INTERVAL)
    distributed = Ensembles.fit(spark, datasets, ["id"], BOOSTING_TERMS)
    test_df = make_examples(spark, 500, 9)
    for name in datasets:
        expected = collect_predictions(baseline, name, test_df)
        np.testing.assert_allclose(
            collect_predictions(distributed, name, test_df), expected, atol=1e-9
        )


def test_individual_trees_are_loaded_lazily(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(DecisionTreeRegressionModel, "__init__", None)
        ensembles = Ensembles.fit(
            spark, {"one": make_examples(spark, 50)}, ["id"], BOOSTING_TERMS
        )
        ensembles.save(spark, str(tmp_path))
        model = Ensembles.load(spark, str(tmp_path)).models["one"]
    assert len(model.trees) == model.getMaxIter() == BOOSTING_TERMS.trees


def test_vectorized_scoring_matches_saved_mllib_model(spark, tmp_path, capsys):
    ensembles = Ensembles.fit(
        spark, {"one": make_examples(spark, 900)}, ["id"], BOOSTING_TERMS
    )
    ensembles.save(spark, str(tmp_path))
    boundary_df = make_examples(spark, 500, 9).replace(
        {1.0: 0.5, 2.0: 1.5}, subset=PREDICTORS[1]
    )
    mllib_model = GBTRegressionModel.load(ensembles.path(str(tmp_path), "one"))
    expected = as_pandas(
        mllib_model.transform(with_feature_vector(boundary_df)).select("prediction")
    )
    actual = collect_predictions(ensembles, "one", boundary_df)
    np.testing.assert_allclose(actual, expected.prediction, atol=1e-12)
    ensembles.predict(boundary_df, {"one": "output"}).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out


def test_fit_rejects_null_label(spark):
    train_df = (
        make_examples(spark, 50)
        .drop("label")
        .selectExpr("*", "if(id = 3, NULL, 1D) AS label")
    )
    with pytest.raises(ValueError, match="finite"):
        Ensembles.fit(spark, {"one": train_df}, ["id"], BOOSTING_TERMS)
