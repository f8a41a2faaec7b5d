"""Gradient-boosted regression trees trained on the predictors and saved as MLlib models."""

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from foliomill.domain import PREDICTORS, BoostingConfig
from foliomill.models.training import training_rows
from foliomill.models.trees import (
    MAX_BINS,
    BatchScorer,
    BinnedTree,
    compute_bin_edges,
    fit_boosted_trees,
    variance,
)
from foliomill.session import run_concurrently
from foliomill.sources import files
from foliomill.sources.rules import is_present_sql
from foliomill.sources.scratch import new_scratch_path, create_small_df

# Sentinel for a missing predictor. It is below every real value, so a split can isolate it.
MISSING_VALUE = -1e30

# Schemas of the tables MLlib uses to persist an ensemble.
TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def predictor_array() -> Column:
    values = (
        f"if({is_present_sql(name, 'double')}, {name}, {MISSING_VALUE})"
        for name in PREDICTORS
    )
    return expr(f"array({', '.join(values)})")


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of the ensemble at ``path``. Leaf nodes have child ids of -1."""
    return spark.read.parquet(files.join(path, "data")).selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction AS value",
        "nodeData.rawCount AS rows",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
    )


class Ensemble(GBTRegressionModel):
    """An MLlib ensemble that lazily fetches its individual trees from the JVM.

    PySpark evaluates cached properties when loading a model, costing about twenty calls per tree.
    ``scorer`` gives the same predictions as ``transform``, which traverses every tree for each row.
    """

    scorer: BatchScorer

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Ensemble":
        model = cls(
            spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel.load(path)
        )
        model._transfer_params_from_java()
        nodes = read_tree_nodes(spark, path).toArrow().to_pylist()
        model.scorer = BatchScorer.from_nodes(
            nodes, model.treeWeights, model.numFeatures
        )
        return model


@dataclass(frozen=True)
class Ensembles:
    """Named tree ensembles that share the same predictors, with their training row counts."""

    models: dict[str, Ensemble]
    n_rows: dict[str, int]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        examples: Mapping[str, DataFrame],
        key: list[str],
        terms: BoostingConfig,
    ) -> "Ensembles":
        """Fit one ensemble to the ``label`` column of each non-empty set of examples.

        Boosting runs a long sequence of short jobs, so all ensembles are trained in the same jobs.
        """
        if (
            min(terms.trees, terms.min_leaf_rows) < 1
            or not 0 < terms.learning_rate <= 1
        ):
            raise ValueError(f"No ensemble can be fitted with {terms}")
        counts = run_concurrently(spark, [rows.count for rows in examples.values()])
        n_rows = {name: n for name, n in zip(examples, counts) if n}
        if not n_rows:
            return cls({}, {})
        prepare_tasks = [
            partial(_prepare_training_data, examples[name], n, key, terms)
            for name, n in n_rows.items()
        ]
        training_dfs, edges = zip(*run_concurrently(spark, prepare_tasks))
        ensembles = fit_boosted_trees(training_dfs, list(n_rows.values()), edges, terms)
        convert_tasks = [
            partial(_to_mllib_model, spark, *fitted, terms)
            for fitted in zip(ensembles, edges)
        ]
        return cls(dict(zip(n_rows, run_concurrently(spark, convert_tasks))), n_rows)

    def predict(self, rows: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Add each named ensemble's prediction as its output column, or null if it wasn't fitted."""
        predictions = dict.fromkeys(output_columns.values(), lit(None).cast("double"))
        for name in output_columns.keys() & self.models.keys():
            predictions[output_columns[name]] = self.models[name].scorer.predict(
                predictor_array()
            )
        return rows.withColumns(predictions)

    def path(self, folder: str, name: str) -> str:
        """Return an ensemble's save path. Names may come from data, so the path uses an index."""
        return files.join(folder, f"ensemble-{list(self.n_rows).index(name)}")

    def save(self, spark: SparkSession, folder: str) -> None:
        writers = {
            name: model.write().overwrite() for name, model in self.models.items()
        }
        run_concurrently(
            spark, [partial(w.save, self.path(folder, n)) for n, w in writers.items()]
        )
        files.write_json(
            spark, files.join(folder, "model.json"), {"n_rows": self.n_rows}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensembles":
        manifest = cls(
            {}, **files.read_required_json(spark, files.join(folder, "model.json"))
        )
        load_tasks = [
            partial(Ensemble.open, spark, manifest.path(folder, n))
            for n in manifest.n_rows
        ]
        return cls(
            dict(zip(manifest.n_rows, run_concurrently(spark, load_tasks))),
            manifest.n_rows,
        )


def _prepare_training_data(
    rows: DataFrame, n_rows: int, key: list[str], terms: BoostingConfig
) -> tuple[DataFrame, list[np.ndarray]]:
    label = col("label").cast("double").alias("label")
    training_df = training_rows(
        rows, n_rows, key, label, predictor_array().alias("features")
    )
    if training_df.filter(is_present_sql("label", "double")).count() < n_rows:
        raise ValueError("Every label must be a finite number")
    return training_df, compute_bin_edges(training_df, n_rows, terms.seed)


def _to_mllib_model(
    spark: SparkSession,
    trees: list[BinnedTree],
    edges: list[np.ndarray],
    terms: BoostingConfig,
) -> Ensemble:
    """Write the trees in MLlib's format and load them, as MLlib has no other way to import trees."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": timestamp_ms,
            "sparkVersion": spark_version,
            "uid": class_name,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    timestamp_ms = time.time_ns() // 1_000_000
    spark_version = spark.version
    tree_params = {
        "impurity": "variance",
        "maxDepth": terms.depth,
        "minInstancesPerNode": terms.min_leaf_rows,
        "maxBins": MAX_BINS,
        "seed": terms.seed,
    }
    boosting_params = tree_params | {
        "maxIter": terms.trees,
        "stepSize": float(terms.learning_rate),
    }
    ensemble_metadata = build_metadata(
        "GBTRegressionModel",
        boosting_params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", tree_params)
    tree_rows = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, edges)
    ]

    folder = new_scratch_path(spark, "ensemble")
    for name, rows, schema, file_format in (
        ("metadata", [(ensemble_metadata,)], "value string", "text"),
        ("treesMetadata", tree_rows, TREE_SCHEMA, "parquet"),
        ("data", node_rows, NODE_SCHEMA, "parquet"),
    ):
        df = create_small_df(spark, rows, schema).coalesce(1)
        df.write.save(files.join(folder, name), file_format)
    return Ensemble.open(spark, folder)


def _to_mllib_nodes(tree: BinnedTree, edges: list[np.ndarray]) -> Iterator[tuple]:
    """Yield a tree's ``nodeData`` rows. MLlib node ids are contiguous, parents before children."""
    mllib_ids = {node: mllib_id for mllib_id, node in enumerate(sorted(tree.moments))}
    for node, mllib_id in mllib_ids.items():
        count, total, _ = moments = tree.moments[node].tolist()
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            predictor, split_bin = tree.splits[node]
            split = predictor, [float(edges[predictor][split_bin])], -1
            split_fields = (
                tree.gains[node],
                mllib_ids[2 * node],
                mllib_ids[2 * node + 1],
                split,
            )
        yield mllib_id, total / count, variance(moments), moments, int(
            count
        ), *split_fields
