"""Per-predictor Shapley attributions for gradient-boosted forecasts."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from foliomill.domain import PREDICTORS, USER_MONTH_KEY
from foliomill.models.boosting import Ensembles, predictor_array, read_tree_nodes
from foliomill.models.revenue import RevenueModel
from foliomill.models.shapley import Tree, compute_shapley_values
from foliomill.sources.scratch import lookup_table, materialize

ROWS_PER_TASK = 250_000


def read_trees(
    spark: SparkSession, ensembles: Ensembles, folder: str, name: str
) -> list[Tree]:
    """Read one ensemble's trees from the MLlib node table saved in ``folder``."""
    nodes_by_tree = defaultdict(dict)
    for node in read_tree_nodes(spark, ensembles.path(folder, name)).collect():
        nodes_by_tree[node.tree][node.id] = node
    weights = ensembles.models[name].treeWeights
    return [
        Tree.from_nodes(nodes_by_tree[tree_id], weight)
        for tree_id, weight in enumerate(weights)
    ]


def explain_revenue(model: RevenueModel, folder: str, features: DataFrame) -> DataFrame:
    """Compute attributions for the model saved in ``folder``.

    Returns one row per feature row, ``horizon`` and predictor. ``shapley_value`` is exact and on
    the log scale used by the trees. ``contribution`` is its monetary equivalent: the difference
    between the row's ``prediction`` and ``base_value`` (the forecast for a typical account),
    allocated in proportion to the Shapley values.
    """
    spark = features.sparkSession
    explanations = []
    for horizon in model.ensembles.models:
        trees = read_trees(spark, model.ensembles, folder, horizon)
        expected_output = lit(sum(tree.expected_value for tree in trees))
        explanations.append(
            struct(
                lit(int(horizon)).alias("horizon"),
                model.forecast(horizon, expected_output).alias("base_value"),
                col(f"predicted_{horizon}").alias("prediction"),
                compute_shapley_values(trees, predictor_array(), len(PREDICTORS)).alias(
                    "shares"
                ),
            )
        )
    horizons = array(*explanations).cast(
        "array<struct<horizon: int, base_value: double, prediction: double, shares: array<double>>>"
    )
    # Attribution is expensive relative to row size, so use at least one partition per core.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, features.count() // ROWS_PER_TASK
    )
    explained = materialize(
        model.predict(features.repartition(n_partitions, *USER_MONTH_KEY)).select(
            *USER_MONTH_KEY,
            array(*PREDICTORS).alias("values"),
            horizons.alias("horizons"),
        )
    )

    prediction_delta = col("prediction") - col("base_value")
    shapley_sum = aggregate("shares", lit(0.0), lambda acc, x: acc + x)
    position = col("position")
    return (
        explained.select("*", inline("horizons"))
        .withColumn(
            "money_per_unit", zeroifnull(try_divide(prediction_delta, shapley_sum))
        )
        .select("*", posexplode("shares").alias("position", "shapley_value"))
        .select(
            *USER_MONTH_KEY,
            "horizon",
            lit(list(PREDICTORS))[position].alias("feature"),
            col("values")[position].alias("value"),
            "shapley_value",
            (col("shapley_value") * col("money_per_unit")).alias("contribution"),
            "base_value",
            "prediction",
        )
    )


def with_importance(contributions: DataFrame) -> DataFrame:
    """Add each predictor's mean absolute Shapley value per horizon and its rank (1 is highest)."""
    importance_window = Window.partitionBy("horizon").orderBy(
        desc("importance"), "feature"
    )
    ranking = (
        contributions.groupBy("horizon", "feature")
        .agg(avg(F.abs("shapley_value")).alias("importance"))
        .withColumn("importance_rank", row_number().over(importance_window))
    )
    ranked = contributions.join(lookup_table(ranking), ["horizon", "feature"])
    return ranked.select(*contributions.columns, "importance", "importance_rank")
