"""T-learner uplift modeling: one outcome model per intervention type, compared with the control."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, inline_outer, lit, struct, when

from foliomill.domain import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from foliomill.models.boosting import Ensembles
from foliomill.operators.experiments import CONTROL, build_gain_table
from foliomill.sources.scratch import materialize

MIN_EXAMPLES = 20
# Each type needs its own ensemble. More than this suggests a corrupt log, not a real experiment.
MAX_TREATMENTS = 100


def fit_uplift(
    examples: DataFrame, terms: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> Ensembles:
    """Fit a model per intervention type with enough examples, or none if the control has too few."""
    intervention_type = col("intervention_type")
    frequent_types = (
        examples.groupBy(intervention_type).count().filter(col("count") >= MIN_EXAMPLES)
    )
    arms = sorted(
        row.intervention_type for row in frequent_types.take(MAX_TREATMENTS + 1)
    )
    if len(arms) > MAX_TREATMENTS:
        raise ValueError(
            f"The log has more than {MAX_TREATMENTS} intervention types to fit"
        )
    labeled_df = examples.withColumnRenamed("outcome", "label")
    examples_by_arm = {
        arm: labeled_df.filter(intervention_type == arm)
        for arm in arms
        if CONTROL in arms
    }
    return Ensembles.fit(
        examples.sparkSession, examples_by_arm, ["intervention_id"], terms
    )


def predict_uplift(models: Ensembles, rows: DataFrame) -> DataFrame:
    """Predict both outcomes and their difference for each input row and fitted ``treatment``."""
    # With a plain inline, Spark would evaluate every model again to check for an empty array.
    effects_df = _with_treatment_effects(models, rows).select(
        "*", inline_outer("effects")
    )
    return effects_df.drop("effects").filter(col("treatment").isNotNull())


def recommend_interventions(
    models: Ensembles, rows: DataFrame, eligible: Collection[str] = ()
) -> DataFrame:
    """Add ``best_intervention`` and ``expected_uplift``, using the control if no uplift is positive.

    All fitted treatments are candidates unless ``eligible`` restricts them, for example to exclude
    a misspelled type that appears in the log often enough to have a model.
    """
    candidate_names = {CONTROL, *(eligible or models.models)}
    candidate_models = {
        name: model for name, model in models.models.items() if name in candidate_names
    }
    best_effect = array_max("effects")
    has_uplift = best_effect["cate"] > 0
    return _with_treatment_effects(
        replace(models, models=candidate_models), rows
    ).select(
        *rows.columns,
        when(has_uplift, best_effect["treatment"])
        .otherwise(CONTROL)
        .alias("best_intervention"),
        when(has_uplift, best_effect["cate"]).otherwise(0.0).alias("expected_uplift"),
    )


def evaluate_uplift(models: Ensembles, held_out: DataFrame) -> DataFrame:
    """Build each treatment's gain table from its own and the control's held-out examples."""
    intervention_type = col("intervention_type")
    scored_df = (
        predict_uplift(models, held_out)
        .filter(
            (intervention_type == col("treatment")) | (intervention_type == CONTROL)
        )
        .select("treatment", "cate", "intervention_id", intervention_type, "outcome")
    )
    return build_gain_table(materialize(scored_df))


def _with_treatment_effects(models: Ensembles, rows: DataFrame) -> DataFrame:
    """Add ``control_outcome`` and an ``effects`` array of ``cate, treatment, treated_outcome``.

    ``cate`` is the first struct field, so the array's maximum is the best treatment.
    """
    treatments = [name for name in models.models if name != CONTROL]
    outcome_columns = {name: f"outcome_{i}" for i, name in enumerate(treatments)}
    effects = [
        struct(
            (col(column) - col("control_outcome")).alias("cate"),
            lit(name).alias("treatment"),
            col(column).alias("treated_outcome"),
        )
        for name, column in outcome_columns.items()
    ]
    array_type = (
        "array<struct<cate: double, treatment: string, treated_outcome: double>>"
    )
    return (
        models.predict(rows, {CONTROL: "control_outcome", **outcome_columns})
        .withColumn("effects", array(*effects).cast(array_type))
        .drop(*outcome_columns.values())
    )
