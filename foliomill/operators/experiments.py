"""Analysis of the randomized outreach experiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from foliomill.domain import PREDICTORS, USER_MONTH_KEY
from foliomill.functions.bounds import is_finite
from foliomill.functions.dates import truncate_to_month, utc_date
from foliomill.functions.statistics import varies
from foliomill.operators.matrix import attach_labels
from foliomill.operators.ranking import with_ntile
from foliomill.operators.revenue import with_archetype_rollup

CONTROL = "control"


def measured_assignments(interventions: DataFrame) -> DataFrame:
    """Return deduplicated, complete assignments with ``month`` set to the previous full UTC month.

    Features and labels from that month can't have been affected by the intervention.
    """
    previous_month = add_months(truncate_to_month(utc_date("assigned_at")), -1).alias(
        "month"
    )
    return (
        interventions.dropna(subset=["user_id", "intervention_type", "assigned_at"])
        .filter(is_finite(col("outcome")))
        .select(
            "intervention_id", "user_id", previous_month, "intervention_type", "outcome"
        )
        .distinct()
    )


def build_uplift_examples(interventions: DataFrame, features: DataFrame) -> DataFrame:
    """Inner-join measured assignments to the user's features from the previous month."""
    return measured_assignments(interventions).join(features, list(USER_MONTH_KEY))


def intervention_effects(interventions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each treatment's mean outcome minus the control's, per archetype and overall."""
    outcome = col("outcome")
    arm_stats = (
        with_archetype_rollup(
            attach_labels(measured_assignments(interventions), states)
        )
        .groupBy("intervention_type", "archetype")
        .agg(_arm_statistics(outcome, var_samp(outcome)))
    )
    arm, control = col("arm"), col("control")
    return _join_control_arm(arm_stats, "archetype").select(
        "intervention_type",
        "archetype",
        arm["n"].alias("n_treated"),
        zeroifnull(control["n"]).alias("n_control"),
        (arm["mean"] - control["mean"]).alias("effect"),
        sqrt(arm["variance"] / arm["n"] + control["variance"] / control["n"]).alias(
            "std_error"
        ),
    )


def compute_covariate_balance(examples: DataFrame) -> DataFrame:
    """Compute each predictor's pre-assignment standardized mean difference, treatment vs. control.

    Proper randomization keeps it near 0. A magnitude above about 0.1 in a large arm suggests that
    the measured effects may be affected by selection bias.
    """
    value = col("value")
    variance = when(varies(value), var_samp(value)).otherwise(0.0)
    arm_stats = (
        examples.unpivot("intervention_type", list(PREDICTORS), "feature", "value")
        .dropna(subset="value")
        .groupBy("intervention_type", "feature")
        .agg(_arm_statistics(value, variance))
    )
    arm, control = col("arm"), col("control")
    pooled_stddev = sqrt((arm["variance"] + control["variance"]) / 2)
    return _join_control_arm(arm_stats, "feature").select(
        "intervention_type",
        "feature",
        arm["n"].alias("n_treated"),
        zeroifnull(control["n"]).alias("n_control"),
        try_divide(arm["mean"] - control["mean"], pooled_stddev).alias(
            "standardized_difference"
        ),
    )


def build_gain_table(scored_df: DataFrame) -> DataFrame:
    """Compare observed and predicted effects by quintile, ranked from the highest prediction down.

    For each ``treatment``, ``scored_df`` holds its own examples and the control's, with their
    predicted ``cate``.
    """
    ranked_df = with_ntile(
        scored_df, ["treatment"], "cate", ["intervention_id"], 5, "quintile"
    )
    is_treated = col("intervention_type") != CONTROL
    outcome = col("outcome")
    # Clamp to the group's min and max so rounding error can't make equal predictions seem to rise.
    mean_cate = least(greatest(avg("cate"), F.min("cate")), F.max("cate"))
    observed_effect = avg(when(is_treated, outcome)) - avg(when(~is_treated, outcome))
    gain_table = ranked_df.groupBy("treatment", "quintile").agg(
        count("*").alias("n"),
        count_if(is_treated).alias("n_treated"),
        mean_cate.alias("predicted_effect"),
        observed_effect.alias("observed_effect"),
    )
    return gain_table.withColumnRenamed("treatment", "intervention_type")


def _arm_statistics(value: Column, variance: Column) -> Column:
    moments = (
        count("*").alias("n"),
        avg(value).alias("mean"),
        variance.alias("variance"),
    )
    return struct(*moments).alias("arm")


def _join_control_arm(arm_stats: DataFrame, stratum: str) -> DataFrame:
    """Return the treatment rows, with their stratum's control ``arm`` struct added as ``control``."""
    is_control = col("intervention_type") == CONTROL
    control = F.max(when(is_control, col("arm"))).over(Window.partitionBy(stratum))
    return arm_stats.withColumn("control", control).filter(~is_control)
