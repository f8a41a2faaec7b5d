"""Monthly archetype transitions. Includes self-transitions; excludes pairs that span a label gap."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    log,
    sqrt,
    transform,
    try_divide,
    when,
)

from foliomill.domain import ACTIVE, ARCHETYPES, CASUAL, CHURNED, HIGH_VALUE
from foliomill.functions.reshape import explode_mappings
from foliomill.operators.lifecycle import with_next_archetype
from foliomill.operators.signals import preceding_rows_frame

# Monthly transition probabilities assumed for planning. Unlisted transitions have probability 0.
ASSUMED_TRANSITION_PROBABILITIES = {
    CASUAL: {CASUAL: 0.97, ACTIVE: 0.02, CHURNED: 0.01},
    ACTIVE: {ACTIVE: 0.94, HIGH_VALUE: 0.05, CHURNED: 0.01},
    HIGH_VALUE: {HIGH_VALUE: 0.99, CHURNED: 0.01},
    CHURNED: {CHURNED: 1.0},
}
Z_SCORE_THRESHOLD = 3


def moves(states: DataFrame) -> DataFrame:
    """Return ``user_id, month, from_state, to_state`` per transition, dated by the later month."""
    return (
        with_next_archetype(states)
        .dropna(subset="next_archetype")
        .select(
            "user_id",
            add_months("month", 1).alias("month"),
            col("archetype").alias("from_state"),
            col("next_archetype").alias("to_state"),
        )
    )


def monthly_move_counts(states: DataFrame) -> DataFrame:
    """Count the observed transitions per month, as ``month, from_state, to_state, n``."""
    return (
        moves(states)
        .groupBy("month", "from_state", "to_state")
        .agg(F.count("*").alias("n"))
    )


def transition_matrix(states: DataFrame) -> DataFrame:
    """Compute the count and probability of all 16 transitions.

    The probability is null when ``from_state`` has no observed transitions.
    """
    counts = moves(states).groupBy("from_state", "to_state").count()
    cells = [
        f"named_struct('from_state', '{source}', 'to_state', '{target}', 'n', "
        f"coalesce(sum(count) FILTER (WHERE from_state = '{source}' AND to_state = '{target}'), 0))"
        for source in ARCHETYPES
        for target in ARCHETYPES
    ]
    matrix = counts.selectExpr(f"array({', '.join(cells)}) AS cells").select(
        inline("cells")
    )
    return matrix.withColumn(
        "probability", try_divide("n", _total_transitions_from_state())
    )


def absorbing_states(states: DataFrame) -> DataFrame:
    """Count transitions and exits per observed source state, flagging those with no exits."""
    exits = count_if(col("to_state") != col("from_state"))
    return (
        moves(states)
        .groupBy(col("from_state").alias("state"))
        .agg(
            F.count("*").alias("transitions"),
            exits.alias("exits"),
            (exits == 0).alias("is_absorbing"),
        )
    )


def check_transition_assumptions(
    matrix: DataFrame,
    assumed: Mapping[str, Mapping[str, float]] = ASSUMED_TRANSITION_PROBABILITIES,
) -> DataFrame:
    """Test each count of ``transition_matrix`` against its assumed probability with a z-score.

    A transition with an assumed probability of 0 or 1 has a null z-score and must match exactly.
    """
    cases = [
        when((col("from_state") == source) & (col("to_state") == target), probability)
        for source, targets in assumed.items()
        for target, probability in targets.items()
    ]
    n = col("n")
    probability = col("assumed")
    expected = col("expected_n")
    within_threshold = F.abs("z_score") <= Z_SCORE_THRESHOLD
    return (
        matrix.select(
            "from_state", "to_state", n, coalesce(*cases, lit(0.0)).alias("assumed")
        )
        .withColumn("expected_n", _total_transitions_from_state() * probability)
        .withColumn(
            "z_score", try_divide(n - expected, sqrt(expected * (1 - probability)))
        )
        .withColumn("consistent", coalesce(within_threshold, n == expected))
    )


def backtest_transitions(states: DataFrame) -> DataFrame:
    """Score each month's transitions against the probabilities estimated from all earlier months.

    Laplace (add-one) smoothing keeps the log loss finite for previously unseen transitions.
    """
    targets = sorted(ARCHETYPES)
    counts = (
        moves(states)
        .groupBy("month", "from_state")
        .agg(*[count_if(col("to_state") == target).alias(target) for target in targets])
    )
    prior_months = preceding_rows_frame(
        Window.partitionBy("from_state").orderBy("month")
    )
    smoothed = array(
        *[coalesce(F.sum(t).over(prior_months), lit(0)) + 1 for t in targets]
    )
    total = aggregate("smoothed", lit(0.0), lambda acc, count: acc + count)
    forecasts = counts.withColumn("smoothed", smoothed).withColumn(
        "forecast", transform("smoothed", lambda count: count / total)
    )

    forecast = col("forecast")
    predicted_index = array_position(forecast, array_max(forecast)) - 1
    outcomes = forecasts.select(
        "month",
        aggregate(forecast, lit(0.0), lambda acc, p: acc + p * p).alias("squares"),
        explode_mappings(
            {"n": col(target), "p": forecast[index], "hit": predicted_index == index}
            for index, target in enumerate(targets)
        ),
    )
    n, p = col("n"), col("p")
    metrics = {
        "accuracy": col("hit").cast("double"),
        "log_loss": -log(p),
        "brier": col("squares") - 2 * p + 1,
    }
    return outcomes.groupBy("month").agg(
        F.sum(n).alias("n_moves"),
        *[
            (F.sum(n * metric) / F.sum(n)).alias(name)
            for name, metric in metrics.items()
        ],
    )


def _total_transitions_from_state() -> Column:
    return F.sum("n").over(Window.partitionBy("from_state"))
