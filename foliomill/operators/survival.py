"""Non-parametric survival analysis of time to churn or upgrade.

Users are first aggregated to counts per group and duration. The curves are window functions over
those counts, so they process only a few rows per calendar month regardless of the number of users.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    product,
    sequence,
    sqrt,
    try_divide,
    when,
)

from foliomill.domain import (
    CHURNED,
    ALL_USERS_LABEL,
    HIGH_VALUE,
    NON_CHURNED_ARCHETYPES,
)
from foliomill.functions.dates import calendar_months_between
from foliomill.functions.reshape import explode_mappings
from foliomill.operators.ranking import with_running_total
from foliomill.operators.signals import preceding_rows_frame, cumulative_frame
from foliomill.sources.scratch import lookup_table, materialize, create_small_df

# Labels are monthly, so each horizon in days maps to a whole number of months.
RISK_HORIZONS = {"risk_30": 1, "risk_90": 3}

# Round scores to this many decimals so that ties don't depend on floating-point summation order.
SCORE_DECIMALS = 9


def compute_time_to_event(states: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Compute the months from each user's first label to their first label in ``outcomes``.

    Users with no event are censored at their last label, with a null ``outcome``. Users whose first
    label is already in ``outcomes`` are excluded. Months without a label count as survived.
    """
    outcome_month = when(col("archetype").isin(*outcomes), col("month"))
    users = states.groupBy("user_id").agg(
        F.min("month").alias("entry_month"),
        min_by("archetype", "month").alias("entry_archetype"),
        coalesce(F.min(outcome_month), F.max("month")).alias("end_month"),
        min_by("archetype", outcome_month).alias("outcome"),
    )
    at_risk = users.filter(~col("entry_archetype").isin(*outcomes))
    return at_risk.withColumn(
        "duration_months", calendar_months_between("end_month", "entry_month")
    )


def churn_durations(states: DataFrame) -> DataFrame:
    """Build the survival table: each user's observed duration and ``churned`` event flag."""
    users = compute_time_to_event(states, [CHURNED])
    return users.withColumn("churned", col("outcome").isNotNull()).drop("outcome")


def kaplan_meier(durations: DataFrame) -> DataFrame:
    """Estimate survival curves with Greenwood's standard error, per entry archetype and overall."""
    life_table = (
        durations.withColumn(
            "stratum", explode(array("entry_archetype", lit(ALL_USERS_LABEL)))
        )
        .groupBy("stratum", "duration_months")
        .agg(count("*").alias("users"), count_if("churned").alias("churns"))
        .withColumn("at_risk", _at_risk_count("users", "stratum"))
    )
    churns = col("churns")
    at_risk = col("at_risk").cast("double")
    cumulative_window = cumulative_frame(_duration_window("stratum"))
    survival = product(1 - churns / at_risk).over(cumulative_window)
    greenwood_sum = F.sum(try_divide(churns, at_risk * (at_risk - churns))).over(
        cumulative_window
    )
    return life_table.select(
        "stratum",
        "duration_months",
        "at_risk",
        "churns",
        (col("users") - churns).alias("censored"),
        survival.alias("survival"),
        when(survival > 0, survival * sqrt(greenwood_sum)).alias("std_error"),
    )


def churn_risk(durations: DataFrame) -> DataFrame:
    """Estimate each non-churned user's churn risk per horizon from their entry archetype's curve.

    Past the end of a curve, the hazard is extrapolated as that archetype's churns per month of
    exposure.
    """
    durations = materialize(durations)
    duration = col("duration_months")
    churns = col("churns")
    stratum_window = Window.partitionBy("stratum")
    exposure = F.sum(duration * (churns + col("censored"))).over(stratum_window)
    tail_hazard = coalesce(
        try_divide(F.sum(churns).over(stratum_window), exposure), lit(0.0)
    )

    def churn_probability(months: int) -> Column:
        horizon_window = _duration_window("stratum").rangeBetween(1, months)
        curve_survival = coalesce(
            product(1 - churns / col("at_risk")).over(horizon_window), lit(1.0)
        )
        months_past_curve = greatest(
            duration + months - F.max(duration).over(stratum_window), lit(0)
        )
        return 1 - curve_survival * F.pow(1 - tail_hazard, months_past_curve)

    risks = kaplan_meier(durations).select(
        col("stratum").alias("entry_archetype"),
        duration,
        *[
            churn_probability(months).alias(name)
            for name, months in RISK_HORIZONS.items()
        ],
    )
    return (
        durations.filter(~col("churned"))
        .join(lookup_table(risks), ["entry_archetype", "duration_months"])
        .select("user_id", "entry_archetype", "duration_months", *RISK_HORIZONS)
    )


def high_value_incidence(states: DataFrame) -> DataFrame:
    """Estimate Aalen-Johansen cumulative incidence of high-value upgrade and churn as competing risks."""
    life_table = (
        compute_time_to_event(states, [HIGH_VALUE, CHURNED])
        .groupBy("entry_archetype", "duration_months")
        .agg(
            count("*").alias("users"),
            count_if(col("outcome") == HIGH_VALUE).alias("upgrades"),
            count_if(col("outcome") == CHURNED).alias("churns"),
        )
        .withColumn("at_risk", _at_risk_count("users", "entry_archetype"))
    )
    upgrades = col("upgrades")
    churns = col("churns")
    at_risk = col("at_risk")
    window = _duration_window("entry_archetype")
    event_free_survival = product(1 - (upgrades + churns) / at_risk).over(
        preceding_rows_frame(window)
    )

    def cumulative_incidence(events: Column) -> Column:
        return F.sum(col("undecided") * events / at_risk).over(cumulative_frame(window))

    return life_table.withColumn(
        "undecided", coalesce(event_free_survival, lit(1.0))
    ).select(
        "entry_archetype",
        "duration_months",
        "at_risk",
        "upgrades",
        "churns",
        cumulative_incidence(upgrades).alias("upgrade_incidence"),
        cumulative_incidence(churns).alias("churn_incidence"),
    )


def log_rank_test(durations: DataFrame) -> DataFrame:
    """Run pairwise log-rank tests of time to churn between the entry archetypes in the data."""
    pair_key = ("archetype_a", "archetype_b")
    comparisons = explode_mappings(
        dict(zip(pair_key, pair))
        for pair in combinations(sorted(NON_CHURNED_ARCHETYPES), 2)
    )
    in_group_a = (col("entry_archetype") == col("archetype_a")).cast("int")
    life_table = (
        durations.groupBy("entry_archetype", "duration_months")
        .agg(count("*").alias("users"), count_if("churned").alias("churns"))
        .select("*", comparisons)
        .filter("entry_archetype IN (archetype_a, archetype_b)")
        .groupBy(*pair_key, "duration_months")
        .agg(
            F.sum("users").alias("users"),
            F.sum("churns").alias("churns"),
            F.sum(in_group_a * col("users")).alias("users_a"),
            F.sum(in_group_a * col("churns")).alias("churns_a"),
        )
        .withColumns(
            {
                "at_risk": _at_risk_count("users", *pair_key),
                "at_risk_a": _at_risk_count("users_a", *pair_key),
            }
        )
    )
    n = col("at_risk")
    d = col("churns")
    p = col("at_risk_a") / col("at_risk")
    test_stats = life_table.groupBy(*pair_key).agg(
        F.sum("churns_a").alias("observed_a"),
        F.sum(d * p).alias("expected_a"),
        F.sum(when(n > 1, d * p * (1 - p) * (n - d) / (n - 1)).otherwise(0.0)).alias(
            "variance"
        ),
        F.sum("users_a").between(1, F.sum("users") - 1).alias("both_occur"),
    )
    excess_churns = col("observed_a") - col("expected_a")
    return (
        test_stats.filter("both_occur")
        .drop("both_occur")
        .withColumn("chi_square", try_divide(excess_churns * excess_churns, "variance"))
    )


def concordance_index(users: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute Harrell's concordance index of each score against ``duration_months`` and ``churned``.

    A churned user is compared with every user who survived longer or was censored at the same
    time. All comparable pairs are counted without being enumerated: for each month, the users who
    churned in that month are ranked against those who survived it.
    """
    month = col("month")
    duration = col("duration_months")
    churned_in_month = col("churned") & (month == duration)
    # Scores become shuffle keys, so materialize them: a retried task could sum in a different order.
    scored = materialize(users.select(duration, "churned", *score_columns))
    counts = (
        scored.unpivot(
            ["duration_months", "churned"], list(score_columns), "feature", "score"
        )
        .dropna(subset="score")
        .groupBy(
            "feature",
            F.round("score", SCORE_DECIMALS).alias("score"),
            duration,
            "churned",
        )
        .count()
        .withColumn("month", explode(sequence(lit(0), duration)))
        .groupBy("feature", "month", "score")
        .agg(
            F.sum(when(churned_in_month, col("count")).otherwise(0)).alias("leavers"),
            F.sum(when(churned_in_month, 0).otherwise(col("count"))).alias("stayers"),
        )
    )
    n_churned = col("leavers")
    n_pairs = F.sum(n_churned * col("total"))
    n_concordant = F.sum(n_churned * (col("below") + col("stayers") / 2))
    c_indices = (
        with_running_total(counts, ["feature", "month"], "score", "stayers")
        .groupBy("feature")
        .agg(
            n_pairs.alias("n_pairs"), try_divide(n_concordant, n_pairs).alias("c_index")
        )
    )
    features = create_small_df(
        users.sparkSession, [(name,) for name in score_columns], "feature string"
    )
    return features.join(c_indices, "feature", "left").fillna({"n_pairs": 0})


def _duration_window(*group_columns: str) -> WindowSpec:
    return Window.partitionBy(*group_columns).orderBy("duration_months")


def _at_risk_count(count_column: str, *group_columns: str) -> Column:
    """Count the users in each group whose duration is at least the current row's."""
    descending_window = Window.partitionBy(*group_columns).orderBy(
        desc("duration_months")
    )
    return F.sum(count_column).over(cumulative_frame(descending_window))
