"""User lifecycle analytics: archetype profiles and label transitions over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    map_from_entries,
    max_by,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from foliomill.domain import (
    NON_CHURNED_ARCHETYPES,
    PREDICTORS,
    UPGRADABLE_ARCHETYPES,
    USER_MONTH_KEY,
)
from foliomill.functions.dates import truncate_to_month, calendar_months_between
from foliomill.functions.statistics import fraction_where, varies
from foliomill.operators.signals import (
    preceding_rows_frame,
    monthly_window,
    with_daily_returns,
)
from foliomill.sources.scratch import create_small_df


def with_next_archetype(states_df: DataFrame) -> DataFrame:
    """Add ``next_archetype``: the next calendar month's label, or null if it is unlabelled."""
    user_window = monthly_window()
    is_consecutive = lead("month").over(user_window) == add_months("month", 1)
    return states_df.withColumn(
        "next_archetype", when(is_consecutive, lead("archetype").over(user_window))
    )


def label_coverage(snapshots_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Count users per month with both snapshots and a label, only snapshots, or only a label.

    Only key presence is checked, so the inputs do not need to be deduplicated.
    """
    snapshot_keys_df = snapshots_df.select(
        "user_id", truncate_to_month("date").alias("month")
    )
    presence_df = (
        snapshot_keys_df.withColumn("is_label", lit(False))
        .unionByName(states_df.select(*USER_MONTH_KEY, lit(True).alias("is_label")))
        .groupBy(*USER_MONTH_KEY)
        .agg(
            bool_or("is_label").alias("label"),
            bool_or(~col("is_label")).alias("snapshot"),
        )
    )
    has_label = col("label")
    has_snapshot = col("snapshot")
    return presence_df.groupBy("month").agg(
        count_if(has_label & has_snapshot).alias("labelled"),
        count_if(~has_label).alias("unlabelled"),
        count_if(~has_snapshot).alias("surplus_labels"),
        fraction_where(when(has_snapshot, has_label)).alias("coverage"),
    )


def archetype_prevalence(states_df: DataFrame) -> DataFrame:
    """Return the user count and share of each initial archetype in the earliest labelled month."""
    counts_df = states_df.groupBy(
        "month", col("initial_archetype").alias("archetype")
    ).agg(count("*").alias("users"))
    monthly_df = counts_df.groupBy("month").agg(
        F.sum("users").alias("total"),
        collect_list(struct("archetype", "users")).alias("mix"),
    )
    first_month_df = monthly_df.orderBy("month").limit(1).select("total", inline("mix"))
    return first_month_df.select(
        "archetype", "users", (col("users") / col("total")).alias("share")
    )


def archetype_profile(daily_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Summarize daily account behavior by the archetype assigned in each month.

    Each user's labels are collected into a small map with at most one entry per month. The join
    key then matches the returns window's partition key, which avoids reshuffling the daily rows.
    """
    label_maps_df = states_df.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("month", "archetype"))).alias("labels")
    )
    labelled_df = (
        with_daily_returns(daily_df)
        .join(label_maps_df, "user_id")
        .withColumn("archetype", try_element_at("labels", truncate_to_month("date")))
        .dropna(subset="archetype")
    )
    return labelled_df.groupBy("archetype").agg(
        count("*").alias("n_days"),
        count_distinct("user_id").alias("n_users"),
        F.min("aum").alias("min_aum"),
        F.max("aum").alias("max_aum"),
        F.min("num_positions").alias("min_positions"),
        F.max("num_positions").alias("max_positions"),
        fraction_where(col("num_trades_today") > 0).alias("trade_day_share"),
        fraction_where(col("margin_used") > 0).alias("margin_day_share"),
        avg("cash_pct").alias("mean_cash_pct"),
        avg("daily_return").alias("mean_return"),
        stddev_samp("daily_return").alias("return_std"),
        stddev_samp(try_divide("realized_pnl", "aum")).alias("pnl_scale"),
    )


def aum_decay_share(daily_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return the share of users whose last balance is below their first, by initial archetype."""
    has_decayed = max_by("aum", "date") < min_by("aum", "date")
    users_df = daily_df.groupBy("user_id").agg(has_decayed.alias("decayed"))
    initial_archetypes_df = states_df.groupBy("user_id").agg(
        min_by("initial_archetype", "month").alias("initial_archetype")
    )
    return (
        users_df.join(initial_archetypes_df, "user_id")
        .groupBy("initial_archetype")
        .agg(
            count("*").alias("users"),
            count_if("decayed").alias("decayed_users"),
            fraction_where(col("decayed")).alias("decay_share"),
        )
    )


def archetype_spells(states_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months in an archetype. Unlabelled months end a run."""
    is_spell_end = ~col("next_archetype").eqNullSafe(col("archetype"))
    prior_spell_count = count_if(is_spell_end).over(
        preceding_rows_frame(monthly_window())
    )
    return (
        with_next_archetype(states_df)
        .withColumn("spell_number", (prior_spell_count + 1).cast("int"))
        .groupBy("user_id", "spell_number", "archetype")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").cast("int").alias("n_months"),
            max_by("next_archetype", "month").alias("next_archetype"),
        )
        .select(
            "user_id",
            "start_month",
            "end_month",
            "archetype",
            "n_months",
            "spell_number",
            "next_archetype",
        )
    )


def cohort_progression(states_df: DataFrame) -> DataFrame:
    """Return the archetype distribution of each monthly user cohort, by months since entry."""
    months_since_entry = col("months_since_entry")
    counts_df = (
        states_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .withColumn(
            "months_since_entry", calendar_months_between("month", "cohort_month")
        )
        .groupBy("cohort_month", months_since_entry, "archetype")
        .agg(count("*").alias("users"))
    )
    cohort_size = F.sum(when(months_since_entry == 0, col("users"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts_df.withColumns(
        {"cohort_size": cohort_size, "share": col("users") / cohort_size}
    )


def upgrade_drivers(features_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compare each predictor between users who upgrade next month and users who are unchanged.

    ``effect_size`` is the difference in means divided by the combined sample's standard deviation.
    """
    rank_change = _archetype_value_rank("next_archetype") - _archetype_value_rank(
        "archetype"
    )
    outcomes_df = (
        with_next_archetype(states_df)
        .filter(col("archetype").isin(*UPGRADABLE_ARCHETYPES) & (rank_change >= 0))
        .select(
            *USER_MONTH_KEY,
            col("archetype").alias("from_state"),
            (rank_change > 0).alias("upgraded")
        )
    )
    value = col("value")
    upgraded_value = when(col("upgraded"), value)
    stayed_value = when(~col("upgraded"), value)
    effect_size = try_divide(
        avg(upgraded_value) - avg(stayed_value), stddev_samp(value)
    )
    comparison_df = (
        features_df.join(outcomes_df, list(USER_MONTH_KEY))
        .unpivot(["from_state", "upgraded"], list(PREDICTORS), "feature", "value")
        .groupBy("from_state", "feature")
        .agg(
            count(upgraded_value).alias("n_upgraded"),
            count(stayed_value).alias("n_stayed"),
            avg(upgraded_value).alias("mean_upgraded"),
            avg(stayed_value).alias("mean_stayed"),
            when(varies(value), effect_size).alias("effect_size"),
        )
    )
    keys = [(state, name) for state in UPGRADABLE_ARCHETYPES for name in PREDICTORS]
    return (
        create_small_df(
            features_df.sparkSession, keys, "from_state string, feature string"
        )
        .join(comparison_df, ["from_state", "feature"], "left")
        .fillna({"n_upgraded": 0, "n_stayed": 0})
    )


def _archetype_value_rank(archetype_col: str) -> Column:
    """Rank archetypes from 1 (casual) to 3 (high-value), with 0 for churned."""
    return array_position(lit(list(NON_CHURNED_ARCHETYPES)), col(archetype_col))
