"""Survival analysis of user retention and churn risk."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import USER_MONTH_KEY
from foliomill.operators import survival
from foliomill.plans.inputs import InputTables

ENTRY_SCORES = ("hhi", "cash_drag", "avg_aum", "trade_frequency")


def churn_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's observed duration and whether they churned or were censored."""
    return survival.churn_durations(InputTables(spark, data_dir).states())


def kaplan_meier_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to churn, overall and per entry archetype."""
    return survival.kaplan_meier(churn_durations(spark, data_dir))


def churn_risk_30_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retained user's 30-day and 90-day churn risk from the survival curves."""
    return survival.churn_risk(churn_durations(spark, data_dir))


def churn_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test for differences in time to churn between entry archetypes."""
    return survival.log_rank_test(churn_durations(spark, data_dir))


def high_value_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative incidence of becoming high-value, with churn as a competing risk."""
    return survival.high_value_incidence(InputTables(spark, data_dir).states())


def churn_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index of each entry-month feature against time to churn."""
    durations_df = churn_durations(spark, data_dir).withColumnRenamed(
        "entry_month", "month"
    )
    entry_features_df = (
        InputTables(spark, data_dir)
        .account_months()
        .join(durations_df, list(USER_MONTH_KEY))
    )
    return survival.concordance_index(entry_features_df, ENTRY_SCORES)
