"""Logistic regression models for next month's archetype and high-value upgrade propensity."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from foliomill.domain import (
    ARCHETYPES,
    HIGH_VALUE,
    HOLDOUT_START,
    PERIOD_END,
    PREDICTORS,
    UPGRADABLE_ARCHETYPES,
    USER_MONTH_KEY,
)
from foliomill.functions.dates import calendar_months_between
from foliomill.functions.statistics import fraction_where
from foliomill.models.training import is_holdout_user, training_rows
from foliomill.operators.lifecycle import with_next_archetype
from foliomill.operators.ranking import with_ntile
from foliomill.sources import files

UPGRADE_HORIZON_MONTHS = 6

# Map each output column to its outcome class.
TRANSITION_OUTCOMES = {f"p_{archetype}": archetype for archetype in ARCHETYPES}
UPGRADE_OUTCOMES = {"propensity": True}

# SQL transforms that compress heavy-tailed predictors. For example, a dormant account's Sharpe
# ratio is in the negative millions.
FEATURE_TRANSFORMS = {
    "enp": "ln(enp)",
    "turnover_rate": "ln(turnover_rate + 1e-4)",
    "aum_growth_mom": "tanh(aum_growth_mom)",
    "avg_aum": "ln(1 + avg_aum)",
    "trade_frequency": "ln(1 + trade_frequency)",
    "sharpe_ratio": "tanh(sharpe_ratio / 5)",
    "sortino_ratio": "tanh(sortino_ratio / 10)",
}
REG_PARAM = 0.001


def build_transition_examples(
    features: DataFrame, states: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return labelled feature rows with ``next_archetype`` and a time-based ``holdout`` flag."""
    labels = with_next_archetype(states).select(
        *USER_MONTH_KEY, "archetype", "next_archetype"
    )
    examples = features.select(*USER_MONTH_KEY, *PREDICTORS).join(
        labels, list(USER_MONTH_KEY)
    )
    return examples.withColumn("holdout", col("month") >= holdout_start)


def build_upgrade_examples(
    features: DataFrame, states: DataFrame, last_label_month: date = PERIOD_END
) -> DataFrame:
    """Return casual and active rows with ``became_high_value`` and a per-user ``holdout`` flag.

    The outcome is null when the six-month horizon extends past ``last_label_month``.
    """
    month_index = calendar_months_between("month", lit(last_label_month))
    horizon_window = (
        Window.partitionBy("user_id")
        .orderBy(month_index)
        .rangeBetween(1, UPGRADE_HORIZON_MONTHS)
    )
    upgraded = count_if(col("archetype") == HIGH_VALUE).over(horizon_window) > 0
    outcome = when(month_index + UPGRADE_HORIZON_MONTHS <= 0, upgraded).alias(
        "became_high_value"
    )
    labels = states.select(*USER_MONTH_KEY, "archetype", outcome)
    return (
        features.select(*USER_MONTH_KEY, *PREDICTORS)
        .join(
            labels.filter(col("archetype").isin(*UPGRADABLE_ARCHETYPES)),
            list(USER_MONTH_KEY),
        )
        .withColumn("holdout", is_holdout_user())
    )


@dataclass(frozen=True)
class LogitModel:
    """Multinomial logistic regression on the current archetype and the predictors.

    ``classes`` lists the outcomes seen in training. With fewer than two, ``regression`` is None.
    """

    classes: list[str | bool]
    n_rows: int
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame, label_col: str) -> "LogitModel":
        """Fit on non-holdout rows with a non-null ``label_col``. The input is scanned twice."""
        labelled_df = examples.filter(~col("holdout")).dropna(subset=label_col)
        class_counts = dict(labelled_df.groupBy(label_col).count().collect())
        classes = sorted(class_counts)
        n_rows = sum(class_counts.values())
        if len(classes) < 2:
            return cls(classes, n_rows, None)
        label = (array_position(lit(classes), col(label_col)) - 1).alias("label")
        train_df = training_rows(
            labelled_df,
            n_rows,
            USER_MONTH_KEY,
            label,
            _build_feature_vector().alias("features"),
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=REG_PARAM, tol=1e-5
        )
        return cls(classes, n_rows, estimator.fit(train_df))

    def predict(
        self,
        df: DataFrame,
        outcomes: dict[str, str | bool],
        untrained: float | None = None,
    ) -> DataFrame:
        """Add a probability column for each entry in ``outcomes``.

        If the model had no training rows, every probability falls back to ``untrained``.
        """
        if self.regression is None:
            scored_df, probabilities = df, lit([1.0])
        else:
            scored_df = self.regression.transform(
                df.withColumn("features", _build_feature_vector())
            )
            probabilities = vector_to_array(col("probability"))

        def get_probability(outcome: str | bool) -> Column:
            if outcome in self.classes:
                return probabilities[self.classes.index(outcome)]
            return lit(0.0 if self.classes else untrained).cast("double")

        probability_cols = [
            get_probability(outcome).alias(name) for name, outcome in outcomes.items()
        ]
        return scored_df.select(*df.columns, *probability_cols)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if self.regression is not None:
            self.regression.write().overwrite().save(
                files.join(model_dir, "regression")
            )
        metadata = {"classes": self.classes, "n_rows": self.n_rows}
        files.write_json(spark, files.join(model_dir, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogitModel":
        metadata = files.read_required_json(spark, files.join(model_dir, "model.json"))
        regression = None
        if len(metadata["classes"]) > 1:
            regression = LogisticRegressionModel.load(
                files.join(model_dir, "regression")
            )
        return cls(**metadata, regression=regression)


def predict_transitions(model: LogitModel, df: DataFrame) -> DataFrame:
    """Add ``p_<archetype>`` for each next archetype; uniform if the model is untrained."""
    return model.predict(df, TRANSITION_OUTCOMES, untrained=1 / len(ARCHETYPES))


def predict_upgrades(model: LogitModel, df: DataFrame) -> DataFrame:
    """Add ``propensity``, the probability of becoming high-value; null if the model is untrained."""
    return model.predict(df, UPGRADE_OUTCOMES)


def compute_upgrade_calibration(scored_df: DataFrame) -> DataFrame:
    """Return predicted and observed holdout upgrade rates by archetype and propensity quintile."""
    holdout_df = scored_df.filter("holdout").dropna(
        subset=["became_high_value", "propensity"]
    )
    quintiles_df = with_ntile(
        holdout_df, ["archetype"], "propensity", USER_MONTH_KEY, 5, "quintile"
    )
    return quintiles_df.groupBy("archetype", "quintile").agg(
        count("*").alias("n"),
        avg("propensity").alias("predicted_rate"),
        fraction_where(col("became_high_value")).alias("observed_rate"),
    )


def _build_feature_vector() -> Column:
    """Assemble the feature vector. No fitted statistics are used, so holdout data cannot leak."""
    one_hot_exprs = [f"double(archetype <=> '{name}')" for name in ARCHETYPES]
    predictor_exprs = [
        f"coalesce({FEATURE_TRANSFORMS.get(name, name)}, 0D)" for name in PREDICTORS
    ]
    return array_to_vector(expr(f"array({', '.join(one_hot_exprs + predictor_exprs)})"))
