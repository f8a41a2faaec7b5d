"""Training job: fit all models on the stored feature table and save each with a model card."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, log, when

from foliomill.domain import ALL_USERS_LABEL
from foliomill.functions.statistics import fraction_where
from foliomill.models import cox, logit, revenue, segments, uplift
from foliomill.models.training import is_holdout_user
from foliomill.operators.experiments import build_uplift_examples
from foliomill.operators.matrix import attach_labels
from foliomill.operators.survival import churn_durations
from foliomill.operators.versions import compute_fingerprint, get_latest_month_per_user
from foliomill.plans.features.table import (
    feature_matrix,
    get_feature_table,
    read_features,
)
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import model_card_path, prepare_model_dir
from foliomill.session import run_concurrently
from foliomill.settings import Settings
from foliomill.sources import files
from foliomill.sources.parquet import read_table
from foliomill.sources.scratch import materialize, new_scratch_path, create_small_df
from foliomill.sources.tables import INTERVENTIONS

logger = logging.getLogger(__name__)

# Probability floor that keeps the log loss finite for classes not seen in training.
MIN_PROBABILITY = 1e-15

Metrics = dict[str, float | None]


def train_all_models(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit the segmentation, survival, transition, upgrade, revenue and uplift models.

    Builds the feature table first if it does not exist. Each model card (parameters, metrics and
    data fingerprint) is written after its model is saved, so a rerun can skip models whose card is
    up to date. Returns the model cards as ``model, kind, name, value`` rows.
    """
    settings = settings or Settings.load(new_scratch_path(spark, "training"))
    trainer = _ModelTrainer(
        spark,
        settings,
        load_or_build_features(spark, data_dir, settings),
        materialize(InputTables(spark, data_dir).states()),
        read_table(spark, data_dir, INTERVENTIONS).select(*INTERVENTIONS.columns),
    )
    rows = [
        (model_name, kind, name, None if value is None else float(value))
        for model_name, card in trainer.run().items()
        for kind, entries in (
            ("parameter", card["parameters"]),
            ("metric", card["metrics"]),
        )
        for name, value in entries.items()
    ]
    return create_small_df(
        spark, rows, "model string, kind string, name string, value double"
    )


def load_or_build_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the stored feature table, building it from ``data_dir`` if it does not exist."""
    features_dir = settings.data_features_dir
    if not get_feature_table(spark, features_dir).is_built():
        risk_free_rate = settings.risk_free_annual_rate
        quarantine_dir = settings.quarantine_dir
        feature_matrix(
            spark, data_dir, features_dir, risk_free_rate, quarantine_dir=quarantine_dir
        )
    return read_features(spark, features_dir)


@dataclass(frozen=True)
class _ModelTrainer:
    """Trains all models. Each model's method fits it, saves it to ``model_dir`` and returns metrics."""

    spark: SparkSession
    settings: Settings
    features: DataFrame
    states: DataFrame
    interventions: DataFrame

    def run(self) -> dict[str, dict]:
        settings = self.settings
        fees = self.settings.fees
        boosting_params = asdict(self.settings.boosting)
        gmm_params = {
            "max_segments": settings.gmm_max_components,
            "seed": settings.random_seed,
        }
        fee_params = {
            "annual_fee": fees.annual_fee,
            "discount_rate": fees.monthly_discount_rate,
        }
        stages = {
            "segmentation": (self.segmentation, gmm_params),
            "survival": (self.survival, {"ridge": cox.RIDGE_PENALTY}),
            "transition": (self.transition, {"penalty": logit.REG_PARAM}),
            "upgrade": (self.upgrade, {"penalty": logit.REG_PARAM}),
            "revenue": (self.revenue, boosting_params | fee_params),
            "uplift": (self.uplift, boosting_params),
        }
        fingerprints = [
            compute_fingerprint(df)
            for df in (self.features, self.states, self.interventions)
        ]

        def train_if_stale(model_name: str) -> dict:
            train_fn, parameters = stages[model_name]
            card_path = model_card_path(settings.model_artifacts_dir, model_name)
            card = files.read_json(self.spark, card_path)
            if card and (card["data"], card["parameters"]) == (
                fingerprints,
                parameters,
            ):
                logger.info("The %s model is up to date", model_name)
                return card
            metrics = train_fn(
                prepare_model_dir(self.spark, settings.model_artifacts_dir, model_name)
            )
            card = {"data": fingerprints, "parameters": parameters, "metrics": metrics}
            files.write_json(self.spark, card_path, card)
            return card

        return dict(
            zip(
                stages,
                run_concurrently(
                    self.spark, [partial(train_if_stale, m) for m in stages]
                ),
            )
        )

    def segmentation(self, model_dir: str) -> Metrics:
        latest_df = materialize(get_latest_month_per_user(self.features))
        settings = self.settings
        model = segments.SegmentModel.fit(
            latest_df, settings.gmm_max_components, settings.random_seed
        )
        model.save(self.spark, model_dir)
        confusion_df = segments.label_agreement(model.predict(latest_df), self.states)
        (agreement,) = confusion_df.selectExpr(
            "try_divide(sum(users) FILTER (WHERE archetype = predicted_archetype), sum(users))"
        ).first()
        fit_metrics = (
            model.candidates[model.n_segments - 1]._asdict() if model.candidates else {}
        )
        return fit_metrics | {"label_agreement": agreement}

    def survival(self, model_dir: str) -> Metrics:
        model = cox.CoxModel.fit(self.features, churn_durations(self.states))
        model.save(self.spark, model_dir)
        return {
            "training_rows": model.scaler.n_rows,
            "events": model.n_events,
            "log_likelihood": model.log_likelihood,
        }

    def transition(self, model_dir: str) -> Metrics:
        examples_df = materialize(
            logit.build_transition_examples(self.features, self.states)
        )
        model = logit.LogitModel.fit(examples_df, "next_archetype")
        model.save(self.spark, model_dir)
        holdout_df = examples_df.filter("holdout").dropna(subset="next_archetype")
        outcomes = logit.TRANSITION_OUTCOMES
        true_class_prob = coalesce(
            *[
                when(col("next_archetype") == name, col(p))
                for p, name in outcomes.items()
            ]
        )
        metrics_df = logit.predict_transitions(model, holdout_df).agg(
            fraction_where(true_class_prob == greatest(*outcomes)).alias(
                "holdout_accuracy"
            ),
            avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY)))).alias(
                "holdout_log_loss"
            ),
        )
        return {"training_rows": model.n_rows} | metrics_df.first().asDict()

    def upgrade(self, model_dir: str) -> Metrics:
        examples_df = materialize(
            logit.build_upgrade_examples(self.features, self.states)
        )
        model = logit.LogitModel.fit(examples_df, "became_high_value")
        model.save(self.spark, model_dir)
        predictions_df = logit.predict_upgrades(model, examples_df.filter("holdout"))
        scored_df = predictions_df.selectExpr(
            "propensity", "double(became_high_value) AS label"
        ).dropna()
        auc = None
        if scored_df.select("label").distinct().count() == 2:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="propensity", numBins=0
            )
            auc = evaluator.evaluate(scored_df)
        return {"training_rows": model.n_rows, "holdout_auc": auc}

    def revenue(self, model_dir: str) -> Metrics:
        horizons = self.settings.fees.horizons
        examples_df = materialize(
            revenue.build_revenue_examples(self.features, self.settings.fees)
        )
        model = revenue.RevenueModel.fit(examples_df, horizons, self.settings.boosting)
        model.save(self.spark, model_dir)
        forecasts_df = attach_labels(model.predict(examples_df), self.states)
        metrics = {
            f"training_rows_{horizon}": n
            for horizon, n in model.ensembles.n_rows.items()
        }
        for horizon in horizons:
            errors_df = revenue.compute_forecast_errors(forecasts_df, horizon)
            if overall := errors_df.filter(col("archetype") == ALL_USERS_LABEL).first():
                for name in ("mae", "rmse", "baseline_mae"):
                    metrics[f"holdout_{name}_{horizon}"] = overall[name]
        return metrics

    def uplift(self, model_dir: str) -> Metrics:
        """Save models trained on all users, and evaluate a second fit that excludes the holdout."""
        examples_df = materialize(
            build_uplift_examples(self.interventions, self.features)
        )
        training_sets = examples_df, examples_df.filter(~is_holdout_user())
        fit_tasks = [
            partial(uplift.fit_uplift, df, self.settings.boosting)
            for df in training_sets
        ]
        final_models, eval_models = run_concurrently(self.spark, fit_tasks)
        final_models.save(self.spark, model_dir)
        metrics = {f"training_rows:{arm}": n for arm, n in final_models.n_rows.items()}
        quintiles_df = uplift.evaluate_uplift(
            eval_models, examples_df.filter(is_holdout_user())
        )
        for row in sorted(quintiles_df.collect()):
            name = f"holdout_effect_quintile_{row.quintile}:{row.intervention_type}"
            metrics[name] = row.observed_effect
        return metrics
