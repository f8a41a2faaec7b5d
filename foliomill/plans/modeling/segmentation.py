"""Unsupervised user segmentation with a Gaussian mixture model (GMM)."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import USER_MONTH_KEY
from foliomill.models.segments import SegmentModel, label_agreement
from foliomill.operators.versions import get_latest_month_per_user
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import prepare_model_dir, load_saved_model
from foliomill.sources.scratch import materialize


def gmm_segments(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit and save the GMM, and return each user's segment and membership probabilities."""
    users_df = _load_latest_user_months(spark, data_dir)
    model = SegmentModel.fit(users_df)
    model.save(spark, prepare_model_dir(spark, artifact_dir, "segmentation"))
    return model.predict(users_df).select(*USER_MONTH_KEY, "segment", "probabilities")


def gmm_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fit metrics for GMMs with one to eight components, flagging the selected model."""
    return SegmentModel.fit(_load_latest_user_months(spark, data_dir)).selection_table(
        spark
    )


def segment_label_agreement(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Return the confusion matrix of segments versus true archetypes, using a saved or new GMM."""
    users_df = _load_latest_user_months(spark, data_dir)
    saved_model = load_saved_model(spark, artifact_dir, "segmentation", SegmentModel)
    segments_df = (saved_model or SegmentModel.fit(users_df)).predict(users_df)
    return label_agreement(segments_df, InputTables(spark, data_dir).states())


def _load_latest_user_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_month_per_user(InputTables(spark, data_dir).account_months())
    )
