"""Model artifact storage, with one subdirectory per model in the artifact directory."""

from typing import TypeVar

from pyspark.sql import SparkSession

from foliomill.sources import files
from foliomill.sources.scratch import new_scratch_path

Model = TypeVar("Model")


def model_card_path(artifact_dir: str, model_name: str) -> str:
    """Return the path of the model card (parameters, metrics and training data fingerprint)."""
    return files.join(artifact_dir, model_name, "card.json")


def prepare_model_dir(
    spark: SparkSession, artifact_dir: str | None, model_name: str
) -> str:
    """Return the directory for saving a newly fitted model, clearing any stale model card."""
    artifact_dir = artifact_dir or new_scratch_path(spark, "models")
    if files.exists(spark, model_card_path(artifact_dir, model_name)):
        files.write_json(spark, model_card_path(artifact_dir, model_name), {})
    return files.join(artifact_dir, model_name)


def load_saved_model(
    spark: SparkSession,
    artifact_dir: str | None,
    model_name: str,
    model_cls: type[Model],
) -> Model | None:
    """Load the named model from ``artifact_dir``, or return None if it has not been saved."""
    if artifact_dir and files.read_json(
        spark, files.join(artifact_dir, model_name, "model.json")
    ):
        return model_cls.load(spark, files.join(artifact_dir, model_name))
    return None
