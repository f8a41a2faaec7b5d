"""Model training, evaluation, explanation and scoring."""
