"""Build and maintain the feature table and its underlying account-level tables."""
