"""Small, deterministic samples of panel data for previews and smoke tests."""

from pyspark.sql import DataFrame


def select_first_users(df: DataFrame, n_users: int) -> DataFrame:
    """Return the first ``n_users`` distinct user IDs in code point order."""
    return df.select("user_id").distinct().orderBy("user_id").limit(n_users)


def sort_panel(
    panel_df: DataFrame, entity_col: str = "user_id", period_col: str = "month"
) -> DataFrame:
    return panel_df.orderBy(entity_col, period_col)


def preview(monthly_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows of a monthly table, ordered by user and month."""
    return sort_panel(monthly_df).limit(n_rows)
