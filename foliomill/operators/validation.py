"""Data quality checks: count rule violations and split valid from invalid rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from foliomill.functions.reshape import explode_mappings
from foliomill.operators.gaps import date_gaps
from foliomill.sources.parquet import require_columns
from foliomill.sources.rules import DataQualityError, ValidationRule
from foliomill.sources.tables import FEATURE_MATRIX, PanelSpec, TableSpec


def is_valid(spec: TableSpec) -> Column:
    """Return a filter condition matching rows that pass all of the table's rules."""
    return expr(" AND ".join(rule.kept for rule in spec.rules))


def is_invalid(spec: TableSpec) -> Column:
    """Return a column that is true for rows that violate any rule and false otherwise."""
    return expr(" OR ".join(rule.broken for rule in spec.rules))


def broken_rules(spec: TableSpec) -> Column:
    """Return the sorted, comma-separated names of the rules that each row violates."""
    rules = sorted(spec.rules, key=lambda rule: rule.name)
    name_exprs = ", ".join(f"if({rule.broken}, '{rule.name}', NULL)" for rule in rules)
    return expr(f"concat_ws(',', {name_exprs})")


def filter_valid_rows(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Keep the rows that pass every rule and normalize their values. Does not deduplicate."""
    normalized_columns = {name: expr(sql) for name, sql in spec.tidy.items()}
    return raw.filter(is_valid(spec)).withColumns(normalized_columns)


def filter_invalid_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate any rule, unchanged except for an added ``broken_rules`` column."""
    return raw.filter(is_invalid(spec)).withColumn("broken_rules", broken_rules(spec))


def count_violations(df: DataFrame, rules: Iterable[ValidationRule]) -> DataFrame:
    """Return ``rule, n_rows, violations`` for every rule, in a single pass over ``df``."""
    rules = list(rules)
    count_exprs = ", ".join(f"count_if({rule.broken})" for rule in rules)
    totals = df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS counts")
    return totals.select(
        explode_mappings(
            {
                "rule": rule.name,
                "n_rows": col("n_rows"),
                "violations": col("counts")[index],
            }
            for index, rule in enumerate(rules)
        )
    )


def build_validation_report(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return ``table_name, rule, violations, passed`` for every rule of a raw table.

    Row-level rules count rows. ``date_gap`` counts the entities with a gap between dates longer
    than ``spec.max_gap_days``, considering both valid and invalid rows.
    """
    report = count_violations(raw, spec.rules).drop("n_rows")
    if spec.max_gap_days is not None:
        gaps = date_gaps(raw, spec.entity, spec.max_gap_days)
        gap_violations = gaps.agg(count_distinct(spec.entity).alias("violations"))
        report = report.unionByName(gap_violations.withColumn("rule", lit("date_gap")))
    passed = (col("violations") == 0).alias("passed")
    return report.select(
        lit(spec.name).alias("table_name"), "rule", "violations", passed
    )


def raise_on_failure(
    report: DataFrame, subject: str, rule_column: Column | str = "rule"
) -> None:
    """Raise ``DataQualityError`` if any rule in ``report`` failed."""
    if (
        failures := report.filter(~col("passed"))
        .select(rule_column, "violations")
        .collect()
    ):
        raise DataQualityError(subject, dict(failures))


def validate(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return ``raw`` if it passes every rule; otherwise raise ``DataQualityError``."""
    raise_on_failure(build_validation_report(raw, spec), spec.name)
    return raw


def check_feature_matrix(matrix: DataFrame) -> DataFrame:
    """Return ``column_name, n_rows, violations, passed`` per checked column. An empty table fails."""
    require_columns(matrix, FEATURE_MATRIX)
    return (
        count_violations(matrix, FEATURE_MATRIX.rules)
        .withColumnRenamed("rule", "column_name")
        .withColumn("passed", (col("n_rows") > 0) & (col("violations") == 0))
    )
