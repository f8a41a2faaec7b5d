"""Row-level data quality rules, declared as SQL predicates."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass


class DataQualityError(ValueError):
    """Raised when data fails validation. ``violations`` maps each failed rule to its count."""

    def __init__(self, dataset_name: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        super().__init__(f"Rules broken by {dataset_name}: {summary}")


class MissingColumnError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, dataset_name: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(
            f"Columns missing from {dataset_name}: {', '.join(self.columns)}"
        )


@dataclass(frozen=True)
class ValidationRule:
    """A row-level rule, violated when ``applies`` is true and ``holds`` is false or null."""

    name: str
    holds: str
    applies: str = "true"

    @property
    def broken(self) -> str:
        """SQL predicate that is true for rows that violate the rule and false (never null) otherwise."""
        return f"(({self.applies}) IS TRUE AND ({self.holds}) IS NOT TRUE)"

    @property
    def kept(self) -> str:
        """SQL filter predicate that keeps the rows that pass the rule."""
        return f"(({self.holds}) OR ({self.applies}) IS NOT TRUE)"


def is_present_sql(column: str, sql_type: str) -> str:
    """Return a SQL predicate for non-missing values.

    For doubles, infinities and NaN (which Spark orders above infinity) also count as missing.
    """
    if sql_type == "double":
        return f"({column} > double('-inf') AND {column} < double('inf'))"
    return f"{column} IS NOT NULL"


def not_missing_rule(column: str, sql_type: str) -> ValidationRule:
    return ValidationRule(f"missing:{column}", is_present_sql(column, sql_type))


def range_rule(column: str, sql_type: str, bound: str) -> ValidationRule:
    """Require non-missing values to satisfy ``bound``, such as ``>= 0`` or ``BETWEEN 0 AND 1``."""
    return ValidationRule(
        f"range:{column}", f"{column} {bound}", is_present_sql(column, sql_type)
    )


def allowed_values_rule(column: str, values: Iterable[str]) -> ValidationRule:
    """Require non-null strings to exactly match one of ``values``."""
    values_sql = ", ".join(map(repr, values))
    return ValidationRule(
        f"allowed:{column}",
        f"{column} IN ({values_sql})",
        is_present_sql(column, "string"),
    )


def column_order_rule(upper_col: str, lower_col: str) -> ValidationRule:
    """Require ``upper_col >= lower_col`` when both prices are present."""
    both_present = f"{is_present_sql(upper_col, 'double')} AND {is_present_sql(lower_col, 'double')}"
    return ValidationRule(
        f"{upper_col}_{lower_col}", f"{upper_col} >= {lower_col}", both_present
    )
