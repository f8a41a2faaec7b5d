"""Helpers for quoting and aliasing columns, and for unpivoting columns into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, hyphens or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def named(expressions: Mapping[str, Column | str | float]) -> list[Column]:
    """Alias each expression with its key. Plain Python values become literals."""
    return [lit(expression).alias(name) for name, expression in expressions.items()]


def explode_mappings(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """Build a generator expression that emits one row per mapping. All must have the same keys.

    Applied to a global aggregate, this produces a report with a fixed set of rows, including zero
    counts, in a single pass and without a join.
    """
    return inline(array(*[struct(*named(row)) for row in rows]))
