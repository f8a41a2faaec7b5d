"""Type coercion for imported snapshots whose values are all strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, split, struct, trim, when

from foliomill.functions.parsing import parse_date, parse_integer, parse_number
from foliomill.sources.rules import DataQualityError
from foliomill.sources.tables import SNAPSHOTS

PARSERS = {"date": parse_date, "bigint": parse_integer, "double": parse_number}
TYPED_COLUMNS = tuple(name for name in SNAPSHOTS.content if name != "user_id")


def coerce_imports(imports: DataFrame) -> DataFrame:
    """Cast each value to its type in the snapshot schema. Ranges are not validated.

    Surrounding spaces are trimmed. A value that can't be cast becomes null, and its column is
    listed in the comma-separated ``bad_columns``. ``as_delivered`` keeps the original strings.
    """
    parsed_columns = {
        f"typed_{name}": PARSERS[SNAPSHOTS.columns[name]](trim(name))
        for name in TYPED_COLUMNS
    }
    cast_failures = [
        when(col(name).isNotNull() & col(f"typed_{name}").isNull(), name)
        for name in TYPED_COLUMNS
    ]
    return imports.withColumns(parsed_columns).select(
        "import_id",
        "user_id",
        *[col(f"typed_{name}").alias(name) for name in TYPED_COLUMNS],
        concat_ws(",", *cast_failures).alias("bad_columns"),
        struct(*TYPED_COLUMNS).alias("as_delivered"),
    )


def raise_on_bad_casts(coerced_df: DataFrame) -> None:
    """Raise ``DataQualityError``, with a count per column, if any value could not be cast."""
    bad_column = explode(split("bad_columns", ",")).alias("column")
    failures_df = (
        coerced_df.select(bad_column)
        .filter(col("column") != "")
        .groupBy("column")
        .count()
    )
    if counts := {f"cast:{name}": count for name, count in failures_df.collect()}:
        raise DataQualityError("snapshot imports", counts)
