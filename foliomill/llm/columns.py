"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
)

from foliomill.functions.reshape import quoted
from foliomill.llm.arrays import slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for character-level code."""
    return make_valid_utf8(text_or_empty()).alias("text")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def sha256(content: Column | str) -> Column:
    return sha2(content, 256)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``.

    Evaluates to false for a null id.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, names)).alias("row")


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add fields of a struct as columns, replacing any of the same name."""
    return df.withColumns({name: struct[name] for name in names})


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_length: int
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over texts or lists that processes about ``max_length`` items at a time.

    Spark sizes its batches for data transfer, so they are too large for functions that allocate
    several numbers per input byte.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(batch, max_length):
                yield func(chunk)
                # Workers are reused across tasks, so Arrow's pool would otherwise retain peak memory.
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_slices, return_type)
