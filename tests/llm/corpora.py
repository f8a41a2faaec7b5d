"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"row block bucket hash copies members record identity node size rate target draw".split(),
    *"kept toxic score spans found token_ids held_out component col pos".split(),
    "a.b",
    "Group Size",
)


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a table from (doc_id, text[, lang[, source]]) rows and append ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(
    output_dir: Path, rows: Iterable[Sequence], toxic_labels: dict | None = None
) -> str:
    pq.write_table(make_documents_table(rows), output_dir / "documents.parquet")
    doc_ids = list(toxic_labels or {})
    label_values = list((toxic_labels or {}).values())
    labels = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "toxic": pa.array(label_values, pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def random_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne su ta ré vo"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randint(0, len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def digest(content: str | bytes | None) -> str:
    return sha256(
        content.encode() if isinstance(content, str) else content or b""
    ).hexdigest()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*table.to_pydict().values()))


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
