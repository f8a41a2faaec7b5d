"""Pipeline from raw documents to token ids, built on the operators in ``foliomill.llm``.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.
See each operator's docstring for how it handles nulls, duplicate rows and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from foliomill.llm import bpe
from foliomill.llm.columns import text_or_empty
from foliomill.llm.exact_dedup import drop_exact_duplicates
from foliomill.llm.jaccard import drop_near_duplicates
from foliomill.llm.queries import (
    DEFAULT_MIX_CONFIG,
    read_documents,
    severity_model,
    load_multilingual_vocabulary,
)
from foliomill.llm.source_mixing import mix_sources
from foliomill.llm.toxicity import drop_toxic
from foliomill.session import build_session
from foliomill.sources.files import table_path
from foliomill.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``. ``lossless`` is true if they decode back to the text."""
    return bpe.encode_and_decode(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes ``<stage>.parquet`` to ``output_dir``, and that path must not exist yet.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(table_path(base_dir, name))
        docs = spark.read.parquet(table_path(base_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids")
    parser.add_argument("data_dir", help="folder with the documents and labels tables")
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
