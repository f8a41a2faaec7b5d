"""Queries that run each corpus operator on the full tables in a data directory.

The reports contain counts and digests instead of texts, so they are small enough to store with every
corpus release and to compare across releases.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, size

from foliomill.llm import bpe
from foliomill.llm.columns import is_in_fold, sha256
from foliomill.llm.embedding_dedup import find_embedding_duplicates
from foliomill.llm.exact_dedup import find_exact_duplicates
from foliomill.llm.jaccard import find_near_duplicates
from foliomill.llm.language import fit_language_models, identify_languages
from foliomill.llm.lm_scoring import score_documents
from foliomill.llm.source_mixing import MixConfig, plan_mix
from foliomill.llm.suffix_dedup import remove_duplicate_substrings
from foliomill.llm.toxicity import SeverityModel, fit_severity_model, grade_toxicity
from foliomill.sources.files import table_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2.0)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit the toxicity model for a data directory, splitting ``labels.toxic`` into grades 0 to 3."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    grades = labels.select("doc_id", col("toxic").alias("grade"))
    return fit_severity_model(read_documents(spark, data_dir), grades, split_into=3)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(directory, RANK_FILE))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of identical texts and the document kept from each."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_in_fold(5, 0))
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood, holding out one of seven folds from training."""
    return score_documents(read_documents(spark, data_dir), held_out=is_in_fold(7, 2))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have high cosine similarity."""
    return find_embedding_duplicates(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, and its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), load_multilingual_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document of 50-byte substrings that also occur in an earlier document."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha256("kept").alias("kept_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    graded = grade_toxicity(
        read_documents(spark, data_dir), severity_model(spark, data_dir)
    )
    return graded.select("doc_id", "toxic", "severity", "grade", "p_toxic")
