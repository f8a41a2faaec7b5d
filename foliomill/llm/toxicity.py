"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its distinct words, and
``P(grade > k) = sigmoid(score - threshold[k])``: all grades share the weights and differ only in
their ordered thresholds. Weights are sparse and non-negative, so adding benign text can never lower
a toxicity score. Words are lowercased runs of letters.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    xxhash64,
)

from foliomill.llm.arrays import (
    MB,
    to_list_column,
    normalize_letters,
    lengths_to_offsets,
    offsets_to_row_indices,
    sorted_unique_per_row,
    hash_words,
)
from foliomill.llm.columns import (
    pack_columns,
    valid_utf8_text,
    sliced_udf,
    with_struct_fields,
)
from foliomill.sources.scratch import lookup_table, materialize

MAX_GRADES = 32
MAX_SWEEPS = 20_000
TOLERANCE = 1e-3
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Word hashes and weights, plus ascending grades and the thresholds between adjacent grades."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade (column) for each text (row)."""
        rows, columns = _find_known_words(self.words, *_hash_distinct_words(texts))
        scores = np.bincount(rows, self.weights[columns], len(texts))
        cumulative_probs = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    split_into: int = 1,
    max_examples: int = 100_000,
    penalty: float = 0.03,
) -> SeverityModel:
    """Fit a model to the ``grade`` per ``doc_id`` in ``labels``: 0 is non-toxic, higher is worse.

    Binary labels can be expanded into ``split_into`` toxic grades: an initial fit identifies the
    toxic words, then each toxic example's grade is raised to the number of distinct toxic words it
    contains, capped at ``split_into``.

    Training uses a bounded sample: the ``max_examples`` labelled ids with the lowest hash. Spark
    tests every word for association with the grade. Occurrences of the words that pass are
    collected and fitted with an L1 ``penalty``, which alone determines which weights stay nonzero.

    Null labels and ids are skipped. An id with multiple labels gets the highest grade, and texts
    with the same set of words are deduplicated. With fewer than two distinct grades, the model
    classifies every text as non-toxic.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    grade_counts = dict(examples.groupBy("grade").count().take(MAX_GRADES + 1))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"The labels hold more than {MAX_GRADES} grades")
    if len(grade_counts) < 2:
        return SeverityModel(
            np.zeros(0, np.int64), np.zeros(0), np.array([0]), np.zeros(0)
        )
    vocabulary = _select_informative_words(examples, grade_counts)

    def to_feature_indices(word_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        rows, columns = _find_known_words(
            vocabulary, word_lists.flatten().to_numpy(), offsets
        )
        return to_list_column(
            columns.astype(np.int32), rows.searchsorted(np.arange(len(offsets)))
        )

    feature_indices = sliced_udf(to_feature_indices, "array<int>", MB)("words").alias(
        "columns"
    )
    design = examples.select("key", "grade", feature_indices).toArrow().sort_by("key")
    index_lists = design["columns"].combine_chunks()
    rows = index_lists.value_parent_indices().to_numpy()
    columns = index_lists.flatten().to_numpy()

    def fit(grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unique_grades, levels = np.unique(grades, return_inverse=True)
        return unique_grades, *fit_cumulative_logit(
            rows, columns, levels, len(vocabulary), penalty
        )

    label_grades = design["grade"].to_numpy()
    unique_grades, weights, thresholds = fit(label_grades)
    if split_into > 1:
        toxic_word_counts = np.bincount(
            rows[weights[columns] > 0], minlength=len(label_grades)
        )
        adjusted_grades = np.maximum(
            label_grades, np.minimum(toxic_word_counts, split_into)
        )
        unique_grades, weights, thresholds = fit(
            np.where(label_grades > 0, adjusted_grades, label_grades)
        )
    return SeverityModel(
        vocabulary[weights > 0], weights[weights > 0], unique_grades, thresholds
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the most likely ``grade``, ``p_toxic`` and ``toxic``.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds
    ``cutoff``. Null text is treated as empty and gets the lowest possible score. Ties between
    grades go to the lower grade. Texts are never truncated, and each row is scored independently of
    its id. Existing columns are preserved unless they share a name with an output column. Empty
    input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        p_toxic = probs[:, model.grades > 0].sum(axis=1)
        predicted_grades = model.grades[probs.argmax(axis=1)].astype(np.int32)
        fields = [probs @ model.grades, predicted_grades, p_toxic, p_toxic > cutoff]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "p_toxic", "toxic"]
        )

    score_udf = sliced_udf(
        score_batch, "severity double, grade int, p_toxic double, toxic boolean", 2 * MB
    )
    return with_struct_fields(
        docs, score_udf(valid_utf8_text()), "severity", "grade", "p_toxic", "toxic"
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out rows that ``grade_toxicity`` flags as toxic, leaving all columns unchanged."""
    graded = grade_toxicity(
        docs.select("text", pack_columns(docs.columns)), model, cutoff
    )
    return graded.where(~col("toxic")).select("row.*")


def fit_cumulative_logit(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    n_columns: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by coordinate descent with damped Newton steps.

    ``rows`` and ``columns`` are the coordinates of the nonzero entries in the binary design matrix,
    and ``levels`` is the rank of each row's grade. Raises ``ArithmeticError`` if the fit does not
    converge.
    """
    cumulative_freqs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.concatenate(
        [[-np.inf], np.log(cumulative_freqs / (1 - cumulative_freqs)), [np.inf]]
    )
    column_ends = np.cumsum(np.bincount(columns, minlength=n_columns))
    rows_by_column = np.split(rows[columns.argsort(kind="stable")], column_ends[:-1])
    weights = np.zeros(n_columns)
    scores = np.zeros(len(levels))

    def compute_cdf_bounds(
        indices: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(grade < label)`` and ``P(grade <= label)`` for the selected rows."""
        return _sigmoid(thresholds[levels[indices]] - scores[indices]), _sigmoid(
            thresholds[levels[indices] + 1] - scores[indices]
        )

    for _ in range(MAX_SWEEPS):
        lower, upper = compute_cdf_bounds(slice(None))
        steps = _compute_threshold_steps(thresholds, levels, lower, upper)
        thresholds[1:-1] += steps
        max_step = np.abs(steps).max()
        gradients = np.bincount(columns, (1 - lower - upper)[rows], n_columns)
        for column in np.flatnonzero((weights > 0) | (gradients < -penalty)):
            lower, upper = compute_cdf_bounds(rows_by_column[column])
            gradient = (
                (1 - lower - upper).sum() + penalty + RIDGE_PENALTY * weights[column]
            )
            curvature = (
                lower * (1 - lower) + upper * (1 - upper)
            ).sum() + RIDGE_PENALTY
            step = max(min(-gradient / curvature, 1), -1, -weights[column])
            weights[column] += step
            scores[rows_by_column[column]] += step
            max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            return weights, thresholds[1:-1]
    raise ArithmeticError(
        f"The ordinal regression did not settle in {MAX_SWEEPS} sweeps"
    )


def _compute_threshold_steps(
    thresholds: np.ndarray, levels: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return a Newton step for each threshold, clipped so that the thresholds stay ordered."""
    gaps = np.diff(thresholds)
    gap_gradient = (1 / np.expm1(gaps))[levels]

    def sum_per_threshold(
        upper_terms: np.ndarray, lower_terms: np.ndarray
    ) -> np.ndarray:
        return (
            np.bincount(levels, upper_terms)[:-1] + np.bincount(levels, lower_terms)[1:]
        )

    gradient = sum_per_threshold(upper - 1 - gap_gradient, lower + gap_gradient)
    gap_curvature = gap_gradient * (1 + gap_gradient)
    curvature = sum_per_threshold(
        upper * (1 - upper) + gap_curvature, lower * (1 - lower) + gap_curvature
    )
    step_limits = np.minimum(gaps / 3, 1)
    return np.clip(
        -gradient / (curvature + RIDGE_PENALTY), -step_limits[:-1], step_limits[1:]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the distinct ``words`` and the ``grade`` of the sampled documents."""
    labels_by_doc = (
        labels.select("doc_id", col("grade").cast("int")).dropna().groupBy("doc_id")
    )
    shuffled_labels = labels_by_doc.agg(F.max("grade").alias("grade")).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    hash_words_udf = sliced_udf(
        lambda texts: to_list_column(*_hash_distinct_words(texts)),
        "array<long>",
        2 * MB,
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(lookup_table(shuffled_labels.limit(max_examples)), "doc_id")
        .select("grade", hash_words_udf(valid_utf8_text()).alias("words"))
        .groupBy("words")
        .agg(F.max("grade").alias("grade"))
        .withColumn("key", xxhash64("words"))
    )


def _select_informative_words(
    examples: DataFrame, grade_counts: dict[int, int]
) -> np.ndarray:
    """Return the words significantly associated with exceeding some grade, strongest first.

    Association is measured with a signed chi-square statistic. Larger samples contain more words
    that could pass by chance, so the cutoff grows with the logarithm of the sample size.
    """
    total = sum(grade_counts.values())
    n = F.count("*")

    def signed_chi_square(grade: int) -> Column:
        base_rate = (
            sum(
                count
                for other_grade, count in grade_counts.items()
                if other_grade > grade
            )
            / total
        )
        residual = count_if(col("grade") > grade) - n * base_rate
        return try_divide(
            residual * F.abs(residual),
            base_rate * (1 - base_rate) * n * (1 - n / total),
        )

    max_chi_square = greatest(
        lit(0), *map(signed_chi_square, sorted(grade_counts)[:-1])
    )
    significant_words = (
        examples.select("grade", explode("words").alias("word"))
        .groupBy("word")
        .agg(max_chi_square.alias("evidence"), n.alias("n"))
        .where((col("evidence") >= 2 * log(total)) & (col("n") > 1))
        .toArrow()
    )
    return significant_words.sort_by(
        [("evidence", "descending"), ("word", "ascending")]
    )["word"].to_numpy()


def _hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(*normalize_letters(texts))
    return sorted_unique_per_row(hashes.view(np.int64), offsets)


def _find_known_words(
    vocabulary: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each word found in ``vocabulary``."""
    columns = pd.Index(vocabulary).get_indexer(words)
    return offsets_to_row_indices(offsets)[columns >= 0], columns[columns >= 0]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
