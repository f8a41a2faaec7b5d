"""Tests for exact deduplication using Grace hash partitioning."""

from random import Random

from pyspark.sql.functions import least, lit, shiftleft

from foliomill.llm import exact_dedup, queries
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm.corpora import (
    make_documents_table,
    digest,
    documents,
    sort_rows,
    to_sorted_rows,
)

LONG_TEXT = "é" * 1_500_000
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "same"),
    (4, "same", "en"),
    (4, "same", "en"),
    (None, "same"),
    (5, "Same"),
    (5, "same "),
    (None, "alone"),
    (6, LONG_TEXT + "a"),
    (7, LONG_TEXT + "b"),
    (8, LONG_TEXT + "a"),
]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("exact_duplicates", sample_dir)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    assert to_sorted_rows(
        exact_dedup.find_exact_duplicates(documents(spark, EDGE_CASE_DOCS))
    ) == sort_rows(
        [
            (1, 2, 2, False, digest("")),
            (2, 2, 2, True, digest("")),
            *[(doc_id, 4, 4, False, digest("same")) for doc_id in (3, 4, None)],
            (4, 4, 4, True, digest("same")),
            (5, 5, 1, True, digest("Same")),
            (5, 5, 1, True, digest("same ")),
            (None, None, 1, True, digest("alone")),
            (6, 8, 2, False, digest(LONG_TEXT + "a")),
            (7, 7, 1, True, digest(LONG_TEXT + "b")),
            (8, 8, 2, True, digest(LONG_TEXT + "a")),
        ]
    )


def test_dedup_leaves_retained_rows_unchanged(spark):
    deduped_df = exact_dedup.drop_exact_duplicates(
        documents(spark, [*EDGE_CASE_DOCS, (9, None)])
    )
    expected = make_documents_table(
        [EDGE_CASE_DOCS[3], *EDGE_CASE_DOCS[6:9], *EDGE_CASE_DOCS[10:], (9, None)]
    )
    assert deduped_df.columns == expected.column_names and to_sorted_rows(
        deduped_df
    ) == to_sorted_rows(expected)


def test_hash_collisions_are_not_treated_as_duplicates():
    contents = [b"a", b"b", b"a", b"", b"b", b"c"]
    assert exact_dedup.find_first_occurrences([-7] * 6, contents).tolist() == [
        0,
        1,
        0,
        3,
        1,
        5,
    ]


def test_oversized_buckets_are_split_recursively(spark):
    # All hashes share a 12-bit prefix, and one hot hash exceeds the bucket size limit on its own.
    hash_col = shiftleft(least("id", lit(200)), 44).alias("hash")
    records_df = spark.range(300).select(hash_col, lit(10).alias("n_bytes"))
    bucket_counts_df = (
        exact_dedup.assign_buckets(records_df, 2, 100).groupBy("bucket").count()
    )
    *other_counts, max_count = sorted(
        row["count"] for row in bucket_counts_df.collect()
    )
    assert (sum(other_counts), max_count) == (200, 100) and max(other_counts) <= 10


def test_handles_small_buckets_and_skewed_input(spark):
    rng = Random(0)
    rows = [(n, "hot" if n % 3 == 0 else str(rng.randrange(400))) for n in range(1_500)]
    report_df = exact_dedup.find_exact_duplicates(
        documents(spark, rows), bucket_bytes=2_000
    )
    ids_by_text = {
        text: [n for n, other_text in rows if other_text == text] for _, text in rows
    }
    assert to_sorted_rows(report_df.drop("text_sha256")) == sort_rows(
        (n, ids_by_text[text][-1], len(ids_by_text[text]), n == ids_by_text[text][-1])
        for n, text in rows
    )
