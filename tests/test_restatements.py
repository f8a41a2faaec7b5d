"""Tests for casting text imports and merging restatements. Corrupted values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from foliomill.functions.parsing import parse_date, parse_integer, parse_number
from foliomill.plans.ingestion import restatements
from foliomill.sources.rules import DataQualityError
from foliomill.sources.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.rows import snapshot, make_import_row, write_tables

LEAP_DAY = date(2024, 2, 29)


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_date,
            {
                "2024-02-29": LEAP_DAY,
                "2024-02-29T": LEAP_DAY,
                "2024-02-29 noon": LEAP_DAY,
            },
            [
                "2023-02-29",
                "2024",
                "2024-2-29",
                "2024-02-29x",
                "0000-01-01",
                "２０２４-02-29",
                "",
            ],
        ),
        (
            parse_integer,
            {
                "+7": 7,
                "-007": -7,
                "3.000": 3,
                "0" * 40 + "1": 1,
                str(-(2**63)): -(2**63),
            },
            ["3.", "3.5", ".0", "1e2", str(2**63), "1,000", "7\n", "٣", ""],
        ),
        (
            parse_number,
            {"1.": 1.0, "-.5": -0.5, "+2E-2": 0.02, "1.e2": 100.0, "1e-999": 0.0},
            [
                "NaN",
                "inf",
                "1e999",
                "1d",
                "0x10",
                "1.2.3",
                ".",
                "e5",
                "1e",
                "$5",
                "5%",
                "",
            ],
        ),
    ],
)
def test_parsers_are_strict(spark, parse, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, None])
    text_df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert dict(text_df.select("text", parse(col("text"))).collect()) == expected


def test_strict_coercion_counts_failures_by_column(spark, tmp_path):
    imports = [
        make_import_row(1, aum="n/a", date="soon"),
        make_import_row(2, aum=""),
        make_import_row(3),
    ]
    data_dir = write_tables(tmp_path, snapshot_imports=imports)
    with pytest.raises(DataQualityError) as exc_info:
        restatements.coerce_snapshot_imports(spark, data_dir, strict=True)
    assert exc_info.value.violations == {"cast:aum": 2, "cast:date": 1}


def test_merge_upserts_valid_imports_and_quarantines_invalid_ones(spark, tmp_path):
    day = date(2022, 1, 5)
    data_dir = write_tables(
        tmp_path / "in",
        portfolio_snapshots=[
            snapshot("restated", day, 1.0),
            snapshot("untouched", day, 1.0),
        ],
        snapshot_imports=[
            make_import_row(1, "restated", aum="9"),
            make_import_row(2, "restated", aum="2"),
            make_import_row(3, "restated", aum="-3"),
            make_import_row(4, "untouched", aum="4 USD"),
            make_import_row(5, "new", aum="5"),
        ],
    )
    merged_df = restatements.merge_snapshot_imports(spark, data_dir, str(tmp_path))
    assert sorted(merged_df.select("user_id", "aum", "action").collect()) == [
        ("new", 5.0, "inserted"),
        ("restated", 2.0, "updated"),
        ("untouched", 1.0, "kept"),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "portfolio_snapshots.parquet")
    )
    assert sorted(
        quarantined_df.select("as_delivered.aum", "broken_rules").collect()
    ) == [
        ("-3", "range:aum"),
        ("4 USD", "missing:aum"),
    ]

    first_result = merged_df.toArrow()
    assert_same_rows(
        restatements.merge_snapshot_imports(spark, data_dir, str(tmp_path)),
        first_result,
    )
