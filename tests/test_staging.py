"""Test staging transformations and validation on synthetic rows."""

import pytest

from homeward.errors import InputError
from homeward.operators.staging import (
    TIME_COLUMNS,
    match_columns,
    stage_records,
    stage_stays,
)
from homeward.operators.training import (
    TARGET_COLUMNS,
    build_labelled_cohort,
    check_training_readiness,
)
from homeward.plans.builds import StagingReport, publish_staging, validate_staging
from homeward.schemas import RECORD_FIELDS, STANDARD_COLUMNS
from tests.support import collect_sorted_rows, make_stays_df


def test_source_row_ids_are_assigned_in_export_order_before_filtering(spark):
    raw_df = make_stays_df(
        spark,
        {"record_no": 90},
        {"record_no": 7, "animal_type": "Bird"},
        {"record_no": 8, "animal_id": "B"},
    )
    assert collect_sorted_rows(stage_stays(raw_df), "source_row_id", "animal_id") == [
        (2, "B"),
        (3, "A1"),
    ]


def test_match_columns_prefers_highest_priority_alias_then_leftmost_header():
    assert match_columns(["Sex", "Sex upon Outcome", "TYPE", "type ", "notes"]) == {
        "animal_type": 2,
        "sex_upon_intake": 1,
    }


def test_null_values_produce_false_flags(spark):
    staged_df = stage_records(
        make_stays_df(
            spark, {"outcome_type": " ", "outcome_datetime": "soon", "animal_name": ""}
        )
    )
    flags = (
        "is_adopted",
        "is_transferred",
        "is_died_or_euthanized",
        "outcome_is_weekend",
        "has_name",
    )
    assert collect_sorted_rows(staged_df, *flags) == [(False,) * 5]


def test_missing_columns_produce_null_flags_and_skip_species_filter(spark):
    raw_df = make_stays_df(spark, {"animal_type": "Bird"}).drop(
        "animal_type", "outcome_type", "outcome_datetime", "animal_name"
    )
    flags = (
        "is_dog",
        "is_adopted",
        "outcome_is_weekend",
        "has_name",
        "intake_is_weekend",
    )
    assert collect_sorted_rows(stage_records(raw_df), *flags) == [
        (None, None, None, False, True)
    ]


def test_deduplication_compares_staged_values(spark):
    raw_df = make_stays_df(
        spark,
        {"outcome_datetime": "pending"},
        {"outcome_datetime": None, "breed": " BEAGLE", "intake_notes": "typed twice"},
        {"outcome_datetime": None, "animal_id": "a1"},
    )
    assert collect_sorted_rows(
        stage_stays(raw_df, deduplicate=True), "source_row_id"
    ) == [(1,), (3,)]


@pytest.mark.parametrize(
    ("deduplicate", "expected"),
    [(False, (4, 3, 0, 3, 1, 2, 2)), (True, (4, 3, 1, 2, 0, 0, 2))],
)
def test_staging_report_reconciles_row_counts(spark, warehouse, deduplicate, expected):
    raw_df = make_stays_df(spark, {}, {}, {"animal_id": "A2"}, {"animal_type": None})
    parse_error_counts = dict.fromkeys(TIME_COLUMNS, 0)
    source_columns = dict(zip(STANDARD_COLUMNS, RECORD_FIELDS, strict=True))
    assert publish_staging(warehouse, raw_df, deduplicate) == StagingReport(
        *expected, parse_error_counts, source_columns
    )
    all_filtered_report = publish_staging(
        warehouse, raw_df.filter("record_no = 4"), deduplicate
    )
    assert all_filtered_report == StagingReport(
        1, 0, 0, 0, 0, None, None, parse_error_counts, source_columns
    )


def test_empty_staging_table_fails_validation(spark):
    assert not validate_staging(
        stage_records(make_stays_df(spark, {"animal_type": "Bird"}))
    ).passed


def test_training_readiness_requires_two_rows_per_class(spark):
    short_stay = {"outcome_datetime": "2020-03-08 10:00:00"}
    cohort_df = build_labelled_cohort(
        stage_records(
            make_stays_df(
                spark, {}, {}, short_stay, short_stay, {"outcome_type": "Transfer"}
            )
        )
    )
    assert collect_sorted_rows(check_training_readiness(cohort_df))[:2] == [
        (7, 4, 2, 2, "ready"),
        (14, 4, 4, 0, "too_few"),
    ]
    assert collect_sorted_rows(check_training_readiness(cohort_df.filter("false")))[
        0
    ] == (7, 0, 0, 0, "empty")
    with pytest.raises(InputError, match="color"):
        check_training_readiness(cohort_df.drop("color"))
    with pytest.raises(InputError, match="no label column"):
        check_training_readiness(cohort_df.drop(*TARGET_COLUMNS))
