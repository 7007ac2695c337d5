"""Test that multi-horizon training and scoring avoid redundant passes and send tasks only the trees they need."""

import pytest

from homeward.ml import layout
from homeward.runtime import materialize
from homeward.schemas import label_column

ROW_COUNT = 600
HORIZON_DAYS = (14, 30)


@pytest.fixture(scope="module")
def training(spark):
    features_df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id AS source_row_id",
        "string(id % 3) AS breed_group",
        "pmod(hash(id), 25) AS age_in_days",
    )
    label_exprs = (
        f"int(age_in_days + 9 * int(breed_group) <= {days}) AS {label_column(days)}"
        for days in HORIZON_DAYS
    )
    return materialize(features_df.selectExpr("*", *label_exprs))


@pytest.fixture(scope="module")
def requests(training):
    return training.selectExpr("*", "if(source_row_id % 2 = 0, 14, 30) AS days_window")


def test_layouts_fit_in_one_pass_match_separate_fits(training):
    features = layout.CLASSIFIER_FEATURES.present_in(training)
    predicates = ["breed_group != '1' AND age_in_days < 9", "age_in_days > 15"]
    layouts = layout.fit_layouts(
        training, features, [f"if({predicate}, 1, NULL)" for predicate in predicates]
    )
    assert layouts == [
        layout.fit_slots(training.filter(predicate), features)
        for predicate in predicates
    ]
    assert [slot.level for slot in layouts[0]] == ["0", "2", None]
