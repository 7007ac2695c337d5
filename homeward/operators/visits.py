"""Time-based analysis of stays: per-animal visit history, daily census and the adoption curve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lag,
    lit,
    product,
    sequence,
)

from homeward.functions.sql import sql_explode_rows
from homeward.functions.times import whole_days_between
from homeward.operators.barriers import filter_without_pushdown
from homeward.operators.ordering import with_position_and_lag
from homeward.operators.staging import IS_OPEN
from homeward.runtime import materialize
from homeward.schemas import ADOPTION


def build_visit_history(stays: DataFrame) -> DataFrame:
    """Number each animal's stays by intake time and add details of the previous stay. Expects deduplicated input.

    The placeholder ID for untagged animals can be a heavily skewed key, so its rows are split across tasks.
    """
    visits = filter_without_pushdown(
        stays, "animal_id IS NOT NULL AND intake_datetime IS NOT NULL"
    ).selectExpr(
        "source_row_id",
        "animal_id",
        "intake_datetime",
        "struct(outcome_type, outcome_datetime) AS outcome",
    )
    ordered_df = with_position_and_lag(
        visits, "animal_id", ["intake_datetime", "source_row_id"], "outcome"
    )
    previous_outcome = ordered_df.previous_outcome
    return ordered_df.select(
        "source_row_id",
        "animal_id",
        ordered_df.position.alias("visit_no"),
        ordered_df.group_size.alias("visit_count"),
        previous_outcome.outcome_type.alias("previous_outcome_type"),
        whole_days_between(
            previous_outcome.outcome_datetime, ordered_df.intake_datetime
        ).alias("days_away"),
        previous_outcome.outcome_type.eqNullSafe(ADOPTION).alias(
            "returned_after_adoption"
        ),
    )


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Count daily intakes, outcomes and animals in care per species, including days with no activity.

    Expects deduplicated input. Each stay yields one intake event and at most one outcome event, not a row per day
    in care. Events are aggregated by day first, so the valid year range bounds the running total's window size.
    """
    intake_event = {"census_date": "date(intake_datetime)", "arrives": True}
    outcome_event = {"census_date": "date(outcome_datetime)", "arrives": False}
    daily_counts = materialize(
        filter_without_pushdown(
            stays, f"length_of_stay_days IS NOT NULL OR ({IS_OPEN})"
        )
        .selectExpr("animal_type", sql_explode_rows([intake_event, outcome_event]))
        .filter("census_date IS NOT NULL")
        .groupBy("census_date", "animal_type")
        .agg(
            expr("count_if(arrives) AS intakes"),
            expr("count_if(NOT arrives) AS outcomes"),
        )
    )
    first_day, last_day = daily_counts.selectExpr(
        "min(unix_date(census_date))", "max(unix_date(census_date))"
    ).first()
    dates = sequence(
        date_from_unix_date(lit(first_day)), date_from_unix_date(lit(last_day))
    )
    date_spine = (
        daily_counts.select("animal_type")
        .distinct()
        .withColumn("census_date", explode(dates))
    )
    cumulative_window = Window.partitionBy("animal_type").orderBy("census_date")
    return (
        date_spine.join(daily_counts, ["census_date", "animal_type"], "left")
        .fillna(0)
        .withColumn("in_care", expr("sum(intakes - outcomes)").over(cumulative_window))
    )


def compute_adoption_curve(stays: DataFrame) -> DataFrame:
    """Estimate the shares adopted, with other outcomes and still in care per species and stay day (Aalen-Johansen).

    Open stays are right-censored at the latest timestamp in the data, and other outcomes are competing risks.
    Stays are aggregated by day first, so the valid year range bounds the size of each window partition.
    """
    eligible_stays = filter_without_pushdown(
        stays, f"length_of_stay_days IS NOT NULL OR ({IS_OPEN})"
    )
    open_since = expr(f"if({IS_OPEN}, intake_datetime, NULL)")
    grouped_stays = eligible_stays.groupBy(
        "animal_type", "length_of_stay_days", "is_adopted", open_since
    )
    counts = materialize(
        grouped_stays.agg(
            count("*"), F.max(coalesce("outcome_datetime", "intake_datetime"))
        )
    )
    counts = counts.toDF(
        "animal_type", "days", "is_adopted", "open_since", "stays", "last_time"
    )
    censoring_day = whole_days_between(
        col("open_since"), counts.agg(F.max("last_time")).scalar()
    )
    status_conditions = {
        "adopted": "is_adopted",
        "other_outcomes": "days >= 0 AND NOT is_adopted",
        "still_open": "days IS NULL",
    }
    daily_counts = materialize(
        counts.withColumn("stay_day", coalesce("days", censoring_day))
        .groupBy("animal_type", "stay_day")
        .agg(
            *(
                expr(f"sum(if({condition}, stays, 0)) AS {name}")
                for name, condition in status_conditions.items()
            )
        )
    )
    max_stay_days = daily_counts.groupBy("animal_type").agg(
        F.max("stay_day").alias("last_day")
    )
    day_spine = max_stay_days.selectExpr(
        "animal_type", "explode(sequence(0L, last_day)) AS stay_day"
    )

    species_window = Window.partitionBy("animal_type")
    cumulative_window = species_window.orderBy("stay_day")
    at_risk = col("at_risk")
    return (
        day_spine.join(daily_counts, ["animal_type", "stay_day"], "left")
        .fillna(0)
        .withColumn(
            "at_risk",
            expr(f"sum({' + '.join(status_conditions)})").over(
                species_window.orderBy(desc("stay_day"))
            ),
        )
        .withColumn(
            "share_in_care",
            product(expr("(at_risk - adopted - other_outcomes) / at_risk")).over(
                cumulative_window
            ),
        )
        .withColumn(
            "share_of_one",
            lag("share_in_care", default=1.0).over(cumulative_window) / at_risk,
        )
        .select(
            "animal_type",
            "stay_day",
            "at_risk",
            *status_conditions,
            expr("sum(share_of_one * adopted)")
            .over(cumulative_window)
            .alias("share_adopted"),
            expr("sum(share_of_one * other_outcomes)")
            .over(cumulative_window)
            .alias("share_other"),
            "share_in_care",
        )
    )
