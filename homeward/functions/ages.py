"""Convert free-text and form-field ages to days, and bucket them into life stages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    try_multiply,
    when,
)

from homeward.functions.choice import first_match
from homeward.functions.numbers import indicator
from homeward.functions.text import SPACE, WORD_CHARACTER

# Days per age unit. If a word contains several units, the first one listed takes precedence.
DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30, "year": 365}

# Inclusive lower bound of each life stage, in days.
YOUNG_MIN_DAYS = 180
ADULT_MIN_DAYS = 730
SENIOR_MIN_DAYS = 2920

# Fast path: the word after the number is almost always just a unit. Otherwise, search it for each unit in order.
_UNIT_PATTERN = "|".join(DAYS_PER_UNIT)
_UNIT_PREFIX_PATTERN = "|".join(
    [
        rf"(?=(?:{_UNIT_PATTERN})s?\z)",
        *(f"{WORD_CHARACTER}*?(?={unit})" for unit in DAYS_PER_UNIT),
    ]
)
_AGE_UNIT_PATTERN = f"^[0-9]++{SPACE}++(?:{_UNIT_PREFIX_PATTERN})({_UNIT_PATTERN})"


def parse_age_days(text: Column) -> Column:
    """Parse a trimmed age such as ``3 weeks`` into days. Return null for any other format or on overflow."""
    days_per_unit = map_from_arrays(
        lit(list(DAYS_PER_UNIT)), lit(list(DAYS_PER_UNIT.values()))
    )
    amount = regexp_extract(text, "^[0-9]+", 0).try_cast("long")
    return try_multiply(
        amount, days_per_unit[regexp_extract(lower(text), _AGE_UNIT_PATTERN, 1)]
    )


def age_days_from_unit(value: Column, unit: Column) -> Column:
    """Convert a value with an exact plural unit such as ``weeks`` to days. Any other unit is treated as days."""
    factor = first_match(
        (unit == f"{name}s", days) for name, days in DAYS_PER_UNIT.items()
    )
    return value.cast("long") * factor.otherwise(1)


def age_bucket(days: Column) -> Column:
    """Bucket an age into baby, young, adult or senior. Return null for a null age."""
    return (
        when(days >= SENIOR_MIN_DAYS, "senior")
        .when(days >= ADULT_MIN_DAYS, "adult")
        .when(days >= YOUNG_MIN_DAYS, "young")
        .when(days.isNotNull(), "baby")
    )


def life_stage_flags(days: Column) -> dict[str, Column]:
    """Return 1/0 flags for the youngest and oldest life stages. Both are 0 for a null age."""
    return {
        "is_puppy_kitten": indicator(days < YOUNG_MIN_DAYS),
        "is_senior": indicator(days >= SENIOR_MIN_DAYS),
    }
