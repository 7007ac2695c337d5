"""Column names, declared schemas and domain constants shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from homeward.errors import InputError

DOG = "Dog"
CAT = "Cat"
SPECIES = (DOG, CAT)
ADOPTION = "Adoption"
UNKNOWN = "Unknown"
OTHER = "Other"

# Adoption forecast horizons, in days.
HORIZONS = (7, 14, 30, 60)

# Maps each outcome flag to the outcome types that set it.
OUTCOME_FLAGS = {
    "is_adopted": (ADOPTION,),
    "is_transferred": ("Transfer",),
    "is_died_or_euthanized": ("Died", "Euthanasia"),
}

# Maps each of the 13 standard columns to its accepted normalized headers, in priority order.
COLUMN_ALIASES = {
    "animal_id": ("animal_id", "animalid"),
    "name": ("name", "animal_name"),
    "animal_type": ("animal_type", "animaltype", "type"),
    "breed": ("breed",),
    "color": ("color",),
    "sex_upon_intake": ("sex_upon_intake", "sex_upon_outcome", "sex"),
    "age_upon_intake": ("age_upon_intake", "age_upon_outcome", "age"),
    "intake_datetime": ("datetime_intake", "intake_datetime", "datetime", "date_time"),
    "outcome_datetime": ("datetime_outcome", "outcome_datetime"),
    "intake_type": ("intake_type",),
    "intake_condition": ("intake_condition",),
    "outcome_type": ("outcome_type",),
    "outcome_subtype": ("outcome_subtype",),
}
STANDARD_COLUMNS = tuple(COLUMN_ALIASES)

# The standard columns as named in the main export and its change feed.
RECORD_FIELDS = tuple(
    "animal_name" if name == "name" else name for name in STANDARD_COLUMNS
)

CALENDAR_PARTS = ("year", "month", "day", "dayofweek", "is_weekend")
INTAKE_CALENDAR = tuple(f"intake_{part}" for part in CALENDAR_PARTS)
OUTCOME_CALENDAR = tuple(f"outcome_{part}" for part in CALENDAR_PARTS)

# Staging table columns that follow the key column.
STAGED_COLUMNS = (
    *STANDARD_COLUMNS,
    "age_in_days",
    "age_bucket",
    "length_of_stay_days",
    "has_name",
    "is_dog",
    "is_cat",
    *OUTCOME_FLAGS,
    *INTAKE_CALENDAR,
    *OUTCOME_CALENDAR,
)

TARGET = "target_days_to_adoption"

# Model features, in feature vector order.
CATEGORICAL_FEATURES = (
    "animal_type",
    "breed_group",
    "color_primary",
    "sex_upon_intake",
    "age_bucket",
    "intake_type",
    "intake_condition",
)
NUMERIC_FEATURES = (
    "age_in_days",
    "has_name",
    "is_mix",
    "is_puppy_kitten",
    "is_senior",
    *INTAKE_CALENDAR,
    "is_summer",
    "is_holiday_season",
)

# Scoring request fields: the model features and the horizon. Categorical fields are strings; the rest are integers.
REQUEST_FIELDS = (
    "animal_type",
    "breed_group",
    "is_mix",
    "color_primary",
    "sex_upon_intake",
    "age_bucket",
    "age_in_days",
    "has_name",
    "is_puppy_kitten",
    "is_senior",
    "intake_type",
    "intake_condition",
    *INTAKE_CALENDAR,
    "is_summer",
    "is_holiday_season",
    "days_window",
)

# Explicit column types for the CSV and file stream sources.
STAY_TYPES = {
    "record_no": "bigint",
    **dict.fromkeys(RECORD_FIELDS, "string"),
    "intake_notes": "string",
    "age_upon_intake_years": "double",
    "age_upon_intake_age_group": "string",
    "intake_month": "int",
    "intake_weekday": "string",
    "intake_hour": "int",
    "time_in_shelter_days": "double",
}
CHANGE_TYPES = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_delete": "boolean",
    "record_no": "bigint",
    **dict.fromkeys(RECORD_FIELDS, "string"),
}
REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "request_json": "string",
}


def label_column(horizon: int) -> str:
    """Return the name of the label column for adoption within ``horizon`` days."""
    return f"target_adopted_within_{horizon}_days"


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise an ``InputError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{context} needs the missing column(s): {', '.join(missing)}")
