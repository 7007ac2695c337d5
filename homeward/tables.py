"""Names of what the jobs publish in a warehouse, as ``namespace.name``."""

RAW_STAYS = "raw.stays"
APPLIED_CHANGES = "raw.applied_changes"
BRANCH_RECORDS = "raw.branch_records"
REJECTED_FILES = "raw.rejected_files"

STAGING = "staging.pet_features"
STREAMED_STAGING = "staging.arrived_pet_features"
BRANCH_STAGING = "staging.branch_pet_features"
VALIDATED_BRANCH_STAYS = "staging.passed_branch_stays"
VALIDATED_AFFILIATE_STAYS = "staging.passed_affiliate_stays"
VALID_AFFILIATE_ROWS = "staging.good_affiliate_rows"

FILE_VALIDATION_RESULTS = "quality.file_verdicts"
BATCH_VALIDATION_RESULTS = "quality.batch_verdicts"
QUARANTINED_ROWS = "quality.quarantined_rows"
DAILY_FEED_QUALITY = "quality.daily_feed_quality"

DIM_ANIMAL = "mart.dim_animal"
DIM_BREED = "mart.dim_breed"
DIM_TIME = "mart.dim_time"
FACT = "mart.fact_pet_outcomes"
MONTHLY_SUMMARY = "mart.pet_outcome_summary"
STREAMED_MONTHLY_SUMMARY = "mart.arrived_outcome_summary"
BREED_SUMMARY = "mart.breed_adoption_summary"
BREED_YEAR_SUMMARY = "mart.breed_year_summary"

TRAINING = "ml.adoption_training_data"
REGRESSOR = "ml.regressor"
CLASSIFIER_REPORT = "ml.classifier_report"
REGRESSOR_REPORT = "ml.regressor_report"
TUNING_RESULTS = "ml.tuning_results"

OPTION_CATALOG = "serving.option_catalog"
VALID_REQUESTS = "serving.valid_requests"
REJECTED_REQUESTS = "serving.rejected_requests"
REQUEST_RESPONSES = "serving.request_responses"
STREAMED_RESPONSES = "serving.streamed_responses"
HOURLY_TRAFFIC = "serving.hourly_traffic"
FORM_REQUESTS = "serving.form_requests"
REJECTED_FORMS = "serving.rejected_forms"
FORM_RESPONSES = "serving.form_responses"
TAXONOMY_EFFECTS = "serving.taxonomy_effects"
OPEN_STAY_FORECASTS = "serving.open_stay_forecasts"

# Tables written by a full refresh, in publish order.
REFRESH_TABLES = (
    RAW_STAYS,
    STAGING,
    DIM_ANIMAL,
    DIM_BREED,
    DIM_TIME,
    FACT,
    MONTHLY_SUMMARY,
    BREED_SUMMARY,
    TRAINING,
)


def classifier_name(horizon: int) -> str:
    """Return the name of the saved classifier for ``horizon``."""
    return f"ml.classifier_{horizon}"
