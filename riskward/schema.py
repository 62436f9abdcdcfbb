"""Column names and declared schemas of the case tables."""

CASE_ID = "case_id"
LABEL = "deceased_binary"

# The train/test split column and its values.
SPLIT = "split"
TRAIN = "train"
TEST = "test"

# The columns of a line list with their types, in table order.
LINE_LIST = {
    "id": "string",
    "age": "string",
    "sex": "string",
    "city": "string",
    "province": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "geo_resolution": "string",
    "date_onset_symptoms": "string",
    "date_admission_hospital": "string",
    "date_confirmation": "string",
    "symptoms": "string",
    "travel_history_dates": "string",
    "travel_history_location": "string",
    "additional_information": "string",
    "chronic_disease_binary": "boolean",
    "chronic_disease": "string",
    "source": "string",
    "outcome": "string",
    "date_death_or_discharge": "string",
    "country_new": "string",
    "admin_id": "string",
    "data_moderator_initials": "string",
    "travel_history_binary": "boolean",
    "admin1": "string",
    "lives_in_hotspot": "string",
    "exposure": "string",
    "care_setting": "string",
    "smoker": "string",
    "occupation": "string",
    "test_type": "string",
    "housing": "string",
    "report_channel": "string",
    "sequence_available": "string",
}

# The date columns of a line list, keyed by the short names used in date-difference features.
DATES = {
    "onset": "date_onset_symptoms",
    "admission": "date_admission_hospital",
    "confirmation": "date_confirmation",
    "travel": "travel_history_dates",
    "deathordischarge": "date_death_or_discharge",
}

# Features that every model uses, regardless of their feature selection scores.
COORDINATES = ("latitude", "longitude")
DEMOGRAPHICS = ("age", "sex")

_LINE_LIST_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in LINE_LIST.items())

# Explicit schemas for streaming reads, which do not use schema inference.
STREAM_SCHEMAS = {
    "case_archives": "archive_id bigint, archive_name string, fetched_at timestamp_ntz, content binary",
    "case_revisions": f"revision_id bigint, case_id bigint, revised_at timestamp_ntz, {_LINE_LIST_FIELDS}",
    "model_scores": """score_id bigint, case_id bigint, model string, split string, label int,
        prediction int, prob double, scored_at timestamp_ntz""",
    **dict.fromkeys(
        ("training_cases", "holdout_cases"),
        """case_id bigint, deceased_binary int, age string, sex string, admin1 string, care_setting string,
        exposure string, occupation string, symptoms string, chronic_disease_binary double,
        symptoms_binary double, symptom_disease_binary double, travel_history_binary double,
        date_confirmation_year double, date_confirmation_month double, difference_confirmation_onset double,
        difference_admission_confirmation double, latitude double, longitude double""",
    ),
}
