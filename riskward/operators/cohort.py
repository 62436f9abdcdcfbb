"""Build the labelled study cohort and its derived features from raw reports. No step requires a shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, isnull

from riskward.functions.ages import age_band
from riskward.functions.dates import date_parts, parse_date
from riskward.functions.numbers import observed
from riskward.functions.outcomes import INVALID_OUTCOMES, death_label
from riskward.schema import CASE_ID, DATES, LABEL
from riskward.sources.tables import require_columns

# Identifier, location and annotation columns that are not useful as model features.
UNUSED_COLUMNS = (
    "id",
    "city",
    "province",
    "country",
    "geo_resolution",
    "additional_information",
    "source",
    "country_new",
    "admin_id",
    "data_moderator_initials",
)

# The (end, start) date pairs whose difference in days is a feature.
DATE_DIFF_PAIRS = (
    ("admission", "onset"),
    ("confirmation", "onset"),
    ("onset", "travel"),
    ("deathordischarge", "onset"),
    ("admission", "confirmation"),
    ("admission", "travel"),
    ("deathordischarge", "admission"),
    ("deathordischarge", "confirmation"),
    ("confirmation", "travel"),
)


def exclusion_conditions(
    stray_outcomes: Sequence[str] = INVALID_OUTCOMES,
) -> dict[str, Column]:
    """Return the cohort exclusion conditions, keyed by reason, in evaluation order."""
    return {
        "no_outcome": isnull("outcome"),
        "stray_outcome": col("outcome").isin(*stray_outcomes),
        "no_sex": isnull("sex"),
        "no_age": isnull("age"),
        "no_confirmation": isnull("date_confirmation"),
    }


def in_cohort(stray_outcomes: Sequence[str] = INVALID_OUTCOMES) -> Column:
    """Return a predicate for raw reports that are complete enough to model. An unparseable date counts as present."""
    return reduce(
        and_, (~excluded for excluded in exclusion_conditions(stray_outcomes).values())
    )


def clean_values(reports: DataFrame) -> DataFrame:
    """Bucket ages into bands, parse dates and replace NaN with null."""
    double_cols = {
        name: observed(name) for name, dtype in reports.dtypes if dtype == "double"
    }
    date_cols = {name: parse_date(name) for name in DATES.values()}
    return reports.withColumns({"age": age_band("age"), **date_cols, **double_cols})


def clean_cohort(
    reports: DataFrame,
    keep: Sequence[str] = (CASE_ID,),
    stray_outcomes: Sequence[str] = INVALID_OUTCOMES,
) -> DataFrame:
    """Filter to complete reports and clean them, returning the ``keep`` columns, the label and candidate features."""
    require_columns(reports, [*keep, "outcome", "sex", "age", *DATES.values()])
    features = [
        name
        for name in reports.columns
        if name not in {*keep, *UNUSED_COLUMNS, "outcome"}
    ]
    cleaned_df = clean_values(reports.filter(in_cohort(stray_outcomes)))
    return cleaned_df.select(*keep, death_label("outcome").alias(LABEL), *features)


def get_scorable_cases(reports: DataFrame) -> DataFrame:
    """Filter and clean reports with the cohort rules, ignoring the outcome criteria."""
    return clean_values(reports.dropna(subset=["age", "sex", "date_confirmation"]))


def get_open_cases(reports: DataFrame) -> DataFrame:
    """Return the scorable reports that have no outcome yet."""
    return get_scorable_cases(reports.filter(isnull("outcome")))


def date_diff_columns(
    pairs: Sequence[tuple[str, str]] = DATE_DIFF_PAIRS,
) -> dict[str, Column]:
    """Return the signed difference in days for each pair of parsed dates, keyed by feature name."""
    return {
        f"difference_{end}_{start}": datediff(DATES[end], DATES[start])
        for end, start in pairs
    }


def reconciled_flags() -> dict[str, Column]:
    """Return 0/1 flags that are set when the raw flag is true or any related column is non-null."""
    has_symptoms = "date_onset_symptoms IS NOT NULL OR symptoms IS NOT NULL"
    has_disease = "chronic_disease_binary IS TRUE OR chronic_disease IS NOT NULL"
    has_travel_history = """travel_history_binary IS TRUE OR travel_history_dates IS NOT NULL
        OR travel_history_location IS NOT NULL"""
    conditions = {
        "symptoms_binary": has_symptoms,
        "chronic_disease_binary": has_disease,
        "symptom_disease_binary": f"{has_symptoms} OR {has_disease}",
        "travel_history_binary": has_travel_history,
    }
    return {name: expr(f"int({condition})") for name, condition in conditions.items()}


def derived_columns() -> dict[str, Column]:
    """Return the date parts, date differences and flags of a cleaned case, keyed by feature name."""
    date_part_cols = {
        name: part for date in DATES.values() for name, part in date_parts(date).items()
    }
    return {**date_part_cols, **date_diff_columns(), **reconciled_flags()}


def derive_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the derived columns; the reconciled flags replace the raw flags of the same name."""
    return cleaned_df.withColumns(derived_columns())
