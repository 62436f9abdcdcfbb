"""Bucket ages given as years, months, weeks or ranges into ten-year bands."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from riskward.functions.literals import sql_list
from riskward.functions.outcomes import standardize_spelling

OLDEST_BAND_START = 90
AGE_BANDS = (
    *(f"{start}-{start + 9}" for start in range(0, OLDEST_BAND_START, 10)),
    f"{OLDEST_BAND_START}+",
)

# Overrides for ranges that by convention do not use their midpoint's band, and for open-ended ranges (no midpoint).
BAND_EXCEPTIONS = {
    "10-19": ("0-18", "0-19"),
    "20-29": ("21-39",),
    "30-39": ("23-72", "36-45"),
    "40-49": ("8-68",),
    "50-59": ("11-80", "16-80", "18-60", "20-70", "22-66", "30-61", "30-69"),
    "60-69": ("15-88", "18-", "23-84", "25-89"),
    "70-79": ("50-", "55-", "60-", "60-79"),
    "80-89": ("50-99", "60-99", "65-", "75-"),
    "90+": ("80-", "80+", "85+"),
}


def age_band(column: str) -> Column:
    """Map an age to its ten-year band. Unrecognized values pass through so that they can be audited."""
    age = f"`{column}`"
    years = rf"""CASE
        WHEN {age} RLIKE r'\A[0-9]+(\.[0-9]+)?\z' THEN double(substring_index({age}, '.', 1))
        WHEN {age} RLIKE r'\A[0-9]+ *- *[0-9]+\z'
            THEN (double(substring_index({age}, '-', 1)) + double(substring_index({age}, '-', -1))) / 2
        WHEN {age} RLIKE r'\A[0-9]+ (month|week)s?\z'
            THEN double(substring_index({age}, ' ', 1)) / IF(contains({age}, 'month'), 12, 52)
    END"""
    band_index = (
        f"int(width_bucket({years}, 0, {OLDEST_BAND_START}, {len(AGE_BANDS) - 1}))"
    )
    computed_band = expr(f"try_element_at(array{sql_list(AGE_BANDS)}, {band_index})")
    return coalesce(
        standardize_spelling(column, BAND_EXCEPTIONS), computed_band, column
    )
