"""Standardize free-text outcomes and derive the death label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from riskward.functions.literals import sql_list, sql_map

DECEASED = "Deceased"

# Maps each canonical outcome to its alternative spellings.
OUTCOME_SPELLINGS = {
    DECEASED: ("dead", "Dead", "death", "Death", "died", "Died"),
    "Discharged": ("discharge", "discharged", "Discharged from hospital"),
    "Receiving Treatment": (
        "critical condition",
        "Critical condition",
        "critical condition, intubated as of 14.02.2020",
        "Migrated",
        "Migrated_Other",
        "severe",
        "severe illness",
        "Symptoms only improved with cough. Currently hospitalized for follow-up.",
        "treated in an intensive care unit (14.02.2020)",
        "Under treatment",
        "unstable",
    ),
    "Recovered": (
        "recovered",
        "recovering at home 03.03.2020",
        "released from quarantine",
    ),
    "Stable": ("stable", "stable condition"),
}

# Links that were pasted into the outcome column by mistake.
INVALID_OUTCOMES = ("https://example.org/junk",)


def standardize_spelling(column: str, spellings: Mapping[str, Sequence[str]]) -> Column:
    """Look up a value's canonical form in ``spellings`` by exact match, returning null if it is not listed."""
    lookup = {
        variant: canonical
        for canonical, variants in spellings.items()
        for variant in variants
    }
    return expr(f"try_element_at({sql_map(lookup)}, `{column}`)")


def recode(
    column: str, spellings: Mapping[str, Sequence[str]] = OUTCOME_SPELLINGS
) -> Column:
    """Replace known spellings with their canonical form, leaving other values unchanged."""
    return coalesce(standardize_spelling(column, spellings), column)


def death_label(column: str) -> Column:
    """Return 1 for any known spelling of death and 0 otherwise, including for cases still in treatment."""
    return expr(
        f"IF(`{column}` IN {sql_list([DECEASED, *OUTCOME_SPELLINGS[DECEASED]])}, 1, 0)"
    )
