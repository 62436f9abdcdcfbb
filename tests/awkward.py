"""Small edge-case tables derived from the sample data."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from tests.support import replace_columns, read_input, write_inputs

# Synthetic boundary values for the cleaning rules, both valid and invalid.
AGES = [
    "45\n",
    " 45",
    "45.",
    "9." + "9" * 20,
    "9" * 400,
    "０５",
    "1080 months",
    "519 weeks",
    "5  -  14",
    "0-18 ",
    "",
]
DATES = [
    "29.02.2021",
    "29.2.2020",
    "1.1.1677",
    "31.12.2261",
    "1.1.2262",
    "03.02.2020\n",
    "0.1.2020",
    "1.13.2020",
    " ",
]
TEXTS = [
    "",
    " ",
    "z",
    "Z",
    "é",
    "\U0001f600",
    "\uffff",
    "it's",
    "back\\slash",
    "${x}",
    None,
]


def inject_values(values, step: int = 1):
    """Return a column mapper that replaces the value in every ``step``-th row, cycling through ``values``."""
    return lambda i, original: original if i % step else values[i // step % len(values)]


def write_edge_case_tables(tiny_dir: str, output_dir: Path) -> str:
    """Write tables with skewed keys, many duplicates, ties, constant and all-null columns, and unusual strings."""
    reports, revisions, scores, terms, training, holdout = (
        read_input(tiny_dir, name)
        for name in (
            "case_reports",
            "case_revisions",
            "model_scores",
            "model_terms",
            "training_cases",
            "holdout_cases",
        )
    )
    duplicates = replace_columns(
        training.take([0] * 120),
        case_id=lambda i, _: -i,
        deceased_binary=inject_values([0, 0, 1]),
    )
    training = replace_columns(
        pa.concat_tables([training, duplicates]),
        exposure=None,
        sex="female",
        date_confirmation_year=inject_values([0.1, None, math.nan]),
        difference_admission_confirmation=inject_values([None, math.nan]),
    )
    edge_case_terms = replace_columns(
        terms.take([0, 1, 1, 2, 70]),
        term_id=lambda i, _: 100 + i,
        category=inject_values([None], 3),
    )
    return write_inputs(
        output_dir,
        case_reports=replace_columns(
            reports,
            age=inject_values(AGES, 9),
            date_confirmation=inject_values(DATES, 11),
            country=inject_values(["Hotland", "Hotland", "Hotland", "", None], 2),
            symptoms=inject_values(TEXTS, 5),
            latitude=inject_values([math.nan, None], 7),
        ),
        case_revisions=replace_columns(
            pa.concat_tables([revisions] * 2),
            revision_id=lambda i, _: i % len(revisions),
            revised_at=lambda i, original: (
                original if i % len(revisions) % 2 else datetime(2021, 1, 1)
            ),
            case_id=lambda i, original: (
                original if i % len(revisions) % 3 else reports["case_id"][0].as_py()
            ),
        ),
        model_scores=replace_columns(
            scores,
            prob=inject_values([0.0, 0.5, 0.5, 1.0], 2),
            case_id=inject_values([scores["case_id"][0].as_py()], 3),
            model=lambda i, original: {
                0: "alone",
                1: "pending",
                2: "deaths",
                3: "deaths",
            }.get(i, original),
            label=lambda i, original: {0: 0, 1: None, 2: 1, 3: 1}.get(i, original),
        ),
        model_terms=pa.concat_tables([terms, edge_case_terms]),
        training_cases=replace_columns(
            training,
            symptoms=lambda i, original: TEXTS[i % len(TEXTS)] if i < 240 else original,
        ),
        holdout_cases=replace_columns(
            holdout,
            case_id=lambda i, _: -i,
            admin1=inject_values(TEXTS, 2),
            longitude=inject_values([None, math.nan], 4),
        ),
    )
