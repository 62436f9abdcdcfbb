"""Value-level tests for the data cleaning rules."""

from datetime import date

import pytest

from riskward.functions.ages import AGE_BANDS, age_band
from riskward.functions.dates import parse_date
from riskward.functions.outcomes import death_label, recode
from riskward.operators.cohort import clean_cohort, derive_features
from riskward.operators.profile import estimate_categories, missing_counts
from riskward.plans.cleaning import approx_category_counts
from riskward.runtime.small import create_local_df
from riskward.sources.tables import read_table
from tests.support import read_input


def apply_rule(spark, rule, texts) -> dict:
    return dict(
        create_local_df(spark, zip(texts), "text string")
        .select("text", rule("text"))
        .collect()
    )


def test_maps_ages_to_bands(spark):
    bands = {
        "0.25": "0-9",
        "6 weeks": "0-9",
        "119 months": "0-9",
        "120 months": "10-19",
        "29.6": "20-29",
        "0-20": "10-19",
        "18 - 100": "50-59",
        "23-72": "30-39",
        "65-": "80-89",
        "121": "90+",
    }
    assert apply_rule(spark, age_band, bands) == bands


def test_bands_and_unknown_ages_pass_through(spark):
    texts = [*AGE_BANDS, "70+", "unknown", " 45", "6 Months", "-5", "", None]
    assert apply_rule(spark, age_band, texts) == dict(zip(texts, texts))


def test_parses_only_complete_valid_dates(spark):
    dates = {
        "03.02.2020": date(2020, 2, 3),
        "3.2.2020": date(2020, 2, 3),
        "1.1.1678": date(1678, 1, 1),
    }
    dates |= dict.fromkeys(
        [
            "31.02.2020",
            "2020-02-03",
            "03.02.20",
            "1.2.2020 - 3.2.2020",
            "3.2.2020 ",
            "1.1.0202",
        ]
    )
    assert apply_rule(spark, parse_date, dates) == dates


def test_outcome_mapping_requires_exact_match(spark):
    texts = ["died", "Deceased", "DEAD", "Migrated", "stable "]
    expected = ["Deceased", "Deceased", "DEAD", "Receiving Treatment", "stable "]
    assert [*apply_rule(spark, recode, texts).values()] == expected
    assert [*apply_rule(spark, death_label, texts).values()] == [1, 1, 0, 0, 0]


def test_error_lists_missing_columns(spark, tiny_dir):
    with pytest.raises(ValueError, match="absent: outcome, sex"):
        clean_cohort(read_table(spark, tiny_dir, "case_reports").drop("sex", "outcome"))


def test_cleaning_uses_pruned_scan_without_shuffles_or_python_udfs(
    spark, tiny_dir, capsys
):
    derive_features(clean_cohort(read_table(spark, tiny_dir, "case_reports"))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "IsNotNull(outcome)" in plan
    assert not any(
        term in plan for term in ("Exchange", "Python", "additional_information")
    )


def test_missing_counts_handles_empty_table(spark):
    assert missing_counts(create_local_df(spark, [], "x double")).collect() == [
        ("x", 0, 0, 0, None)
    ]


def test_category_sketches_are_within_tolerance(spark, either_dir):
    reports = read_input(either_dir, "case_reports").to_pandas()
    for column, non_null_count, approx_distinct, approx_mode in approx_category_counts(
        spark, either_dir
    ).collect():
        counts = reports[column].value_counts()
        assert non_null_count == counts.sum()
        assert approx_distinct == pytest.approx(len(counts), rel=0.05)
        assert counts[approx_mode] >= counts.max() - 0.01 * non_null_count


def test_category_sketches_handle_blank_null_and_unique_columns(spark):
    df = spark.range(30_000).selectExpr(
        "'' AS blank", "string(null) AS empty", "string(id) AS distinct"
    )
    actual = {
        name: stats for name, *stats in estimate_categories(df, df.columns).collect()
    }
    assert actual["blank"] == [30_000, 1, ""]
    assert actual["empty"] == [0, 0, None]
    assert int(actual["distinct"][2]) in range(30_000)
