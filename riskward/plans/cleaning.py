"""Jobs that profile the raw line list and clean it into the study cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskward.functions.ages import age_band
from riskward.functions.outcomes import (
    INVALID_OUTCOMES,
    INVALID_OUTCOMES,
    death_label,
    recode,
)
from riskward.operators import profile
from riskward.operators.cohort import clean_cohort, derive_features, derived_columns
from riskward.runtime.parallel import ensure_parallelism
from riskward.schema import CASE_ID, LABEL
from riskward.sources.resuming import resumable
from riskward.sources.tables import read_table
from riskward.sources.workspace import Workspace


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reports")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the present and missing values in every column of the raw line list."""
    return profile.missing_counts(_read_reports(spark, data_dir))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and mode of each string column before encoding."""
    reports = _read_reports(spark, data_dir)
    string_cols = [name for name, dtype in reports.dtypes if dtype == "string"]
    return profile.estimate_categories(
        ensure_parallelism(reports.select(*string_cols)), string_cols
    )


def cohort_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped by each completeness filter, per country."""
    return profile.filter_funnel(_read_reports(spark, data_dir), ["country"])


def unmapped_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outcomes, ages and dates that match no mapping or parsing rule, so the rules can be extended."""
    return profile.find_unmapped_values(_read_reports(spark, data_dir))


def recode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each case with a valid outcome to its standard outcome group and death label."""
    valid_reports = _read_reports(spark, data_dir).filter(
        ~col("outcome").isin(*INVALID_OUTCOMES)
    )
    return valid_reports.select(
        CASE_ID,
        recode("outcome").alias("outcome_group"),
        death_label("outcome").alias(LABEL),
    )


def band_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each case's free-text age into a ten-year age band."""
    return _read_reports(spark, data_dir).select(
        CASE_ID, age_band("age").alias("age_band")
    )


@resumable("case_reports")
def clean_case_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stray_outcomes: tuple[str, ...] = INVALID_OUTCOMES,
) -> DataFrame:
    """Filter to reports usable for modelling, add labels, band ages and parse dates. Writes ``cohort``."""
    cohort = clean_cohort(_read_reports(spark, data_dir), stray_outcomes=stray_outcomes)
    return Workspace.open(spark, output_dir).write("cohort", cohort)


@resumable("case_reports")
def derive_case_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive calendar fields, date differences and reconciled flags for the cohort. Writes ``derived_features``."""
    feature_exprs = [expr.alias(name) for name, expr in derived_columns().items()]
    features = clean_cohort(_read_reports(spark, data_dir)).select(
        CASE_ID, LABEL, *feature_exprs
    )
    return Workspace.open(spark, output_dir).write("derived_features", features)


def sparse_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cleaned and derived columns have enough non-missing values for modelling."""
    return profile.screen_sparse_columns(
        derive_features(clean_cohort(_read_reports(spark, data_dir)))
    )


def class_balance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's death rate as a rollup over country, age band and sex, including the overall rate."""
    cohort = clean_cohort(_read_reports(spark, data_dir), keep=["country"])
    return profile.class_balance_rollup(cohort, ["country", "age", "sex"])
