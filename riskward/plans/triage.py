"""Jobs that rank patients by mortality risk and validate the models and features behind the ranking."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from riskward.models.backtest import score_walk_forward
from riskward.models.explanation import term_importance
from riskward.models.formula import Formula
from riskward.models.logistic import DEFAULT_C, LogisticModel
from riskward.models.risk_model import PreparedCases, RiskModel
from riskward.operators import curves, risk_bins
from riskward.operators.cohort import clean_cohort, derive_features, get_open_cases
from riskward.operators.feature_table import drop_leaky_features
from riskward.operators.joins import null_safe_join, union_all
from riskward.operators.preparation import feature_columns, holdout_part, training_part
from riskward.operators.profile import class_balance, class_sizes, screen_sparse_columns
from riskward.operators.ranking import add_row_numbers, top_n_per_group
from riskward.operators.sampling import fold_of, with_class_turns
from riskward.plans.training import fit_and_score
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import create_local_df
from riskward.schema import (
    CASE_ID,
    COORDINATES,
    DEMOGRAPHICS,
    LABEL,
    SPLIT,
    TEST,
    TRAIN,
)
from riskward.sources.resuming import COHORT_TABLES, resumable
from riskward.sources.tables import read_table
from riskward.sources.workspace import Workspace

# The numeric features that are known when a patient arrives.
ARRIVAL_FEATURES = (
    *COORDINATES,
    "symptoms_binary",
    "chronic_disease_binary",
    "symptom_disease_binary",
    "travel_history_binary",
    "date_confirmation_month",
    "difference_confirmation_onset",
)

PLACES_PER_REGION = 20
LEAK_CHECK_FOLDS = 5


def load_formula(spark: SparkSession, data_dir: str) -> Formula:
    return Formula.from_table(read_table(spark, data_dir, "model_terms"))


@resumable("holdout_cases", "model_terms")
def score_with_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout cases with the stored logistic formula, without training. Writes ``scores``."""
    scored = load_formula(spark, data_dir).score(
        read_table(spark, data_dir, "holdout_cases")
    )
    scores = scored.select(CASE_ID, col(LABEL).alias("label"), "prediction", "prob")
    return Workspace.open(spark, output_dir).write("scores", scores)


def explain_case_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the stored formula's log odds per holdout case, ranked by magnitude."""
    formula = load_formula(spark, data_dir)
    cases = read_table(spark, data_dir, "holdout_cases")
    contributions = formula.contributions(cases)
    structs = [
        struct(-F.round(F.abs(value), 9), lit(name), value)
        for name, value in contributions.items()
    ]
    struct_type = "struct<rank: double, feature: string, contribution: double>"
    ranked = posexplode(
        sort_array(
            array(*(s.cast(struct_type) for s in structs)).cast(f"array<{struct_type}>")
        )
    )
    exploded = formula.score(cases).select(
        CASE_ID, "prob", ranked.alias("position", "part")
    )
    return exploded.select(
        CASE_ID, "part.feature", "part.contribution", "position", "prob"
    )


def stored_model_permutation_importance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the permutation importance of each term of the stored formula on the holdout cases."""
    return term_importance(
        load_formula(spark, data_dir), read_table(spark, data_dir, "holdout_cases")
    )


def triage_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk holdout patients in each region, as scored by the stored formula."""
    cases = read_table(spark, data_dir, "holdout_cases")
    scored = (
        load_formula(spark, data_dir)
        .score(cases)
        .select("admin1", CASE_ID, "age", "prob")
    )
    top_cases = top_n_per_group(
        scored,
        ["admin1"],
        [F.round("prob", 9).desc(), CASE_ID],
        PLACES_PER_REGION,
        "priority",
    )
    region_counts = cases.groupBy("admin1").agg(count("*").alias("region_cases"))
    return null_safe_join(top_cases, region_counts, ["admin1"]).select(
        "admin1", "priority", CASE_ID, "age", "prob", "region_cases"
    )


@resumable(*COHORT_TABLES)
def holdout_triage_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = DEFAULT_C,
    bins: int = risk_bins.BINS,
) -> DataFrame:
    """Fit the logistic model, bin the holdout cases by risk and compute classification rates at each bin's cutoff.

    Uses five bins by default. Saves the model and writes ``scores`` and ``triage_table``.
    """
    workspace = Workspace.open(spark, output_dir)
    scores = holdout_part(
        fit_and_score(workspace, data_dir, partial(LogisticModel.fit, c=c))
    )
    summary, cutoffs = run_in_parallel(
        spark,
        lambda: risk_bins.bin_summary(scores, [], CASE_ID, bins),
        lambda: risk_bins.rates_at_cutoffs(scores, bins=bins),
    )
    triage_table = summary.join(
        cutoffs.select("bin", "tpr", "fnr", "fpr", "tnr"), "bin"
    )
    return workspace.write("triage_table", triage_table).orderBy("bin")


@resumable("case_reports")
def triage_open_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = DEFAULT_C,
) -> DataFrame:
    """Train on the closed cases and rank each country's open cases using the features known on arrival.

    Saves the model and writes ``ranked_cases``, ordered by country and priority.
    """
    workspace = Workspace.open(spark, output_dir)
    reports = read_table(spark, data_dir, "case_reports")
    closed_cases = checkpoint(
        derive_features(clean_cohort(reports)).select(
            CASE_ID, LABEL, *DEMOGRAPHICS, *ARRIVAL_FEATURES
        )
    )
    cases = PreparedCases.of(closed_cases)
    if not cases.rarer_class:
        return create_local_df(
            spark, [], "case_id bigint, country string, prob double, priority bigint"
        )
    model = RiskModel(
        cases.preparation, LogisticModel.fit(cases.vectors, cases.layout, c)
    )
    model.save(workspace)
    scored = checkpoint(
        model.score(derive_features(get_open_cases(reports)), keep=["country"])
    )
    ranked = add_row_numbers(scored, ["country"], [desc("prob"), CASE_ID])
    return workspace.write(
        "ranked_cases",
        ranked.selectExpr(CASE_ID, "country", "prob", "position + 1 AS priority"),
    )


def backtest_by_month(
    spark: SparkSession, data_dir: str, *, c: float = DEFAULT_C
) -> DataFrame:
    """Run a walk-forward backtest, scoring each month's cases with a triage model trained on all earlier months.

    Reports ROC AUC and expected deaths per month. Both are null for a month whose training data is missing
    a class.
    """
    cohort = derive_features(clean_cohort(read_table(spark, data_dir, "case_reports")))
    period = unix_date(trunc("date_confirmation", "month")).alias("period")
    cases = checkpoint(
        cohort.select(CASE_ID, LABEL, period, *DEMOGRAPHICS, *ARRIVAL_FEATURES).dropna(
            subset="period"
        )
    )
    scores = checkpoint(
        score_walk_forward(cases, "period", DEMOGRAPHICS, ARRIVAL_FEATURES, c)
    )
    thresholds = curves.threshold_counts(scores, ["period"])
    expected_deaths = thresholds.groupBy("period").agg(
        expr("sum(prob * (pos + neg)) AS expected_deaths")
    )
    monthly_stats = class_balance(cases, ["period"]).join(
        expected_deaths, "period", "left"
    )
    return monthly_stats.join(
        curves.ranking_quality(thresholds, ["period"]), "period", "left"
    ).selectExpr(
        "date_from_unix_date(period) AS month",
        "sum(cases) OVER (PARTITION BY 0 ORDER BY period) - cases AS train_rows",
        "cases AS test_rows",
        *("deaths", "expected_deaths", "roc_area"),
    )


def outcome_date_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of logistic models with and without features derived from the death or discharge date.

    That date is unknown at triage, so any gain is target leakage that would not carry over to a deployed model.
    """
    cohort = derive_features(clean_cohort(read_table(spark, data_dir, "case_reports")))
    _, numeric_cols = feature_columns(cohort)
    cohort = checkpoint(cohort.select(CASE_ID, LABEL, *DEMOGRAPHICS, *numeric_cols))
    class_counts, retained_cols, numbered_cohort = run_in_parallel(
        spark,
        lambda: class_sizes(cohort),
        lambda: [
            row.column_name
            for row in screen_sparse_columns(cohort.select(*numeric_cols))
            .filter("kept")
            .collect()
        ],
        lambda: with_class_turns(cohort),
    )
    if min(class_counts) < LEAK_CHECK_FOLDS:
        return create_local_df(
            spark, [], "variant string, features int, test_rows bigint, roc_area double"
        )
    split_cohort = numbered_cohort.withColumn(
        SPLIT, when(fold_of(LEAK_CHECK_FOLDS) == 0, TEST).otherwise(TRAIN)
    )
    # Put the features known at triage first so both variants can share one preprocessing pass.
    triage_cols = drop_leaky_features(retained_cols)
    cases = PreparedCases.of(
        split_cohort, DEMOGRAPHICS, list(dict.fromkeys([*triage_cols, *retained_cols]))
    )

    def score_variant(variant: str, num_numeric: int) -> DataFrame:
        vectors = cases.vectors.withColumn(
            "numbers", F.slice("numbers", 1, num_numeric)
        )
        model = LogisticModel.fit(
            training_part(vectors), replace(cases.layout, numbers=num_numeric)
        )
        variant_cols = {
            "variant": lit(variant),
            "features": lit(len(DEMOGRAPHICS) + num_numeric),
        }
        return model.score(holdout_part(vectors)).withColumns(variant_cols)

    variants = {"all": len(retained_cols), "at_triage": len(triage_cols)}
    scores = union_all(
        run_in_parallel(
            spark, *(partial(score_variant, *variant) for variant in variants.items())
        )
    )
    keys = ["variant", "features"]
    return curves.ranking_quality(
        curves.threshold_counts(scores, keys), keys
    ).selectExpr(*keys, "n AS test_rows", "roc_area")
