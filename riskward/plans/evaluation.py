"""Jobs that evaluate the score log for all models and splits at once.

Cases scored more than once are not deduplicated. Scores with a pending label are included only in jobs that
do not require labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskward.functions.ages import age_band
from riskward.operators import curves, metrics, risk_bins
from riskward.operators.joins import lookup_join
from riskward.operators.profile import class_balance
from riskward.runtime.scratch import checkpoint
from riskward.schema import CASE_ID, SPLIT, TEST
from riskward.sources.resuming import resumable
from riskward.sources.tables import read_table
from riskward.sources.workspace import Workspace

RUN_KEYS = ("model", SPLIT)
SCORE_ID = "score_id"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted class, with totals."""
    return metrics.confusion_with_totals(
        metrics.confusion_counts(_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages."""
    return metrics.class_report(
        metrics.confusion_counts(_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


@resumable("model_scores")
def model_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each model's training and test errors to detect overfitting.

    Writes ``comparison``, ``confusion_matrices`` and ``class_reports`` from a single scan of the score log.
    """
    counts = checkpoint(metrics.confusion_counts(_scores(spark, data_dir), RUN_KEYS))
    return Workspace.open(spark, output_dir).write_all(
        comparison=metrics.compare_splits(counts, RUN_KEYS),
        confusion_matrices=metrics.confusion_with_totals(counts, RUN_KEYS),
        class_reports=metrics.class_report(counts, RUN_KEYS),
    )["comparison"]


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC curves, dropping intermediate points between two equal steps."""
    return curves.roc_points(
        curves.threshold_counts(_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct probability threshold."""
    return curves.precision_recall(
        curves.threshold_counts(_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision and ROC AUC, with death as the positive class."""
    return curves.ranking_quality(
        curves.threshold_counts(_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points, so it can be plotted regardless of the score log's size."""
    return curves.sketched_roc(_scores(spark, data_dir), RUN_KEYS)


def risk_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's rank and percentile. Tied probabilities get their average rank."""
    ranked = risk_bins.midranks(_scores(spark, data_dir), RUN_KEYS, SCORE_ID)
    return ranked.select(SCORE_ID, *RUN_KEYS, CASE_ID, "risk_rank", "rank_pct")


@resumable("model_scores")
def assign_risk_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bins: int = risk_bins.BINS
) -> DataFrame:
    """Assign scores to equal-frequency risk bins (five by default). Writes ``binned_cases``."""
    scores = _scores(spark, data_dir).select(SCORE_ID, *RUN_KEYS, CASE_ID, "prob")
    binned = risk_bins.assign_bins(scores, RUN_KEYS, SCORE_ID, bins).drop("prob")
    return Workspace.open(spark, output_dir).write("binned_cases", binned)


def cutoff_rates(
    spark: SparkSession, data_dir: str, *, bins: int = risk_bins.BINS
) -> DataFrame:
    """Compute sensitivity and specificity using each bin's upper edge as the threshold."""
    return risk_bins.rates_at_cutoffs(_scores(spark, data_dir), RUN_KEYS, bins)


def approx_risk_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four probability boundaries between the risk bins without sorting the score log."""
    return risk_bins.sketched_bin_edges(_scores(spark, data_dir), RUN_KEYS)


@resumable("model_scores")
def triage_bin_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bins: int = risk_bins.BINS
) -> DataFrame:
    """Build the triage table of risk bins (five by default) and their death rates.

    Writes ``bins``, ``cutoff_rates`` and the ``overall`` counts of cases and deaths.
    """
    scores = metrics.filter_labelled(_scores(spark, data_dir))
    return Workspace.open(spark, output_dir).write_all(
        bins=lambda: risk_bins.bin_summary(scores, RUN_KEYS, SCORE_ID, bins),
        cutoff_rates=lambda: risk_bins.rates_at_cutoffs(scores, RUN_KEYS, bins),
        overall=class_balance(scores, RUN_KEYS, "label"),
    )["bins"]


def risk_bins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk bins separately for each country and compare expected with observed deaths."""
    countries = read_table(spark, data_dir, "case_reports").select(CASE_ID, "country")
    scores = lookup_join(
        metrics.filter_labelled(_scores(spark, data_dir)),
        countries,
        [CASE_ID],
        SCORE_ID,
    )
    return risk_bins.bin_calibration(scores, [*RUN_KEYS, "country"], SCORE_ID)


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's test errors by age band and sex to show where false negatives occur."""
    reports = read_table(spark, data_dir, "case_reports")
    subgroups = reports.select(CASE_ID, age_band("age").alias("age"), "sex")
    return metrics.subgroup_errors(
        _scores(spark, data_dir).filter(col(SPLIT) == TEST), subgroups, ["model"]
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models, count the shared cases that both, one or neither classifies correctly."""
    return metrics.pairwise_agreement(_scores(spark, data_dir), SCORE_ID)
