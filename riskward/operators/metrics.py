"""Classification metrics for scored cases.

A scored table has ``label``, ``prediction`` and ``prob`` columns. Operators take grouping columns,
so one scan evaluates all models and splits. Unlabelled rows are excluded from all metrics.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, max_by, sqrt, when

from riskward.functions.numbers import safe_divide
from riskward.schema import CASE_ID, SPLIT, TEST, TRAIN

# Confusion matrix cells, mapped to their (label, prediction) pairs.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def filter_labelled(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("label IS NOT NULL")


def confusion_aggregates() -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's confusion matrix counts, the input to this module's summary reports."""
    return filter_labelled(scored_df).groupBy(*group_cols).agg(*confusion_aggregates())


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the confusion counts."""
    return F.expr("try_divide(tp + tn, tp + fp + fn + tn)")


def recall() -> Column:
    """Compute the fraction of deaths that were correctly predicted from the confusion counts."""
    return F.expr("try_divide(tp, tp + fn)")


def balanced_accuracy() -> Column:
    """Compute the mean recall over the classes present in the confusion counts."""
    specificity = F.expr("try_divide(tn, tn + fp)")
    return coalesce((recall() + specificity) / 2, recall(), specificity)


def confusion_with_totals(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``confusion_counts`` to nine rows per group: ``actual`` by ``predicted``, each 0, 1 or All."""
    classes = {"0": {0}, "1": {1}, "All": {0, 1}}
    entries = []
    for actual, labels in classes.items():
        for predicted, predictions in classes.items():
            cells = [
                cell
                for cell, (y, p) in CONFUSION_CELLS.items()
                if y in labels and p in predictions
            ]
            entries.append(f"'{actual}', '{predicted}', {' + '.join(cells)}")
    return counts_df.select(
        *group_cols,
        F.expr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (actual, predicted, n)"
        ),
    )


def class_report(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from ``confusion_counts``, with their averages."""
    class_df = counts_df.select(
        *group_cols,
        F.expr(
            "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (entry, hits, called, support)"
        ),
    ).filter("called + support > 0")
    metrics = {
        "precision": "try_divide(hits, called)",
        "recall": "try_divide(hits, support)",
        "f1": "try_divide(2 * hits, called + support)",
    }
    class_df = class_df.withColumns(
        {name: F.expr(f"coalesce({expr}, 0D)") for name, expr in metrics.items()}
    )

    def build_summary_sql(entry: str, values: Sequence[str]) -> str:
        fields = ", ".join(f"{value} AS {name}" for name, value in zip(metrics, values))
        return f"struct('{entry}' AS entry, {fields}, sum(support) AS support)"

    summaries = [
        build_summary_sql(
            "accuracy", ["double(null)", "double(null)", "sum(hits) / sum(support)"]
        ),
        build_summary_sql("macro avg", [f"avg({name})" for name in metrics]),
        build_summary_sql(
            "weighted avg",
            [f"sum({name} * support) / sum(support)" for name in metrics],
        ),
    ]
    class_sql = "collect_list(struct(entry, precision, recall, f1, support))"
    report_df = class_df.groupBy(*group_cols).agg(
        F.expr(f"concat({class_sql}, array({', '.join(summaries)})) AS entries")
    )
    return report_df.select(*group_cols, inline("entries"))


def error_summary(
    counts_df: DataFrame, group_cols: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute accuracy, balanced accuracy, MSE and a normal-approximation confidence interval for RMSE.

    A squared error of 0/1 values is 0 or 1, so its variance can be derived from ``confusion_counts`` alone.
    """
    n = F.expr("tp + fp + fn + tn")
    mse = safe_divide(F.expr("fp + fn"), n)
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt(
        safe_divide(mse * (1 - mse), n - 1)
    )
    return counts_df.select(
        *group_cols,
        n.alias("n"),
        *CONFUSION_CELLS,
        accuracy().alias("accuracy"),
        balanced_accuracy().alias("balanced_accuracy"),
        mse.alias("mse"),
        when(mse >= margin, sqrt(mse - margin)).alias("rmse_low"),
        sqrt(mse + margin).alias("rmse_high"),
    )


def compare_splits(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``error_summary`` with each model's ``overfit_gap``: training accuracy minus test accuracy."""
    window = Window.partitionBy(*(name for name in group_cols if name != SPLIT))
    train, test = (
        F.max(when(col(SPLIT) == split, col("accuracy"))).over(window)
        for split in (TRAIN, TEST)
    )
    return error_summary(counts_df, group_cols).withColumn("overfit_gap", train - test)


def subgroup_errors(
    scored_df: DataFrame, subgroups_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute error metrics per subgroup. ``subgroups_df`` has one row per case; unmatched cases get null subgroups."""
    # Pre-aggregate scores per case so that frequently scored cases cannot skew the join.
    per_case = (
        filter_labelled(scored_df)
        .groupBy(*group_cols, CASE_ID)
        .agg(*confusion_aggregates(), F.sum("prob").alias("prob"))
    )
    all_group_cols = [
        *group_cols,
        *(name for name in subgroups_df.columns if name != CASE_ID),
    ]
    totals = [F.sum(name).alias(name) for name in [*CONFUSION_CELLS, "prob"]]
    n = F.expr("tp + fp + fn + tn")
    return (
        per_case.join(subgroups_df, CASE_ID, "left")
        .groupBy(*all_group_cols)
        .agg(*totals)
        .select(
            *all_group_cols,
            n.alias("n"),
            F.expr("tp + fn AS deaths"),
            col("fn").alias("missed_deaths"),
            col("fp").alias("false_alarms"),
            accuracy().alias("accuracy"),
            recall().alias("recall"),
            safe_divide("prob", n).alias("mean_prob"),
        )
    )


def pairwise_agreement(scored_df: DataFrame, order_col: str) -> DataFrame:
    """Compare the correctness of each model pair within a split, using their latest scores on the cases both scored."""
    latest_df = (
        filter_labelled(scored_df)
        .groupBy(SPLIT, CASE_ID, "model")
        .agg(
            max_by(F.expr("prediction = label"), order_col).alias("right"),
            max_by("prob", order_col).alias("prob"),
        )
    )
    # Scores are now deduplicated to one row per case and model, so the self-join has no hot keys.
    a, b = (
        latest_df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("model", "right", "prob")}
        )
        for side in "ab"
    )
    return (
        a.join(b, [SPLIT, CASE_ID])
        .filter("model_a < model_b")
        .groupBy(SPLIT, "model_a", "model_b")
        .agg(
            count("*").alias("n"),
            F.expr("count_if(right_a AND right_b) AS both_right"),
            F.expr("count_if(right_a AND NOT right_b) AS only_a_right"),
            F.expr("count_if(right_b AND NOT right_a) AS only_b_right"),
            F.expr("count_if(NOT right_a AND NOT right_b) AS both_wrong"),
            F.expr("avg(abs(prob_a - prob_b)) AS mean_prob_gap"),
        )
    )
