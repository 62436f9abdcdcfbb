"""Streaming aggregations that maintain monitoring tables.

No watermarks are set, because late data must always be counted. The state is still small: it has one
row per feature, or per model and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, to_date

from riskward.functions.numbers import abs_correlation
from riskward.operators import metrics
from riskward.operators.columns import name_features
from riskward.operators.preparation import feature_columns
from riskward.operators.scaling import melt_numeric, value_statistics
from riskward.runtime.small import create_local_df
from riskward.schema import LABEL, SPLIT
from riskward.sources.tables import stream_table
from riskward.sources.workspace import Workspace
from riskward.streaming.sinks import SMALL_STATE_CONF, upsert_stream


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily confusion matrices and unlabeled prediction counts per model and split into ``daily_confusion``."""
    key_cols = ["model", SPLIT, "day"]
    scores_df = stream_table(spark, data_dir, "model_scores").withColumn(
        "day", to_date("scored_at")
    )
    counts_df = scores_df.groupBy(*key_cols).agg(
        *metrics.confusion_aggregates(), count_if(isnull("label")).alias("pending")
    )
    daily_df = counts_df.withColumns(
        {"accuracy": metrics.accuracy(), "recall": metrics.recall()}
    )
    return upsert_stream(
        daily_df,
        Workspace.open(spark, output_dir),
        "daily_confusion",
        key_cols,
        SMALL_STATE_CONF,
    )


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each numeric feature's missing count, mean, stddev and absolute label correlation in ``feature_statistics``."""
    cases_df = stream_table(spark, data_dir, "training_cases")
    _, numeric_cols = feature_columns(cases_df)
    stats_df = (
        melt_numeric(cases_df, numeric_cols, [LABEL])
        .groupBy("feature")
        .agg(*value_statistics(), abs_correlation("value", LABEL).alias("abs_corr"))
        .withColumn("mean", F.round("mean", 9))
        .transform(name_features, numeric_cols)
    )
    workspace = Workspace.open(spark, output_dir)
    current_stats_df = upsert_stream(
        stats_df, workspace, "feature_statistics", ["feature"], SMALL_STATE_CONF
    )
    features_df = create_local_df(
        spark, ((name,) for name in numeric_cols), "feature string"
    )
    return features_df.join(current_stats_df, "feature", "left").fillna(
        0, ["present", "missing"]
    )
