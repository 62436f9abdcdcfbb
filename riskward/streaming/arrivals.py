"""Streaming jobs that clean or score incoming cases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskward.operators.cohort import clean_cohort
from riskward.operators.risk_bins import exact_bin_edges
from riskward.plans.triage import load_formula
from riskward.runtime.parallel import ensure_parallelism
from riskward.runtime.small import create_local_df
from riskward.schema import CASE_ID
from riskward.sources.deliveries import ARCHIVES
from riskward.sources.intake import Intake
from riskward.sources.line_lists import ORIGIN
from riskward.sources.tables import read_table, stream_table
from riskward.sources.workspace import Workspace
from riskward.streaming.sinks import append_stream, for_each_batch

_COHORT_SUMMARY_SCHEMA = """archive_id bigint, member_no int, row_no bigint, age string, sex string, date_confirmation date,
    deceased_binary int"""


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally extract and clean archives into the cohort, and return the cohort's main columns.

    Each micro-batch writes its cleaned cases and quarantined records to its own directory under ``batches``.
    """
    workspace = Workspace.open(spark, output_dir)
    intake = Intake(workspace.child("batches"), ARCHIVES)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        intake.add_batch(
            batch_id, ensure_parallelism(batch_df), partial(clean_cohort, keep=ORIGIN)
        )

    archives_df = stream_table(spark, data_dir, "case_archives").selectExpr(
        "archive_id AS delivery", "content"
    )
    for_each_batch(archives_df, workspace, ingest_batch)
    empty_df = create_local_df(spark, [], _COHORT_SUMMARY_SCHEMA)
    if not intake.folder.entries():
        return empty_df
    return (
        intake.read()
        .withColumnRenamed("delivery", "archive_id")
        .select(*empty_df.columns)
    )


def stream_triage_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming patients with the stored formula and append them, with their risk bin, to ``scored_cases``.

    The bin edges are the quintiles of the training risk scores, so a patient's bin is independent of other streamed rows.
    """
    formula = load_formula(spark, data_dir)
    bin_edges = exact_bin_edges(
        formula.score(read_table(spark, data_dir, "training_cases"))
    )
    above_edge_flags = [
        (F.round("prob", 9) > F.round(lit(edge), 9)).cast("int") for edge in bin_edges
    ]
    scored_df = formula.score(stream_table(spark, data_dir, "holdout_cases"))
    binned_df = scored_df.select(
        CASE_ID, "prediction", "prob", sum(above_edge_flags, lit(0)).alias("bin")
    )
    return append_stream(binned_df, Workspace.open(spark, output_dir), "scored_cases")
