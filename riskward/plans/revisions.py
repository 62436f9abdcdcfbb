"""Jobs that incrementally update stored tables from the feed of revised reports."""

from pyspark.sql import DataFrame, SparkSession

from riskward.operators.revisions import (
    refresh_cohort,
    start_line_list,
    upsert_revisions,
)
from riskward.schema import CASE_ID, LABEL
from riskward.sources.keyed_table import KeyedTable
from riskward.sources.tables import read_table
from riskward.sources.workspace import Workspace


def merge_case_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised case reports into the stored ``line_list`` and return the updated table.

    The first run loads the original reports. Later runs write only revisions newer than the stored records,
    so the job is idempotent and safe to interrupt.
    """
    table = KeyedTable(Workspace.open(spark, output_dir).child("line_list"), [CASE_ID])
    start_line_list(table, read_table(spark, data_dir, "case_reports"))
    upsert_revisions(table, read_table(spark, data_dir, "case_revisions"))
    return table.read().drop("revised_at")


def refresh_clean_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revisions incrementally to the stored ``cohort`` and return the inserted, deleted and updated cases.

    The first run builds the cohort from the original reports. Each change set is stored in ``refreshes``. A run with
    no newer revisions is a no-op that returns the latest change set again, so an interruption cannot lose it.
    """
    reports, revisions = (
        read_table(spark, data_dir, name) for name in ("case_reports", "case_revisions")
    )
    return refresh_cohort(
        Workspace.open(spark, output_dir), reports, revisions
    ).selectExpr(
        CASE_ID,
        "change",
        f"old.{LABEL} AS old_label",
        f"new.{LABEL} AS new_label",
        "old.age AS old_age",
        "new.age AS new_age",
    )
