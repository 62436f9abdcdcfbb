"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact secrets and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage except packing preserves its input columns, including extra columns of any name. Nulls outside ``text``
pass through, long texts are never truncated, and an empty input produces an empty output.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from riskward.llm.decontamination import decontaminate
from riskward.llm.near_duplicates import drop_near_duplicates
from riskward.llm.packing import pack_documents
from riskward.llm.repetition import judge_repetition
from riskward.llm.secret_examples import generate_seed_findings
from riskward.llm.secret_scan import SecretForest, scan_secrets
from riskward.llm.tokens import Tokenization
from riskward.runtime.session import build_session
from riskward.sources.resuming import resumable
from riskward.sources.tables import read_table
from riskward.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive. Duplicate rows get the same result."""
    return judge_repetition(_wrap_document(docs)).filter("kept").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(_wrap_document(docs, "doc_id")).select("document.*")


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in ``benchmark`` and drop mostly contaminated documents. Other rows are unchanged."""
    decontaminated_df = decontaminate(
        _wrap_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(decontaminated_df.filter("kept"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without credentials are unchanged."""
    forest = SecretForest.fit(generate_seed_findings(spark))
    return _unwrap_with_text(
        scan_secrets(_wrap_document(docs, "source"), forest, path_col="source"),
        "redacted_text",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's chunks, with their ids, into 4,096-token sequences. Null text is treated as empty."""
    return pack_documents(docs, Tokenization.load(spark))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


@resumable("documents", "benchmark")
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to Parquet. Rerun with the same ``output_dir`` to resume."""
    workspace = Workspace.open(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_document(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in ``document`` so that output columns cannot overwrite it."""
    return docs.select("text", *extra_cols, struct("*").alias("document"))


def _unwrap_with_text(wrapped_df: DataFrame, text_col: str) -> DataFrame:
    document = col("document").withField("text", col(text_col))
    if "n_chars" in (schema := wrapped_df.schema["document"].dataType).names:
        length = when(
            col(text_col) != col("text"),
            F.length(text_col).cast(schema["n_chars"].dataType),
        )
        document = document.withField(
            "n_chars", length.otherwise(col("document.n_chars"))
        )
    return wrapped_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    run(build_session("corpus_pipeline"), *sys.argv[1:3])
