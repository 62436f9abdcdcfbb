"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskward.runtime import files
from riskward.schema import SPLIT, STREAM_SCHEMAS, TEST, TRAIN

# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a one-item glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # By default, files over a week older than the newest one are ignored; late-arriving files must still be processed.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout cases, tagged with a ``split`` column. Their schemas must match."""
    training = read_table(spark, data_dir, "training_cases")
    holdout = read_table(spark, data_dir, "holdout_cases")
    if mismatched_cols := sorted(
        {name for name, _ in set(training.dtypes) ^ set(holdout.dtypes)}
    ):
        raise ValueError(
            f"training and holdout cases differ in columns: {', '.join(mismatched_cols)}"
        )
    return training.withColumn(SPLIT, lit(TRAIN)).unionByName(
        holdout.withColumn(SPLIT, lit(TEST))
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ValueError that lists all missing columns."""
    existing_cols = set(df.columns)
    if missing_cols := [
        column for column in dict.fromkeys(columns) if column not in existing_cols
    ]:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")
