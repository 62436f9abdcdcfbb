"""Keeping a job from resuming on outputs that were made from other input."""

import inspect
from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64

from riskward.sources.workspace import Workspace

COHORT_TABLES = ("training_cases", "holdout_cases")

_PROVENANCE_NAME = "_origin"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at a path. No content is read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    identity = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    return "{} files, digest {}".format(
        *files.agg(count("*"), bit_xor(identity)).first()
    )


def ensure_provenance(
    output: Workspace, origin: Mapping[str, str], name: str = _PROVENANCE_NAME
) -> None:
    """Record what a folder's outputs are made from, and fail if an earlier run recorded something else."""
    if not output.has(f"{name}.json"):
        output.write_json(name, origin)
    recorded = output.read_json(name)
    if differing := sorted(
        key for key in {*recorded, *origin} if recorded.get(key) != origin.get(key)
    ):
        raise ValueError(
            f"{output.root} holds outputs of a run with other {', '.join(differing)}; name a new folder"
        )


def resumable(*tables: str) -> Callable:
    """Mark a job that keeps finished outputs: its folder is tied to the job, its settings and its input ``tables``."""

    def mark(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(*arguments, **options) -> DataFrame:
            call = inspect.signature(job).bind(*arguments, **options)
            call.apply_defaults()
            spark, data_dir, output_dir = call.args
            if output_dir:
                inputs = {
                    name: fingerprint(spark, f"{data_dir}/{name}.parquet")
                    for name in tables
                }
                ensure_provenance(
                    Workspace.open(spark, output_dir),
                    {"job": job.__name__, "settings": repr(call.kwargs), **inputs},
                )
            return job(*call.args, **call.kwargs)

        return run

    return mark
