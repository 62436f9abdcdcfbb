"""Discover jobs and load the reference SQL that defines their expected results."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

JOB_PACKAGES = ("riskward.plans", "riskward.streaming")


def _is_job(func: Callable, module_name: str) -> bool:
    if (
        not inspect.isfunction(func)
        or func.__module__ != module_name
        or func.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's jobs by name: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if _is_job(member, module_name)
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all case record jobs, keyed by name."""
    jobs_by_name = {}
    for package in map(import_module, JOB_PACKAGES):
        for _, module_name, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(module_name)
    return jobs_by_name


def load_sql_statements() -> dict[str, str]:
    """Map each job with a file in ``sql`` to a DuckDB query that computes its result from the input tables.

    A file can declare ``-- with: a, b`` on its first line to include other files as CTEs of the same name.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }

    def resolve_ctes(name: str) -> list[str]:
        header = re.match(r"-- with: (.*)", sql_by_name[name])
        return [
            *(
                cte
                for dep in (header[1].split(", ") if header else ())
                for cte in resolve_ctes(dep)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_ctes(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in jobs() if name in sql_by_name}
