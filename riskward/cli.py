"""Command-line interface for running jobs. A job's keyword-only parameters are exposed as options."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from inspect import Parameter, getdoc, signature
from typing import get_args, get_origin, get_type_hints

from riskward.catalog import jobs
from riskward.runtime.session import build_session
from riskward.sources.resuming import ensure_provenance, fingerprint
from riskward.sources.workspace import Workspace


def _spark_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_job_parameters(job: Callable) -> list[Parameter]:
    return [
        param
        for param in signature(job).parameters.values()
        if param.kind is Parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default
) -> None:
    if is_dataclass(arg_type):
        for field, field_type in get_type_hints(arg_type).items():
            _add_option(parser, field, field_type, getattr(default, field))
        return
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = (
            {"type": get_args(arg_type)[0], "nargs": "+"}
            if get_origin(arg_type) is tuple
            else {"type": arg_type}
        )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_option_value(options: argparse.Namespace, name: str, default):
    if is_dataclass(default):
        return replace(
            default,
            **{
                field: _get_option_value(options, field, value)
                for field, value in vars(default).items()
            },
        )
    return (
        tuple(getattr(options, name))
        if isinstance(default, tuple)
        else getattr(options, name)
    )


def _build_parser(catalog: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskward", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for name, job in catalog.items():
        summary = getdoc(job).splitlines()[0].replace("%", "%%")
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=summary, description=getdoc(job), formatter_class=formatter
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder for what the job writes; name it again to resume",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--conf",
            type=_spark_setting,
            action="append",
            default=[],
            help="a Spark KEY=VALUE",
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Callable] | None = None
) -> None:
    options = _build_parser(catalog or jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskward").setLevel(logging.INFO)
    job = options.job
    spark = build_session(options.job.__name__, dict(options.conf))
    settings = {
        param.name: _get_option_value(options, param.name, param.default)
        for param in _get_job_parameters(job)
    }
    if "output_dir" in signature(job).parameters:
        result_df = job(spark, options.data, options.output, **settings)
    elif options.output:
        workspace = Workspace.open(spark, options.output)
        ensure_provenance(
            workspace,
            {
                "job": job.__name__,
                "settings": repr(settings),
                "tables": fingerprint(spark, options.data),
            },
        )
        result_df = workspace.write(
            "result", lambda: job(spark, options.data, **settings)
        )
    else:
        result_df = job(spark, options.data, **settings)
    result_df.show(options.show)
