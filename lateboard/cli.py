"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from lateboard.catalog import JOBS
from lateboard.ml.settings import ModelSettings
from lateboard.session import build_session
from lateboard.sources.outputs import OutputDirectory


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if args.model and "settings" not in job_params:
        parser.error(f"{args.job} trains no model")
    if args.saved and "models_dir" not in job_params:
        parser.error(f"{args.job} uses no saved models")
    options = {
        "out_dir": args.out,
        "models_dir": args.saved,
        "settings": ModelSettings(**dict(args.model)),
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lateboard").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.out and "out_dir" not in job_params:
        result = OutputDirectory.open(spark, args.out, args.job).write(args.job, result)
    result.show(args.show, truncate=False, vertical=len(result.columns) > 12)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lateboard", description="Punctuality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("--out", help="the folder to write to")
    run_parser.add_argument(
        "--saved",
        metavar="FOLDER",
        help="use the models that an earlier job saved in this folder",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not set by spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    run_parser.add_argument(
        "--model",
        type=_parse_model_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a model setting",
    )
    return parser


def _parse_model_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in dataclasses.fields(ModelSettings)]
    if name not in valid_names or not value:
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with one of: {', '.join(valid_names)}"
        )
    return name, ast.literal_eval(value)
