"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lanewright.jobs import JOBS
from lanewright.plans.run import RunConflictError, load_stored_plan
from lanewright.session import build_session
from lanewright.sources.schemas import SchemaError
from lanewright.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to a new directory or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lanewright").setLevel(logging.INFO)
    spark = build_session(options["master"])
    job = JOBS[options["job"]]
    with scratch_scope(spark):
        try:
            result_df = job(spark, **_build_job_arguments(spark, job, options))
        except (RunConflictError, SchemaError) as error:
            raise SystemExit(f"{options['job']}: {error}") from None
        if options["result"]:
            result_df.write.parquet(options["result"])
        else:
            result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters get one option per field."""
    parser = argparse.ArgumentParser(
        prog="lanewright", description="Supply-network planning."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for parameter, default in _get_parameter_defaults(job).items():
            is_dataclass = dataclasses.is_dataclass(default)
            for option, value in (
                vars(default) if is_dataclass else {parameter: default}
            ).items():
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_infer_option_kwargs(value)
                )
        if "inputs" in _get_parameter_defaults(job):
            command.add_argument(
                "--plan", help="use the plan stored here as the standing one"
            )
        command.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _infer_option_kwargs(default: object) -> dict[str, object]:
    """Infer the ``add_argument`` keyword arguments from an option's default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return kwargs | {
            "type": lambda text: tuple(map(type(default[0]), text.split(",")))
        }
    return kwargs | {
        "type": date.fromisoformat if isinstance(default, date) else type(default)
    }


def _build_job_arguments(
    spark: SparkSession, job: Callable, options: dict
) -> dict[str, object]:
    arguments = {
        name: (
            type(default)(**{field: options[field] for field in vars(default)})
            if dataclasses.is_dataclass(default)
            else options[name]
        )
        for name, default in _get_parameter_defaults(job).items()
    }
    if options.get("plan"):
        arguments["inputs"] = load_stored_plan(
            spark, arguments["inputs"], options["plan"]
        )
    return arguments
