"""Command-line interface: `python -m courtsight JOB INPUT_DIR [OUTPUT_DIR] [options]`."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from courtsight.ml.examples import NoTrainingRows
from courtsight.ml.families import FAMILIES, FULL_GRIDS, Hyperparams
from courtsight.ml.scaling import SCALERS
from courtsight.ml.search import Pair, build_model_scaler_pairs
from courtsight.plans import (
    baselines,
    classifiers,
    fixtures,
    forecasts,
    grid_searches,
    ingest,
    leaderboards,
    new_season,
    players,
    quality,
    regressors,
    reports,
    result_log,
    scaling,
    series,
    stored_models,
    teams,
    validation,
)
from courtsight.plans.forecast_run import ModelChoice
from courtsight.plans.tasks import TASK_FAMILIES
from courtsight.runtime import build_session, discarding_scratch
from courtsight.sources.outputs import Outputs
from courtsight.sources.tables import InputError
from courtsight.streaming import results, rosters, stints
from courtsight.streaming.runner import Pace

JOB_MODULES = (
    forecasts,
    new_season,
    fixtures,
    reports,
    ingest,
    quality,
    players,
    teams,
    series,
    scaling,
    baselines,
    regressors,
    classifiers,
    validation,
    grid_searches,
    leaderboards,
    stored_models,
    result_log,
    stints,
    rosters,
    results,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in `JOB_MODULES` whose first parameter is `spark`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name, input_dir, table_name, num_rows = map(
        options.pop, ("job", "input_dir", "save", "show")
    )
    job = discover_jobs()[name]
    output_dir = options["output_dir"]
    if table_name and not output_dir:
        parser.error("--save needs an output folder")
    kwargs = _build_job_kwargs(job, options)
    if output_dir and "output_dir" not in kwargs:
        table_name = table_name or name

    spark = build_session()
    with discarding_scratch(spark):
        try:
            result = job(spark, input_dir, **kwargs)
        except (InputError, NoTrainingRows) as exc:
            parser.exit(1, f"{name}: {exc}\n")
        if table_name:
            result = Outputs(spark, output_dir).write(table_name, result)
        result.show(num_rows, truncate=30)


def _build_job_kwargs(job: Callable[..., DataFrame], options: dict) -> dict:
    """Build the job's keyword arguments from the parsed CLI options."""
    job_params = inspect.signature(job).parameters
    kwargs = {name: value for name, value in options.items() if name in job_params}
    if "pace" in job_params:
        kwargs["pace"] = Pace(options["files_per_batch"], options["every"])
    param_grids = {family: FULL_GRIDS[family] for family in options.get("tune", ())}
    if "grids" in job_params and param_grids:
        kwargs["grids"] = param_grids
    if "choice" in job_params:
        candidates = {
            task: build_model_scaler_pairs(TASK_FAMILIES[task])
            for task in options["compare"]
        }
        preferred_models = dict(options["model"])
        forest_params = dict(options["forest"])
        kwargs["choice"] = ModelChoice(
            preferred_models, candidates, param_grids, forest_params
        )
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "courtsight", description="League forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir", nargs="?")
        subparser.add_argument(
            "--save", metavar="TABLE", help="store the result under this name"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the CLI options for a job parameter."""
    add = subparser.add_argument
    arg_types = {"int": int, "float": float, "str": str}
    if parameter.name in ("grids", "choice"):
        help_text = "families to tune over their complete grids"
        add(
            "--tune",
            nargs="+",
            default=[],
            choices=FAMILIES,
            metavar="FAMILY",
            help=help_text,
        )
    if parameter.name == "pace":
        add(
            "--every",
            help="keep running, and look for files at an interval such as '1 minute'",
        )
        add("--files-per-batch", type=int, default=Pace.files_per_batch)
    elif parameter.name == "choice":
        help_text = "the model to forecast a task with, such as playoff=boosting:unit"
        add("--model", nargs="+", default=[], type=_named_model, help=help_text)
        help_text = "tasks for which every family is trained under every scaler"
        add("--compare", nargs="+", default=[], choices=TASK_FAMILIES, help=help_text)
        help_text = "a task's forest as TASK=TREES:DEPTH:LEAF, such as eff=200:20:2 or dpr=100:none:1"
        add("--forest", nargs="+", default=[], type=_named_forest, help=help_text)
    elif parameter.annotation == "bool":
        add(f"--{parameter.name.replace('_', '-')}", action="store_true")
    elif parameter.default is not parameter.empty:
        type_name = parameter.annotation.removeprefix("Sequence[").removesuffix("]")
        if type_name in arg_types:
            add(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_types[type_name],
                nargs=None if type_name == parameter.annotation else "+",
                default=parameter.default,
                help="default: %(default)s",
            )


def _named_model(text: str) -> tuple[str, Pair]:
    task, _, model_spec = text.partition("=")
    model_name, _, scaler = model_spec.partition(":")
    if model_name not in TASK_FAMILIES.get(task, ()) or scaler not in SCALERS:
        raise argparse.ArgumentTypeError(f"'{text}' is no known TASK=FAMILY:SCALER")
    return task, Pair(model_name, scaler)


def _named_forest(text: str) -> tuple[str, Hyperparams]:
    match = re.fullmatch(r"(\w+)=([1-9]\d*):(?:none|([1-9]\d*)):([1-9]\d*)", text)
    if not match or match[1] not in TASK_FAMILIES:
        raise argparse.ArgumentTypeError(f"'{text}' is no known TASK=TREES:DEPTH:LEAF")
    task, *values = match.groups()
    return task, dict(
        zip(("trees", "depth", "leaf"), (value and int(value) for value in values))
    )
