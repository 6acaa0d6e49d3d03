"""Command-line interface. Run with ``python -m dealcast COMMAND`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealcast import jobs, streaming
from dealcast.errors import DealcastError, InputError
from dealcast.jobs import features, forecasts, ingest, scoring, training
from dealcast.models import fitters_of
from dealcast.models.knn import NearestNeighbours
from dealcast.plans.features import FeatureOptions
from dealcast.schema import KNN, MODEL_NAMES
from dealcast.session import start_session
from dealcast.sources.csv_folder import ExportFormat


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dealcast").setLevel(logging.INFO)
    spark = start_session(f"dealcast {arguments.command}", dict(arguments.conf))
    try:
        arguments.run(spark, arguments).show(arguments.show, truncate=24)
    except DealcastError as error:
        print(f"dealcast: {error}", file=sys.stderr)
        return 1
    return 0


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the batch and streaming jobs that require only ``spark`` and ``source_dir``."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith((".inputs", "_sql")):
                members = inspect.getmembers(
                    importlib.import_module(module_info.name), _is_job
                )
                jobs_by_name |= {
                    name: job
                    for name, job in members
                    if job.__module__ == module_info.name
                }
    return jobs_by_name


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source_dir",
    ]


def _features(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = (
        features.build_features_from_exports
        if arguments.csv
        else features.build_deal_features
    )
    return job(
        spark, arguments.source, arguments.output, **_get_source_options(arguments)
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = (
        training.train_from_exports
        if arguments.csv
        else training.train_and_compare_models
    )
    options = {"resume": arguments.resume, **_get_source_options(arguments)}
    fitters = fitters_of(*arguments.models)
    if KNN in fitters:
        fitters[KNN] = partial(NearestNeighbours.fit, recall=arguments.knn_recall)
    return job(spark, arguments.source, arguments.run_dir, fitters, **options)


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return scoring.evaluate_run(
        spark, arguments.input, arguments.run_dir, arguments.model, arguments.output
    )


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return scoring.export_predictions(
        spark, arguments.input, arguments.run_dir, arguments.model, arguments.output
    )


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return forecasts.forecast_open_deals(
        spark, arguments.source, arguments.run_dir, arguments.output, arguments.model
    )


def _explain(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return forecasts.explain_with_run(
        spark, arguments.source, arguments.run_dir, arguments.output
    )


def _review(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return forecasts.review_forecast(spark, arguments.forecast, arguments.updates)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return ingest.load_export_folder(
        spark, arguments.source, arguments.output, **_get_export_options(arguments)
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = find_jobs()[arguments.job]
    dir_params = [
        name for name in inspect.signature(job).parameters if name.endswith("_dir")
    ]
    if arguments.output and len(dir_params) == 1:
        raise InputError(
            f"{arguments.job} writes nothing itself; keep its result with --result"
        )
    result_df = job(
        spark, **dict(zip(dir_params, (arguments.source, arguments.output)))
    )
    if arguments.result is None:
        return result_df
    result_df.write.parquet(arguments.result)
    return spark.read.parquet(arguments.result)


def _get_source_options(arguments: argparse.Namespace) -> dict[str, object]:
    options = {"options": FeatureOptions(arguments.earliest_lead, arguments.leak_free)}
    return options | _get_export_options(arguments) if arguments.csv else options


def _get_export_options(arguments: argparse.Namespace) -> dict[str, object]:
    id_type = "string" if arguments.text_ids else "bigint"
    export_format = ExportFormat(id_type, multiline=arguments.multiline)
    return {"export_format": export_format, "strict": arguments.strict}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _share(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not a share above 0 and up to 1")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealcast")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], help="KEY=VALUE"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command(
        "ingest", "load a folder of CSV exports into typed tables", _ingest
    )
    ingest_parser.add_argument("source", help="folder of the six CSV exports")
    ingest_parser.add_argument(
        "output", help="folder for the tables and the quarantine"
    )
    _add_export_arguments(ingest_parser)

    features_parser = add_command(
        "features", "build the labelled feature table", _features
    )
    _add_source_arguments(features_parser)
    features_parser.add_argument("output", help="folder for the feature table")

    train_parser = add_command("train", "tune, test, save and rank the models", _train)
    _add_source_arguments(train_parser)
    train_parser.add_argument(
        "run_dir", help="folder for models, holdout, leaderboard and manifest"
    )
    train_parser.add_argument(
        "--models", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES
    )
    train_parser.add_argument(
        "--resume", action="store_true", help="keep the models already finished"
    )
    train_parser.add_argument(
        "--knn-recall",
        type=_share,
        default=1.0,
        help="share of true neighbours that KNN must find",
    )

    evaluate_parser = add_command(
        "evaluate", "rank a run's models on labelled deals", _evaluate
    )
    predict_parser = add_command(
        "predict", "export one saved model's predictions", _predict
    )
    for command_parser in (evaluate_parser, predict_parser):
        command_parser.add_argument(
            "run_dir", help="folder that a training run has filled"
        )
        command_parser.add_argument("output", help="folder for the reports")
        command_parser.add_argument(
            "--input", help="CSV or Parquet feature rows; default: the holdout"
        )
        command_parser.add_argument(
            "--model",
            required=command_parser is predict_parser,
            help="the model to report on",
        )

    forecast_parser = add_command(
        "forecast", "score the open deals with a saved model", _forecast
    )
    explain_parser = add_command(
        "explain", "name the main reasons for each open deal's chance", _explain
    )
    for command_parser in (forecast_parser, explain_parser):
        command_parser.add_argument("source", help="folder of the six CRM tables")
        command_parser.add_argument(
            "run_dir", help="folder that a training run has filled"
        )
        command_parser.add_argument("output", help="folder for the result")
    forecast_parser.add_argument(
        "--model", help="the model to score with; default: the run's winner"
    )

    review_parser = add_command(
        "review", "compare a stored forecast with how its deals ended", _review
    )
    review_parser.add_argument(
        "forecast", help="the open_deal_scores that a forecast wrote"
    )
    review_parser.add_argument(
        "updates", help="Parquet table of the deals' later versions"
    )

    run_parser = add_command("run", "run any other job by name", _run)
    run_parser.add_argument(
        "job", choices=find_jobs(), metavar="job", help="see the command jobs"
    )
    run_parser.add_argument("source", help="folder of Parquet tables")
    run_parser.add_argument("--output", help="folder for what the job itself writes")
    run_parser.add_argument(
        "--result", help="new folder in which to keep the job's result as Parquet"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder of the six CRM tables")
    flags = {
        "--csv": "the source folder holds CSV exports, not Parquet tables",
        "--earliest-lead": "keep one row per deal, with its earliest lead",
        "--leak-free": "take win rates only from outcomes known at the time",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)
    _add_export_arguments(parser)


def _add_export_arguments(parser: argparse.ArgumentParser) -> None:
    export_group = parser.add_argument_group("CSV exports")
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}
    export_group.add_argument(
        "--text-ids", help="identifiers are text, not integers", **flag_kwargs
    )
    export_group.add_argument(
        "--multiline", help="quoted fields may hold line breaks", **flag_kwargs
    )
    export_group.add_argument(
        "--strict",
        action="store_true",
        help="fail on an undated closed deal, contact or order",
    )
