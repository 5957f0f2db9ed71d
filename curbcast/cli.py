"""Command-line interface for running a single stage, the full pipeline, or a standalone job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from curbcast import plans, streaming
from curbcast.parameters import load_parameters
from curbcast.plans.end_to_end import run_forecasting
from curbcast.plans.evaluation import run_evaluation
from curbcast.plans.extraction import run_extraction, run_refresh
from curbcast.plans.feature_sets import run_features
from curbcast.plans.ingestion import run_cleaning, run_ingestion
from curbcast.plans.registration import (
    log_saved_preprocessors,
    register_store,
    run_labelling,
    run_preprocessor_logging,
    run_registration,
)
from curbcast.plans.releases import run_recalibration
from curbcast.plans.retraining import run_retraining
from curbcast.plans.training import run_training
from curbcast.session import start_session
from curbcast.sources.files import glob_exists
from curbcast.sources.model_store import ModelStore
from curbcast.sources.stored import publish

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], object]
Job = Callable[..., DataFrame]

_JOB_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name.

    Jobs that save models or parameters also take an ``output`` path.
    """
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        types = {
            key: hint
            for key, hint in function.__annotations__.items()
            if key != "output"
        }
        if types == _JOB_SIGNATURE and not name.startswith("_"):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbcast", description="Regional demand forecasting."
    )
    parser.set_defaults(file=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    _add_stage_commands(subparsers)

    jobs = find_jobs()
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")
    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of the standard tables"
    )
    run_parser.add_argument("job", choices=sorted(jobs), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output")
    run_parser.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    run_parser.add_argument(
        "--saved", help="where the job keeps what it learns; OUTPUT/saved by default"
    )
    run_parser.set_defaults(run=lambda spark, a: _run_job(spark, jobs[a.job], a))
    return parser


def _run_job(spark: SparkSession, job: Job, a: argparse.Namespace) -> None:
    artifact_paths = (
        [a.saved or f"{a.output}/saved"] if "output" in job.__annotations__ else []
    )
    publish(job(spark, a.data_dir, *artifact_paths), a.output, a.format)
    log.info("written to %s", " and ".join([a.output, *artifact_paths]))


def _register(spark: SparkSession, a: argparse.Namespace) -> None:
    register = (
        register_store if ModelStore(spark, a.models).exists() else run_registration
    )
    register(spark, a.models, a.registry)


def _log_preprocessors(spark: SparkSession, a: argparse.Namespace) -> None:
    if glob_exists(spark, a.saved + "/{scaler,centres}"):
        log_saved_preprocessors(spark, a.saved, a.registry)
    else:
        run_preprocessor_logging(spark, a.saved, a.registry, a.trainings)


def _add_stage_commands(subparsers) -> None:
    def add_command(
        name: str, summary: str, path_args: str, run: Command
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args.split():
            parser.add_argument(path_arg, type=lambda path: path.rstrip("/"))
        parser.add_argument("--parameters", dest="file", help="a TOML file")
        parser.set_defaults(run=run)
        return parser

    add_command(
        "all",
        "run every unfinished stage from raw trips to registered models",
        "trips tuned_params folder",
        lambda spark, a: run_forecasting(
            spark, a.trips, a.tuned_params, a.folder, a.file
        ),
    )
    add_command(
        "ingest",
        "read trip CSV files and publish the valid pickups",
        "csv_folder output",
        lambda spark, a: run_ingestion(
            spark, a.csv_folder, a.output, a.parameters.bounds
        ),
    )
    add_command(
        "clean",
        "publish the valid pickups of a typed trip table",
        "trips output",
        lambda spark, a: run_cleaning(spark, a.trips, a.output, a.parameters.bounds),
    )
    add_command(
        "extract",
        "learn regions and build their smoothed series",
        "pickups output",
        lambda spark, a: run_extraction(spark, a.pickups, a.output, a.file),
    )
    add_command(
        "refresh",
        "build the smoothed series of saved regions",
        "pickups centres output",
        lambda spark, a: run_refresh(
            spark, a.pickups, a.centres, a.output, a.parameters.series
        ),
    )
    features_parser = add_command(
        "features",
        "build the train and test sets",
        "series output",
        lambda spark, a: run_features(
            spark,
            a.series,
            a.output,
            a.parameters,
            is_smoothed=not a.counts,
            file_format=a.format,
        ),
    )
    features_parser.add_argument(
        "--counts", action="store_true", help="the series is not yet smoothed"
    )
    features_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    add_command(
        "train",
        "fit and save both models of every region",
        "train test tuned_params models",
        lambda spark, a: run_training(
            spark, a.train, a.test, a.tuned_params, a.models, a.parameters
        ),
    )
    add_command(
        "evaluate",
        "score saved models on the test set",
        "train test models output",
        lambda spark, a: run_evaluation(spark, a.train, a.test, a.models, a.output),
    )
    add_command(
        "retrain",
        "fit again only the regions whose counts or parameters changed",
        "counts tuned_params models",
        lambda spark, a: run_retraining(
            spark, a.counts, a.tuned_params, a.models, a.parameters
        ),
    )
    add_command(
        "register",
        "register the pairs of a model store, or of a folder listing",
        "models registry",
        _register,
    )
    add_command(
        "recalibrate",
        "release saved and recalibrated models, and serve the better of each region",
        "train test models registry",
        lambda spark, a: run_recalibration(
            spark, a.train, a.test, a.models, a.registry
        ),
    )
    log_parser = add_command(
        "log-preprocessors",
        "log the scaler and centres of an extraction, or those of a folder listing",
        "saved registry",
        _log_preprocessors,
    )
    log_parser.add_argument(
        "--trainings", default="trainings", help="where the listed folders lie"
    )
    add_command(
        "label",
        "label pickups with the scaler and centres that two runs logged",
        "pickups registry scaler_run centres_run output",
        lambda spark, a: run_labelling(
            spark, a.pickups, a.registry, a.scaler_run, a.centres_run, a.output
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(find_jobs().items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    try:
        args.parameters = load_parameters(args.file)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    args.run(start_session(), args)
