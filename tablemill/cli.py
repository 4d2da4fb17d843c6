"""Run the jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tablemill.jobs import JOBS
from tablemill.models.boosting import BoostingSettings
from tablemill.plans.conversion.training import (
    VISIT_FILES,
    read_visit_files,
    train_and_score,
)
from tablemill.plans.images.deliveries import ingest_arrays, predict_arrays
from tablemill.plans.sessions.training_set import read_training_set
from tablemill.session import build_session
from tablemill.sources.scratch import store
from tablemill.sources.versions import resolve_current_version, new_version
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.scoring import start_scoring_stream

_UNSUPPORTED_OPTION_REASONS = {
    "output": "writes no files of its own; use --result to save its rows",
    "settings": "grows no trees",
    "database": "creates no tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Quality metrics and warnings are logged."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablemill").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablemill", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="name and describe the ready-made jobs"
    ).set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a ready-made job over a data folder")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="folder with the raw tables as NAME.parquet or NAME.csv",
    )
    run.add_argument(
        "--output", help="where a job that writes files, such as a model, puts them"
    )
    run.add_argument(
        "--result",
        help="where to save the returned rows as Parquet; without it the first are shown",
    )
    run.add_argument(
        "--max-rounds",
        type=int,
        help="most trees for a job that trains the conversion model to grow",
    )
    run.add_argument("--database", help="where a job that creates tables declares them")
    run.set_defaults(command=_run_job)

    score = commands.add_parser(
        "score",
        help="predict conversions for a CSV export of visits, training first if asked",
    )
    score.add_argument(
        "--visits", required=True, help="CSV file or folder of raw visits"
    )
    score.add_argument(
        "--predictions", required=True, help="where to write the predictions as CSV"
    )
    score.add_argument(
        "--training-set", help="the output of session_training_set, to train a model on"
    )
    score.add_argument("--model", help="where the model is, or is to be saved")
    score.add_argument(
        "--max-rounds",
        type=int,
        default=BoostingSettings.max_rounds,
        help="most trees to grow",
    )
    score.set_defaults(command=_score)

    uploads = commands.add_parser(
        "score-uploads", help="predict conversions for CSV files of visits as they land"
    )
    uploads.add_argument(
        "--landing", required=True, help="folder in which the files appear"
    )
    uploads.add_argument("--model", required=True, help="where the saved model is")
    uploads.add_argument(
        "--output",
        required=True,
        help="folder for the checkpoint, predictions and refusals",
    )
    uploads.add_argument(
        "--interval",
        help='keep looking this often, as in "1 minute", instead of stopping when done',
    )
    uploads.set_defaults(command=_score_uploads)

    load = commands.add_parser(
        "load-arrays", help="turn NumPy arrays of colour pictures into a data folder"
    )
    load.add_argument(
        "--arrays",
        required=True,
        help="folder with files such as images.npy and labels.npy",
    )
    load.add_argument("--output", required=True, help="the data folder to write")
    load.set_defaults(command=_load_arrays)

    predict = commands.add_parser(
        "predict-pictures", help="fill a CSV template by a saved colour classifier"
    )
    predict.add_argument("--model", required=True, help="where the saved model is")
    predict.add_argument(
        "--arrays", required=True, help="folder with the pictures as NumPy arrays"
    )
    predict.add_argument(
        "--template",
        required=True,
        help="CSV with one row per picture and a Category column",
    )
    predict.add_argument(
        "--output", required=True, help="where to write the filled template"
    )
    predict.set_defaults(command=_predict_images)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = options.max_rounds and BoostingSettings(max_rounds=options.max_rounds)
    optional_kwargs = {
        "output": options.output,
        "settings": settings,
        "database": options.database,
    }
    job_kwargs = {name: value for name, value in optional_kwargs.items() if value}
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} {_UNSUPPORTED_OPTION_REASONS[name]}")
    spark = build_session()
    result_df = job(spark, resolve_current_version(spark, options.data), **job_kwargs)
    if not options.result:
        result_df.show()
        return
    with new_version(spark, options.result) as version_dir:
        result_df.write.parquet(version_dir)
    print(version_dir)


def _score(options: argparse.Namespace) -> None:
    spark = build_session()
    training_df = statistics = None
    if options.training_set:
        df, statistics = read_training_set(spark, options.training_set, VISIT_FILES)
        training_df = store(df)
    visits_df = read_visit_files(spark, options.visits)
    settings = BoostingSettings(max_rounds=options.max_rounds)
    train_and_score(
        visits_df, options.predictions, training_df, statistics, options.model, settings
    )


def _score_uploads(options: argparse.Namespace) -> None:
    landing = LandingZone(options.landing, interval=options.interval)
    start_scoring_stream(
        build_session(), landing, options.output, options.model
    ).awaitTermination()


def _load_arrays(options: argparse.Namespace) -> None:
    ingest_arrays(build_session(), options.arrays, options.output)


def _predict_images(options: argparse.Namespace) -> None:
    predict_arrays(
        build_session(), options.model, options.arrays, options.template, options.output
    )
