"""Run clustering studies on large labelled matrices. Folders may be any path or URI that Spark can reach."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clustermill.clustering.algorithms import ALGORITHMS, DEFAULT_PARAMS, Run
from clustermill.clustering.models import predict_with_saved
from clustermill.clustering.settings import read_planned_runs
from clustermill.errors import (
    ConvergenceError,
    InvalidInputError,
    InvalidRunError,
    MissingInputError,
    TooLargeError,
)
from clustermill.operators.points import PointSet
from clustermill.operators.sampling import SAMPLE_SIZE, SEED
from clustermill.plans import ingest
from clustermill.plans.experiments import run_experiments
from clustermill.plans.preprocess import preprocess
from clustermill.plans.queue import run_queue
from clustermill.plans.reports import write_all_reports
from clustermill.plans.study import run_study
from clustermill.scoring.evaluation import MEASURES
from clustermill.session import build_session
from clustermill.sources.representations import read_points
from clustermill.sources.tables import read_table, write_table
from clustermill.streaming.catalogue import STREAM_JOBS
from clustermill.streaming.feed import MatrixIngest

MAX_DISPLAY_ROWS = 100

Arguments = argparse.Namespace


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a raw folder from a folder's feed_lines table, or from LIBSVM text."""
    job = ingest.ingest_libsvm if args.libsvm else ingest.ingest_feed
    return job(spark, args.source, args.raw).groupBy("status").count()


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a raw folder with a feed's new and corrected rows merged in."""
    return (
        ingest.merge_feed(spark, args.raw, args.feed, args.merged)
        .groupBy("action")
        .count()
    )


def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a raw folder."""
    return ingest.inspect_matrix(spark, args.raw).orderBy("measure")


def _preprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scale, sample and reduce the raw matrix."""
    points = preprocess(
        spark,
        args.raw,
        args.processed,
        args.models,
        sample_size=args.sample_size,
        seed=args.seed,
    )
    return points.groupBy("rep").count()


def _experiments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit, store and score the standard grid, or the runs in a folder of settings files."""
    return _execute_runs(
        spark, args, read_planned_runs(spark, args.settings) if args.settings else None
    )


def _experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit, store and score one run."""
    return _execute_runs(spark, args, [_run_from_args(args)])


def _queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the runs in a folder's run_configs table to a study, setting aside those that cannot run."""
    records = run_queue(
        read_table(spark, args.queue, "run_configs"), args.processed, args.study
    )
    return records.orderBy("config_id").select(
        "config_id", "run_id", *MEASURES, "runtime_sec"
    )


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Label the points of a processed folder with a run's saved model."""
    points = PointSet(read_points(spark, args.processed, args.representation))
    labels = predict_with_saved(points, _run_from_args(args), args.models)
    return (
        write_table(labels, args.output, "labels")
        .groupBy("label")
        .count()
        .orderBy("label")
    )


def _reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the tables and figure data of all five reports."""
    return write_all_reports(
        spark, args.processed, args.results, args.results, args.reports
    ).orderBy("figure")


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a whole study, or go on with one that was stopped."""
    settings = {
        name: getattr(args, name)
        for name in ("resume", "sample_size", "seed", "silhouette_tolerance")
    }
    return (
        run_study(spark, args.raw, args.study, **settings)
        .orderBy("run_seq")
        .select("run_id", *MEASURES, "selected")
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process the Parquet files that have arrived in an inbox since the job last ran."""
    job = STREAM_JOBS[args.job](spark, args.state, args.tables)
    job.start(args.inbox, every=args.every).awaitTermination()
    return job.result()


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the matrix that the ingest stream has built as a raw folder."""
    MatrixIngest(spark, args.state).publish(args.raw)
    return read_table(spark, args.raw, "matrix_summary").orderBy("measure")


def _run_from_args(args: Arguments) -> Run:
    given = {
        name: getattr(args, name)
        for name in DEFAULT_PARAMS
        if getattr(args, name) is not None
    }
    return Run.of(args.algorithm, args.representation, **given)


def _execute_runs(
    spark: SparkSession, args: Arguments, runs: list[Run] | None
) -> DataFrame:
    settings = {
        name: getattr(args, name)
        for name in ("resume", "silhouette_tolerance", "parallel_fits")
    }
    records = run_experiments(
        spark, args.processed, args.results, args.models, runs, **settings
    )
    return records.select("run_id", *MEASURES, "model_saved")


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per job; a job's docstring is its help text."""
    parser = argparse.ArgumentParser(prog="clustermill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Arguments], DataFrame], *folders: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(run=job)
        for folder in folders:
            added.add_argument(folder, help=f"the {folder} folder")
        return added

    command(_ingest, "source", "raw").add_argument(
        "--libsvm", action="store_true", help="the source is LIBSVM text"
    )
    command(_merge, "raw", "feed", "merged")
    command(_inspect, "raw")
    prepare = command(_preprocess, "raw", "processed", "models")
    many = command(_experiments, "processed", "results", "models")
    many.add_argument("--settings", help="a folder with one JSON file per run")
    one = command(_experiment, "processed", "results", "models")
    command(_queue, "queue", "processed", "study")
    predict = command(_predict, "processed", "models", "output")
    command(_reports, "processed", "results", "reports")
    study = command(_study, "raw", "study")
    study.add_argument(
        "--anew",
        dest="resume",
        action="store_false",
        help="redo the finished stages too",
    )
    stream = command(_stream, "inbox", "state")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--tables",
        default=".",
        help="the folder with the saved models or targets that a job needs",
    )
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    command(_publish, "state", "raw")

    for sampled in (prepare, study):
        sampled.add_argument("--sample-size", type=int, default=SAMPLE_SIZE)
        sampled.add_argument(
            "--all-rows",
            dest="sample_size",
            action="store_const",
            help="cluster without sampling",
        )
        sampled.add_argument("--seed", type=int, default=SEED)
    for scored in (many, one, study):
        scored.add_argument(
            "--silhouette-tolerance",
            type=float,
            help="estimate silhouettes this closely, say 0.02",
        )
    for fitted in (many, one):
        fitted.add_argument(
            "--resume",
            action="store_true",
            help="keep the runs that are already finished",
        )
        fitted.add_argument(
            "--parallel-fits",
            type=int,
            default=1,
            help="faster, but fit times get inflated",
        )
    for named in (one, predict):
        named.add_argument("algorithm", choices=ALGORITHMS)
        named.add_argument("representation")
        for name, default in DEFAULT_PARAMS.items():
            named.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                help=f"default: {default}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its summary."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clustermill").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    except (
        ConvergenceError,
        InvalidInputError,
        InvalidRunError,
        MissingInputError,
        TooLargeError,
    ) as error:
        raise SystemExit(f"clustermill: {error}") from error
