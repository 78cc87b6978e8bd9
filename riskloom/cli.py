"""Fraud analytics on Spark. Folders may be local paths or the URIs of any file system that Spark can reach."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import prepare, profile
from riskloom.jobs.decide import Policy, decide_purchases
from riskloom.jobs.explain import explain_model
from riskloom.jobs.incremental import FeatureStore
from riskloom.jobs.ingest import ingest_raw_folder, build_ingest_audit
from riskloom.jobs.report import write_report
from riskloom.jobs.score import score_in_bulk, score_with_selected
from riskloom.jobs.stages import STAGES, StagedRun
from riskloom.jobs.train import DEFAULT_SETTINGS, train_models
from riskloom.models.experiment import ExperimentSettings
from riskloom.models.folder import ModelFolder
from riskloom.models.learners import BoostedTrees
from riskloom.models.validation import Grid
from riskloom.operators.geo import CountryIndex
from riskloom.operators.resampling import METHODS
from riskloom.plans.catalog import all_queries
from riskloom.schemas import (
    FEATURE_TABLE_SCHEMA,
    MODEL_INPUT_COLUMNS,
    PURCHASES_SCHEMA,
    to_ddl,
)
from riskloom.session import build_session
from riskloom.sources.processed import ProcessedFolder
from riskloom.sources.raw_folder import RawFolder
from riskloom.sources.tables import write_table
from riskloom.streaming.bursts import DeviceBursts
from riskloom.streaming.monitor import ModelMonitor
from riskloom.streaming.purchases import CleanPurchases
from riskloom.streaming.scoring import CardScoring, PurchaseScoring
from riskloom.streaming.totals import CountryDailyRates, EntityVelocity
from riskloom.workspace import materialize_columns

ROWS_SHOWN = 50

FOLDER_HELP = {
    "raw": "raw CSV files, in purchases/, cards/ and ranges/",
    "processed": "the processed tables",
    "models": "the saved and the deployed models",
    "reports": "the result tables",
    "work": "everything that the job stores",
    "data": "the Parquet tables",
    "arrivals": "arriving Parquet files",
}

# Each streaming job and its static inputs: the address ranges of the raw folder, or a data set's deployed model.
STREAMING_JOBS = {
    "clean-purchases": (CleanPurchases, ["ranges"]),
    "entity-velocity": (EntityVelocity, []),
    "device-bursts": (DeviceBursts, []),
    "country-daily-rates": (CountryDailyRates, ["ranges"]),
    "card-scoring": (CardScoring, ["card"]),
    "purchase-scoring": (PurchaseScoring, ["ranges", "purchase"]),
    "model-monitor": (ModelMonitor, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if result is not None:
        result.show(ROWS_SHOWN, truncate=60)


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare every raw file with the layout of its data set."""
    return RawFolder(spark, args.raw).check()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store all raw data sets as typed tables, and quarantine the lines that cannot be read."""
    return (
        build_ingest_audit(ingest_raw_folder(spark, args.raw, args.work))
        .groupBy("dataset", "fate")
        .count()
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a data set's raw files into its processed table."""
    options = {"strict": args.strict, "multiline": args.multiline}
    if args.dataset == "purchase":
        prepare.prepare_purchases(
            spark,
            args.raw,
            args.processed,
            dotted_addresses=args.dotted_addresses,
            **options,
        )
    else:
        prepare.prepare_cards(spark, args.raw, args.processed, **options)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a data set from raw to clean."""
    raw = RawFolder(spark, args.raw)
    if args.dataset == "purchase":
        return profile.profile_purchases(
            raw.table("purchases"), raw.table("ranges"), args.reports
        )
    return profile.profile_cards(raw.table("cards"), args.reports)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and compare the linear baseline and boosted trees; save both and deploy the trees."""
    grids = {None: DEFAULT_SETTINGS[args.dataset].grid, True: Grid(), False: None}
    settings = _build_experiment_settings(args, grids[args.tuning])
    derive = (
        partial(prepare.derive_model_rows, RawFolder(spark, args.raw), args.dataset)
        if args.raw
        else None
    )
    processed = ProcessedFolder(spark, args.processed)
    models = ModelFolder(spark, args.models)
    return train_models(
        args.dataset, processed, models, args.reports, settings, derive
    ).comparison


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a processed table with the model that won its experiment."""
    rows = ProcessedFolder(spark, args.processed).read(args.dataset)
    models = ModelFolder(spark, args.models)
    path = f"{args.reports}/{args.dataset}_scores"
    if args.deployed:
        return score_in_bulk(models, {args.dataset: rows}, path)
    return score_with_selected(models, args.dataset, rows, path)


def _decide(spark: SparkSession, args: Namespace) -> DataFrame:
    """Approve, challenge, review or decline each processed purchase, with reasons."""
    model = ModelFolder(spark, args.models).deployed("purchase")
    scored = materialize_columns(
        model.score(
            ProcessedFolder(spark, args.processed).read(
                "purchase", FEATURE_TABLE_SCHEMA
            )
        )
    )
    policy = Policy.load(spark, args.policy) if args.policy else Policy.fit(scored)
    return decide_purchases(scored, model, policy, args.reports)


def _explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explain a deployed model on its processed table."""
    model = ModelFolder(spark, args.models).deployed(args.dataset)
    rows = ProcessedFolder(spark, args.processed).read(args.dataset)
    return explain_model(model, rows, f"{args.reports}/{args.dataset}")


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all tables of the report."""
    return write_report(spark, args.processed, args.models, args.reports, args.reach)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume features, modelling and explanation of the purchases."""
    return StagedRun(spark, args.raw, args.work, _build_experiment_settings(args)).run(
        args.stages, args.redo
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet deliveries of typed purchases into a stored feature table."""
    store = FeatureStore(spark, args.work, _countries(spark, args.raw))
    for delivery in args.deliveries:
        store.merge(spark.read.schema(to_ddl(PURCHASES_SCHEMA)).parquet(delivery))


def _stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Bring a streaming job's table up to date with the files that have arrived, or keep following them."""
    job_class, needed = STREAMING_JOBS[args.job]

    def static_input(name: str):
        folder = "raw" if name == "ranges" else "models"
        if not getattr(args, folder):
            raise SystemExit(f"The job {args.job} needs --{folder}.")
        return (
            _countries(spark, args.raw)
            if name == "ranges"
            else ModelFolder(spark, args.models).deployed(name)
        )

    options = (
        {"state_partitions": args.state_partitions}
        if job_class in (EntityVelocity, CountryDailyRates)
        else {}
    )
    job = job_class(spark, args.work, *map(static_input, needed), **options)
    if args.every:
        job.start(args.arrivals, processingTime=args.every).awaitTermination()
        return None
    return job.catch_up(args.arrivals)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one ready-made query on a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    return (
        write_table(result, f"{args.reports}/{args.name}") if args.reports else result
    )


def _build_experiment_settings(
    args: Namespace, grid: Grid | None = None
) -> ExperimentSettings:
    trees = BoostedTrees(args.trees, fraud_weight=args.fraud_weight)
    return ExperimentSettings(
        args.resampling,
        trees=trees,
        grid=grid,
        neighbour_reach=args.reach,
        ratio=args.ratio,
    )


def _countries(spark: SparkSession, raw_dir: str) -> CountryIndex:
    return CountryIndex.build(RawFolder(spark, raw_dir).table("ranges"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable,
        *folders: str,
        optional: Sequence[str] = (),
        per_dataset: bool = False,
        **options,
    ):
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **options,
        )
        added.set_defaults(command=run)
        if per_dataset:
            added.add_argument("dataset", choices=MODEL_INPUT_COLUMNS)
        for folder in (*folders, *optional):
            added.add_argument(
                f"--{folder}",
                required=folder in folders,
                help=f"folder of {FOLDER_HELP[folder]}",
            )
        return added

    command(_check, "raw")
    command(_ingest, "raw", "work")

    preparing = command(_prepare, "raw", "processed", per_dataset=True)
    preparing.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad record instead of quarantining it",
    )
    preparing.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks in cells; files share a header",
    )
    preparing.add_argument(
        "--dotted-addresses",
        action="store_true",
        help="accept addresses written like 10.0.0.1",
    )

    command(_profile, "raw", "reports", per_dataset=True)

    training = command(
        _train, "processed", "models", "reports", optional=["raw"], per_dataset=True
    )
    tuning = "search over number and depth of trees; by default only for purchases"
    training.add_argument(
        "--tuning", action=argparse.BooleanOptionalAction, help=tuning
    )

    scoring = command(_score, "processed", "models", "reports", per_dataset=True)
    scoring.add_argument(
        "--deployed",
        action="store_true",
        help="use the deployed trees, whichever model won",
    )
    deciding = command(_decide, "processed", "models", "reports")
    deciding.add_argument(
        "--policy", help="a stored policy; by default one is set on the same purchases"
    )
    command(_explain, "processed", "models", "reports", per_dataset=True)
    reporting = command(_report, "processed", "models", "reports")

    running = command(_run, "raw", "work")
    running.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    running.add_argument(
        "--redo",
        action="store_true",
        help="run the stages again even if they are finished",
    )

    for boosting in (training, running):
        boosting.add_argument(
            "--trees",
            type=int,
            default=BoostedTrees.n_trees,
            help="number of trees without tuning",
        )
        boosting.add_argument("--resampling", choices=METHODS, default=METHODS[0])
        boosting.add_argument(
            "--ratio",
            type=float,
            default=1.0,
            help="frauds per honest row after resampling",
        )
        boosting.add_argument(
            "--fraud-weight",
            type=float,
            help="weight of a fraud in the trees; balanced by default",
        )
    for sampling in (training, running, reporting):
        sampling.add_argument(
            "--reach",
            type=float,
            default=1.0,
            help="below 1, oversample by approximate neighbours",
        )

    command(_merge, "raw", "work").add_argument(
        "deliveries", nargs="+", help="paths, in order of delivery"
    )

    streaming = command(_stream, "arrivals", "work", optional=["raw", "models"])
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    streaming.add_argument(
        "--state-partitions",
        type=int,
        help="parts of a running total's state; fixed once started",
    )

    queries = all_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    layout = {
        "epilog": f"queries:\n{listing}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    command(_query, "data", optional=["reports"], **layout).add_argument(
        "name", choices=queries, metavar="name"
    )
    return parser
