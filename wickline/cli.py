"""Batch and stream jobs for market candles."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.jobs import accuracy, crawl, refresh, train
from wickline.models.ensemble import DirectionModel
from wickline.models.registry import ModelRegistry
from wickline.models.training import Boosting
from wickline.operators import dashboard
from wickline.operators.candles import current_candles
from wickline.operators.features import HORIZON
from wickline.operators.splits import TEST_SHARE
from wickline.plans.features import load_stored_model
from wickline.session import build_session
from wickline.sources import bulk, stores
from wickline.sources.kafka import KafkaTopic
from wickline.sources.scratch import materialize, create_scratch_folder
from wickline.sources.table import TableSpec
from wickline.streaming.evaluation import (
    CorrectingEvaluator,
    ForecastEvaluator,
    SnapshotEvaluator,
)
from wickline.streaming.export import BulkExporter
from wickline.streaming.ingest import Publisher
from wickline.streaming.live import LivePipeline
from wickline.streaming.scoring import ServingScorer, create_scorer

_MODEL_INPUTS = {"features": schemas.FEATURES, "prices": schemas.PRICES}

_OPTIONS = {
    "name": {
        "help": "as module.function in wickline.plans, such as dashboard.top_symbols"
    },
    "--data": {"help": "folder of captured tables"},
    "--pages": {"help": "Parquet table of the exchange's history responses"},
    "--history": {"help": "Parquet table of stored minute candles"},
    "--polls": {"help": "folder in which Parquet files of polled responses land"},
    "--messages": {"help": "topic folder to read instead of a broker"},
    "--predictions": {"help": "prediction table"},
    "--plain": {
        "action": "store_true",
        "help": "the input is a folder of plain Parquet files, not one of our tables",
    },
    "--history-dir": {"help": "folder of CSV histories"},
    "--model-dir": {"help": "folder of the saved model"},
    "--registry": {
        "help": "folder of a model registry, whose promotions a running scorer follows"
    },
    "--name": {"default": "direction", "help": "the model's name in the registry"},
    "--report-dir": {"help": "where the input that had to be left out is listed"},
    "--home": {"help": "folder for the job's checkpoint and tables"},
    "--out": {"help": "where to write the result"},
    "--rows": {
        "type": int,
        "default": 500,
        "help": "how many rows to print; --out always gets all",
    },
    "--symbols": {
        "help": "only these symbols, as a comma list; the interval is then 1m unless given"
    },
    "--interval": {"help": "only this candle interval, such as 1m"},
    "--fee": {
        "type": float,
        "help": "share of the equity that each purchase and sale costs, such as 0.001",
    },
    "--horizon": {
        "type": int,
        "default": HORIZON,
        "help": "how many candles ahead a prediction looks",
    },
    "--test-share": {
        "type": float,
        "default": TEST_SHARE,
        "help": "share of the newest rows to hold out",
    },
    "--inputs": {
        "choices": list(_MODEL_INPUTS),
        "default": "features",
        "help": "what the model takes",
    },
    "--trees": {
        "type": int,
        "default": Boosting.trees,
        "help": "number of boosted trees",
    },
    "--lot-budget": {
        "type": int,
        "default": Boosting.lot_budget,
        "help": "training rows beyond which like ones merge",
    },
    "--purge": {
        "action": "store_true",
        "help": "leave out training rows whose labels may reach the test period",
    },
    "--broker": {"help": "Kafka bootstrap servers"},
    "--topic": {"default": KafkaTopic.name, "help": "Kafka topic"},
    "--every": {
        "help": "keep running at this interval, such as '10 seconds'; by default catch up and stop"
    },
    "--retain": {
        "type": int,
        "help": "keep only so many batches for the streams that read this one; by default all",
    },
    "--console": {
        "action": "store_true",
        "help": "print each batch instead of storing it",
    },
    "--forward": {
        "action": "store_true",
        "help": "judge against the close --horizon candles later",
    },
    "--correct-late": {
        "action": "store_true",
        "help": "judge late predictions too, and correct the later snapshots",
    },
    "--bucket": {"default": "1m", "help": "width of the time series' buckets"},
    "--top": {
        "type": int,
        "default": dashboard.TOP_SYMBOLS,
        "help": "number of top symbols",
    },
    "--latest": {
        "type": int,
        "default": 100,
        "help": "number of symbols whose latest row is shown",
    },
    "--minutes": {"type": int, "default": 60, "help": "lookback, from 1 to 1440"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time that counts as now, UTC unless it names a zone",
    },
    "--json": {
        "action": "store_true",
        "help": "give one JSON body per panel instead of rows",
    },
    "--index": {"help": "search index that the bulk files address"},
}


def _get_kafka_topic(args: argparse.Namespace) -> KafkaTopic | None:
    return KafkaTopic(args.broker, args.topic) if args.broker else None


def _read_stream(spark: SparkSession, path: str, schema: str, plain: bool) -> DataFrame:
    """Stream all Parquet files under `path` if `plain` is set; otherwise stream the table's appended rows."""
    if plain:
        return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)
    return TableSpec(schema).at(spark, path).stream()


def _read_predictions_stream(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    return _read_stream(
        spark,
        args.predictions,
        f"{schemas.PREDICTIONS_SCHEMA}, arrived_ms bigint",
        args.plain,
    )


def _write_or_show(
    df: DataFrame, output_path: str | None, max_rows: int | None = None
) -> None:
    """Write Parquet to `output_path` if given; otherwise print up to `max_rows` rows (all by default)."""
    if output_path:
        df.write.parquet(output_path)
    elif max_rows is None:
        materialized_df = materialize(df)
        materialized_df.show(materialized_df.count(), truncate=False)
    else:
        df.show(max_rows, truncate=False)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV history per symbol and interval from raw responses. With --symbols, report each symbol's status."""
    pages = spark.read.parquet(args.pages)
    if args.symbols is None:
        crawl.crawl_to_histories(
            pages, args.history_dir, args.report_dir, args.interval
        )
    else:
        _write_or_show(
            crawl.crawl_symbols(
                pages, args.symbols, args.interval, args.history_dir, args.report_dir
            ),
            args.out,
        )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a model from CSV histories. With --pages, crawl first if there are no histories."""
    report_dir = args.report_dir or f"{args.model_dir}/reports"
    if args.pages:
        train.ensure_histories(
            spark.read.parquet(args.pages), args.history_dir, report_dir
        )
    inputs = _MODEL_INPUTS[args.inputs]
    boosting = Boosting(trees=args.trees, lot_budget=args.lot_budget)
    train.train_from_folder(
        spark,
        args.history_dir,
        args.model_dir,
        args.horizon,
        args.test_share,
        inputs,
        boosting,
        args.purge,
        report_dir,
    )


def _import_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a model from the captured scaler and node tables and save it for the streaming jobs."""
    load_stored_model(spark, args.data, args.inputs).save(spark, args.model_dir)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a saved model and promote it to serving."""
    ModelRegistry(spark, args.registry).add(
        args.name, DirectionModel.load(spark, args.model_dir), serve=True
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest a saved feature model's predictions and report return and risk."""
    candles = current_candles(spark.read.parquet(args.history))
    _write_or_show(
        train.backtest_model(
            candles, DirectionModel.load(spark, args.model_dir), args.fee
        ),
        args.out,
        args.rows,
    )


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table of hourly and daily candles."""
    refresh.rebuild_rollups(
        spark.read.parquet(args.history), stores.ROLLUPS.at(spark, args.out)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the hourly candles and the training table with data loaded since the last run."""
    history = spark.read.parquet(args.history)
    refresh.refresh_rollup(history, stores.ROLLUP.at(spark, f"{args.home}/hourly"))
    refresh.refresh_training_rows(
        history, stores.TRAINING_ROWS.at(spark, f"{args.home}/training"), args.horizon
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish incoming polls as JSON messages to the topic folder, and to a broker if one is given."""
    polls = _read_stream(spark, args.polls, schemas.KLINE_POLLS_SCHEMA, plain=True)
    Publisher(spark, args.home, _get_kafka_topic(args)).retaining(args.retain).start(
        polls, args.every
    ).awaitTermination()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score topic messages with a saved model or a registry's serving model. Without --home, print the results."""
    kafka_topic = _get_kafka_topic(args)
    if bool(kafka_topic) == bool(args.messages):
        raise SystemExit("give either --broker or --messages")
    if bool(args.model_dir) == bool(args.registry):
        raise SystemExit("give either --model-dir or --registry")
    job_dir = args.home or create_scratch_folder(spark, "console")
    to_console = args.console or not args.home
    if args.registry:
        scorer = ServingScorer(
            spark, job_dir, ModelRegistry(spark, args.registry), to_console
        )
    else:
        scorer = create_scorer(
            spark, job_dir, DirectionModel.load(spark, args.model_dir), to_console
        )
    records = (
        kafka_topic.stream(spark)
        if kafka_topic
        else _read_stream(
            spark, args.messages, schemas.CANDLE_MESSAGES_SCHEMA, args.plain
        )
    )
    scorer.retaining(args.retain).start(records, args.every).awaitTermination()


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate predictions as they are stored."""
    if args.forward and args.correct_late:
        raise SystemExit("--forward and --correct-late exclude each other")
    if args.forward:
        job = ForecastEvaluator(spark, args.home, args.horizon)
    else:
        job = (CorrectingEvaluator if args.correct_late else SnapshotEvaluator)(
            spark, args.home
        )
    job.retaining(args.retain).start(
        _read_predictions_stream(spark, args), args.every
    ).awaitTermination()


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run publishing, scoring and evaluation as chained streams. If one stage fails, all stop."""
    pipeline = LivePipeline(
        spark,
        args.home,
        DirectionModel.load(spark, args.model_dir),
        _get_kafka_topic(args),
    ).retaining(args.retain)
    polls = _read_stream(spark, args.polls, schemas.KLINE_POLLS_SCHEMA, plain=True)
    if args.every:
        with pipeline.running(polls, args.every):
            spark.streams.awaitAnyTermination()
    else:
        pipeline.catch_up(polls)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the dashboard's four panels."""
    predictions = stores.PREDICTIONS.read(spark, args.predictions)
    panels = dashboard.refresh(
        predictions, args.minutes, args.as_of, args.latest, args.bucket, args.top
    )
    _write_or_show(
        dashboard.build_response_bodies(panels) if args.json else panels, args.out
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream stored predictions to bulk files for a search index."""
    exporter = BulkExporter(spark, args.home, args.index or bulk.DEFAULT_INDEX)
    exporter.start(_read_predictions_stream(spark, args), args.every).awaitTermination()


def _export_accuracy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate stored predictions and write the accuracy snapshots to bulk files for a search index."""
    predictions = stores.PREDICTIONS.read(spark, args.predictions)
    accuracy.export_snapshots(
        predictions, args.out, args.index or bulk.STATISTICS_INDEX, args.as_of
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of captured tables."""
    module, _, function = args.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"wickline.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"there is no query {args.name!r} in wickline.plans") from None
    _write_or_show(query(spark, args.data), args.out, args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        required: str,
        optional: str = "",
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in required.split():
            command.add_argument(
                option,
                **_OPTIONS[option],
                **({"required": True} if option[0] == "-" else {}),
            )
        for option in optional.split():
            command.add_argument(option, **_OPTIONS[option])

    model_options = "--horizon --test-share --inputs --trees --lot-budget --purge"
    stream_options = "--every --retain"
    add_command(
        "crawl",
        _crawl,
        "--pages --history-dir --report-dir",
        "--symbols --interval --out",
    )
    add_command(
        "train",
        _train,
        "--history-dir --model-dir",
        f"--pages --report-dir {model_options}",
    )
    add_command("import-model", _import_model, "--data --model-dir", "--inputs")
    add_command("promote", _promote, "--model-dir --registry", "--name")
    add_command("backtest", _backtest, "--history --model-dir", "--fee --out --rows")
    add_command("rollup", _rollup, "--history --out")
    add_command("refresh", _refresh, "--history --home", "--horizon")
    add_command(
        "publish", _publish, "--polls --home", f"--broker --topic {stream_options}"
    )
    add_command(
        "score",
        _score,
        "",
        f"--model-dir --registry --messages --plain --broker --topic --home --console {stream_options}",
    )
    add_command(
        "evaluate",
        _evaluate,
        "--predictions --home",
        f"--plain --forward --horizon --correct-late {stream_options}",
    )
    add_command(
        "live",
        _live,
        "--polls --model-dir --home",
        f"--broker --topic {stream_options}",
    )
    add_command(
        "dashboard",
        _dashboard,
        "--predictions",
        "--minutes --as-of --bucket --top --latest --json --out",
    )
    add_command("export", _export, "--predictions --home", "--plain --index --every")
    add_command(
        "export-accuracy", _export_accuracy, "--predictions --out", "--index --as-of"
    )
    add_command("query", _query, "name --data", "--out --rows")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
