"""Sentiment jobs for short posts. Schedulers pass the logical run time as --now so that retries repeat the same run."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.times import as_utc
from tonemill.operators.cleaning import topic_names
from tonemill.operators.constraints import RAW_TO_STAGING, ColumnMap
from tonemill.operators.encoding import SEQUENCE_LENGTH
from tonemill.operators.gates import MIN_ACCURACY, RETRAIN_BELOW
from tonemill.operators.labeling import WINDOW_DAYS, RemoteLabeler
from tonemill.operators.metrics import EVALUATION_BATCH
from tonemill.operators.pacing import CallPolicy
from tonemill.operators.phrases import search_phrases
from tonemill.operators.scoring import BATCH_SIZE
from tonemill.operators.splits import SEED, TEST_SHARE
from tonemill.operators.training import TrainingSettings
from tonemill.operators.transformer import FINE_TUNING, Transformer
from tonemill.operators.tuning import FOLDS, LEARNING_RATES
from tonemill.plans import (
    crawl,
    datasets,
    ingest,
    labeling,
    scoring,
    training,
    validation,
    warehouse,
)
from tonemill.plans.backfill import backfill
from tonemill.plans.registry import Registry, RunRecord
from tonemill.plans.serving import ServiceOutput, serve_batch_requests
from tonemill.session import build_session
from tonemill.sources import schemas
from tonemill.sources.chat import ChatLabeler
from tonemill.sources.csv_files import CsvExport
from tonemill.sources.dataset_files import PublishedDatasets
from tonemill.sources.lake import RawLake
from tonemill.sources.raw_files import read_column_map
from tonemill.sources.table import Table
from tonemill.sources.versioned import VersionedFolder
from tonemill.streaming import counters, posts
from tonemill.streaming import ingest as streaming_ingest
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import StreamOptions, read_file_stream

Option = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], int | None]

COMMANDS: dict[str, tuple[Job, tuple[Option, ...]]] = {}


def command(name: str, *options: Option) -> Callable[[Job], Job]:
    """Register a job as a subcommand. Its docstring is the help text and its return value is the exit code."""

    def register(job: Job) -> Job:
        COMMANDS[name] = (job, options)
        return job

    return register


def required(flag: str, text: str, **kwargs) -> Option:
    return flag, {"required": True, "help": text, **kwargs}


def optional(flag: str, text: str, default=None, **kwargs) -> Option:
    if isinstance(default, int | float):
        kwargs["type"] = type(default)
    return flag, {
        "default": default,
        "help": text if default in (None, ()) else f"{text} ({default})",
        **kwargs,
    }


def _parse_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _now() -> datetime:
    return as_utc(datetime.now(UTC))


def _training_options(defaults: TrainingSettings) -> list[Option]:
    settings = asdict(defaults).items()
    return [
        optional(f"--{name.replace('_', '-')}", name.replace("_", " "), default)
        for name, default in settings
    ]


WAREHOUSE = required(
    "--warehouse", "folder of the staging, product, rejects and dashboard tables"
)
LAKE = required("--lake", "folder of the lake, with raw/ and dataset/ below it")
REGISTRY = required("--registry", "folder of the model registry")
MODEL = required("--model", "name of the model")
OUTPUT = required("--output", "folder to publish to")
VERSIONED = required("--table", "folder of a table, the raw lake or published sets")
FEED = required("--feed", "Parquet feed posts")
HITS = required("--hits", "Parquet crawl hits")
TOPIC_TAGS = required("--topic-tags", "Parquet table of topics and their tags")
ANSWERS = required("--answers", "folder of the table of the labeller's answers")
WHERE = required("--where", "equality conditions as a JSON object", type=json.loads)
CHANGED = optional(
    "--table", "table to change", "staging", choices=["staging", "product"]
)
COLUMN_MAP = optional(
    "--column-map", "JSON file that maps record fields to staging columns"
)
RUN_HOURS = optional(
    "--run-hours", "hours to process, by default all", (), nargs="+", type=_parse_time
)
RECENT_DAYS = optional(
    "--window-days", "how many days back posts are taken", WINDOW_DAYS
)
SPLIT = (
    optional("--test-share", "share of the test set", TEST_SHARE),
    optional("--seed", "seed", SEED),
)
LENGTH = optional("--length", "ids per text", SEQUENCE_LENGTH)
STAGE = optional("--stage", "stage whose newest version is validated", "Staging")
CANDIDATE = (optional("--version", "version to validate instead"), STAGE)
LOADING = (WAREHOUSE, TOPIC_TAGS, COLUMN_MAP)
LABELED = required(
    "--labeled", "Parquet labelled posts, or a lake's published dataset/ folder"
)
LEARNING = (REGISTRY, MODEL, LABELED)
SETTINGS = _training_options(TrainingSettings())
VALIDATION = (
    optional("--min-accuracy", "accuracy to pass", MIN_ACCURACY),
    optional("--batch-size", "examples per batch of the loss", EVALUATION_BATCH),
    optional("--challenger-only", "leave the champion alone", action="store_true"),
)
STREAM = (
    required("--checkpoint", "shared folder that the stream resumes from"),
    optional(
        "--every",
        "keep running at this interval, such as '1 minute'; else stop once caught up",
    ),
    optional("--max-delay", "forget state that is older than this, such as '4 days'"),
)


def _read(spark: SparkSession, path: str, spec: schemas.TableSpec) -> DataFrame:
    df = spark.read.parquet(path)
    schemas.require_columns(df, *spec.columns)
    return df.select(*(col(field.name).cast(field.type) for field in spec.fields))


def _warehouse(spark: SparkSession, args: Namespace) -> warehouse.Warehouse:
    return warehouse.Warehouse(spark, args.warehouse)


def _raw_lake(spark: SparkSession, args: Namespace) -> RawLake:
    return RawLake(spark, f"{args.lake}/raw")


def _published_sets(spark: SparkSession, args: Namespace) -> PublishedDatasets:
    return PublishedDatasets(spark, f"{args.lake}/dataset")


def _answers_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.answers, schemas.LABELER_ANSWERS)


def _recent_posts(
    spark: SparkSession, args: Namespace, days: int = WINDOW_DAYS
) -> DataFrame:
    return _warehouse(spark, args).staging.read_since(args.now - timedelta(days=days))


def _column_map(spark: SparkSession, args: Namespace) -> ColumnMap:
    return (
        read_column_map(spark, args.column_map) if args.column_map else RAW_TO_STAGING
    )


def _load_rules(spark: SparkSession, args: Namespace) -> ingest.LoadRules:
    return ingest.LoadRules(
        topic_names(_read(spark, args.topic_tags, schemas.TOPIC_TAGS)),
        _column_map(spark, args),
    )


def _read_labeled(spark: SparkSession, args: Namespace) -> DataFrame:
    published = PublishedDatasets(spark, args.labeled)
    return (
        published.examples()
        if published.folder.snapshot().version
        else spark.read.parquet(args.labeled)
    )


def _training_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[Registry, DataFrame, str, datetime]:
    return (
        Registry(spark, args.registry),
        _read_labeled(spark, args),
        args.model,
        args.now,
    )


def _training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(args, name) for name in asdict(TrainingSettings())}
    )


def _validation_settings(args: Namespace) -> validation.ValidationConfig:
    return validation.ValidationConfig(
        args.stage, args.min_accuracy, args.batch_size, not args.challenger_only
    )


def _stream(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.every, args.max_delay)


def _report(record: RunRecord) -> int:
    print(json.dumps(asdict(record), indent=2))
    return int(record.status in ("failed", "rejected", "validation_failed"))


@command(
    "setup",
    WAREHOUSE,
    LAKE,
    optional("--staging-rows", "Parquet rows to start staging with"),
    optional("--product-rows", "Parquet rows to start product with"),
)
def run_setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing tables and lake folders."""
    seed_dfs = (
        spark.read.parquet(path) if path else None
        for path in (args.staging_rows, args.product_rows)
    )
    warehouse.set_up(_warehouse(spark, args), args.lake, *seed_dfs)


@command(
    "adopt",
    required("--table", "folder of a new table"),
    required("--files", "existing Parquet files"),
)
def run_adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a table, such as REGISTRY/events or REGISTRY/weights, from existing files without copying them."""
    VersionedFolder(spark, args.table).adopt(args.files)


@command("crawl", LAKE, FEED, TOPIC_TAGS, RUN_HOURS)
def run_crawl(spark: SparkSession, args: Namespace) -> None:
    """Write each hour's latest posts for every topic's tags to the raw lake."""
    feed = _read(spark, args.feed, schemas.FEED_POSTS)
    topic_tags = _read(spark, args.topic_tags, schemas.TOPIC_TAGS)
    crawl.run_hourly_crawl(
        _raw_lake(spark, args), feed, topic_tags, args.now, args.run_hours
    )


@command(
    "search",
    FEED,
    required("--phrases", "text file with one phrase per line"),
    required("--output", "new folder for the result as Parquet"),
    optional("--since", "earliest time of posting", type=_parse_time),
    optional("--until", "time before which the posts were made", type=_parse_time),
    optional("--max-results", "posts per phrase, by default all", type=int),
)
def run_search(spark: SparkSession, args: Namespace) -> None:
    """Find posts that contain any of the phrases and rank each phrase's matches, newest first."""
    feed = _read(spark, args.feed, schemas.FEED_POSTS)
    phrases = spark.read.text(args.phrases).toDF("phrase")
    search_phrases(
        feed, phrases, args.since, args.until, args.max_results
    ).write.parquet(args.output)


@command("ingest", *LOADING, LAKE, HITS, RUN_HOURS)
def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate crawl hits, write them to the raw lake and load them into staging."""
    hits = _read(spark, args.hits, schemas.RAW_POSTS)
    lake = _raw_lake(spark, args)
    ingest.hourly_ingest(
        _warehouse(spark, args),
        lake,
        hits,
        _load_rules(spark, args),
        args.now,
        args.run_hours,
    )


@command("load", *LOADING, LAKE)
def run_load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new records from the raw lake into staging."""
    ingest.load_from_lake(
        _warehouse(spark, args),
        _raw_lake(spark, args),
        _load_rules(spark, args),
        args.now,
    )


@command(
    "load-files", *LOADING, required("--folder", "folder of hourly JSON array files")
)
def run_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a crawler's new JSON array files into staging."""
    ingest.load_new_files(
        _warehouse(spark, args), args.folder, _load_rules(spark, args), args.now
    )


@command(
    "load-hours",
    *LOADING,
    required("--folder", "folder of JSON array files named raw_yyyyMMdd_HH.json"),
    optional(
        "--wait-hours",
        "how long a missing hour's file is waited for",
        ingest.WAIT_HOURS,
    ),
)
def run_load_hours(spark: SparkSession, args: Namespace) -> None:
    """Load a crawler's hourly files, including late arrivals, into staging without listing the folder."""
    ingest.load_hourly_files(
        _warehouse(spark, args),
        args.folder,
        _load_rules(spark, args),
        args.now,
        args.wait_hours,
    )


@command("insert-runs", WAREHOUSE, HITS, COLUMN_MAP)
def run_insert(spark: SparkSession, args: Namespace) -> int:
    """Atomically insert each run's hits unchanged; exits with 1 if a run was rolled back or rejected."""
    staging = _warehouse(spark, args).staging
    report = ingest.insert_runs(
        staging, spark.read.parquet(args.hits), _column_map(spark, args), args.now
    )
    failed_runs = report.filter(col("status") != "committed")
    failed_runs.orderBy("run_at").show()
    return int(not failed_runs.isEmpty())


@command("backfill", *LOADING, HITS, REGISTRY, MODEL)
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a backlog of crawl hits, score it and refresh the dashboard."""
    hits = _read(spark, args.hits, schemas.RAW_POSTS)
    registry = Registry(spark, args.registry)
    backfill(
        _warehouse(spark, args),
        registry,
        hits,
        _load_rules(spark, args),
        args.model,
        args.now,
    )


@command("score", WAREHOUSE, REGISTRY, MODEL)
def run_score(spark: SparkSession, args: Namespace) -> None:
    """Use the champion model to score posts that are not yet in the product table."""
    scoring.daily_scoring(
        _warehouse(spark, args), Registry(spark, args.registry), args.model, args.now
    )


@command(
    "rescore",
    WAREHOUSE,
    REGISTRY,
    MODEL,
    optional("--days", "days to score again, or 0 for all posts", scoring.RESCORE_DAYS),
    optional("--batch-size", "texts that a transformer is given at once", BATCH_SIZE),
)
def run_rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore recent posts, or all posts, with the champion model."""
    model = Registry(spark, args.registry).champion(args.model)
    if isinstance(model, Transformer):
        model = replace(model, batch_size=args.batch_size)
    scoring.rescore(_warehouse(spark, args), model, args.now, args.days or None)


@command("propagate", WAREHOUSE)
def run_propagate(spark: SparkSession, args: Namespace) -> None:
    """Mark every staging row that has a product row as processed and moved."""
    warehouse.propagate_to_staging(_warehouse(spark, args), args.now)


@command(
    "update",
    WAREHOUSE,
    CHANGED,
    WHERE,
    required("--set", "new values as a JSON object", type=json.loads),
)
def run_update(spark: SparkSession, args: Namespace) -> None:
    """Update rows that match the conditions. Updating product rows also marks their staging rows as moved."""
    if args.table == "product":
        warehouse.correct_product_where(
            _warehouse(spark, args), args.where, args.set, args.now
        )
    else:
        warehouse.update_where(
            _warehouse(spark, args).staging, args.where, args.set, args.now
        )


@command("delete", WAREHOUSE, CHANGED, WHERE)
def run_delete(spark: SparkSession, args: Namespace) -> None:
    """Delete rows that match the conditions. Deletes from staging cascade to the product table."""
    delete = (
        warehouse.delete_product_where
        if args.table == "product"
        else warehouse.delete_staging_where
    )
    delete(_warehouse(spark, args), args.where)


@command(
    "retention",
    WAREHOUSE,
    optional("--days", "days to keep", warehouse.RETENTION_DAYS),
    optional("--date-column", "column that tells a row's age", "created_at"),
    optional("--tables", "tables to trim", ["product", "staging"], nargs="+"),
)
def run_retention(spark: SparkSession, args: Namespace) -> None:
    """Delete rows older than the retention period."""
    warehouse.apply_retention(
        _warehouse(spark, args), args.now, args.days, args.date_column, args.tables
    )


@command("current", VERSIONED)
def run_current(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that make up the current version, for other tools to read."""
    folder = VersionedFolder(spark, args.table)
    for path in folder.locations(folder.snapshot().segments):
        print(path)


@command(
    "obsolete",
    VERSIONED,
    optional("--grace-hours", "the longest that any job or reader runs", 24.0),
)
def run_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that have been unused for the grace period, so a cleanup job can remove them."""
    for folder in VersionedFolder(spark, args.table).obsolete_folders(
        timedelta(hours=args.grace_hours)
    ):
        print(folder)


@command("dashboard", WAREHOUSE)
def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard table."""
    warehouse.refresh_dashboard(_warehouse(spark, args))


@command(
    "answer",
    required("--requests", "Parquet scoring requests"),
    OUTPUT,
    REGISTRY,
    MODEL,
)
def run_answer(spark: SparkSession, args: Namespace) -> None:
    """Process a backlog of scoring requests."""
    requests = _read(spark, args.requests, schemas.PREDICT_REQUESTS)
    serve_batch_requests(
        ServiceOutput(spark, args.output),
        Registry(spark, args.registry),
        requests,
        args.model,
    )


@command(
    "label",
    WAREHOUSE,
    ANSWERS,
    MODEL,
    RECENT_DAYS,
    required("--url", "chat-completions endpoint"),
    optional(
        "--key-variable", "environment variable on the executors that holds the key"
    ),
    required("--calls", "shared folder in which each run's calls are kept"),
    optional(
        "--pause-seconds",
        "least time between any two calls",
        labeling.REMOTE_POLICY.pause_seconds,
    ),
    optional(
        "--callers", "tasks that take turns in calling", labeling.REMOTE_POLICY.callers
    ),
    optional("--attempts", "most calls per post", labeling.REMOTE_POLICY.attempts),
)
def run_label(spark: SparkSession, args: Namespace) -> None:
    """Use a remote LLM to label recent posts that are not marked as moved and have no valid label."""
    labeler = RemoteLabeler(ChatLabeler(args.url, args.model, args.key_variable))
    policy = CallPolicy(args.pause_seconds, args.callers, args.attempts)
    inputs = (
        _answers_table(spark, args),
        args.calls,
        _recent_posts(spark, args, args.window_days),
    )
    labeling.label_remotely(*inputs, labeler, args.now, policy, args.window_days)


@command("build-sets", WAREHOUSE, LAKE, ANSWERS, RECENT_DAYS, *SPLIT)
def run_build_sets(spark: SparkSession, args: Namespace) -> None:
    """Publish stratified train and test sets from recent labelled posts."""
    inputs = (
        _recent_posts(spark, args, args.window_days),
        _answers_table(spark, args).read(),
    )
    datasets.build_training_set(
        _published_sets(spark, args),
        *inputs,
        args.now,
        args.window_days,
        args.test_share,
        args.seed,
    )


@command("encode-sets", WAREHOUSE, LAKE, ANSWERS, OUTPUT, LENGTH)
def run_encode_sets(spark: SparkSession, args: Namespace) -> None:
    """Publish a random train/test split and write its vocabulary and token IDs under --output."""
    inputs = _recent_posts(spark, args), _answers_table(spark, args).read()
    vocabulary = Table(spark, f"{args.output}/vocabulary", datasets.VOCABULARY)
    encoded = datasets.build_encoded_set(
        _published_sets(spark, args), vocabulary, *inputs, args.now, args.length
    )
    Table(spark, f"{args.output}/examples", datasets.ENCODED_EXAMPLES).overwrite(
        encoded
    )


@command(
    "encode-subwords",
    *LEARNING,
    required("--version", "version whose tokenizer is used"),
    OUTPUT,
    LENGTH,
)
def run_encode_subwords(spark: SparkSession, args: Namespace) -> None:
    """Publish the labelled texts as a pretrained model's subword IDs, and report unknown tokens and truncation."""
    target = Table(spark, args.output, datasets.SUBWORD_EXAMPLES)
    registry = Registry(spark, args.registry)
    datasets.encode_for_model(
        target,
        registry,
        _read_labeled(spark, args),
        args.model,
        args.version,
        args.length,
    )


@command("export-csv", required("--labeled", "Parquet labelled posts"), OUTPUT, *SPLIT)
def run_export_csv(spark: SparkSession, args: Namespace) -> None:
    """Apply strict cleaning to a labelled corpus, split it and export it as CSV."""
    labeled = spark.read.parquet(args.labeled)
    datasets.export_csv_sets(
        CsvExport(spark, args.output), labeled, args.test_share, args.seed
    )


@command(
    "train",
    *LEARNING,
    *SETTINGS,
    optional("--curve", "measure after every epoch", action="store_true"),
)
def run_train(spark: SparkSession, args: Namespace) -> int:
    """Train a model from scratch and register it."""
    job = training.train_with_curve if args.curve else training.train_baseline
    return _report(job(*_training_inputs(spark, args), _training_settings(args)))


@command(
    "retrain",
    *LEARNING,
    *SETTINGS,
    optional("--threshold", "retrain below this accuracy", RETRAIN_BELOW),
)
def run_retrain(spark: SparkSession, args: Namespace) -> int:
    """Train a challenger if the champion's accuracy is below the threshold, and promote it if it is more accurate."""
    return _report(
        training.weekly_retrain(
            *_training_inputs(spark, args), args.threshold, _training_settings(args)
        )
    )


@command(
    "continue",
    *LEARNING,
    *SETTINGS,
    optional("--min-accuracy", "accuracy to pass", MIN_ACCURACY),
)
def run_continue(spark: SparkSession, args: Namespace) -> int:
    """Continue training the latest version and evaluate it for promotion; exits with 1 if it fails validation."""
    return _report(
        training.continue_training(
            *_training_inputs(spark, args), args.min_accuracy, _training_settings(args)
        )
    )


@command(
    "tune",
    *LEARNING,
    *SETTINGS,
    optional(
        "--try-rates",
        "learning rates to compare",
        LEARNING_RATES,
        nargs="+",
        type=float,
    ),
    optional("--folds", "number of folds", FOLDS),
)
def run_tune(spark: SparkSession, args: Namespace) -> int:
    """Choose the learning rate by cross-validation and register the refitted model."""
    return _report(
        training.tune(
            *_training_inputs(spark, args),
            args.try_rates,
            args.folds,
            _training_settings(args),
        )
    )


@command(
    "train-on-answers",
    WAREHOUSE,
    ANSWERS,
    REGISTRY,
    MODEL,
    *SETTINGS,
    required(
        "--held-out-from",
        "posts from this time on are only used to measure",
        type=_parse_time,
    ),
)
def run_train_on_answers(spark: SparkSession, args: Namespace) -> int:
    """Train a model on the labeller's answers and classify every staging post."""
    inputs = (
        Registry(spark, args.registry),
        _warehouse(spark, args).staging.read(),
        _answers_table(spark, args).read(),
    )
    return _report(
        training.train_on_answers(
            *inputs, args.model, args.now, args.held_out_from, _training_settings(args)
        )
    )


@command(
    "train-transformer",
    *LEARNING,
    *_training_options(FINE_TUNING),
    required("--version", "version to start at"),
    LENGTH,
)
def run_train_transformer(spark: SparkSession, args: Namespace) -> int:
    """Fine-tune a registered transformer and register the result."""
    return _report(
        training.train_transformer(
            *_training_inputs(spark, args),
            args.version,
            _training_settings(args),
            args.length,
        )
    )


@command("validate", *LEARNING, *CANDIDATE, *VALIDATION)
def run_validate(spark: SparkSession, args: Namespace) -> int:
    """Validate a model version and evaluate it for promotion to champion; exits with 1 unless it is approved."""
    return _report(
        validation.validate_and_promote(
            *_training_inputs(spark, args), args.version, _validation_settings(args)
        )
    )


@command(
    "validate-all",
    REGISTRY,
    LABELED,
    STAGE,
    *VALIDATION,
    optional("--models", "by default all", (), nargs="+"),
)
def run_validate_all(spark: SparkSession, args: Namespace) -> int:
    """Validate each model's latest version in a stage; exits with 1 unless all are approved."""
    inputs = Registry(spark, args.registry), _read_labeled(spark, args)
    return max(
        map(
            _report,
            validation.validate_models(
                *inputs, args.now, _validation_settings(args), args.models
            ),
        ),
        default=0,
    )


@command(
    "validate-csv",
    REGISTRY,
    MODEL,
    *CANDIDATE,
    required("--texts", "CSV with a column text"),
    required("--labels", "CSV with a column sentiment"),
    optional("--min-accuracy", "accuracy to pass", validation.CSV_MIN_ACCURACY),
)
def run_validate_csv(spark: SparkSession, args: Namespace) -> int:
    """Validate a version on text and label CSVs and register it for Production; exits with 1 unless it passes."""
    registry = Registry(spark, args.registry)
    validation_args = (args.version, args.stage, args.min_accuracy)
    return _report(
        validation.validate_from_csv(
            registry, args.texts, args.labels, args.model, args.now, *validation_args
        )
    )


@command(
    "stream-ingest",
    *LOADING,
    HITS,
    *STREAM,
    optional("--format", "parquet, or json for JSON lines", "parquet"),
    optional(
        "--score-with",
        "also score each batch into product",
        nargs=2,
        metavar=("REGISTRY", "MODEL"),
    ),
)
def run_stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream crawl hits into staging with exactly-once semantics."""
    tables = _warehouse(spark, args)
    hits = read_file_stream(spark, args.hits, schemas.RAW_POSTS, args.format)
    steps = []
    if args.score_with:
        registry_path, model_name = args.score_with
        steps.append(
            streaming_ingest.make_scoring_step(
                tables, Registry(spark, registry_path), model_name, _now
            )
        )
    streaming_ingest.stream_ingest(
        tables, hits, _load_rules(spark, args), _now, _stream(args), *steps
    ).awaitTermination()


@command(
    "stream-landing",
    *LOADING,
    REGISTRY,
    MODEL,
    required("--folder", "arriving JSON array files"),
    *STREAM,
)
def run_stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Stream a crawler's files into staging and write scores to the product table, with exactly-once semantics."""
    inputs = (
        _warehouse(spark, args),
        Registry(spark, args.registry),
        args.folder,
        _load_rules(spark, args),
    )
    streaming_ingest.stream_landing(
        *inputs, args.model, _now, _stream(args)
    ).awaitTermination()


@command(
    "stream-score",
    WAREHOUSE,
    REGISTRY,
    MODEL,
    required("--posts", "arriving Parquet staging rows"),
    *STREAM,
)
def run_stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of posts with the current champion model and upsert them into the product table."""
    product = _warehouse(spark, args).product
    posts_stream = read_file_stream(spark, args.posts, schemas.STAGING)
    registry = Registry(spark, args.registry)
    posts.stream_scoring(
        product, registry, posts_stream, args.model, _now, _stream(args)
    ).awaitTermination()


@command(
    "stream-labels",
    required("--posts", "arriving Parquet staging rows"),
    required("--answers", "arriving Parquet answers"),
    OUTPUT,
    *STREAM,
)
def run_stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of posts with their latest valid labels."""
    posts_stream = read_file_stream(spark, args.posts, schemas.STAGING)
    answers_stream = read_file_stream(spark, args.answers, schemas.LABELER_ANSWERS)
    table = LiveTable(spark, args.output, posts.LABELED_EXAMPLES)
    posts.stream_labeled_examples(
        table, posts_stream, answers_stream, _stream(args)
    ).awaitTermination()


@command(
    "query",
    required(
        "--name",
        "a ready-made query as MODULE.NAME, such as registry.model_leaderboard",
    ),
    required("--export", "folder of exported tables"),
    optional(
        "--output",
        "new folder for the result as Parquet; else its first rows are shown",
    ),
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on exported tables."""
    module, _, name = args.name.partition(".")
    result = getattr(importlib.import_module(f"tonemill.queries.{module}"), name)(
        spark, args.export
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _register_streaming_command(
    name: str, job: Callable, source: schemas.TableSpec, target: schemas.TableSpec
) -> None:
    def run(spark: SparkSession, args: Namespace) -> None:
        table = LiveTable(spark, args.output, target)
        job(
            table, read_file_stream(spark, args.input, source), _stream(args)
        ).awaitTermination()

    run.__doc__ = job.__doc__
    command(
        name, required("--input", "folder of arriving Parquet files"), OUTPUT, *STREAM
    )(run)


_register_streaming_command(
    "stream-dedupe",
    streaming_ingest.stream_dedupe,
    schemas.RAW_POSTS,
    streaming_ingest.DEDUP_SLOTS,
)
_register_streaming_command(
    "stream-counts",
    counters.stream_hourly_counts,
    schemas.RAW_POSTS,
    counters.HOURLY_COUNTS,
)
_register_streaming_command(
    "stream-telemetry",
    counters.stream_telemetry,
    schemas.SERVICE_EVENTS,
    counters.TELEMETRY_WINDOWS,
)
_register_streaming_command(
    "stream-sentiment",
    counters.stream_sentiment,
    schemas.PRODUCT,
    counters.SENTIMENT_WINDOWS,
)


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(prog="tonemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--now",
            type=_parse_time,
            default=_now(),
            help="time of the run in ISO form, UTC by default",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    return job(build_session(f"tonemill {args.command}"), args) or 0
