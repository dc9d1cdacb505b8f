"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.errors import StarcastError
from starcast.features.profiles import OPTIONAL_FEATURES, chosen_features, full_features
from starcast.jobs import deliveries, evaluation, matrices, predict, rating_files, words
from starcast.jobs.retraining import ModelStore
from starcast.models.base import Regressor
from starcast.models.dense import DenseRegressor
from starcast.plans import streams
from starcast.session import build_session, settings
from starcast.sources.delivery import read_delivery
from starcast.sources.site import RATINGS_SETTINGS, Site
from starcast.storage.versions import Version, VersionedFolder
from starcast.streaming.batches import BatchStore

METHODS = {
    "dense": predict.DENSE,
    "dense-business-only": predict.DENSE_BUSINESS_ONLY,
    "boosted": predict.BOOSTED,
    "boosted-business-only": predict.BOOSTED_BUSINESS_ONLY,
    "linear": predict.LINEAR,
}

MAINTAINED_TABLES = {
    "businesses": deliveries.BusinessTable,
    "users": deliveries.UserTable,
    "business-features": deliveries.BusinessFeatureTables,
    "user-features": deliveries.UserFeatureTables,
    "similarities": deliveries.SimilarityTables,
}

STREAMS = {
    "ingest": streams.stream_delivery_ingest,
    "users": streams.stream_user_upsert,
    "business-activity": streams.stream_business_activity,
    "rating-means": streams.stream_business_rating_means,
    "monthly-error": streams.stream_monthly_error,
    "words": streams.stream_word_count,
    "score-items": streams.stream_score_item_cf,
    "score-boosted": streams.stream_score_boosted,
    "train-dense": streams.stream_dense_training,
}

# CLI arguments that override the regressor field of the same name.
MODEL_HYPERPARAMETERS = (
    "hidden_layers",
    "learning_rate",
    "epochs",
    "batch_size",
    "n_trees",
    "max_depth",
)


def _parse_layer_sizes(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


# Argument definitions shared by all subcommands.
ARGUMENTS = {
    "input": {"help": "folder with the site's tables or raw files"},
    "pairs": {"help": "CSV file or Parquet table of the pairs to score"},
    "ratings": {"help": "CSV file or Parquet table of ratings"},
    "predictions": {"help": "prediction CSV file, or the output folder of a job"},
    "train_matrix": {"help": "ten comma-separated numbers per line"},
    "train_labels": {"help": "one number per line of the training matrix"},
    "test_matrix": {"help": "one line per data line of the ratings"},
    "reviews": {"help": "JSON Lines file or Parquet table of reviews with their times"},
    "train_output": {"help": "folder in which the training ratings are published"},
    "val_output": {"help": "folder in which the validation ratings are published"},
    "text": {"help": "text file, or folder of them"},
    "lines": {
        "help": "Parquet table of delivered lines, or folder of files named by entity"
    },
    "model": {"help": "folder of the saved model"},
    "state": {"help": "folder in which the job keeps its state between runs"},
    "output": {"help": "folder in which a new version is published"},
    "tables": {"choices": MAINTAINED_TABLES},
    "job": {"choices": STREAMS},
    "name": {"help": "a query of starcast.plans, such as features.feature_histograms"},
    "--method": {"choices": METHODS, "default": "dense"},
    "--ratings": {
        "dest": "train",
        "help": "training ratings, if not those in the input folder",
    },
    "--val-ratings": {"dest": "val", "help": "validation ratings, likewise"},
    "--features": {
        "nargs": "+",
        "choices": OPTIONAL_FEATURES,
        "help": "optional features beside the ten",
    },
    "--layers": {
        "dest": "hidden_layers",
        "type": _parse_layer_sizes,
        "help": "of the network, as in 64,32",
    },
    "--learning-rate": {"type": float, "help": "of the network"},
    "--epochs": {"type": int, "help": "of the network"},
    "--batch-size": {"type": int, "help": "of the network"},
    "--trees": {"dest": "n_trees", "type": int, "help": "how many trees to boost"},
    "--depth": {"dest": "max_depth", "type": int, "help": "of the trees"},
    "--min-user": {"type": int, "default": 10, "help": "ratings that a user must keep"},
    "--min-business": {
        "type": int,
        "default": 10,
        "help": "ratings that a business must keep",
    },
    "--csv": {
        "help": "also write one CSV file at exactly this path, where none is yet"
    },
    "--strict": {"action": "store_true", "help": "fail instead of setting rows aside"},
    "--fill-missing": {
        "action": "store_true",
        "help": "score unknown ids with mean features",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file, in one task",
    },
}


def _build_options(args: Namespace) -> predict.RunOptions:
    fill_missing = getattr(args, "fill_missing", False)
    return predict.RunOptions(args.strict, fill_missing, args.single_file, args.csv)


def _override_hyperparameters(regressor: Regressor, args: Namespace) -> Regressor:
    overrides = {
        name: value
        for name in MODEL_HYPERPARAMETERS
        if (value := getattr(args, name, None))
    }
    if unsupported := [name for name in overrides if not hasattr(regressor, name)]:
        raise StarcastError(f"this method has no setting {unsupported[0]}")
    return replace(regressor, **overrides)


def _build_method(args: Namespace) -> predict.PredictionMethod:
    method = METHODS[args.method]
    if args.features and method.build_features is not full_features:
        raise StarcastError("optional features need a method on the ten features")
    if args.features:
        method = replace(
            method, build_features=partial(chosen_features, optional=args.features)
        )
    return replace(method, regressor=_override_hyperparameters(method.regressor, args))


def _build_matrix_files(args: Namespace) -> matrices.MatrixFiles:
    paths = args.train_matrix, args.train_labels, args.test_matrix, args.ratings
    return matrices.MatrixFiles(*paths)


def _predict(spark: SparkSession, args: Namespace) -> Version:
    """Fit a model to a site's features, and write a prediction file."""
    method = _build_method(args)
    options = _build_options(args)
    return predict.predict_ratings(
        spark, args.input, args.pairs, args.output, method, options
    )


def _predict_items(spark: SparkSession, args: Namespace) -> Version:
    """Write a prediction file by item-based collaborative filtering."""
    options = _build_options(args)
    return predict.predict_by_similar_items(
        spark, args.ratings, args.pairs, args.output, options
    )


def _train(spark: SparkSession, args: Namespace) -> Version:
    """Fit a model to a site's features, and save both."""
    return predict.train_model(
        spark, args.input, args.model, _build_method(args), args.strict
    )


def _score(spark: SparkSession, args: Namespace) -> Version:
    """Write a prediction file with a saved model, or with the one in use after `retrain`."""
    model_folder = ModelStore(spark, args.model).published_folder() or args.model
    return predict.score_pairs(
        spark, model_folder, args.pairs, args.output, _build_options(args)
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a prediction file against ground-truth ratings."""
    return evaluation.evaluate_prediction_file(spark, args.predictions, args.ratings)


def _export_matrices(spark: SparkSession, args: Namespace) -> Version:
    """Export a site's features and labels as text matrices without id columns."""
    return matrices.export_matrices(spark, args.input, args.output)


def _evaluate_matrices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the network on matrix files for one epoch, and report its test error."""
    files = _build_matrix_files(args)
    return matrices.train_and_evaluate(
        spark, files, args.output, strict=args.strict
    ).read("report")


def _train_matrices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the network on matrix files, resuming from the last completed epoch."""
    examples = matrices.MatrixExamples.read(
        spark, _build_matrix_files(args), args.strict
    )
    return matrices.train_resumably(
        examples, args.state, _override_hyperparameters(DenseRegressor(epochs=3), args)
    )


def _split_reviews(spark: SparkSession, args: Namespace) -> Version:
    """Split reviews into training and validation ratings, holding out each user's latest."""
    return rating_files.split_reviews(
        spark, args.reviews, args.train_output, args.val_output
    )


def _extract_core(spark: SparkSession, args: Namespace) -> Version:
    """Extract the k-core: ratings whose users and businesses meet the minimum rating counts."""
    min_counts = args.min_user, args.min_business
    return rating_files.extract_core(spark, args.ratings, args.output, *min_counts)


def _count_words(spark: SparkSession, args: Namespace) -> Version:
    """Count the space-separated words in text files."""
    return words.count_words_in_files(spark, args.text, args.output)


def _load_delivery(spark: SparkSession, args: Namespace) -> Version:
    """Parse a delivery into typed tables, and quarantine invalid lines."""
    lines = read_delivery(spark, args.lines)
    return deliveries.load_delivery(lines, args.output, strict=args.strict)


def _apply_delivery(spark: SparkSession, args: Namespace) -> Version:
    """Update stored tables from a delivery. The first run builds them from the input folder."""
    tables = MAINTAINED_TABLES[args.tables](spark, args.state)
    tables.create(Site(spark, args.input, strict=args.strict))
    return tables.apply(read_delivery(spark, args.lines), strict=args.strict)


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the tree model after a delivery, and promote it if it beats the current model."""
    site = Site(spark, args.input)
    return ModelStore(spark, args.state).retrain(site, read_delivery(spark, args.lines))


def _stream(spark: SparkSession, args: Namespace) -> Version | None:
    """Process the files that have arrived in the input folder since the last run."""
    STREAMS[args.job](spark, args.input, args.state)
    return BatchStore(spark, args.state).batches.latest()


def _query(spark: SparkSession, args: Namespace) -> Version:
    """Run a predefined query, and publish its output as the `result` table."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"starcast.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise StarcastError(f"there is no query {args.name}") from None
    return VersionedFolder(spark, args.output).publish_tables(
        result=query(spark, args.input)
    )


_MATRIX_FILE_ARGS = "train_matrix train_labels test_matrix ratings"
_NETWORK_ARGS = "--layers --learning-rate --epochs --batch-size"
_MODEL_ARGS = f"--method --features {_NETWORK_ARGS} --trees --depth"
_OUTPUT_ARGS = "--strict --single-file --csv"

COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], Version | DataFrame | None], str]
] = {
    "predict": (
        _predict,
        f"input pairs output --ratings {_MODEL_ARGS} --fill-missing {_OUTPUT_ARGS}",
    ),
    "predict-items": (_predict_items, f"ratings pairs output {_OUTPUT_ARGS}"),
    "train": (_train, f"input model --ratings {_MODEL_ARGS} --strict"),
    "score": (_score, f"model pairs output --fill-missing {_OUTPUT_ARGS}"),
    "evaluate": (_evaluate, "predictions ratings"),
    "split-reviews": (_split_reviews, "reviews train_output val_output"),
    "extract-core": (_extract_core, "ratings output --min-user --min-business"),
    "export-matrices": (_export_matrices, "input output --ratings --val-ratings"),
    "evaluate-matrices": (_evaluate_matrices, f"{_MATRIX_FILE_ARGS} output --strict"),
    "train-matrices": (
        _train_matrices,
        f"{_MATRIX_FILE_ARGS} state {_NETWORK_ARGS} --strict",
    ),
    "count-words": (_count_words, "text output"),
    "load-delivery": (_load_delivery, "lines output --strict"),
    "apply-delivery": (_apply_delivery, "tables input lines state --ratings --strict"),
    "retrain": (_retrain, "input lines state --ratings --val-ratings"),
    "stream": (_stream, "job input state"),
    "query": (_query, "name input output --ratings --val-ratings"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the published version's metadata or the report rows as JSON Lines."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    conf = {
        key: path
        for name, key in RATINGS_SETTINGS.items()
        if (path := getattr(args, name, None))
    }
    try:
        with settings(spark, conf):
            result = args.run(spark, args)
    except StarcastError as error:
        print(f"starcast: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Version):
        print(json.dumps({"published": result.folder, **result.notes}))
    elif result is not None:
        for row in result.collect():
            print(json.dumps(row.asDict()))
    return 0
