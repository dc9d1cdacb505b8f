"""Jobs that export feature matrices without key columns and train the dense network on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, avg, col, count, lit

from starcast.concurrency import map_concurrently, run_concurrently
from starcast.errors import StarcastError
from starcast.features.profiles import full_features
from starcast.functions.metrics import rmse
from starcast.models.base import LABEL, Model
from starcast.models.dense import DenseModel, DenseRegressor, load_state, save_state
from starcast.operators.frames import (
    fingerprint,
    require_empty,
    create_small_df,
    union_with_label,
)
from starcast.operators.keyed import top_overall
from starcast.sources.matrix import (
    MATRIX_COLUMNS,
    align_labels,
    read_labels,
    read_matrix,
    read_rating_labels,
    write_matrix,
)
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version, VersionedFolder


@dataclass(frozen=True)
class MatrixFiles:
    """Paths to a training matrix and its label file, and a test matrix and its rating file."""

    train_matrix: str
    train_labels: str
    test_matrix: str
    test_ratings: str

    def matrix(
        self, spark: SparkSession, dataset: str, strict: bool = False
    ) -> DataFrame:
        """Read the `train` or `test` matrix. Only test lines may be wrapped in single quotes."""
        path = self.train_matrix if dataset == "train" else self.test_matrix
        return read_matrix(spark, path, strip_quotes=dataset == "test", strict=strict)

    def labels(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read the `train` or `test` labels."""
        if dataset == "train":
            return read_labels(spark, self.train_labels)
        return read_rating_labels(spark, self.test_ratings)

    def aligned(
        self, spark: SparkSession, dataset: str, strict: bool = False
    ) -> DataFrame:
        """Align each matrix row with its label. `strict` fails on a row count mismatch."""
        matrix, labels = run_concurrently(
            spark,
            lambda: self.matrix(spark, dataset),
            lambda: self.labels(spark, dataset),
        )
        return align_labels(matrix, labels, strict)


def get_valid_examples(aligned: DataFrame) -> DataFrame:
    """Return the valid rows of an aligned matrix in the schema the models expect."""
    return aligned.filter(col("status") == "ok").select(
        col("row_no").alias("file_pos"), *MATRIX_COLUMNS, col("label").alias(LABEL)
    )


@dataclass(frozen=True)
class MatrixExamples:
    """Materialized training and test examples, and the quarantined rows from both datasets."""

    train: DataFrame
    test: DataFrame
    quarantine: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, files: MatrixFiles, strict: bool = False
    ) -> MatrixExamples:
        """Parse and align the files. `strict` fails on a malformed line or a row count mismatch."""
        train, test = map_concurrently(
            spark,
            lambda name: materialize(files.aligned(spark, name), name),
            ("train", "test"),
        )
        quarantine = (
            union_with_label("dataset", {"train": train, "test": test})
            .filter(col("status") != "ok")
            .drop(*MATRIX_COLUMNS, "label")
        )
        if strict:
            require_empty(quarantine, "some matrix lines or labels are bad or unpaired")
        return cls(get_valid_examples(train), get_valid_examples(test), quarantine)

    def test_rmse(self, model: Model) -> float | None:
        """Compute the model's RMSE on the test examples."""
        return model.transform(self.test).agg(rmse()).first()[0]


def train_and_evaluate(
    spark: SparkSession,
    files: MatrixFiles,
    output: str,
    regressor: DenseRegressor = DenseRegressor(),
    strict: bool = False,
) -> Version:
    """Train and publish the network, with `quarantine` and an RMSE `report` vs. a mean baseline."""
    examples = MatrixExamples.read(spark, files, strict)
    model, (n_train, mean_label) = run_concurrently(
        spark,
        lambda: regressor.fit(examples.train, MATRIX_COLUMNS),
        examples.train.agg(count("*"), avg(LABEL)).first,
    )
    scored = model.transform(examples.test).withColumn(
        "mean", lit(mean_label).cast("double")
    )
    report = scored.agg(
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        rmse("mean").alias("mean_rmse"),
        rmse().alias("rmse"),
    )
    with VersionedFolder(spark, output).publish() as version:
        model.save(version)
        version.write(report=report, quarantine=examples.quarantine)
    return version


def train_resumably(
    examples: MatrixExamples, folder: str, regressor: DenseRegressor
) -> DataFrame:
    """Train for `regressor.epochs` epochs in total, checkpointing the full state after each.

    Resumes from the latest checkpoint in `folder`, if any, and produces the same model as an
    uninterrupted run. Raises if the checkpoint used different examples or hyperparameters.
    Returns `epoch`, `examples_seen` and the test `rmse` for each epoch.
    """
    spark = examples.train.sparkSession
    checkpoints = VersionedFolder(spark, folder)
    n_train, state = regressor.start(examples.train, MATRIX_COLUMNS)
    run_signature = (
        f"examples {fingerprint(examples.train)}, {replace(regressor, epochs=0)}"
    )
    latest = checkpoints.latest()
    if latest and latest.notes["run"] != run_signature:
        raise StarcastError(f"{folder} holds another run: {latest.notes['run']}")
    if latest and state:
        state = load_state(latest)
    for epoch in range(latest.number + 1 if latest else 1, regressor.epochs + 1):
        with checkpoints.publish(epoch) as version:
            version.notes.update(run=run_signature, examples_seen=0, rmse=None)
            if state:
                state = regressor.train_epoch(
                    state, examples.train, MATRIX_COLUMNS, n_train
                )
                save_state(version, state)
                test_rmse = examples.test_rmse(
                    DenseModel(state.network, MATRIX_COLUMNS)
                )
                version.notes.update(examples_seen=state.examples_seen, rmse=test_rmse)
    history = [
        (checkpoint.number, checkpoint.notes["examples_seen"], checkpoint.notes["rmse"])
        for checkpoint in map(checkpoints.version, checkpoints.numbers())
    ]
    return create_small_df(
        spark, history, "epoch int, examples_seen bigint, rmse double"
    )


def search_hyperparameters(
    examples: MatrixExamples, output: str, variants: Sequence[DenseRegressor]
) -> Version:
    """Train the variants concurrently; publish their `ranking` by test RMSE and the best model."""
    spark = examples.train.sparkSession

    def run_trial(variant: DenseRegressor) -> tuple[Model, float | None]:
        model = variant.fit(examples.train, MATRIX_COLUMNS)
        return model, examples.test_rmse(model)

    models, errors = zip(*map_concurrently(spark, run_trial, variants))
    n_test = examples.test.count()
    results = create_small_df(
        spark,
        [
            (
                index,
                "-".join(map(str, variant.hidden_layers)),
                str(variant.learning_rate),
                variant.parameter_count(len(MATRIX_COLUMNS)),
                n_test,
                error,
            )
            for index, (variant, error) in enumerate(zip(variants, errors))
        ],
        "variant int, hidden_layers string, learning_rate string, n_parameters int,"
        " n_test bigint, rmse double",
    )
    order = [asc_nulls_last("rmse"), asc("hidden_layers"), asc("learning_rate")]
    ranking = top_overall(results, order, len(variants))
    best_index = ranking.filter(col("rank_no") == 1).first()["variant"]
    with VersionedFolder(spark, output).publish() as version:
        models[best_index].save(version)
        version.notes["settings"] = asdict(variants[best_index])
        version.write(ranking=ranking.drop("variant"))
    return version


def export_matrices(spark: SparkSession, input_folder: str, output: str) -> Version:
    """Publish `train_matrix`, `train_labels`, `val_matrix` and `val_labels` as text without ids."""
    site = Site(spark, input_folder)
    features = full_features(site)
    with VersionedFolder(spark, output).publish() as version:

        def export_dataset(dataset: str) -> None:
            examples = features.examples(site.ratings(dataset)).drop(*PAIR)
            paths = version.path(f"{dataset}_matrix"), version.path(f"{dataset}_labels")
            write_matrix(materialize(examples, dataset), features.names, *paths)

        map_concurrently(spark, export_dataset, ("train", "val"))
        version.notes["features"] = features.names
    return version
