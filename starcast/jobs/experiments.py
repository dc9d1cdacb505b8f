"""Jobs that compare, tune and blend models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.collaborative.item_model import ItemModel
from starcast.concurrency import map_concurrently, run_concurrently
from starcast.features.history import HISTORY_COLUMNS
from starcast.features.profiles import (
    BUSINESS_ONLY_FEATURES,
    EXTENDED_FEATURES,
    FULL_FEATURES,
    build_extended_features,
)
from starcast.functions.attributes import utc_month
from starcast.functions.metrics import rmse
from starcast.functions.nulls import all_not_null
from starcast.models.base import LABEL
from starcast.models.boosted import BoostedModel, BoostedTrees, with_predictions
from starcast.models.dense import DenseRegressor
from starcast.models.training import TrainingSet
from starcast.operators.frames import create_small_df, union_with_label, union_all
from starcast.operators.keyed import top_overall
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder

FEATURE_SETS = {
    "business_only": BUSINESS_ONLY_FEATURES,
    "full": FULL_FEATURES,
    "extended": EXTENDED_FEATURES,
}

_SCORED_COLUMNS = ("file_pos", *PAIR, LABEL, "prediction")


def assign_fold(n_folds: int) -> Column:
    """Hash pairs into `n_folds` roughly equal folds. Duplicates share a fold to prevent leakage."""
    return pmod(xxhash64(*PAIR), lit(n_folds)).cast("int")


def _rank_by_rmse(results: DataFrame, tie_break: str, n_results: int) -> DataFrame:
    return top_overall(results, [asc_nulls_last("rmse"), asc(tie_break)], n_results)


def _flag_best_result(results: DataFrame, tie_break: str, n_results: int) -> DataFrame:
    """Add a `best` column that flags the result with the lowest non-null `rmse`, if any."""
    is_best = (col("rank_no") == 1) & isnotnull("rmse")
    return (
        _rank_by_rmse(results, tie_break, n_results)
        .withColumn("best", is_best)
        .drop("rank_no")
    )


def compare_models(training: TrainingSet, held_out: DataFrame, output: str) -> Version:
    """Evaluate the dense network, boosted trees and item-based CF on the same held-out ratings.

    Publishes one table of scored rows per model, named after it, and a `ranking` by RMSE.
    """
    spark = held_out.sparkSession
    val_examples = materialize(training.features.examples(held_out), "judged")
    pairs = val_examples.drop(*training.features.names)
    scorers: dict[str, Callable[[], DataFrame]] = {
        "dense_network": lambda: training.fit(DenseRegressor()).model.transform(
            val_examples
        ),
        "boosted_trees": lambda: training.fit(BoostedTrees()).model.transform(
            val_examples
        ),
        "item_cf": lambda: ItemModel.fit(training.ratings).predict(pairs),
    }
    with VersionedFolder(spark, output).publish() as version:
        map_concurrently(
            spark,
            lambda name: version.write_table(
                name, scorers[name]().select(*_SCORED_COLUMNS)
            ),
            scorers,
        )
        metrics = count("*").alias("n"), rmse().alias("rmse")
        errors = union_with_label(
            "model", {name: version.read(name).agg(*metrics) for name in scorers}
        )
        version.write(ranking=_rank_by_rmse(errors, "model", len(scorers)))
    return version


def compare_feature_sets(
    site: Site,
    output: str,
    trees: BoostedTrees = BoostedTrees(),
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> Version:
    """Fit boosted trees with the same hyperparameters to each feature set.

    Uses only ratings that have all ten `FULL_FEATURES`, and fills a missing user rating variance
    with 0. Publishes each set's scored validation rows under its name, and the `report`.
    """
    featurized = build_extended_features(site).attach(site.all_ratings())
    examples = materialize(
        featurized.filter(all_not_null([*FULL_FEATURES, LABEL])).fillna(
            0, "f_variance"
        ),
        "examples",
    )
    train, val = (
        examples.filter(col("dataset") == dataset) for dataset in ("train", "val")
    )
    n_train = train.count()
    with VersionedFolder(site.spark, output).publish() as version:

        def evaluate(name: str) -> DataFrame:
            scored = trees.fit(train, feature_sets[name]).transform(val)
            version.write_table(name, scored.select(*_SCORED_COLUMNS))
            return version.read(name).agg(
                lit(name).alias("feature_set"),
                lit(len(feature_sets[name])).alias("n_features"),
                lit(n_train).cast("bigint").alias("n_train"),
                count("*").alias("n_val"),
                rmse().alias("rmse"),
            )

        version.write(
            report=union_all(map_concurrently(site.spark, evaluate, feature_sets))
        )
    return version


def compute_error_by_tree_count(
    training: TrainingSet, held_out: DataFrame, trees: BoostedTrees
) -> DataFrame:
    """Compute training and validation RMSE after each boosting round, to help choose `n_trees`."""
    spark = held_out.sparkSession
    predictor, val_examples = run_concurrently(
        spark,
        lambda: training.fit(trees),
        lambda: materialize(training.features.examples(held_out), "judged"),
    )

    def compute_rmse_curve(examples: DataFrame) -> tuple[int, list[float | None]]:
        n = examples.count()
        if n and isinstance(predictor.model, BoostedModel):
            return n, predictor.model.rmse_by_tree_count(examples)
        return n, [None] * trees.n_trees

    (n_train, train_errors), (n_val, val_errors) = map_concurrently(
        spark, compute_rmse_curve, [training.examples, val_examples]
    )
    results = create_small_df(
        spark,
        [
            (i, n_train, n_val, *errors)
            for i, errors in enumerate(zip(train_errors, val_errors), 1)
        ],
        "n_trees int, n_train bigint, n_val bigint, train_rmse double, rmse double",
    )
    return _flag_best_result(results, "n_trees", trees.n_trees).withColumnRenamed(
        "rmse", "val_rmse"
    )


def compute_feature_importance(
    training: TrainingSet, trees: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Rank features by `error_reduction` in the boosted trees, with their `share` of the total.

    `share` is null if the total error reduction is zero.
    """
    model = training.fit(trees).model
    feature_names = training.features.names
    if isinstance(model, BoostedModel):
        reductions = model.error_reduction(training.examples)
    else:
        reductions = dict.fromkeys(feature_names, 0.0)
    results = create_small_df(
        training.rows.sparkSession,
        reductions.items(),
        "feature string, error_reduction double",
    ).withColumn("share", try_divide("error_reduction", lit(sum(reductions.values()))))
    return top_overall(
        results, [desc("error_reduction"), asc("feature")], len(feature_names)
    )


def cross_validate_depth(
    training: TrainingSet,
    output: str,
    depths: Sequence[int] = (3, 5, 7),
    n_folds: int = 3,
    trees: BoostedTrees = BoostedTrees(n_trees=20),
) -> Version:
    """Select the tree depth by k-fold cross-validation on the training ratings.

    Publishes the `held_out` predictions with their folds, the `report`, and a predictor refitted
    on all examples at the best depth. If any fold is empty, RMSE is null and the refit is skipped.
    """
    spark = training.rows.sparkSession
    examples = training.examples.withColumn("fold", assign_fold(n_folds))

    def predict_fold(fold: int) -> DataFrame:
        """Score one fold. The training folds are binned once, and all depths share each pass."""
        in_fold = col("fold") == fold
        with short_lived_scratch(spark):
            binned_train = trees.bin(examples.filter(~in_fold), training.features.names)
            models = trees.fit_depths(binned_train, depths)
        prediction_cols = [f"prediction_{i}" for i in range(len(depths))]
        scored = with_predictions(
            examples.filter(in_fold), dict(zip(prediction_cols, models))
        )
        by_depth = (
            struct(lit(depth).alias("max_depth"), col(name).alias("prediction"))
            for depth, name in zip(depths, prediction_cols)
        )
        unpivoted = scored.select("*", inline(array(*by_depth)))
        return unpivoted.select("max_depth", "fold", *_SCORED_COLUMNS)

    def evaluate_depth(held_out: DataFrame, depth: int) -> DataFrame:
        has_all_folds = size(collect_set("fold")) == n_folds
        return held_out.filter(col("max_depth") == depth).agg(
            lit(depth).alias("max_depth"),
            count("*").alias("n"),
            when(has_all_folds, rmse()).alias("rmse"),
        )

    with VersionedFolder(spark, output).publish() as version:
        version.write(
            held_out=union_all(map_concurrently(spark, predict_fold, range(n_folds)))
        )
        errors = union_all(
            evaluate_depth(version.read("held_out"), depth) for depth in depths
        )
        version.write(report=_flag_best_result(errors, "max_depth", len(depths)))
        if best := version.read("report").filter("best").first():
            training.fit(replace(trees, max_depth=best["max_depth"])).save(version)
    return version


def blend_predictions(
    training: TrainingSet, pairs: DataFrame, tuning_folds: int = 10
) -> DataFrame:
    """Blend item-based CF and tree predictions, falling back to CF where the trees can't score.

    The CF `weight` is fitted by least squares on one training fold, held out from a second item
    model. The trees are too small to memorize individual ratings, so they are fitted only once.
    """
    in_tuning_fold = assign_fold(tuning_folds) == 0
    tuning_examples = training.examples.filter(in_tuning_fold).drop(
        *training.features.names
    )
    predictor, (full_cf_model, tuning_cf_model) = run_concurrently(
        pairs.sparkSession,
        lambda: training.fit(BoostedTrees()),
        lambda: ItemModel.fit_with_and_without(training.rows, in_tuning_fold),
    )
    scored_pairs, scored_tuning = run_concurrently(
        pairs.sparkSession,
        lambda: full_cf_model.predict(pairs),
        lambda: tuning_cf_model.predict(tuning_examples),
    )

    def add_tree_predictions(cf_scored: DataFrame) -> DataFrame:
        rows = cf_scored.select(*_SCORED_COLUMNS).withColumnRenamed(
            "prediction", "cf_prediction"
        )
        scored = predictor.score(materialize(rows, "by-items"))
        return scored.withColumnRenamed("prediction", "tree_prediction")

    cf_prediction = col("cf_prediction")
    tree_prediction = col("tree_prediction")
    diff = cf_prediction - tree_prediction
    slope = try_divide(F.sum(diff * (col(LABEL) - tree_prediction)), F.sum(diff * diff))
    raw_weight = (
        add_tree_predictions(scored_tuning).agg(coalesce(slope, lit(0.5))).first()[0]
    )
    weight = min(max(raw_weight, 0.01), 0.99)
    blended = coalesce(
        weight * cf_prediction + (1 - weight) * tree_prediction, cf_prediction
    )
    return add_tree_predictions(scored_pairs).select(
        "file_pos",
        *PAIR,
        cf_prediction,
        tree_prediction,
        lit(weight).alias("weight"),
        blended.alias("prediction"),
    )


def backtest(
    history: DataFrame, output: str, trees: BoostedTrees = BoostedTrees()
) -> Version:
    """Run an expanding-window backtest of boosted trees on each UTC year after the first.

    `history` comes from `with_history`; missing means are imputed with the mean training rating.
    Publishes the scored rows of each year as `scored_YEAR`, and a `report` of RMSE by year.
    """
    spark, results = history.sparkSession, []
    with short_lived_scratch(spark), VersionedFolder(
        spark, output
    ).publish() as version:
        rows = materialize(
            history.withColumn("year", F.year(utc_month("posted_at"))), "history"
        )
        for (year,) in sorted(rows.select("year").distinct().collect())[1:]:
            is_train = col("year") < year
            n_train, mean = rows.filter(is_train).agg(count("*"), avg(LABEL)).first()
            imputed = rows.fillna(mean, ["user_mean", "business_mean"])
            model = trees.fit(imputed.filter(is_train), HISTORY_COLUMNS)
            test = imputed.filter(col("year") == year).withColumn("mean", lit(mean))
            scored = version.store(model.transform(test), f"scored_{year}")
            results.append(
                (year, n_train, *scored.agg(count("*"), rmse("mean"), rmse()).first())
            )
        schema = "test_year int, n_train bigint, n_test bigint, mean_rmse double, rmse double"
        version.write(report=create_small_df(spark, results, schema))
    return version
