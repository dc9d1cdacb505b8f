"""Individual steps of the prediction jobs, exposed as standalone queries for debugging."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcast.collaborative.item_model import ItemModel
from starcast.concurrency import run_concurrently
from starcast.features import businesses, users
from starcast.features.profiles import business_only_features
from starcast.functions.metrics import prediction_error, rmse
from starcast.jobs.matrices import get_valid_examples
from starcast.models.boosted import BoostedModel, BoostedTrees
from starcast.models.dense import DenseModel, DenseRegressor
from starcast.models.profile_means import ProfileMeans
from starcast.operators.frames import create_small_df, union_with_label
from starcast.operators.keyed import count_per_key, latest_per_key, join_counts
from starcast.operators.numbering import align_by_position, dense_index, number_rows
from starcast.operators.scaling import compute_ranges, ranges_table, with_scaled
from starcast.plans.matrices import matrix_tables
from starcast.plans.predictions import build_training_set
from starcast.sources.matrix import MATRIX_COLUMNS, parse_matrix
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.sources.tables import read_table
from starcast.storage.scratch import leaves_only_its_result, materialize


def ratings_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation ratings, excluding header rows."""
    return Site(spark, data_dir).all_ratings()


def last_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training rating for each user-business pair."""
    return latest_per_key(
        Site(spark, data_dir).ratings("train").dropna(subset=list(PAIR)), PAIR
    )


def business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of businesses that have a profile."""
    return businesses.ids(Site(spark, data_dir).table("business_profiles"))


def profile_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stars and review count from the latest profile of each business and user."""
    site = Site(spark, data_dir)
    latest_profiles = {
        "business": businesses.attributes(site.table("business_profiles")).drop(
            "n_versions"
        ),
        "user": users.attributes(site.table("user_profiles")).drop(
            "votes", "join_year"
        ),
    }
    columns = ("entity_id", "stars", "review_count")
    return union_with_label(
        "entity", {entity: df.toDF(*columns) for entity, df in latest_profiles.items()}
    )


def user_vote_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each user's useful, funny and cool votes."""
    return users.attributes(Site(spark, data_dir).table("user_profiles")).select(
        "user_id", "votes"
    )


def user_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year each user joined."""
    attributes_df = users.attributes(Site(spark, data_dir).table("user_profiles"))
    return attributes_df.select("user_id", "join_year")


def photos_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per business."""
    photo_counts_df = count_per_key(
        "business_id", n_photos=Site(spark, data_dir).table("photos")
    )
    return join_counts(business_ids(spark, data_dir), "business_id", photo_counts_df)


def tips_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per business."""
    tip_counts_df = count_per_key(
        "business_id", n_tips=Site(spark, data_dir).table("tips")
    )
    return join_counts(business_ids(spark, data_dir), "business_id", tip_counts_df)


def checkin_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hour-of-week slots with check-ins per business."""
    slot_counts_df = businesses.checkin_slots(Site(spark, data_dir).table("checkins"))
    return join_counts(business_ids(spark, data_dir), "business_id", slot_counts_df)


def activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and tips for each user with a profile, defaulting to 0."""
    site = Site(spark, data_dir)
    user_ids_df = site.table("user_profiles").select("user_id").distinct()
    return join_counts(
        user_ids_df,
        "user_id",
        users.activity(site.table("reviews"), site.table("tips")),
    )


def user_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a consecutive index in ID order."""
    return dense_index(Site(spark, data_dir).table("user_profiles"), "user_id")


def scaled_user_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's index divided by the maximum index."""
    return with_scaled(user_id_index(spark, data_dir), scaled="idx").drop("idx")


def scaled_business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-only feature profile: each business's scaled stars and review count."""
    (profile,) = business_only_features(Site(spark, data_dir)).profiles
    return profile.table


def matrix_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training matrix column's min and max to show whether it is already scaled."""
    matrix_df = parse_matrix(read_table(spark, data_dir, "matrix_train"))
    return ranges_table(spark, compute_ranges(matrix_df, MATRIX_COLUMNS))


def keyed_test_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the test matrix's keys by joining it to the validation pairs on row number."""
    pairs_df, matrix_df = run_concurrently(
        spark,
        lambda: number_rows(Site(spark, data_dir).ratings("val")),
        lambda: matrix_tables(data_dir).matrix(spark, "test"),
    )
    return align_by_position(
        pairs_df.select("row_no", *PAIR), matrix_df.drop("file_pos", "bad_line")
    )


def pairs_with_profile_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user and business profile stars to each validation pair and predict their mean."""
    site = Site(spark, data_dir)
    return ProfileMeans.from_site(site).predict(site.ratings("val"))


def profile_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the predictions from `pairs_with_profile_stars`."""
    scored_df = pairs_with_profile_stars(spark, data_dir)
    return scored_df.agg(count(prediction_error()).alias("n"), rmse().alias("rmse"))


@leaves_only_its_result
def network_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network parameters after one epoch on the training matrix; biases have null `input`."""
    aligned_df = matrix_tables(data_dir).aligned(spark, "train")
    model = DenseRegressor().fit(
        materialize(get_valid_examples(aligned_df), "examples"), MATRIX_COLUMNS
    )
    layers = model.network.layers() if isinstance(model, DenseModel) else []
    rows = []
    for layer, (weights, biases) in enumerate(layers, start=1):
        rows += [
            (layer, i, unit, value) for (i, unit), value in np.ndenumerate(weights)
        ]
        rows += [(layer, None, unit, value) for unit, value in enumerate(biases)]
    return create_small_df(spark, rows, "layer int, input int, unit int, value double")


@leaves_only_its_result
def network_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network and score each valid test matrix row, including actual stars if known."""
    files = matrix_tables(data_dir)
    examples_df = materialize(
        get_valid_examples(files.aligned(spark, "train")), "examples"
    )
    valid_test_df = files.aligned(spark, "test").dropna(subset=list(MATRIX_COLUMNS))
    scored_df = (
        DenseRegressor().fit(examples_df, MATRIX_COLUMNS).transform(valid_test_df)
    )
    return scored_df.select("row_no", col("label").alias("stars"), "prediction")


@leaves_only_its_result
def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boosted tree's weight and size, and the training RMSE after adding it."""
    training_set = build_training_set(Site(spark, data_dir))
    model = training_set.fit(BoostedTrees()).model
    rows = []
    if isinstance(model, BoostedModel):
        train_rmses = model.rmse_by_tree_count(training_set.examples)
        for i, (tree, weight) in enumerate(
            zip(model.trees.trees, model.trees.treeWeights)
        ):
            rows.append((i + 1, weight, tree.depth, tree.numNodes, train_rmses[i]))
    schema = "tree_no int, weight double, depth int, n_nodes int, train_rmse double"
    return create_small_df(spark, rows, schema)


@leaves_only_its_result
def mean_filled_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every validation pair with boosted trees, imputing missing features with the mean."""
    site = Site(spark, data_dir)
    return (
        build_training_set(site)
        .fit(BoostedTrees())
        .score(site.ratings("val"), fill_missing=True)
    )


@leaves_only_its_result
def item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-based prediction and actual stars for every validation pair."""
    site = Site(spark, data_dir)
    return ItemModel.fit(site.unordered_ratings("train")).predict(site.ratings("val"))
