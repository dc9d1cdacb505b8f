"""Jobs that build the rating files used for model training and evaluation.

Each output is a versioned folder, which any job accepts in place of a rating file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, unix_micros, when

from starcast.collaborative.core import extract_k_core
from starcast.collaborative.ratings import RatingMatrix
from starcast.functions.numbers import is_finite
from starcast.operators.salting import salted_lookup
from starcast.sources.entities import EntityFile, read_entities
from starcast.sources.ratings import (
    PAIR,
    has_writable_ids,
    is_header,
    read_unordered_ratings,
    write_unquoted_csv,
)
from starcast.sources.tables import TABLE_SCHEMAS, is_table
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder

_DATED_REVIEWS = EntityFile(
    "review.json",
    "user_id string, business_id string, stars double, posted_at timestamp",
)


def _publish_ratings(ratings: DataFrame, output: str, **tables: DataFrame) -> Version:
    with VersionedFolder(ratings.sparkSession, output).publish() as version:
        write_unquoted_csv(ratings.select(*PAIR, "stars"), version.path("ratings"))
        version.write(**tables)
    return version


def split_reviews(
    spark: SparkSession, reviews_path: str, train_path: str, val_path: str
) -> Version:
    """Split a table or JSON Lines file of reviews into training and validation ratings.

    Reviews are deduplicated to the latest per user and business, breaking ties by highest stars.
    For users with multiple ratings, the latest is held out, breaking ties by smallest business id.
    Returns the training version, which also contains the `quarantine` table of invalid reviews.
    """
    reason = (
        when(~has_writable_ids() | is_header(col("user_id")), "unwritable_id")
        .when(~is_finite("stars").eqNullSafe(True), "missing_stars")
        .when(isnull("posted_at"), "missing_time")
    )
    with short_lived_scratch(spark):
        if is_table(reviews_path):
            reviews, tables = (
                spark.read.schema(TABLE_SCHEMAS["reviews"]).parquet(reviews_path),
                {},
            )
        else:
            reviews, unreadable = read_entities(spark, reviews_path, _DATED_REVIEWS)
            tables = {"unreadable": unreadable}
        validated = reviews.drop("text").withColumn("reason", reason)
        latest_review = F.max(struct("posted_at", "stars")).alias("latest")
        ratings = validated.filter(isnull("reason")).groupBy(*PAIR).agg(latest_review)
        ratings = materialize(ratings.select(*PAIR, "latest.*"), "ratings")
        last_rated_id = min_by(
            "business_id", struct(-unix_micros("posted_at"), "business_id")
        )
        holdouts = ratings.groupBy("user_id").agg(
            when(count("*") > 1, last_rated_id).alias("held_out")
        )
        ratings = salted_lookup(ratings, materialize(holdouts, "held-out"), "user_id")
        is_held_out = col("business_id").eqNullSafe(col("held_out"))
        _publish_ratings(ratings.filter(is_held_out), val_path)
        quarantine = validated.dropna(subset="reason")
        return _publish_ratings(
            ratings.filter(~is_held_out), train_path, quarantine=quarantine, **tables
        )


def extract_core(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    min_user_ratings: int = 10,
    min_business_ratings: int = 10,
) -> Version:
    """Publish the k-core of the averaged ratings as a rating file and as the `core` table.

    Rows with an id that is empty or contains a comma or line break appear only in the table.
    """
    with short_lived_scratch(spark):
        matrix = RatingMatrix.from_rows(read_unordered_ratings(spark, ratings_path))
        core = extract_k_core(matrix, min_user_ratings, min_business_ratings)
        core = materialize(core.withColumnRenamed("rating", "stars"), "core")
        return _publish_ratings(core.filter(has_writable_ids()), output, core=core)
