"""Incrementally maintained streaming aggregates.

Late data is always included, so there is no watermark. State grows with the number of keys rather
than the number of rows, and results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, sqrt, try_divide
from pyspark.sql.streaming import DataStreamWriter

from starcast.collaborative.ratings import aggregate_pair_totals
from starcast.features import businesses, users
from starcast.functions.attributes import utc_month
from starcast.functions.metrics import squared_error
from starcast.functions.numbers import is_finite
from starcast.models.profile_means import ProfileMeans
from starcast.operators.keyed import sum_per_key, join_counts
from starcast.operators.scaling import with_scaled
from starcast.operators.words import count_words
from starcast.sources.ratings import PAIR, clean_ratings
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version
from starcast.streaming.batches import BatchStore, UpsertStore


class WordCounts:
    """Maintains running word counts over a stream of texts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = UpsertStore(spark, folder, {"words": ["word"]})

    def writer(self, texts: DataFrame) -> DataStreamWriter:
        """Count the words in the `text` column."""
        return self.store.keep_current("words", count_words(texts))

    def read(self) -> DataFrame:
        """Return each `word` and its count `n`."""
        return self.store.read("words")


class CurrentUsers:
    """Maintains each user's latest attributes from profile records that may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = UpsertStore(spark, folder, {"users": [users.KEY]})

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        """Upsert the record with the highest `file_pos` per user, ignoring stale late arrivals."""
        return self.store.keep_current("users", users.get_latest_profiles(profiles))

    def read(self) -> DataFrame:
        """Return each user's attributes with the `file_pos` of the source record."""
        return self.store.read("users")


class BusinessActivity:
    """Counts photos and tips per business. All IDs are counted, as a profile may arrive later."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = UpsertStore(spark, folder, {"activity": [businesses.KEY]})

    def writer(self, photos: DataFrame, tips: DataFrame) -> DataStreamWriter:
        """Count both streams in a single aggregation."""
        return self.store.keep_current("activity", businesses.activity(photos, tips))

    def read(self, profiles: DataFrame) -> DataFrame:
        """Return the counts and their scaled features for every business with a profile.

        Scaling is applied at read time because one new photo can change every business's feature.
        """
        counts = join_counts(
            businesses.ids(profiles), businesses.KEY, self.store.read("activity")
        )
        return with_scaled(materialize(counts, "activity"), f3="n_photos", f7="n_tips")


class BusinessRatingMeans:
    """Maintains each business's mean rating, weighting users equally regardless of rating count.

    The stored per-pair totals are the only state, and each batch looks up only its own pairs.
    Business totals are updated by the delta between those pairs' new and stored rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = UpsertStore(
            spark, folder, {"pairs": PAIR, "businesses": [businesses.KEY]}
        )

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        """Aggregate ratings, ignoring headers and rows missing either ID or the star rating."""
        return self.store.writer(clean_ratings(ratings), self._apply)

    def _apply(self, batch_df: DataFrame, version: Version) -> None:
        pair_totals = materialize(aggregate_pair_totals(batch_df), "batch-pairs")
        contributions = []
        if previous_version := self.store.before(version):
            affected_keys = materialize(
                pair_totals.select(businesses.KEY).distinct(), "touched"
            )
            stored_pairs = materialize(
                self.store.read("pairs", previous_version, only=pair_totals),
                "stored-pairs",
            )
            contributions = [
                _signed_contribution(stored_pairs, -1),
                self.store.read("businesses", previous_version, affected_keys),
            ]
            pair_totals = sum_per_key(PAIR, pair_totals, stored_pairs)
        business_totals = sum_per_key(
            [businesses.KEY], _signed_contribution(pair_totals, 1), *contributions
        )
        self.store.upsert(version, pairs=pair_totals, businesses=business_totals)

    def read(self) -> DataFrame:
        """Return `n_rows`, `n_users` and `mean_stars` for every rated business."""
        mean = (col("rating_sum") / col("n_users")).alias("mean_stars")
        return self.store.read("businesses").select(
            businesses.KEY, "n_rows", "n_users", mean
        )


def _signed_contribution(pair_totals: DataFrame, sign: int) -> DataFrame:
    """Return each pair's contribution to its business's totals; a negative `sign` retracts it."""
    return pair_totals.select(
        businesses.KEY,
        (sign * col("n_rows")).alias("n_rows"),
        lit(sign).alias("n_users"),
        (sign * col("total") / col("n_rows")).alias("rating_sum"),
    )


class MonthlyError:
    """Tracks the profile-based prediction error on incoming reviews, by month posted.

    Joins run inside each micro-batch, where Spark can split skewed business keys; it cannot do so
    in a stateful stream. There are few months, so every version stores a full snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(spark, folder)

    def writer(
        self, reviews: DataFrame, profile_means: ProfileMeans
    ) -> DataStreamWriter:
        """Aggregate reviews with a timestamp and rating by month posted, including late data."""

        def update_monthly_totals(batch_df: DataFrame, version: Version) -> None:
            monthly_totals = (
                profile_means.predict(batch_df)
                .groupBy("month_start")
                .agg(
                    count("*").alias("n_reviews"),
                    count("prediction").alias("n_scored"),
                    squared_error().alias("squared_error"),
                )
            )
            if previous_version := self.store.before(version):
                monthly_totals = sum_per_key(
                    ["month_start"], monthly_totals, previous_version.read("months")
                )
            version.write(months=monthly_totals)

        valid_reviews = reviews.filter(isnotnull("posted_at") & is_finite("stars"))
        month = utc_month("posted_at").alias("month_start")
        return self.store.writer(
            valid_reviews.select(*PAIR, "stars", month), update_monthly_totals
        )

    def read(self) -> DataFrame:
        """Return `n_reviews`, `n_scored` and `rmse` for every UTC month."""
        rmse = sqrt(try_divide("squared_error", "n_scored")).alias("rmse")
        monthly_totals = self.store.current().read("months")
        return monthly_totals.select("month_start", "n_reviews", "n_scored", rmse)
