"""Latent factor model fitted with MLlib's alternating least squares (ALS) on bias model residuals.

Cost scales with the number of ratings, not with the number of co-rated businesses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, avg, col, lit, zip_with

from starcast.collaborative.biases import AlternatingBiases
from starcast.collaborative.ratings import CELL, RatingMatrix
from starcast.concurrency import run_concurrently
from starcast.functions.nulls import all_not_null
from starcast.operators.frames import create_small_df
from starcast.operators.numbering import number_partitions
from starcast.operators.salting import explode_salts, hash_salt, salted_lookups
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version


@dataclass(frozen=True)
class FactorModel:
    """Fitted model with the global mean, and a bias and latent factors per user and business."""

    global_mean: float | None
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `known` flag (both ids have ratings) and a `prediction` for known pairs."""
        joined = salted_lookups(pairs, user_id=self.users, business_id=self.businesses)
        products = zip_with("user_factors", "business_factors", lambda a, b: a * b)
        baseline = lit(self.global_mean) + col("user_bias") + col("business_bias")
        return joined.select(
            *pairs.columns,
            all_not_null(["user_bias", "business_bias"]).alias("known"),
            aggregate(products, baseline, lambda acc, x: acc + x).alias("prediction"),
        )

    def save(self, version: Version) -> None:
        """Write both factor tables and the global mean to a version."""
        version.write(user_factors=self.users, business_factors=self.businesses)
        version.notes["global_mean"] = self.global_mean

    @classmethod
    def load(cls, version: Version) -> FactorModel:
        """Load a model written by `save`."""
        tables = version.read("user_factors"), version.read("business_factors")
        return cls(version.notes["global_mean"], *tables)


@dataclass(frozen=True)
class ALSFactorizer:
    """ALS matrix factorization estimator with salting for skewed ids.

    ALS solves for each id in a single task, so an id with more than `rows_per_salt` ratings is
    salted into slots, each with a random subset of its ratings. Factors are averaged across slots.
    """

    rank: int = 10
    penalty: float = 0.15
    iterations: int = 8
    rows_per_salt: int = 50_000
    ratings_per_block: int = 5_000_000
    seed: int = 42
    biases: AlternatingBiases = AlternatingBiases(sweeps=2)

    def fit(self, matrix: RatingMatrix) -> FactorModel:
        """Fit the biases, then factorize the residuals."""
        biases, user_slots, business_slots = run_concurrently(
            matrix.entries.sparkSession,
            lambda: self.biases.fit(matrix),
            lambda: self._slots(matrix.users, "user"),
            lambda: self._slots(matrix.businesses, "business"),
        )
        residuals = (
            biases.predict_cells(matrix.entries)
            .withColumn("user_salt", hash_salt(CELL, "user_n", self.rows_per_salt))
            .withColumn(
                "business_salt", hash_salt(CELL, "business_n", self.rows_per_salt)
            )
            .join(user_slots, ["user_no", "user_salt"])
            .join(business_slots, ["business_no", "business_salt"])
            .selectExpr("user_slot", "business_slot", "rating - prediction AS residual")
        )
        user_factors, business_factors = self._factorize(residuals, matrix.n_ratings)
        return FactorModel(
            matrix.global_mean,
            self._per_id("user", user_slots, user_factors, biases.users),
            self._per_id(
                "business", business_slots, business_factors, biases.businesses
            ),
        )

    def _slots(self, ids: DataFrame, side: str) -> DataFrame:
        """Assign a contiguous index to each (id, salt) pair, since ALS only supports 32-bit ids."""
        salt = explode_salts(f"{side}_n", self.rows_per_salt).alias(f"{side}_salt")
        return number_partitions(
            ids.select(f"{side}_id", f"{side}_no", salt), f"{side}_slot"
        )

    def _factorize(
        self, residuals: DataFrame, n_ratings: int
    ) -> tuple[DataFrame, DataFrame]:
        spark = residuals.sparkSession
        if n_ratings == 0:
            empty_factors = create_small_df(spark, [], "id int, features array<float>")
            return empty_factors, empty_factors
        n_blocks = max(
            spark.sparkContext.defaultParallelism, n_ratings // self.ratings_per_block
        )
        als = ALS(
            userCol="user_slot",
            itemCol="business_slot",
            ratingCol="residual",
            rank=self.rank,
            regParam=self.penalty,
            maxIter=self.iterations,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            checkpointInterval=5,
            seed=self.seed,
        )
        als_model = als.fit(materialize(residuals, "residuals"))
        return als_model.userFactors, als_model.itemFactors

    def _per_id(
        self, side: str, slots: DataFrame, factors: DataFrame, biases: DataFrame
    ) -> DataFrame:
        mean_factors = array(*(avg(col("features")[i]) for i in range(self.rank)))
        return (
            slots.join(factors.withColumnRenamed("id", f"{side}_slot"), f"{side}_slot")
            .join(biases, f"{side}_no")
            .groupBy(f"{side}_no", f"{side}_id", f"{side}_bias")
            .agg(mean_factors.alias(f"{side}_factors"))
            .drop(f"{side}_no")
        )
