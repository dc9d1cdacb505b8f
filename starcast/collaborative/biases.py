"""Baseline predictor with user and business biases (Koren, 2008)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcast.collaborative.ratings import CELL, SIDES, RatingMatrix
from starcast.operators.salting import (
    ROWS_PER_SALT,
    explode_salts,
    hash_salt,
    salted_lookups,
)
from starcast.storage.scratch import materialize, materialize_result


@dataclass(frozen=True)
class BiasModel:
    """Materialized `user_bias` and `business_bias` tables, keyed by rating matrix index."""

    matrix: RatingMatrix
    users: DataFrame
    businesses: DataFrame

    def predict_cells(self, cells: DataFrame) -> DataFrame:
        """Add `prediction` (global mean + biases) to rows with `user_no` and `business_no`."""
        joined = salted_lookups(cells, user_no=self.users, business_no=self.businesses)
        joined = joined.fillna(0, ["user_bias", "business_bias"])
        prediction = (
            lit(self.matrix.global_mean) + col("user_bias") + col("business_bias")
        )
        return joined.select(*cells.columns, prediction.alias("prediction"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` to every pair. A null or unknown id has a bias of 0."""
        indexed = materialize(
            self.matrix.locate(pairs).select(*pairs.columns, *CELL), "pairs"
        )
        return self.predict_cells(indexed).select(*pairs.columns, "prediction")


@dataclass(frozen=True)
class AlternatingBiases:
    """Estimator that alternately updates business and user biases for `sweeps` iterations.

    Each bias is a mean residual, shrunk towards 0 by adding `damping` to the rating count.
    """

    sweeps: int = 10
    damping: float = 5.0
    rows_per_salt: int = ROWS_PER_SALT

    def fit(self, matrix: RatingMatrix) -> BiasModel:
        """Fit the biases, initialized to 0.

        Ratings are partitioned and cached once by user and once by business, so iterations shuffle
        only biases and partial sums. Each estimate is materialized to truncate the lineage.
        """
        spark = matrix.entries.sparkSession
        by_user, by_business = (self._lay_out(matrix, side).persist() for side in SIDES)

        def update_biases(users: DataFrame) -> tuple[DataFrame, DataFrame]:
            businesses = self._estimate("business", by_user, users, given="user")
            return (
                self._estimate("user", by_business, businesses, given="business"),
                businesses,
            )

        def run_initial_iterations() -> DataFrame:
            users = matrix.users.select(
                "user_no", "user_n", lit(0.0).alias("user_bias")
            )
            for _ in range(self.sweeps - 1):
                users, _ = update_biases(users)
            return users

        try:
            users, businesses = update_biases(
                materialize_result(spark, run_initial_iterations, "biases")
            )
        finally:
            by_user.unpersist()
            by_business.unpersist()
        return BiasModel(matrix, users.drop("user_n"), businesses.drop("business_n"))

    def _lay_out(self, matrix: RatingMatrix, side: str) -> DataFrame:
        """Return residuals from the global mean, partitioned by the `side` index and a salt."""
        n_partitions = int(
            matrix.entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        residual = (col("rating") - lit(matrix.global_mean)).alias("residual")
        salt = hash_salt(CELL, f"{side}_n", self.rows_per_salt).alias("salt")
        residuals = matrix.entries.select(*CELL, residual, salt)
        keys = (f"{side}_no", "salt")
        return residuals.repartition(n_partitions, *keys).sortWithinPartitions(*keys)

    def _estimate(
        self, side: str, residuals: DataFrame, biases: DataFrame, given: str
    ) -> DataFrame:
        salted = biases.withColumn(
            "salt", explode_salts(f"{given}_n", self.rows_per_salt)
        )
        entries = residuals.join(salted.hint("merge"), [f"{given}_no", "salt"])
        residual_sum = F.sum(col("residual") - col(f"{given}_bias"))
        bias = (residual_sum / (self.damping + count("*"))).alias(f"{side}_bias")
        estimates = entries.groupBy(f"{side}_no").agg(
            count("*").alias(f"{side}_n"), bias
        )
        return materialize(estimates, "biases")
