"""Baseline that averages the user and business profile ratings. Requires no training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.concurrency import map_concurrently
from starcast.features import businesses, users
from starcast.operators.salting import salted_lookups
from starcast.sources.site import Site
from starcast.storage.scratch import materialize


@dataclass(frozen=True)
class ProfileMeans:
    """Materialized lookup tables for `user_average` and `business_stars`."""

    user_averages: DataFrame
    business_stars: DataFrame

    @classmethod
    def from_site(cls, site: Site) -> ProfileMeans:
        """Build both lookup tables from the current profiles."""
        user_df = users.attributes(site.table("user_profiles"))
        business_df = businesses.attributes(site.table("business_profiles"))
        tables = [
            user_df.select(users.KEY, col("average_stars").alias("user_average")),
            business_df.select(businesses.KEY, col("stars").alias("business_stars")),
        ]
        return cls(
            *map_concurrently(site.spark, lambda df: materialize(df, "stars"), tables)
        )

    def predict(self, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Join both profile ratings and add their mean, which is null if either is null."""
        df = salted_lookups(
            pairs, user_id=self.user_averages, business_id=self.business_stars
        )
        return df.withColumn(
            output_col, (col("user_average") + col("business_stars")) / 2
        )
