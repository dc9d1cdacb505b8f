"""Build scaled feature profiles and join them to user-business pairs.

Each feature is scaled over its whole population, rated or not, before it is joined to ratings. A
pair therefore has the same features in training and in scoring.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, isnull, lit

from starcast.concurrency import map_concurrently, run_concurrently
from starcast.features import businesses, users
from starcast.functions.nulls import all_not_null
from starcast.operators.frames import require_empty
from starcast.operators.keyed import lookup
from starcast.operators.numbering import number_rows
from starcast.operators.salting import salted_lookups
from starcast.operators.scaling import Range, compute_ranges
from starcast.sources.site import Site
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version

# Map each feature name to its unscaled source column.
USER_FEATURES = {
    "f0": "average_stars",
    "f4": "votes",
    "f5": "review_count",
    "f6": "join_year",
    "f8": "n_tips",
    "f_variance": "variance",
}
BUSINESS_FEATURES = {
    "f1": "stars",
    "f2": "review_count",
    "f3": "n_photos",
    "f7": "n_tips",
    "f9": "checkin_slots",
    "f_index": "idx",
    "f_open_days": "open_days",
}

# Feature sets, in model input order.
BUSINESS_ONLY_FEATURES = ("f1", "f2")
FULL_FEATURES = tuple(f"f{i}" for i in range(10))
OPTIONAL_FEATURES = ("f_index", "f_open_days", "f_variance")
EXTENDED_FEATURES = (*FULL_FEATURES, *OPTIONAL_FEATURES)


def compute_feature_ranges(
    measures: DataFrame, features: Mapping[str, str]
) -> dict[str, Range]:
    """Compute the range of each feature whose source column is present in `measures`."""
    available = {
        name: source for name, source in features.items() if source in measures.columns
    }
    ranges = compute_ranges(measures, available.values())
    return {name: ranges[source] for name, source in available.items()}


@dataclass(frozen=True)
class FeatureProfile:
    """A materialized table of scaled features with one row per `key`, and its scaling ranges."""

    key: str
    table: DataFrame
    ranges: dict[str, Range]

    @classmethod
    def scale(
        cls, measures: DataFrame, key: str, features: Mapping[str, str], listed: Column
    ) -> FeatureProfile:
        """Fit the ranges on all rows of `measures`, then scale and keep the rows matching `listed`."""
        materialized = materialize(measures, "measures")
        ranges = compute_feature_ranges(materialized, features)
        scaled_cols = (
            value_range.scale(features[name]).alias(name)
            for name, value_range in ranges.items()
        )
        return cls(key, materialized.filter(listed).select(key, *scaled_cols), ranges)

    def means(self) -> dict[str, float]:
        """Return the mean of each feature, or 0 if it has no non-null values."""
        mean_exprs = (coalesce(avg(name), lit(0.0)).alias(name) for name in self.ranges)
        return self.table.agg(*mean_exprs).first().asDict()

    def save(self, version: Version) -> None:
        """Write `user_features` or `business_features` and record its ranges in `version.notes`."""
        name = _table_name(self.key)
        version.write_table(name, self.table)
        version.notes[name] = {
            feature: value_range._asdict()
            for feature, value_range in self.ranges.items()
        }

    @classmethod
    def load(cls, version: Version, key: str) -> FeatureProfile:
        """Load a profile written by `save`."""
        name = _table_name(key)
        ranges = {
            feature: Range(**range_dict)
            for feature, range_dict in version.notes[name].items()
        }
        return cls(key, version.read(name), ranges)


def _table_name(key: str) -> str:
    return f"{key.removesuffix('_id')}_features"


def build_user_profile(measures: DataFrame) -> FeatureProfile:
    """Build the scaled features for every user who has a profile."""
    return FeatureProfile.scale(
        measures, users.KEY, USER_FEATURES, listed=col("has_profile")
    )


def build_business_profile(measures: DataFrame) -> FeatureProfile:
    """Build the scaled features for every business."""
    return FeatureProfile.scale(
        measures, businesses.KEY, BUSINESS_FEATURES, listed=lit(True)
    )


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered feature names and the profiles that provide them."""

    names: tuple[str, ...]
    profiles: tuple[FeatureProfile, ...]

    def attach(self, pairs: DataFrame, strict: bool = False) -> DataFrame:
        """Join the features to `pairs` and add a `complete` flag, true when no feature is null.

        No rows are dropped or duplicated. With `strict`, any incomplete pair raises an error.
        """
        joined = salted_lookups(
            pairs, **{profile.key: profile.table for profile in self.profiles}
        )
        joined = joined.select(
            *pairs.columns, *self.names, all_not_null(self.names).alias("complete")
        )
        if strict:
            require_empty(joined.filter(~col("complete")), "some pairs lack a feature")
        return joined

    def examples(self, ratings: DataFrame) -> DataFrame:
        """Return training or evaluation examples: ratings with all features and non-null stars."""
        return (
            self.attach(ratings)
            .filter(all_not_null([*self.names, "stars"]))
            .drop("complete")
        )

    def attach_mean_filled(self, pairs: DataFrame) -> DataFrame:
        """Join the features and impute nulls with population means; `n_filled` counts imputed values."""
        means_by_profile = map_concurrently(
            pairs.sparkSession, FeatureProfile.means, self.profiles
        )
        means = {
            name: mean
            for profile_means in means_by_profile
            for name, mean in profile_means.items()
        }
        n_filled = sum(isnull(name).cast("int") for name in self.names)
        joined = self.attach(pairs).drop("complete").withColumn("n_filled", n_filled)
        return joined.fillna({name: means[name] for name in self.names})

    def save(self, version: Version) -> None:
        """Write the profiles and the feature order to `version`."""
        map_concurrently(
            version.spark, lambda profile: profile.save(version), self.profiles
        )
        version.notes["features"] = self.names
        version.notes["profile_keys"] = [profile.key for profile in self.profiles]

    @classmethod
    def load(cls, version: Version) -> FeatureSet:
        """Load a feature set written by `save`."""
        profiles = (
            FeatureProfile.load(version, key) for key in version.notes["profile_keys"]
        )
        return cls(tuple(version.notes["features"]), tuple(profiles))


def business_only_features(site: Site) -> FeatureSet:
    """Build the business stars and review count features, reading only the business profiles."""
    measures = businesses.attributes(site.table("business_profiles"))
    return FeatureSet(BUSINESS_ONLY_FEATURES, (build_business_profile(measures),))


def full_features(site: Site) -> FeatureSet:
    """The five user and the five business features."""
    user_measures = users.measures(site)
    business_measures = businesses.measures(site)
    profiles = run_concurrently(
        site.spark,
        lambda: build_user_profile(user_measures),
        lambda: build_business_profile(business_measures),
    )
    return FeatureSet(FULL_FEATURES, tuple(profiles))


def build_extended_features(site: Site) -> FeatureSet:
    """Build `FULL_FEATURES` plus the business index, opening days and user rating variance."""
    user_measures = users.measures(site)
    open_days = businesses.open_days(site.table("business_profiles"))
    business_measures = lookup(businesses.measures(site), open_days, businesses.KEY)
    variance = users.compute_rating_variance(
        site.table("reviews"), users.attributes(site.table("user_profiles"))
    )

    def build_indexed_business_profile() -> FeatureProfile:
        materialized = materialize(business_measures, "measures")
        return build_business_profile(
            number_rows(materialized, businesses.KEY, "idx", start=0)
        )

    profiles = run_concurrently(
        site.spark,
        lambda: build_user_profile(lookup(user_measures, variance, users.KEY)),
        build_indexed_business_profile,
    )
    return FeatureSet(EXTENDED_FEATURES, tuple(profiles))


def chosen_features(
    site: Site, optional: Collection[str] = OPTIONAL_FEATURES
) -> FeatureSet:
    """Build `FULL_FEATURES` plus the given `optional` features. Missing user variance defaults to 0."""
    if not optional:
        return full_features(site)
    user_profile, business_profile = build_extended_features(site).profiles
    user_profile = replace(
        user_profile, table=user_profile.table.fillna(0, "f_variance")
    )
    return FeatureSet(
        (*FULL_FEATURES, *sorted(set(optional), key=OPTIONAL_FEATURES.index)),
        (user_profile, business_profile),
    )
