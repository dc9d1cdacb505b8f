"""Jobs that load deliveries and apply them incrementally to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.collaborative.ratings import (
    RatingMatrix,
    average_pair_ratings,
    aggregate_pair_totals,
)
from starcast.collaborative.similarity import PearsonSimilarity, with_business_ids
from starcast.concurrency import run_concurrently
from starcast.features import businesses, users
from starcast.features.profiles import build_business_profile, build_user_profile
from starcast.operators.frames import fingerprint
from starcast.operators.keyed import (
    sum_per_key,
    latest_per_key,
    lookup,
    upsert,
    join_counts,
)
from starcast.operators.salting import split_by_keys
from starcast.sources.delivery import RATING, Delivery
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder


def load_delivery(
    lines: DataFrame,
    output: str,
    entities: Sequence[str] | None = None,
    strict: bool = False,
) -> Version:
    """Publish one typed table per entity, the `quarantine` table, and a `report` of row counts."""
    delivery = Delivery.check(lines, entities, strict)
    with VersionedFolder(lines.sparkSession, output).publish() as version:
        delivery.write(version)
    return version


def validate_delivery(lines: DataFrame, output: str) -> Version:
    """Publish only the `quarantine` and `report` tables, to preview what a load would reject."""
    delivery = Delivery.check(lines)
    folder = VersionedFolder(lines.sparkSession, output)
    return folder.publish_tables(
        quarantine=delivery.rejected(), report=delivery.report()
    )


class IncrementalTables(ABC):
    """Base class for tables initialized from a site export and updated only by deliveries.

    Each version is a full snapshot and lists the deliveries applied so far. Reapplying a delivery
    is a no-op, and an interrupted run leaves the current version unchanged.
    """

    entities: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, folder)

    def create(self, site: Site) -> Version:
        """Publish the initial version from the site export, unless a version already exists."""
        if existing := self.versions.latest():
            return existing
        with short_lived_scratch(self.spark), self.versions.publish() as version:
            self._write_first(site, version)
            version.notes["deliveries"] = []
        return version

    def apply(
        self, lines: DataFrame, name: str | None = None, strict: bool = False
    ) -> Version:
        """Apply a delivery idempotently, identifying it by `name` or else by its fingerprint."""
        name = name or fingerprint(lines)
        old = self.versions.current()
        if name in old.notes["deliveries"]:
            return old
        with short_lived_scratch(self.spark), self.versions.publish(
            old.number + 1
        ) as new:
            delivery = Delivery.check(lines, self.entities, strict)
            run_concurrently(
                self.spark,
                lambda: self._write_next(old, delivery, new),
                lambda: new.write_table("quarantine", delivery.rejected()),
            )
            new.notes["deliveries"] = [*old.notes["deliveries"], name]
        return new

    @abstractmethod
    def _write_first(self, site: Site, version: Version) -> None:
        """Write the initial version from the site export."""

    @abstractmethod
    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        """Write the next version using only the previous version and the delivery."""


def _extract_business_attributes(records: DataFrame) -> DataFrame:
    return businesses.attributes(records).drop("n_versions")


class BusinessTable(IncrementalTables):
    """`businesses`: current stars and review counts, with the last delivery's `action`."""

    entities = ("business",)

    def _write_first(self, site: Site, version: Version) -> None:
        version.write(
            businesses=_extract_business_attributes(site.table("business_profiles"))
        )

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        records = delivery.accepted("business").drop("open_days")
        changes = latest_per_key(records, [businesses.KEY]).drop("file_pos")
        new.write(
            businesses=upsert(
                old.read("businesses").drop("action"), changes, businesses.KEY
            )
        )


class UserTable(IncrementalTables):
    """`users`: current user attributes, with the last delivery's `action`."""

    entities = ("user",)

    def _write_first(self, site: Site, version: Version) -> None:
        version.write(users=users.attributes(site.table("user_profiles")))

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        records = users.extract_profile_attributes(delivery.accepted("user"))
        changes = latest_per_key(records, [users.KEY]).drop("file_pos")
        new.write(users=upsert(old.read("users").drop("action"), changes, users.KEY))


class BusinessFeatureTables(IncrementalTables):
    """The scaled business profile, and the unscaled tables it is rebuilt from on each update.

    Activity and check-ins are kept for every id, since a missing profile may arrive later.
    """

    entities = ("business", "photo", "tip", "checkin")

    def _write_first(self, site: Site, version: Version) -> None:
        self._write(
            version,
            attributes=_extract_business_attributes(site.table("business_profiles")),
            activity=businesses.activity(site.table("photos"), site.table("tips")),
            checkins=businesses.checkin_slots(site.table("checkins")),
        )

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        key = businesses.KEY
        attributes = _extract_business_attributes(delivery.accepted("business"))
        activity = businesses.activity(
            delivery.accepted("photo"), delivery.accepted("tip")
        )
        checkins = latest_per_key(delivery.accepted("checkin"), [key]).select(
            key, col("slots").alias("checkin_slots")
        )
        self._write(
            new,
            attributes=upsert(old.read("attributes"), attributes, key).drop("action"),
            activity=sum_per_key([key], old.read("activity"), activity),
            checkins=upsert(old.read("checkins"), checkins, key).drop("action"),
        )

    def _write(self, version: Version, **tables: DataFrame) -> None:
        version.write(**tables)
        attributes, *counts = map(version.read, ("attributes", "activity", "checkins"))
        build_business_profile(join_counts(attributes, businesses.KEY, *counts)).save(
            version
        )


class UserFeatureTables(IncrementalTables):
    """The scaled user profile, and the unscaled tables it is rebuilt from on each update.

    Tips count only once a user has a review, but are kept for every id in case one arrives later.
    """

    entities = ("user", "review", "tip")

    def _write_first(self, site: Site, version: Version) -> None:
        self._write(
            version,
            attributes=users.attributes(site.table("user_profiles")),
            activity=users.activity(site.table("reviews"), site.table("tips")),
        )

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        attributes = users.attributes(delivery.accepted("user"))
        activity = users.activity(delivery.accepted("review"), delivery.accepted("tip"))
        self._write(
            new,
            attributes=upsert(old.read("attributes"), attributes, users.KEY).drop(
                "action"
            ),
            activity=sum_per_key([users.KEY], old.read("activity"), activity),
        )

    def _write(self, version: Version, **tables: DataFrame) -> None:
        version.write(**tables)
        measures = users.combine_attributes_and_tips(
            version.read("attributes"), version.read("activity")
        )
        build_user_profile(measures).save(version)


class SimilarityTables(IncrementalTables):
    """Item `similarities`, and the per-pair rating `totals` they are computed from.

    A delivery recomputes only the rows involving a business it rates, using only the ratings of
    that business's users. After the first delivery, rows also include `previous_similarity`.
    """

    entities = (RATING,)
    similarity = PearsonSimilarity()

    def _write_first(self, site: Site, version: Version) -> None:
        totals = version.store(
            aggregate_pair_totals(site.unordered_ratings("train")), "totals"
        )
        matrix = RatingMatrix.from_ratings(average_pair_ratings(totals))
        version.write(
            similarities=with_business_ids(self.similarity.compute(matrix), matrix)
        )

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        incoming = materialize(
            aggregate_pair_totals(delivery.accepted(RATING)), "delivered"
        )
        matched, unmatched = split_by_keys(old.read("totals"), incoming.select(*PAIR))
        totals = new.store(
            unmatched.unionByName(sum_per_key(PAIR, matched, incoming)), "totals"
        )

        affected_ids = materialize(incoming.select("business_id").distinct(), "touched")
        raters = split_by_keys(totals, affected_ids)[0].select("user_id").distinct()
        rater_totals = split_by_keys(totals, materialize(raters, "raters"))[0]
        matrix = RatingMatrix.from_ratings(
            materialize(average_pair_ratings(rater_totals), "ratings")
        )
        affected_items = materialize(
            matrix.businesses.join(affected_ids, "business_id"), "touched"
        )
        recomputed = with_business_ids(
            self.similarity.compute(matrix, affected_items), matrix
        )

        keys = ("business_a", "business_b")
        unchanged = old.read("similarities").withColumn(
            "previous_similarity", col("similarity")
        )
        stale_a, unchanged = split_by_keys(unchanged, affected_ids.toDF(keys[0]))
        stale_b, unchanged = split_by_keys(unchanged, affected_ids.toDF(keys[1]))
        stale = stale_a.union(stale_b).select(*keys, "previous_similarity")
        new.write(similarities=lookup(recomputed, stale, *keys).unionByName(unchanged))


class RatingLog(IncrementalTables):
    """Append-only log of delivered ratings. Each version stores an increment, not a snapshot."""

    entities = (RATING,)

    def _write_first(self, site: Site, version: Version) -> None:
        """Write nothing, since the exported ratings are not copied into the log."""

    def _write_next(self, old: Version, delivery: Delivery, new: Version) -> None:
        new.write(ratings=delivery.accepted(RATING))

    def after(self, exported: DataFrame) -> DataFrame:
        """Return the union of the exported ratings and all delivered ratings."""
        if not self.versions.current().notes["deliveries"]:
            return exported
        return exported.unionByName(self.versions.read_all("ratings", since=2))
