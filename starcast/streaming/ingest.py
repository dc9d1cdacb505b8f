"""Streaming ingestion and validation of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from starcast.operators.frames import union_with_label, union_all
from starcast.operators.keyed import sum_per_key
from starcast.sources.delivery import ENTITIES, HEADER, Delivery
from starcast.streaming.batches import BatchStore


class DeliveryIngest:
    """Appends valid lines to their entity tables and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(spark, folder)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Validate and route lines, committing each batch atomically across all tables."""
        return self.store.writer(
            lines, lambda batch_df, version: Delivery.check(batch_df).write(version)
        )

    def read(self, table: str) -> DataFrame:
        """Read an entity table or the `quarantine` table."""
        return self.store.appended(table)

    def counts(self) -> DataFrame:
        """Count accepted rows, dropped headers and quarantined rows per entity."""
        accepted_df = union_with_label(
            "entity", {entity: self.read(entity).select() for entity in ENTITIES}
        )
        headers_df = self.read("report").filter(col("outcome") == HEADER)
        partial_counts = union_all(
            [
                accepted_df.withColumn("n_accepted", lit(1)),
                headers_df.select("entity", col("n_lines").alias("n_headers")),
                self.read("quarantine").select("entity", lit(1).alias("n_rejected")),
            ]
        )
        return sum_per_key(["entity"], partial_counts).fillna(0)
