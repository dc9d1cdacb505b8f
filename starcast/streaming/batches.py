"""File stream sources and exactly-once storage for micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from starcast.operators.frames import create_small_df, union_all
from starcast.operators.keyed import latest_per_key
from starcast.operators.salting import build_key_filter
from starcast.sources.tables import TABLE_SCHEMAS
from starcast.storage.scratch import scratch_path, short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, using the table's declared schema."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source rejects a single-file path but accepts a glob matching only that file.
    pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchStore:
    """Idempotent streaming sink that publishes one version per micro-batch.

    On restart, Spark replays the last batch with the same batch ID. If that version is already
    published, the replay writes nothing. Partial output from an unpublished version is never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.batches = VersionedFolder(spark, f"{folder}/batches")
        self._fill_without_rows: Callable[[Version], None] | None = None

    def writer(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Version], None],
        mode: str = "append",
    ) -> DataStreamWriter:
        """Return a stream writer that calls `write_batch` to write each batch to a new version."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.batches.has(batch_id):
                # A replayed stateful batch must still execute so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_scratch(self.spark), self.batches.publish(
                batch_id
            ) as version:
                write_batch(batch_df, version)

        self._fill_without_rows = partial(
            write_batch, create_small_df(self.spark, [], stream_df.schema.toDDL())
        )
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(publish_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def before(self, version: Version) -> Version | None:
        """Return the previous batch's version, if any, without listing all batches."""
        return self.batches.version(version.number - 1) if version.number else None

    def _results(self) -> VersionedFolder:
        """Return the published batches, or an empty placeholder if a started stream has none."""
        if self._fill_without_rows is None or self.batches.numbers():
            return self.batches
        placeholder = VersionedFolder(
            self.spark, scratch_path(self.spark, "no-batches")
        )
        with placeholder.publish(0) as version:
            self._fill_without_rows(version)
        return placeholder

    def current(self) -> Version:
        """Return the latest batch's version."""
        return self._results().current()

    def appended(self, table: str) -> DataFrame:
        """Return the rows written to `table` across all batches."""
        return self._results().read_all(table)


class UpsertStore(BatchStore):
    """Merge-on-read tables with one row per key, upserted by each micro-batch.

    Each batch writes its changes as a delta layer, and reads take the latest row per key. A read
    merges at most `compact_every` layers: at that limit, the newest are compacted into one. Older,
    larger layers are compacted progressively less often, which keeps write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.keys = keys
        self.compact_every = compact_every

    def _layers(self, as_of: Version | None) -> list[Version]:
        """Return the versions that make up the snapshot at `as_of`, oldest first."""
        return (
            [*map(self.batches.version, as_of.notes["layers"][:-1]), as_of]
            if as_of
            else []
        )

    def _merge(self, table: str, layers_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(layers_oldest_first) == 1:
            return layers_oldest_first[0]
        combined_df = union_all(
            df.withColumn("_layer", lit(i)) for i, df in enumerate(layers_oldest_first)
        )
        return latest_per_key(combined_df, self.keys[table], "_layer").select(
            *layers_oldest_first[0].columns
        )

    def upsert(self, version: Version, **changes: DataFrame) -> None:
        """Write each table's changed rows to `version`, compacting layers if needed."""
        previous_layers = self._layers(self.before(version))
        n_retained = self._n_kept(
            [layer.number for layer in previous_layers], version.number
        )

        def build_layer(table: str) -> DataFrame:
            """Build the table's new layer, sorted by key to enable data skipping on lookups."""
            if layers_to_compact := [
                layer.read(table) for layer in previous_layers[n_retained:]
            ]:
                return self._merge(table, [*layers_to_compact, changes[table]]).orderBy(
                    *self.keys[table]
                )
            return changes[table].sortWithinPartitions(*self.keys[table])

        version.write(**{table: build_layer(table) for table in changes})
        version.notes["layers"] = [
            layer.number for layer in (*previous_layers[:n_retained], version)
        ]

    def _n_kept(self, layer_ids: list[int], batch_id: int) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        At the limit, the last retained layer must span more batches than all newer ones combined.
        """
        if len(layer_ids) < self.compact_every:
            return len(layer_ids)
        ends = [-1, *layer_ids]
        candidates = (
            i
            for i in range(1, len(layer_ids))
            if ends[i] - ends[i - 1] > batch_id - ends[i]
        )
        return max(candidates, default=0)

    def keep_current(self, table: str, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts each batch's updates to a streaming aggregation."""
        return self.writer(
            aggregate_df,
            lambda batch_df, version: self.upsert(version, **{table: batch_df}),
            "update",
        )

    def read(
        self, table: str, as_of: Version | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a table at `as_of` (default: latest), optionally filtered to the keys in `only`."""
        layers = [layer.read(table) for layer in self._layers(as_of or self.current())]
        if only is not None:
            keys = list(self.keys[table])
            prune = build_key_filter(only, keys[0])
            layers = [prune(df).join(only, keys, "semi") for df in layers]
        return self._merge(table, layers)
