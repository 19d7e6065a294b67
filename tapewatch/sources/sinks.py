"""Three idempotent Parquet sinks.

On restart, Structured Streaming replays the interrupted batch with the same batch ID.
Each sink is keyed by that ID, which turns at-least-once delivery into exactly-once results.
Each sink supports only one writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapewatch.functions.columns import fill_null
from tapewatch.operators.latest import get_latest_per_key
from tapewatch.session import get_shuffle_partitions
from tapewatch.sources import filesystem
from tapewatch.sources.manifest import NO_BATCH_ID, Manifest
from tapewatch.sources.tables import create_empty_df, read_if_present, overwrite_table

COMPACTION_THRESHOLD = 64


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(
        [col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition."""
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            f"{self.path}/micro_batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows, with the batch ID in the ``micro_batch`` partition column."""
        return read_if_present(
            self.spark, self.path, f"{self.schema}, micro_batch bigint"
        )


class Version(NamedTuple):
    """A snapshot's version number and the ID of the last batch it includes."""

    number: int
    batch_no: int


@dataclass(frozen=True)
class Snapshot:
    """A table that is fully replaced on each write and can be derived from its previous version.

    Versions rotate through three directories and are committed with a marker file. An interrupted write
    leaves the previous version current, and in-flight reads remain valid across two replacements.
    """

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> Version:
        """Return the current version. Version 0 is the empty table before the first write."""
        markers = filesystem.glob_names(self.spark, self.path, "slot-*/_version_*")
        return max(
            (Version(*map(int, name.split("_")[2:])) for name in markers),
            default=Version(0, NO_BATCH_ID),
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version_number = (version or self.version()).number
        if version_number == 0:
            return create_empty_df(self.spark, self.schema)
        return read_if_present(self.spark, self._folder(version_number), self.schema)

    def replace(self, df: DataFrame, batch_id: int = NO_BATCH_ID) -> None:
        """Write and commit a new version."""
        version_number = self.version().number + 1
        version_dir = self._folder(version_number)
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(version_dir)
        filesystem.touch(
            self.spark, f"{version_dir}/_version_{version_number}_{batch_id}"
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/slot-{version_number % 3}"


class _PartitionFragment(NamedTuple):
    """The location of one period partition in the base layer or in a change batch."""

    layer: str
    slot: int
    period: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by a ``period`` such as the key's day.

    An upsert writes only the changed rows. Reads merge them with the base in the affected partitions.
    Every ``compact_after`` batches, only those partitions are rewritten, and later batches reuse the change
    directories. Rows are deduplicated by key, keeping the highest ``precedence`` and breaking ties by latest batch.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: Column
    precedence: Sequence[str] = ()
    by_symbol: bool = False
    compact_after: int = COMPACTION_THRESHOLD

    def upsert(self, df: DataFrame, batch_id: int, drop: Column | None = None) -> None:
        """Upsert rows, which must be unique by key. ``drop`` applies only if this batch triggers compaction."""
        manifest, pending_slots = self._state()
        reject_stale_batch(
            batch_id, max(pending_slots, default=manifest.batch_no), self.path
        )
        batch_dir = (
            f"{self.path}/changes/slot={batch_id % (2 * self.compact_after + 2)}"
        )
        self._write(df, batch_dir, batch_id)
        filesystem.touch(self.spark, f"{batch_dir}/_batch_{batch_id}")
        if batch_id - manifest.batch_no > self.compact_after:
            # Exclude the latest batch from compaction, since a restart may still replay it.
            self.compact(drop, before=batch_id)

    def read(
        self,
        before: int | None = None,
        periods: Container[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or those as of the start of batch ``before``, optionally limited to ``periods``.

        ``key_filter`` is applied before deduplication. It must keep either all rows for a key or none.
        """
        fragments = [
            frag
            for frag in self._parts(*self._state(before))
            if periods is None or frag.period in periods
        ]
        fragment_counts = Counter(frag.period for frag in fragments)
        unique_df = key_filter(
            self._scan(
                [frag for frag in fragments if fragment_counts[frag.period] == 1]
            )
        )
        versions_df = key_filter(
            self._scan([frag for frag in fragments if fragment_counts[frag.period] > 1])
        )
        df = unique_df.unionByName(
            get_latest_per_key(
                versions_df, self.keys, [*self.precedence, "micro_batch"]
            )
        )
        return conform_to_schema(df, self.schema)

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods in ``df``."""
        return {period for (period,) in df.select(self.period).distinct().collect()}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must be unique by key."""
        manifest, pending_slots = self._state()
        self._rewrite(manifest, df, {}, max(pending_slots, default=manifest.batch_no))

    def compact(self, drop: Column | None = None, before: int | None = None) -> None:
        """Merge changes into the base and delete rows matching ``drop``, rewriting only the affected partitions."""
        manifest, pending_slots = self._state(before)
        fragments = self._parts(manifest, pending_slots)
        drop = lit(False) if drop is None else drop
        affected = {frag.period for frag in fragments if frag.layer == "changes"}
        affected |= self.periods_of(
            self._scan(
                [frag for frag in fragments if frag.period not in affected]
            ).filter(drop)
        )
        if affected or pending_slots:
            unchanged_slots = {
                period: slot
                for period, slot in manifest.slots.items()
                if int(period) not in affected
            }
            self._rewrite(
                manifest,
                self.read(before, affected).filter(~drop),
                unchanged_slots,
                max(pending_slots, default=manifest.batch_no),
            )

    def _state(self, before: int | None = None) -> tuple[Manifest, dict[int, int]]:
        """Return the base manifest and a mapping from uncompacted batch IDs to slots."""
        manifest = Manifest.load(self.spark, self.path)
        pending_slots = {}
        for slot, marker in filesystem.glob_paths(
            self.spark, f"{self.path}/changes", "slot=*/_batch_*"
        ):
            batch_id = int(marker.removeprefix("_batch_"))
            if batch_id > manifest.batch_no and (before is None or batch_id < before):
                pending_slots[batch_id] = int(slot.removeprefix("slot="))
        return manifest, pending_slots

    def _parts(
        self, manifest: Manifest, pending_slots: dict[int, int]
    ) -> list[_PartitionFragment]:
        base_fragments = [
            _PartitionFragment("base", slot, int(period))
            for period, slot in manifest.slots.items()
        ]
        return base_fragments + [
            frag
            for slot in pending_slots.values()
            for frag in self._parts_in("changes", slot)
        ]

    def _parts_in(self, layer: str, slot: int) -> list[_PartitionFragment]:
        names = filesystem.glob_names(
            self.spark, f"{self.path}/{layer}/slot={slot}", "period=*"
        )
        return [
            _PartitionFragment(layer, slot, int(name.removeprefix("period=")))
            for name in names
        ]

    def _scan(self, fragments: list[_PartitionFragment]) -> DataFrame:
        df = create_empty_df(self.spark, f"{self.schema}, micro_batch bigint")
        for layer in {frag.layer for frag in fragments}:
            root = f"{self.path}/{layer}"
            paths = [
                f"{root}/slot={frag.slot}/period={frag.period}"
                for frag in fragments
                if frag.layer == layer
            ]
            df = df.union(
                self.spark.read.schema(df.schema).load(paths, "parquet", basePath=root)[
                    df.columns
                ]
            )
        # Spark reads an empty-string partition value as null.
        return (
            df.withColumn("symbol", fill_null("symbol", "")) if self.by_symbol else df
        )

    def _write(self, df: DataFrame, output_dir: str, batch_id: int) -> None:
        df = conform_to_schema(df, self.schema).withColumn(
            "micro_batch", lit(batch_id).cast("bigint")
        )
        df = df.withColumn("period", self.period)
        partition_cols = ["period"]
        if self.by_symbol:
            # Range partitioning splits a high-volume symbol into files by key range, enabling data skipping.
            df = df.repartitionByRange(
                get_shuffle_partitions(self.spark), "period", *self.keys
            )
            partition_cols.append("symbol")
        overwrite_table(
            df.sortWithinPartitions("period", *self.keys), output_dir, *partition_cols
        )

    def _rewrite(
        self,
        manifest: Manifest,
        df: DataFrame,
        unchanged_slots: dict[str, int],
        batch_id: int,
    ) -> None:
        self._write(df, f"{self.path}/base/slot={manifest.free_slot}", batch_id)
        manifest.commit(
            unchanged_slots
            | {
                str(frag.period): frag.slot
                for frag in self._parts_in("base", manifest.free_slot)
            },
            batch_id,
        )


def reject_stale_batch(batch_id: int, latest_id: int, path: str) -> None:
    """Raise on a stale batch ID. After checkpoint loss, new batches would otherwise be ignored as replays."""
    if batch_id < latest_id:
        raise ValueError(
            f"{path} holds batch {latest_id}, but the stream is at batch {batch_id}; restore its checkpoint"
        )
