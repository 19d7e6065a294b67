"""Atomic partial updates of a dataset on filesystems that only support atomic single-file renames."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from tapewatch.sources import filesystem

NO_BATCH_ID = -1


@dataclass(frozen=True)
class Manifest:
    """Mapping from each table or partition to the slot (a numbered directory) that stores it.

    New data is written to a free slot and becomes visible when the manifest is replaced. A slot is reused
    only when neither of the last two manifests references it, so in-flight reads remain valid across one commit.
    """

    spark: SparkSession
    path: str
    slots: dict[str, int]
    previous: list[int]
    batch_no: int

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Manifest":
        """Load the current manifest, or return an empty one if none exists."""
        path = f"{base_dir}/_manifest.json"
        empty_manifest = {"slots": {}, "previous": [], "batch_no": NO_BATCH_ID}
        return cls(spark, path, **filesystem.read_json(spark, path, empty_manifest))

    @property
    def free_slot(self) -> int:
        """The lowest slot not referenced by the current or previous manifest."""
        used_slots = {*self.slots.values(), *self.previous}
        return next(slot for slot in count() if slot not in used_slots)

    def commit(self, slots: dict[str, int], batch_id: int = NO_BATCH_ID) -> None:
        """Atomically replace all manifest entries with ``slots``."""
        content = {
            "slots": slots,
            "previous": sorted(set(self.slots.values())),
            "batch_no": batch_id,
        }
        filesystem.write_json(self.spark, self.path, content)
