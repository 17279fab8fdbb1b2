"""Size-balanced sharding that supports rebalancing without moving most of the data.

Each record is permanently hashed to one of a fixed number of virtual slots. Only the small
slot-to-shard map changes. Every version of that map is stored, so earlier layouts can be
reproduced and the slots that must move can be listed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.documents import document_key, text_or_empty
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.versioned import VersionedTable

DEFAULT_NUM_SLOTS = 4096
MAX_SLOTS = 1 << 20
# A slot that exceeds twice the mean row count by this margin is numbered by multiple tasks.
SKEW_THRESHOLD_ROWS = 4096


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def virtual_slot(slots: int) -> Column:
    """Hash both ID and text to a slot, so rows sharing only one of them spread across slots."""
    return pmod(xxhash64(document_key()), lit(slots)).cast("int")


def _sum_by_slot(docs: DataFrame, slots: int, value: Column) -> np.ndarray:
    totals = docs.groupBy(virtual_slot(slots)).agg(F.sum(value)).toArrow()
    per_slot = np.zeros(slots, np.int64)
    per_slot[totals[0].to_numpy()] = totals[1].to_numpy()
    return per_slot


def _with_slot_row_number(records: DataFrame, row_counts: np.ndarray) -> DataFrame:
    """Add a 1-based row ``number`` within each slot, using ``row_counts`` to detect skew."""
    order_cols = ["doc_id", "text_hash"]
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(*order_cols)
    )
    skewed_slots = np.flatnonzero(
        row_counts > 2 * row_counts.mean() + SKEW_THRESHOLD_ROWS
    ).tolist()
    if not skewed_slots:
        return records.withColumn("number", row_number)
    is_skewed = col("virtual_slot").isin(skewed_slots)
    skewed_df = with_running_totals(
        records.filter(is_skewed), ["virtual_slot"], order_cols, {"number": lit(1)}
    )
    non_skewed_df = records.filter(~is_skewed).withColumn("number", row_number)
    return non_skewed_df.unionByName(skewed_df.drop("number_total"))


def rebalance_slots(
    sizes: np.ndarray, n_shards: int, previous: np.ndarray | None = None
) -> np.ndarray:
    """Assign each slot to a shard, changing ``previous`` only as needed to balance shard sizes.

    Unassigned slots go to the least-loaded shard, largest first. The best-fitting slot then moves
    from the most-loaded to the least-loaded shard for as long as that reduces the imbalance.
    Ties are broken by lowest index.
    """
    slot_to_shard = (
        np.full(len(sizes), n_shards) if previous is None else previous.copy()
    )
    is_assigned = slot_to_shard < n_shards
    loads = np.zeros(n_shards, np.int64)
    np.add.at(loads, slot_to_shard[is_assigned], sizes[is_assigned])
    unassigned = np.flatnonzero(~is_assigned)
    slot_to_shard[unassigned] = unassigned % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")]:
        if sizes[slot]:
            slot_to_shard[slot] = shard = load_heap[0][1]
            loads[shard] += sizes[slot]
            heapq.heapreplace(load_heap, (int(loads[shard]), shard))

    can_offload = np.ones(n_shards, bool)
    while can_offload.any():
        source = np.where(can_offload, loads, -1).argmax()
        target = loads.argmin()
        imbalance = loads[source] - loads[target]
        movable = np.flatnonzero(
            (slot_to_shard == source) & (sizes > 0) & (sizes < imbalance)
        )
        if not len(movable):
            can_offload[source] = False
            continue
        ideal_size = min(imbalance / 2, loads[source] - loads[can_offload].mean())
        slot = movable[np.abs(sizes[movable] - ideal_size).argmin()]
        slot_to_shard[slot] = target
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    return slot_to_shard


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, where ``owners[slot]`` is the slot's shard."""

    version: int
    owners: np.ndarray

    def moved_slots(self, previous: SlotMap) -> np.ndarray:
        return np.flatnonzero(self.owners != previous.owners)

    def to_frame(self, spark: SparkSession, **per_slot: np.ndarray) -> DataFrame:
        slots = np.arange(len(self.owners), dtype=np.int32)
        columns = {
            "virtual_slot": slots,
            "shard": self.owners.astype(np.int32),
            **per_slot,
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, docs: DataFrame, *payload_cols: Column | str) -> DataFrame:
        """Assign each input row to a shard and a position within that shard.

        The result has the input ``row`` as a struct, plus ``size``, ``virtual_slot``, ``shard`` and
        ``position``, so input column names cannot collide. Empty input produces empty output.

        Positions are contiguous from 0 in each shard, ordered by slot, ID (nulls first) and text
        hash. Rows are numbered per slot, or per slice of a skewed slot, so no task sorts a whole
        shard. Rows with the same ID and text always get consecutive positions in one shard. A null
        text has size 1, and a long text is never split, even if it exceeds the shard size.

        If ``payload_cols`` are given, ``row`` contains only those and the rest are not shuffled.
        """
        slots = len(self.owners)
        row_counts = _sum_by_slot(docs, slots, lit(1))
        slot_order = self.owners.argsort(kind="stable")
        row_offsets = np.cumsum(row_counts[slot_order]) - row_counts[slot_order]
        shard_starts = np.searchsorted(self.owners[slot_order], self.owners[slot_order])
        first_position = np.empty(slots, np.int64)
        first_position[slot_order] = row_offsets - row_offsets[shard_starts]

        lookup = broadcast(
            self.to_frame(docs.sparkSession, first_position=first_position)
        )
        records = docs.select(
            struct(*(payload_cols or ["*"])).alias("row"),
            "doc_id",
            xxhash64("text").alias("text_hash"),
            record_size().alias("size"),
            virtual_slot(slots).alias("virtual_slot"),
        )
        position = col("first_position") + col("number") - 1
        return (
            _with_slot_row_number(records, row_counts)
            .join(lookup, "virtual_slot")
            .select("row", "size", "virtual_slot", "shard", position.alias("position"))
        )


@dataclass(frozen=True)
class SlotMapStore:
    """Stores every version of a slot map in one directory. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        table = VersionedTable(self.spark, self.path)
        latest = int(table.current_tag() or 0)
        version = latest if version is None else version
        if not 1 <= version <= latest:
            return None
        stored = table.read().filter(col("version") == version).toArrow()
        return SlotMap(
            version, stored.sort_by("virtual_slot")["shard"].to_numpy().astype(np.int64)
        )

    def rebalance(
        self, docs: DataFrame, n_shards: int, slots: int = DEFAULT_NUM_SLOTS
    ) -> SlotMap:
        """Publish and return a new version that balances ``docs`` by size across ``n_shards``.

        ``slots`` applies only to the first version. Use a few hundred slots per shard.
        """
        current = self.load()
        slots = len(current.owners) if current else slots
        if not 1 <= n_shards <= slots <= MAX_SLOTS:
            raise ValueError(f"need 1 <= shards <= slots <= {MAX_SLOTS}")
        sizes = _sum_by_slot(docs, slots, record_size())
        if current:
            updated = SlotMap(
                current.version + 1, rebalance_slots(sizes, n_shards, current.owners)
            )
        else:
            updated = SlotMap(1, rebalance_slots(sizes, n_shards))
        table = VersionedTable(self.spark, self.path)
        version_df = updated.to_frame(
            self.spark, bytes=sizes, version=np.full(slots, updated.version)
        )
        history_df = table.read().unionByName(version_df) if current else version_df
        table.publish(history_df.coalesce(1), tag=str(updated.version))
        return updated


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of :meth:`SlotMap.assign` to a new directory, partitioned by shard."""
    partitioned_df = assigned_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
