from __future__ import annotations

from collections import Counter
from struct import pack

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.sharding import SlotMapStore, rebalance_slots, write_shards
from tests.llm.corpora import corpus, make_edge_case_documents, with_extra_columns
from tests.support import NO_COALESCING, assert_rows, collect_rows, settings


@pytest.mark.parametrize("shards", [15, 16, 17])
def test_rebalance_equalizes_shard_sizes_with_limited_data_movement(shards):
    slot_sizes = np.random.default_rng(1).lognormal(10, 1, 4096).astype(np.int64)
    before = rebalance_slots(slot_sizes, 16)
    after = rebalance_slots(slot_sizes, shards, before)
    shard_sizes = np.bincount(after, slot_sizes)
    assert len(shard_sizes) == shards and shard_sizes.max() < 1.002 * shard_sizes.min()
    assert (
        slot_sizes[before != after].sum()
        <= 1.05 * abs(shards - 16) / 16 * slot_sizes.sum()
    )


def test_oversized_slot_does_not_block_rebalancing_other_slots():
    slot_sizes = np.array([100, 1, 1, 1, 1])
    assert np.bincount(
        rebalance_slots(slot_sizes, 3, np.array([0, 1, 1, 1, 1])), slot_sizes
    ).tolist() == [100, 2, 2]


def test_balances_duplicate_texts_and_retains_slot_map_versions(spark, tmp_path):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', 'x') AS text"
    )
    store = SlotMapStore(spark, str(tmp_path))
    old_map = store.rebalance(docs, 4, slots=512)
    new_map = store.rebalance(docs, 5)
    assert (store.load().version, store.load(3)) == (2, None)
    assert store.load(1).owners.tolist() == old_map.owners.tolist()
    assert len(new_map.moved_slots(old_map)) < 512 / 4
    shard_sizes = dict(collect_rows(new_map.assign(docs).groupBy("shard").sum("size")))
    assert len(shard_sizes) == 5 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_edge_case_rows_are_written_intact_with_contiguous_positions(spark, tmp_path):
    docs = corpus(spark, make_edge_case_documents())
    slot_map = SlotMapStore(spark, str(tmp_path / "map")).rebalance(docs, 3, slots=8)
    write_shards(slot_map.assign(docs), str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        shards_df.select("row.*", "size"),
        [
            (*row, len((row[1] or "").encode()) + 1)
            for row in with_extra_columns(make_edge_case_documents())
        ],
    )
    positions = collect_rows(shards_df.select("shard", "position"))
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in range(3) for n in range(counts[shard])
    ]


def test_shards_stay_balanced_with_skewed_doc_id(spark, tmp_path):
    docs = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(docs, 8, slots=512)
    shard_sizes = dict(collect_rows(slot_map.assign(docs).groupBy("shard").sum("size")))
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_heavily_duplicated_row_is_numbered_across_partitions(spark, tmp_path):
    docs = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    with settings(spark, NO_COALESCING):
        assigned = (
            SlotMapStore(spark, str(tmp_path)).rebalance(docs, 2, slots=64).assign(docs)
        )
        rows = collect_rows(
            assigned.select("row.doc_id", "shard", "position", spark_partition_id())
        )
    counts = Counter(shard for _, shard, _, _ in rows)
    positions = sorted((shard, position) for _, shard, position, _ in rows)
    assert positions == [(shard, n) for shard in range(2) for n in range(counts[shard])]
    partition_counts = Counter(
        partition_id for doc_id, _, _, partition_id in rows if doc_id is None
    )
    assert partition_counts.total() == 10_000 and max(partition_counts.values()) < 6000


def test_shard_positions_match_in_memory_sort(spark, tmp_path):
    def spark_hash(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed)

    texts = {doc_id: "x" * (doc_id * 7 % 50) for doc_id in range(300)}
    slot_by_id = {
        doc_id: spark_hash(
            pack("<Q", spark_hash(text.encode())), spark_hash(pack("<q", doc_id))
        )
        % 64
        for doc_id, text in texts.items()
    }
    slot_sizes = np.bincount(
        list(slot_by_id.values()), [len(text) + 1 for text in texts.values()], 64
    )
    shard_by_slot = rebalance_slots(slot_sizes.astype(np.int64), 5)
    expected = []
    for shard in range(5):
        shard_rows = sorted(
            (slot, doc_id)
            for doc_id, slot in slot_by_id.items()
            if shard_by_slot[slot] == shard
        )
        expected += [
            (doc_id, slot, shard, position)
            for position, (slot, doc_id) in enumerate(shard_rows)
        ]
    docs = corpus(spark, texts.items())
    assigned = (
        SlotMapStore(spark, str(tmp_path)).rebalance(docs, 5, slots=64).assign(docs)
    )
    assert_rows(
        assigned.select("row.doc_id", "virtual_slot", "shard", "position"), expected
    )
