"""Tests for sharding by consistent hashing with bounded loads."""

import zlib
from bisect import bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from movescore.llm import queries
from movescore.llm.sharding import (
    DROPPED_BITS,
    assign_shards,
    build_ring,
    compute_shard_capacities,
    write_shards,
)
from tests.llm.corpus import make_documents, read_rows
from tests.support import assert_same_rows, collect_by_key, records


def get_validated_shard_sizes(rows: list[dict], num_shards: int) -> list[int]:
    """Return the row count per shard after asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_manifest_lists_every_record_in_balanced_shards(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = records(queries.balanced_shards(spark, data_dir))
    sizes = get_validated_shard_sizes(rows, 40)
    assert max(sizes) - min(sizes) <= 1
    encoded_docs = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_rows(data_dir, "documents")
    ]
    assert_same_rows(
        [
            {
                name: value
                for name, value in row.items()
                if name not in ("shard", "slot")
            }
            for row in rows
        ],
        [
            {
                "doc_id": doc_id,
                "size": len(text) + 16,
                "text_crc32": zlib.crc32(text),
                "law": "rows",
                "grown_shard": None,
            }
            for doc_id, text in encoded_docs
        ],
    )


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_reference(spark, small_cells, slack):
    docs_df = make_doc_ids(spark, 2_003)
    ring = build_ring(5, 3)
    point = shiftrightunsigned(xxhash64("doc_id"), DROPPED_BITS)
    keys = docs_df.select("doc_id", point, xxhash64(xxhash64("doc_id"))).collect()
    ring_indices = {
        doc_id: bisect_right(ring, point, key=lambda node: node.point) % len(ring)
        for doc_id, point, _ in keys
    }
    keys.sort(
        key=lambda key: (
            ring[ring_indices[key[0]]].replica,
            ring[ring_indices[key[0]]].shard,
            key[2],
        )
    )
    capacities = compute_shard_capacities(len(keys), 5, slack)
    loads = [0] * 5
    expected = {}
    for max_probes in (1, len(ring)):
        for doc_id, _, _ in keys:
            candidate_shards = [
                ring[(ring_indices[doc_id] + offset) % len(ring)].shard
                for offset in range(max_probes)
            ]
            shard = next(
                (
                    shard
                    for shard in candidate_shards
                    if loads[shard] < capacities[shard]
                ),
                None,
            )
            if shard is not None and doc_id not in expected:
                expected[doc_id] = {
                    "doc_id": doc_id,
                    "shard": shard,
                    "slot": loads[shard],
                }
                loads[shard] += 1
    assert any(
        row["shard"] != ring[ring_indices[doc_id]].shard
        for doc_id, row in expected.items()
    )
    assert (
        collect_by_key(
            assign_shards(docs_df.repartition(7), 5, slack, virtual_nodes=3), "doc_id"
        )
        == expected
    )


@pytest.mark.parametrize(("shards", "count"), [(21, 40_000), (20, 42_000)])
def test_adding_shard_or_documents_reassigns_few_documents(spark, shards, count):
    before = collect_by_key(assign_shards(make_doc_ids(spark, 40_000), 20), "doc_id")
    after = collect_by_key(assign_shards(make_doc_ids(spark, count), shards), "doc_id")
    assert sum(
        row["shard"] != after[doc_id]["shard"] for doc_id, row in before.items()
    ) < 0.1 * len(before)


def test_hot_key_overflows_into_other_shards(spark, small_cells):
    docs_df = make_documents(
        spark,
        [(7, "copy")] * 300 + [(None, "none")] * 100 + [(n, "own") for n in range(500)],
        5,
    )
    assert get_validated_shard_sizes(records(assign_shards(docs_df, 9)), 9) == [100] * 9


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards").rglob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) == 6 and [row["slot"] for row in rows] == [*range(25)] * 2
    assert {row["text"] for row in rows} == {f"text {doc_id}" for doc_id in range(50)}


@pytest.mark.parametrize(
    "settings", [{"shards": 0}, {"shards": 10**6}, {"shards": 2, "slack": -0.1}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        assign_shards(make_doc_ids(spark, 3), **settings)
